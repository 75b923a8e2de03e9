"""End-to-end: a delivery folder through landing, the star and every store; ad-hoc SQL."""

import os
import tempfile

from tallyard.plans import jobs
from tallyard.sources.tables import FEED_COLUMNS, read_star, register_star_views


def _write_delivery(spark, data_dir, folder):
    feed = spark.read.parquet(f"{data_dir}/pet_feed.parquet")
    for (name,) in feed.select("src_file").distinct().collect():
        rows = feed.where(feed.src_file == name).select(*FEED_COLUMNS).collect()
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(",".join(FEED_COLUMNS) + "\r\n")
            for r in rows:
                fh.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"'
                                  for v in r) + "\r\n")


def test_refresh_replaces_all_tables_of_the_target(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="delivery-")
    _write_delivery(spark, sf0001, folder)
    target = tempfile.mkdtemp(prefix="refresh-")
    first, second = ({r.table_name: r.row_count for r in jobs.refresh_all(spark, folder, target).collect()}
                     for _ in range(2))
    assert first == second and len(first) == 21
    assert first["mock_data"] == spark.read.parquet(f"{sf0001}/pet_feed.parquet").count()
    assert spark.read.parquet(f"{target}/report_top_products").count() == first["report_top_products"] == 10


def test_star_views_answer_sql(spark, sf0001):
    register_star_views(read_star(spark, sf0001))
    n = spark.sql("SELECT count(*) AS n FROM fact_sales f JOIN dim_date d "
                  "ON f.date_id = d.date_id WHERE d.year IS NOT NULL").first().n
    assert n > 0
