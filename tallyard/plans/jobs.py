"""End-to-end jobs: from a delivery folder to the warehouse, the star and the stores."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.plans import star as star_plan
from tallyard.plans import warehouse as wh
from tallyard.plans.reports import REPORTS, ReportSpec, shared_sums
from tallyard.session import work_dir
from tallyard.sinks.publish import publish_reports
from tallyard.sinks.stores import Store
from tallyard.sources import csv_feed
from tallyard.sources.tables import STAR_TABLES, Star


def warehouse_from_delivery(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Land a delivery folder as text, then rebuild the eight warehouse tables from it."""
    landed = csv_feed.land_text_feed(spark, folder, f"{out_dir}/landing",
                                     f"{out_dir}/_landing_stage")
    return wh.build_warehouse(landed, out_dir)


def star_from_delivery(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Land a delivery folder with typed numbers, then rebuild the star from it."""
    landed = csv_feed.land_typed_feed(spark, folder, f"{out_dir}/landing",
                                      f"{out_dir}/_landing_stage")
    return star_plan.build_star(landed, out_dir)


def star_at(spark: SparkSession, star_dir: str) -> Star:
    """The star written by ``star_from_delivery`` (one folder per table)."""
    t = {n: spark.read.parquet(f"{star_dir}/{n}") for n in
         ["fact_sales", "dim_customer", "dim_product", "dim_store", "dim_date", "dim_supplier"]}
    return Star(fact=t["fact_sales"], customer=t["dim_customer"], product=t["dim_product"],
                store=t["dim_store"], date=t["dim_date"], supplier=t["dim_supplier"])


def delivery_to_stores(spark: SparkSession, folder: str, out_dir: str,
                       stores: Mapping[str, Store], null_keys: str = "fail") -> DataFrame:
    """Land, build the star and publish every report to every store; the manifest."""
    star_from_delivery(spark, folder, out_dir).collect()
    return publish_reports(star_at(spark, out_dir), stores, null_keys=null_keys)


def refresh_all(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """From a delivery folder to everything that is read daily, in a place of the user's choice.

    Leaves 21 tables in ``target``, each in the folder of its name: the landed lines
    (``mock_data``), the six star tables, and ``report_<name>`` for each of the fourteen reports,
    computed from the new star.  Earlier tables are replaced.  Returns layer, table_name and
    row_count, read back from the target.
    """
    landed = csv_feed.land_typed_feed(spark, folder, f"{target}/mock_data", work_dir(spark, "landing-stage"))
    star_plan.build_star(landed, target)
    # The reports are independent; Spark runs their jobs side by side.
    with shared_sums(star_at(spark, target)) as star, ThreadPoolExecutor(max_workers=8) as pool:
        def write(spec: ReportSpec) -> None:
            spec.build(star).write.mode("overwrite").parquet(f"{target}/report_{spec.name}")

        list(pool.map(write, REPORTS.values()))
    layers = {"mock_data": "landing"} | dict.fromkeys(STAR_TABLES, "star") | {
        f"report_{name}": "report" for name in REPORTS}
    counts = [spark.read.parquet(f"{target}/{name}").agg(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, layer in layers.items()]
    return reduce(DataFrame.unionByName, counts)
