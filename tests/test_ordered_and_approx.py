"""Running maxima against brute force; sketches within their stated tolerances; segments."""

import math

from pyspark.sql import functions as F

from tallyard import catalog
from tallyard.operators.ordered import max_before
from tests.compare import duck_rows


def test_max_before_matches_brute_force(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        df = spark.range(0, 3000).select(
            F.format_string("file_%05d", F.col("id")).alias("name"),
            F.when(F.col("id") % 7 == 0, None).otherwise((F.col("id") * 7919) % 1000)
            .alias("v"))
        got = {r.name: r.best for r in max_before(df, "name", "v", "best").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    best = None
    for i in range(3000):
        name = f"file_{i:05d}"
        assert got[name] == best, name
        v = None if i % 7 == 0 else (i * 7919) % 1000
        if v is not None:
            best = v if best is None else max(best, v)


def test_approx_customers_within_five_percent(spark, sf001):
    got = {r.customer_country: r.approx_customers
           for r in catalog.approx_customers_by_country(spark, sf001).collect()}
    _, exact = duck_rows(sf001, "SELECT c.customer_country, count(DISTINCT c.customer_id) "
                                "FROM fact_sales f JOIN dim_customer c USING (customer_id) "
                                "GROUP BY 1")
    assert set(got) == {k for k, _ in exact}
    for k, n in exact:
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.product_category: r for r in catalog.approx_revenue_quantiles(spark, sf001).collect()}
    _, rows = duck_rows(sf001, "SELECT p.product_category, f.revenue FROM fact_sales f "
                               "JOIN dim_product p USING (product_id) WHERE f.revenue IS NOT NULL")
    groups = {}
    for cat, rev in rows:
        groups.setdefault(cat, []).append(rev)
    assert set(got) == set(groups)
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cat].n == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_top_products_threshold(spark, sf001):
    got = {r.product_id: r.approx_rows for r in catalog.approx_top_products(spark, sf001).collect()}
    _, rows = duck_rows(sf001, "SELECT product_id, count(*) FROM fact_sales "
                               "WHERE product_id IS NOT NULL GROUP BY 1")
    total = sum(n for _, n in rows)
    for pid, n in rows:
        if n >= 0.01 * total:
            assert abs(got[pid] - n) <= 0.001 * total
        elif n < 0.009 * total:
            assert pid not in got


def test_segments_cover_every_buyer_once(spark, sf001):
    seg = catalog.customer_segments(spark, sf001)
    rows = seg.collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids))
    assert {r.segment for r in rows} <= {1, 2, 3, 4}
    spend = {}
    for r in rows:
        spend.setdefault(r.segment, []).append(r.monetary)
    means = [sum(v) / len(v) for _, v in sorted(spend.items())]
    assert means == sorted(means, reverse=True)
    buyers = spark.read.parquet(f"{sf001}/fact_sales.parquet").join(
        spark.read.parquet(f"{sf001}/dim_date.parquet").where("full_date IS NOT NULL"),
        "date_id").where("customer_id IS NOT NULL").select("customer_id").distinct().count()
    assert len(ids) == buyers
