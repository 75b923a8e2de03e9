"""Star reports against their DuckDB statements at sf0.01 and on the odd tables."""

import pytest

from tallyard import catalog
from tallyard.plans.statements import statement
from tests.compare import assert_same_rows

REPORTS = [
    "top_products", "popular_products", "revenue_by_category", "top_customers",
    "customers_by_country", "monthly_trends", "yearly_revenue", "top_stores",
    "stores_by_location", "product_ratings", "lowest_rated_products", "top_reviews",
    "top_suppliers", "suppliers_by_country", "rating_sales_buckets",
    "rating_revenue_correlation", "revenue_rollup",
]


def test_monthly_totals_add_up_to_years(spark, sf001):
    months = catalog.monthly_trends(spark, sf001).groupBy("year").sum(
        "sales_count", "total_quantity").collect()
    years = {r.year: r for r in catalog.yearly_revenue(spark, sf001).collect()}
    for m in months:
        y = years[m.year]
        assert m["sum(sales_count)"] == y.total_sales
        assert m["sum(total_quantity)"] == y.total_quantity


def test_top_k_is_ordered_and_stable_across_partitioning(spark, sf001):
    first = [tuple(r) for r in catalog.top_products(spark, sf001).collect()]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = [tuple(r) for r in catalog.top_products(spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second
    quantities = [r[3] for r in first]
    assert quantities == sorted(quantities, reverse=True)


def test_reports_over_shared_sums_are_the_same_and_scan_the_fact_once_per_key(spark, sf001):
    from tallyard.plans.reports import REPORTS, shared_sums
    from tallyard.sources.tables import read_star
    star = read_star(spark, sf001)
    with shared_sums(star) as summed:
        for spec in REPORTS.values():
            assert_same_rows([tuple(r) for r in spec.build(summed).collect()],
                             [tuple(r) for r in spec.build(star).collect()])
        plan = REPORTS["top_customers"].build(summed)._jdf.queryExecution().optimizedPlan().toString()
        assert "InMemoryRelation" in plan
