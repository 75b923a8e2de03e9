"""Physical plans: pruned scans, no Python in the hot path, no cartesian products."""

import pytest

from tallyard import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_products", "revenue_by_category", "top_customers",
                                  "monthly_trends", "stores_by_location", "top_suppliers",
                                  "rating_revenue_correlation", "attribute_variants",
                                  "feed_duplicate_lines", "late_rows_by_file"])
def test_plan_has_no_python_or_cartesian_product(spark, sf001, name):
    plan = _plan(getattr(catalog, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(catalog.top_products(spark, sf001))
    fact_scans = [line for line in plan.splitlines() if "fact_sales.parquet" in line]
    assert fact_scans
    for line in fact_scans:
        schema = line[line.index("ReadSchema"):]
        assert "product_id" in schema and "quantity" in schema and "revenue" in schema
        assert "customer_id" not in schema and "supplier_id" not in schema


def test_fact_is_aggregated_before_the_dimension_join(spark, sf001):
    plan = catalog.top_products(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [product_id" in plan[join_at:]


def test_first_line_per_id_combines_before_the_shuffle(spark, sf001):
    plan = _plan(catalog.wh_customer(spark, sf001))
    exchange = plan.index("Exchange hashpartitioning")
    # A partial aggregate sits below the shuffle, so a hot id sends one row per partition.
    assert "partial_min" in plan[exchange:]


def test_reports_combine_per_key_before_the_shuffle(spark, sf001):
    for name in ["top_products", "top_customers", "monthly_trends", "stores_by_location"]:
        plan = _plan(getattr(catalog, name)(spark, sf001))
        first_exchange = plan.index("Exchange hashpartitioning")
        assert "partial_sum" in plan[first_exchange:], name


def test_null_filters_reach_the_fact_scan(spark, sf001):
    plan = _plan(catalog.product_ratings(spark, sf001))
    scans = [line for line in plan.splitlines() if "fact_sales.parquet" in line]
    assert any("IsNotNull(review_rating)" in line for line in scans)
