"""Star and warehouse builders against their DuckDB statements."""

import pytest

from tallyard import catalog
from tallyard.plans.statements import statement

QUERIES = {
    "star_dim_customer": catalog.star_dim_customer,
    "star_dim_product": catalog.star_dim_product,
    "star_dim_store": catalog.star_dim_store,
    "star_dim_date": catalog.star_dim_date,
    "star_dim_supplier": catalog.star_dim_supplier,
    "star_fact_sales": catalog.star_fact_sales,
    "build_star": catalog.build_star,
    "wh_customer": catalog.wh_customer,
    "wh_seller": catalog.wh_seller,
    "wh_product": catalog.wh_product,
    "wh_sale": catalog.wh_sale,
    "wh_store": catalog.wh_store,
    "wh_supplier": catalog.wh_supplier,
    "wh_seller_store": catalog.wh_seller_store,
    "wh_supplier_store": catalog.wh_supplier_store,
    "wh_sales_detail": catalog.wh_sales_detail,
    "wh_category_revenue": catalog.wh_category_revenue,
    "build_warehouse": catalog.build_warehouse,
    "one_per_key": catalog.one_per_key,
    "insert_ignore": catalog.insert_ignore_customers,
    "incremental_warehouse_load": catalog.incremental_warehouse_load,
    "surrogate_key_numbering": catalog.surrogate_key_numbering,
}


def test_values_that_do_not_convert_are_listed_by_table(spark):
    from tallyard.plans.warehouse import conversion_failures
    from tallyard.sources.tables import LANDED_COLUMNS
    # A made-up line with an age, a price and a day that are none.
    line = dict.fromkeys(LANDED_COLUMNS) | {
        "id": "3", "src_file": "a.csv", "customer_age": "old", "product_price": "free", "sale_date": "2/30/2021"}
    feed = spark.createDataFrame([tuple(line.values())], ", ".join(f"{c} string" for c in line))
    found = {t: [r.value for r in conversion_failures(feed, only=t).collect()]
             for t in ("customer", "seller", "product", "sale")}
    assert found == {"customer": ["old"], "seller": [], "product": ["free"], "sale": ["2/30/2021"]}
    assert conversion_failures(feed).count() == 3


def test_sales_detail_passes_over_sales_without_parents(spark):
    from tallyard.plans.warehouse import wh_sales_detail
    from tallyard.sources.tables import LANDED_COLUMNS
    rows = [dict.fromkeys(LANDED_COLUMNS) | {
        "id": str(i), "src_file": "a.csv", "sale_customer_id": str(i), "sale_product_id": "1",
        "sale_total_price": "2.50"} for i in range(1, 31)]
    feed = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} string" for c in rows[0]))
    # Customers of every seventh sale only, so the first lines have no parent.
    customer = spark.createDataFrame([(i, f"c{i}") for i in range(7, 31, 7)],
                                     "customer_id int, customer_first_name string")
    product = spark.createDataFrame([(1, "toy")], "product_id int, product_name string")
    for n, expected in ((2, [7, 14]), (10, [7, 14, 21, 28])):
        assert [r.sale_id for r in wh_sales_detail(feed, customer, product, n).collect()] == expected
