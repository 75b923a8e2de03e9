"""The star in both key modes on four hand-made lines that tell them apart."""

import tempfile

import pytest
from tallyard.sources.tables import LANDED_COLUMNS

# Made-up lines in two files: customer 1 with two spellings of one day, a product whose
# rating differs between lines, a supplier name shared by two suppliers, a store with no
# city and an unreadable date.
LINES = [
    dict(src_file="a.csv", id="1", sale_customer_id="1", customer_first_name="Ann",
         sale_product_id="10", product_name="Leash", product_rating="4.5", sale_date="1/5/2021",
         sale_quantity="2", sale_total_price="20.00", store_name="S1", store_city="Rome",
         supplier_name="Acme", supplier_city="Oslo"),
    dict(src_file="a.csv", id="2", sale_customer_id="2", customer_first_name="Bo",
         sale_product_id="11", product_name="Kibble", product_rating="3.0",
         sale_date="2/7/2021", sale_quantity="0", sale_total_price="5.00", store_name="S1",
         store_city="Milan", supplier_name="Acme", supplier_city="Bergen"),
    dict(src_file="a.csv", id="3", sale_customer_id="3", customer_first_name="Cy",
         sale_product_id="12", product_name="Cage", product_rating=None,
         sale_date="13/45/2021", sale_quantity="1", sale_total_price="7.50", store_name="S2",
         store_city=None, supplier_name="Bolt", supplier_city="Lyon"),
    dict(src_file="b.csv", id="1", sale_customer_id="1", customer_first_name="Anne",
         sale_product_id="10", product_name="Leash", product_rating="2.0",
         sale_date="01/05/2021", sale_quantity="3", sale_total_price="30.00", store_name="S1",
         store_city="Rome", supplier_name="Acme", supplier_city="Oslo"),
]


@pytest.mark.parametrize("keys, ids", [("strict", [10, 11, 12]), ("as_written", [10, 12])])
def test_warehouse_product_modes(spark, keys, ids):
    from tallyard.plans import warehouse as wh
    rows = []
    sellers = {("a.csv", "1"): "1", ("a.csv", "2"): "1", ("a.csv", "3"): "2", ("b.csv", "1"): "3"}
    for line in LINES:
        row = {c: None for c in LANDED_COLUMNS}
        row.update(line, sale_seller_id=sellers[(line["src_file"], line["id"])])
        rows.append(tuple(row[c] for c in LANDED_COLUMNS))
    feed = spark.createDataFrame(rows, ",".join(f"{c} string" for c in LANDED_COLUMNS))
    assert sorted(r.product_id for r in wh.wh_product(feed, keys).collect()) == ids
