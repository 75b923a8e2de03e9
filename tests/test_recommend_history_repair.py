"""Products bought together, customer history, star repair and SQL over the star."""

import tempfile

import pytest

from tallyard import catalog
from tallyard.plans import history, repair
from tallyard.plans.statements import statement
from tallyard.sources.tables import read_star
from tests.compare import assert_same_rows, duck_rows


def test_customer_history_of_hand_made_lines(spark):
    # Made-up lines: a respelled country, a copy, a change across files and one back again.
    lines = [("1", " 7 ", "Ann", "Lee", "Peru", "a.csv"), ("2", "7", "ANN", "Lee", " peru ", "a.csv"),
             ("10", "7", "Ann", None, "Peru", "a.csv"), ("10", "7", "Ann", None, "Peru", "a.csv"),
             ("1", "7", "Ann", None, "PERU", "b.csv"), ("3", "7", "Ann", "Lee", "Peru", "b.csv"),
             ("4", "x7", "Bob", "Ray", "Fiji", "b.csv"), ("5", None, "Bob", "Ray", "Fiji", "b.csv")]
    feed = spark.createDataFrame(lines, "id string, sale_customer_id string, customer_first_name string, "
                                 "customer_last_name string, customer_country string, src_file string")
    assert sorted(tuple(r) for r in history.customer_history(feed).collect()) == [
        (7, 1, "Ann", "Lee", "Peru", "a.csv", 1, "a.csv", 10, False),
        (7, 2, "Ann", None, "Peru", "a.csv", 10, "b.csv", 3, False),
        (7, 3, "Ann", "Lee", "Peru", "b.csv", 3, None, None, True)]


def test_details_of_hand_made_sales(spark):
    # Made-up lines: two on one day, one without a date, one in a later file but of an earlier day.
    lines = [("2", "7", "Ann", "Lee", "Peru", "3/5/2020", "a.csv"), ("10", "7", "Anna", None, "Peru", "03/05/2020", "a.csv"),
             ("1", " 7 ", "Eve", "Lee", "Fiji", "2/1/2020", "b.csv"), ("3", "7", "No", "Day", "Fiji", "13/1/2020", "b.csv")]
    feed = spark.createDataFrame(lines, "id string, sale_customer_id string, customer_first_name string, "
                                 "customer_last_name string, customer_country string, sale_date string, src_file string")
    dates = spark.sql("SELECT * FROM VALUES (1L, NULL), (2L, DATE'2020-01-31'), (3L, DATE'2020-02-01'), "
                      "(4L, DATE'2020-03-04'), (5L, DATE'2020-03-05'), (6L, DATE'2020-03-05'), (7L, DATE'2021-01-01') "
                      "t(date_id, full_date)")
    sales = [(10 * d + k, 7, d) for d in range(1, 9) for k in range(2)] + [(1, None, 7), (2, 8, 7), (3, 7, None)]
    fact = spark.createDataFrame([(t, c, 1, d, 1.0) for t, c, d in sales],
                                 "transaction_id long, customer_id long, product_id long, date_id long, revenue double")
    found = {r.transaction_id: (r.customer_first_name, r.customer_last_name) for r in
             history.details_at_sale(fact, dates, feed).collect()}
    by_day = {3: ("Eve", "Lee"), 4: ("Eve", "Lee"), **dict.fromkeys((5, 6, 7), ("Anna", None))}
    assert found == {t: by_day.get(d, (None, None)) if c == 7 else (None, None) for t, c, d in sales}


def test_repair_leaves_one_row_per_sale_and_is_repeatable(spark, sf0001):
    star = read_star(spark, sf0001)
    out = tempfile.mkdtemp(prefix="repair-")
    fact = repair.repair_star(star, out)
    repaired = read_star_parts(spark, star, out)
    for dim, key in ((repaired.customer, "customer_id"), (repaired.product, "product_id"),
                     (repaired.date, "date_id")):
        assert dim.count() == dim.select(key).distinct().count()
        assert fact.join(dim, key, "left").count() == fact.count()
    days = repaired.date.where("full_date is not null")
    assert days.count() == days.select("full_date").distinct().count()
    again = repair.repair_star(repaired, tempfile.mkdtemp(prefix="repair-"))
    assert again.exceptAll(fact).count() == 0 and fact.exceptAll(again).count() == 0


def read_star_parts(spark, star, out):
    from dataclasses import replace
    read = {field: spark.read.parquet(f"{out}/{name}") for field, name in (
        ("fact", "fact_sales"), ("customer", "dim_customer"), ("product", "dim_product"), ("date", "dim_date"))}
    return replace(star, **read)


def test_repair_of_hand_made_sales(spark):
    dates = spark.sql("select * from values (3L, date'2020-01-02'), (4L, date'2020-01-02'), (1L, null), "
                      "(2L, null) t(date_id, full_date)")
    fact = spark.createDataFrame(
        [(1, 3, 8, 5.0), (1, 4, 9, 5.0), (1, 4, None, 5.0), (2, 1, None, 5.0), (2, 2, None, 5.0), (2, 9, 8, None),
         (2, None, 8, None)], "transaction_id long, date_id long, supplier_id long, revenue double")
    rows = repair.repair_fact(fact, repair.one_id_per_day(dates)).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(1, 3, 8, 5.0), (2, 1, None, 5.0), (2, 2, None, 5.0), (2, 9, 8, None), (2, None, 8, None)], key=str)


def test_sql_over_the_star(spark, sf001):
    rows = catalog.yearly_category_sales(spark, sf001).collect()
    assert_same_rows([tuple(r) for r in rows], duck_rows(sf001, catalog.YEARLY_CATEGORY_SALES)[1])
