"""Reports on a few made-up sales whose results are worked out by hand."""

from dataclasses import replace

import pytest

from tallyard.functions.money import exact_sum
from tallyard.plans.segments import rfm
from tallyard.plans.warehouse import wh_seller
from tallyard.plans.statements import statement
from tallyard.sources.tables import Star, read_feed


def _star(spark, facts):
    fact = spark.createDataFrame(facts, "customer_id long, product_id long, date_id long, revenue double, "
                                        "review_rating double")
    product = spark.createDataFrame([(i, "same" if i < 8 else "varied") for i in range(1, 12)],
                                    "product_id long, product_category string")
    date = spark.sql("select 1L date_id, date'2024-01-10' full_date union all select 2L, date'2024-01-01' "
                     "union all select 3L, null")
    return Star(fact=fact, customer=None, product=product, store=None, date=date, supplier=None)


def test_undated_sales_count_in_spending(spark):
    facts = [(1, 1, 1, 5.0, None), (1, 1, 3, 7.0, None), (1, 1, None, 1.0, None), (2, 1, 2, 2.0, None),
             (3, 1, 3, 4.0, None)]
    assert sorted(map(tuple, rfm(_star(spark, facts)).collect())) == [
        (1, 0, 3, 13.0), (2, 9, 1, 2.0), (3, 9, 1, 4.0)]


def test_an_amount_that_is_no_number_fails(spark):
    with pytest.raises(Exception, match="CAST"):
        spark.createDataFrame([(1.0,), (float("nan"),)], "revenue double").agg(exact_sum("revenue")).collect()


def test_seller_ids_have_no_sign(spark, sf0001):
    line = read_feed(spark, sf0001).limit(1)
    signed = line.drop("sale_seller_id").selectExpr("*", "explode(array('-5', '+6', ' 7 ')) sale_seller_id")
    assert [r.seller_id for r in wh_seller(signed).collect()] == [7]
