"""Validation of feed text against the warehouse types and the loading rules.

Each line is checked in one pass: the checks produce an array of
(rule, value) findings per line, exploded into one row per broken rule.
Accepted lines are those with no finding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.parse import (
    DIGITS_PATTERN,
    MONEY_PATTERN,
    mdy_date,
    to_decimal,
)

_FINDING = "struct<column_name:string,value:string,problem:string>"


def _finding(column: str, problem: str, broken: Column, value: Column | None = None) -> Column:
    value = F.col(column) if value is None else value
    return F.when(broken, F.struct(F.lit(column).alias("column_name"),
                                   value.alias("value"), F.lit(problem).alias("problem")))


def type_failures(feed: DataFrame) -> DataFrame:
    """Values of the sale columns that do not convert to their declared types.

    sale_date must be a real month/day/year day, sale_quantity digits,
    the two money columns decimals that fit decimal(10,2), and store_state
    at most 10 characters (longer values are reported as too long, then cut).
    Nulls are not reported.
    """
    def bad_money(c: str) -> Column:
        return F.col(c).isNotNull() & to_decimal(c, 10, 2).isNull()

    checks = F.array(
        _finding("sale_date", "bad_value",
                 F.col("sale_date").isNotNull() & mdy_date("sale_date").isNull()),
        _finding("sale_quantity", "bad_value",
                 F.col("sale_quantity").isNotNull()
                 & ~F.trim("sale_quantity").rlike(DIGITS_PATTERN)),
        _finding("sale_total_price", "bad_value", bad_money("sale_total_price")),
        _finding("product_price", "bad_value", bad_money("product_price")),
        _finding("store_state", "too_long", F.length("store_state") > 10),
    )
    found = feed.select("src_file", "id", F.explode(F.filter(checks, lambda x: x.isNotNull()))
                        .alias("f"))
    return found.select("src_file", "id", "f.column_name", "f.value", "f.problem")


# The rules a feed line must pass before it is loaded, in reporting order.
FEED_RULES = ["bad_date", "missing_date", "bad_quantity", "bad_total", "missing_customer",
              "missing_product"]


def _rule_checks() -> list[tuple[str, Column, Column]]:
    """(rule, broken, offending value) for every loading rule."""
    def bad_id(c: str) -> Column:
        return F.col(c).isNull() | ~F.trim(c).rlike(DIGITS_PATTERN)

    date, qty, total = F.col("sale_date"), F.col("sale_quantity"), F.col("sale_total_price")
    return [
        ("bad_date", date.isNotNull() & mdy_date(date).isNull(), date),
        ("missing_date", date.isNull(), date),
        ("bad_quantity", qty.isNotNull() & ~F.trim(qty).rlike(DIGITS_PATTERN), qty),
        ("bad_total", total.isNull() | ~F.trim(total).rlike(MONEY_PATTERN), total),
        ("missing_customer", bad_id("sale_customer_id"), F.col("sale_customer_id")),
        ("missing_product", bad_id("sale_product_id"), F.col("sale_product_id")),
    ]


def rule_breaks(feed: DataFrame) -> DataFrame:
    """One row per feed line and broken rule: src_file, id, rule, value."""
    checks = F.array(*[
        F.when(broken, F.struct(F.lit(name).alias("rule"), value.alias("value")))
        for name, broken, value in _rule_checks()])
    found = feed.select("src_file", "id", F.explode(F.filter(checks, lambda x: x.isNotNull()))
                        .alias("r"))
    return found.select("src_file", "id", "r.rule", "r.value")


def _with_reasons(feed: DataFrame) -> DataFrame:
    """The lines with the rules that each of them breaks in ``reasons``."""
    reasons = F.filter(F.array(*[F.when(broken, F.lit(name))
                                 for name, broken, _ in _rule_checks()]),
                       lambda x: x.isNotNull())
    return feed.withColumn("reasons", reasons)


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted lines, quarantined lines with a ``reasons`` array of broken rules)."""
    tagged = _with_reasons(feed)
    accepted = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.where(F.size("reasons") > 0)
    return accepted, quarantined


def validate_feed(feed: DataFrame, path: str) -> DataFrame:
    """Write all lines in one pass, accepted and quarantined ones into folders of their own.

    Returns the written lines with their ``reasons`` and ``outcome``; a filter on the outcome reads
    only its folder.
    """
    outcome = F.when(F.size("reasons") == 0, "accepted").otherwise("quarantined")
    checked = _with_reasons(feed).withColumn("outcome", outcome)
    conf, writers = feed.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    # With both folders open at once, a task needn't hold and sort all its lines by outcome first.
    conf.set(writers, "2")
    try:
        checked.write.mode("overwrite").partitionBy("outcome").parquet(path)
    finally:
        conf.set(writers, before)
    return feed.sparkSession.read.schema(checked.schema).parquet(path)


def outcome_counts(checked: DataFrame) -> DataFrame:
    """Written lines per broken rule, and those accepted; a line counts for every rule it breaks."""
    rule = F.explode(F.when(F.col("outcome") == "accepted", F.array(F.lit("accepted"))).otherwise(F.col("reasons")))
    return checked.select(rule.alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("lines"))
