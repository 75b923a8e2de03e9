"""The history of customers' names and countries over the delivered feed lines, and sales joined to it.

A version is a run of a customer's lines with the same details.  Runs are found within each
delivered file first.  Only the first line of each of them goes on to the customer's window over
all files, so a customer with very many lines brings few rows there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.parse import DIGITS_PATTERN, is_digits, mdy_date, to_long

DETAILS = ["customer_first_name", "customer_last_name", "customer_country"]


def _run_starts(lines: DataFrame, order: Window) -> DataFrame:
    """Lines whose details differ from those of the line before."""
    before: Column = F.lag("_same").over(order)
    return lines.withColumn("_before", before).where(~F.col("_same").eqNullSafe(F.col("_before"))).drop("_before")


def customer_history(feed: DataFrame) -> DataFrame:
    """One row per version of a customer's details, in delivery order.

    Lines whose customer id is no digits are left out.  Case and spaces around a value make no
    difference, and null equals only null.  Copies of a line start no version.  Returns
    customer_id, version (from 1), the details as the version's first line writes them, that
    line's from_file and from_line, to_file and to_line (the next version's first line, null for
    the last one) and is_current.
    """
    plain = F.struct(*[F.lower(F.trim(c)).alias(c) for c in DETAILS])
    lines = feed.where(F.trim("sale_customer_id").rlike(DIGITS_PATTERN)).select(
        to_long("sale_customer_id").alias("customer_id"), *DETAILS,
        F.col("src_file").alias("from_file"), to_long("id").alias("from_line"), plain.alias("_same"))
    in_file = Window.partitionBy("customer_id", "from_file").orderBy("from_line")
    overall = Window.partitionBy("customer_id").orderBy("from_file", "from_line")
    versions = _run_starts(_run_starts(lines, in_file), overall)
    return versions.select(
        "customer_id", F.row_number().over(overall).alias("version"), *DETAILS, "from_file", "from_line",
        F.lead("from_file").over(overall).alias("to_file"), F.lead("from_line").over(overall).alias("to_line"),
        F.lead("from_file").over(overall).isNull().alias("is_current"))


def details_at_sale(fact: DataFrame, dates: DataFrame, feed: DataFrame) -> DataFrame:
    """Every sale with the customer's name and country as the last line up to its day gives them.

    Of the lines of one day the one delivered last counts.  Sales without a customer, a day or an
    earlier line have no details.  Repeated sales are kept.  Returns transaction_id, customer_id,
    product_id, date_id, revenue, the details and details_from, the date of the line.

    Details depend on customer and day only.  So both sides are first reduced to one row for each
    customer and day, which also keeps a customer with very many sales small.
    """
    dated = feed.select(F.when(is_digits("sale_customer_id"), to_long("sale_customer_id")).alias("customer_id"),
                        mdy_date("sale_date").alias("day"), "src_file", to_long("id").alias("line"), *DETAILS)
    last_lines = (dated.where("customer_id IS NOT NULL AND day IS NOT NULL").groupBy("customer_id", "day")
                  .agg(F.max(F.struct("src_file", "line", *DETAILS)).alias("given")))
    days = dates.where("full_date IS NOT NULL").select("date_id", F.col("full_date").alias("day"))
    asked = (fact.where("customer_id IS NOT NULL").select("customer_id", "date_id").distinct()
             .join(days, "date_id"))
    so_far = (Window.partitionBy("customer_id").orderBy("day", F.col("date_id").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, 0))
    known = last_lines.select("customer_id", "day", F.lit(None).cast("long").alias("date_id"),
                              F.struct(*[F.col(f"given.{c}") for c in DETAILS],
                                       F.col("day").alias("details_from")).alias("details"))
    found = (known.unionByName(asked, allowMissingColumns=True)
             .withColumn("details", F.last("details", ignorenulls=True).over(so_far))
             .where("date_id IS NOT NULL AND details IS NOT NULL").select("customer_id", "date_id", "details.*"))
    return (fact.join(found, ["customer_id", "date_id"], "left")
            .select("transaction_id", "customer_id", "product_id", "date_id", "revenue", *DETAILS, "details_from"))
