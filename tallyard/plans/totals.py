"""Sales totals that are kept up to date from deliveries, without reading earlier sales again.

What is stored after each delivery: the totals of every group, the customers seen in each group,
which make distinct counts exact, and the names of the counted files.  Groups' customers and file
names are only added to, so a delivery writes its own new ones.  All of it becomes current at once
(see ``tallyard.sinks.releases``), so a delivery counts either whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.parse import mdy_date
from tallyard.sinks.releases import Releases

GROUPINGS = ["sale_product_id", "product_category", "product_rating", "sale_customer_id", "customer_country",
             "store_name", "store_city", "store_country", "supplier_name", "supplier_country"]
_GROUP = ["grouping", "group_value"]
_SUMS = ["sales", "revenue", "units"]
_AMOUNT = r"^[0-9]+(\.[0-9]+)?\z"
_COUNT = r"^[0-9]+\z"


def _number(c: str, pattern: str, kind: str) -> Column:
    text = F.trim(c)
    return F.when(text.rlike(pattern), text.try_cast(kind))


def _per_customer(lines: DataFrame) -> DataFrame:
    """Sums for every group and customer in it."""
    groups = [F.struct(F.lit(c).alias("grouping"), F.col(c).alias("group_value")) for c in GROUPINGS]
    month = F.struct(F.lit("sale_month").alias("grouping"),
                     F.date_format(mdy_date("sale_date"), "yyyy-MM").alias("group_value"))
    return (lines.select(F.inline(F.array(*groups, month)), F.col("sale_customer_id").alias("customer"),
                         _number("sale_total_price", _AMOUNT, "decimal(28,6)").alias("revenue"),
                         _number("sale_quantity", _COUNT, "bigint").alias("units"))
            .groupBy(*_GROUP, "customer")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue"), F.sum("units").alias("units")))


def _same(columns: list[str]) -> Column:
    """Equal in all columns, null equalling null, between the frames `new` and `old`."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    return cond


def take_delivery(kept: Releases, delivery: DataFrame) -> bool:
    """Add the files of a delivery that are not yet counted; False when all of them are.

    Lines equal in src_file and id are copies and count once.  A file is delivered whole.
    """
    files = delivery.select("src_file").distinct()
    counted = kept.read_all("files")
    if counted is not None:
        files = files.join(counted, "src_file", "left_anti")
    files = files.checkpoint()
    if files.isEmpty():
        return False
    lines = (delivery.join(files, "src_file", "left_semi")
             .select("src_file", "id", *GROUPINGS, "sale_date", "sale_total_price", "sale_quantity")
             .dropDuplicates(["src_file", "id"]))
    sums = _per_customer(lines).checkpoint()
    seen = kept.read_all("customers")
    fresh = sums.where("customer IS NOT NULL").select(*_GROUP, "customer")
    if seen is not None:
        fresh = fresh.alias("new").join(seen.alias("old"), _same([*_GROUP, "customer"]), "left_anti")
    fresh = fresh.checkpoint()
    added = (sums.select(*_GROUP, *_SUMS, F.lit(0).cast("bigint").alias("customers"))
             .unionByName(fresh.select(*_GROUP, F.lit(1).cast("bigint").alias("customers")), allowMissingColumns=True))
    if seen is not None:
        added = added.unionByName(kept.read("totals"))
    totals = added.groupBy(*_GROUP).agg(*[F.sum(c).cast(t).alias(c) for c, t in (
        ("sales", "bigint"), ("revenue", "decimal(38,6)"), ("units", "bigint"), ("customers", "bigint"))])
    kept.publish({"totals": lambda: totals, "customers": lambda: fresh, "files": lambda: files})
    return True


def read_totals(kept: Releases) -> DataFrame:
    """grouping, group_value, sales, revenue, units and customers after the deliveries so far."""
    return kept.read("totals").withColumn("revenue", F.col("revenue").cast("double"))
