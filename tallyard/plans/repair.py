"""Repairing a stored star, so that joining it to its dimensions never repeats a sale.

Earlier loads looked suppliers up by name and days by their spelling, which stored a sale once for
each match.  The repair gives every day one id, leaves one row of such sales, and keeps one row for
each id of a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.sources.tables import Star


def one_row_per_id(dimension: DataFrame, key: str) -> DataFrame:
    """One whole row of each id: the smallest in the order of its columns."""
    rest = [c for c in dimension.columns if c != key]
    return (dimension.groupBy(key).agg(F.min(F.struct(*rest)).alias("_row"))
            .select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in dimension.columns]))


def one_id_per_day(date: DataFrame) -> DataFrame:
    """(date_id, day_id): the smallest id of the day that each dated id stands for."""
    dated = date.where(F.col("full_date").isNotNull())
    days = dated.groupBy("full_date").agg(F.min("date_id").alias("day_id"))
    return dated.join(days, "full_date").select("date_id", "day_id")


def repair_fact(fact: DataFrame, day_ids: DataFrame) -> DataFrame:
    """One row per sale, dated with its day's only id.

    Rows that differ in nothing but their supplier are one sale, which keeps one of the suppliers.
    """
    dated = (fact.join(day_ids, "date_id", "left")
             .withColumn("date_id", F.coalesce("day_id", "date_id")).drop("day_id"))
    same = [c for c in fact.columns if c != "supplier_id"]
    return dated.groupBy(*same).agg(F.min("supplier_id").alias("supplier_id")).select(*fact.columns)


def repair_star(star: Star, out_dir: str) -> DataFrame:
    """Write the repaired customers, products, days and sales to ``out_dir``; returns the sales.

    Each table replaces the one of its name there.  Repairing a repaired star changes nothing.
    """
    date = one_row_per_id(star.date, "date_id")
    day_ids = one_id_per_day(date)
    replaced = day_ids.where("date_id <> day_id").select("date_id")
    tables = {
        "dim_customer": one_row_per_id(star.customer, "customer_id"),
        "dim_product": one_row_per_id(star.product, "product_id"),
        "dim_date": date.join(replaced, "date_id", "left_anti"),
        "fact_sales": repair_fact(star.fact, day_ids)}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return star.fact.sparkSession.read.parquet(f"{out_dir}/fact_sales")
