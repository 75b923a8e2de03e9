"""Stored tables: the landed feed and the six star tables, as Parquet.

Tables are read lazily; Catalyst prunes columns and pushes filters into the
Parquet scan, so a report that needs two columns of the fact reads two.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# The 50 feed columns in delivery order, as named in every feed file's header.
FEED_COLUMNS = [
    "id", "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed", "seller_first_name", "seller_last_name", "seller_email",
    "seller_country", "seller_postal_code", "product_name", "product_category",
    "product_price", "product_quantity", "sale_date", "sale_customer_id", "sale_seller_id",
    "sale_product_id", "sale_quantity", "sale_total_price", "store_name", "store_location",
    "store_city", "store_state", "store_country", "store_phone", "store_email",
    "pet_category", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date", "supplier_name", "supplier_contact",
    "supplier_email", "supplier_phone", "supplier_address", "supplier_city",
    "supplier_country",
]

# The landed feed: the 50 feed columns plus the name of the file each line came in.
LANDED_COLUMNS = FEED_COLUMNS + ["src_file"]

STAR_TABLES = ["dim_customer", "dim_product", "dim_store", "dim_date", "dim_supplier",
               "fact_sales"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed all-text feed (``pet_feed``)."""
    return read_table(spark, data_dir, "pet_feed")


@dataclass(frozen=True)
class Star:
    """The six star tables, and the fact's sums per key where they are kept for several reports."""

    fact: DataFrame
    customer: DataFrame
    product: DataFrame
    store: DataFrame
    date: DataFrame
    supplier: DataFrame
    sums: Mapping[str, DataFrame] = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.customer, "dim_product": self.product,
            "dim_store": self.store, "dim_date": self.date,
            "dim_supplier": self.supplier, "fact_sales": self.fact,
        }


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """The star as stored in a data folder, one Parquet table per star table."""
    t = {name: read_table(spark, data_dir, name) for name in STAR_TABLES}
    return Star(fact=t["fact_sales"], customer=t["dim_customer"], product=t["dim_product"],
                store=t["dim_store"], date=t["dim_date"], supplier=t["dim_supplier"])


def register_star_views(star: Star) -> None:
    """Expose the six star tables to ad-hoc SQL under their own names."""
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)


def star_sql(star: Star, statement: str) -> DataFrame:
    """The result of a user's query over the star, its tables addressed by their names.

    The statement runs as a subquery, so one that would change or drop anything is a syntax error.
    """
    register_star_views(star)
    return star.fact.sparkSession.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)")
