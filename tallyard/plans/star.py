"""Building the star schema (five dimensions and the sales fact) from the typed feed.

Two key modes.  ``as_written`` (the default) keeps whole-row distinct
dimensions and looks stores up by (name, city, country), suppliers by name
and dates by the parsed day, so repeated ids, shared supplier names and two
spellings of a day repeat fact rows.  ``strict`` keeps one dimension row per
id (its first delivered line) and one date row per day, and looks stores
and suppliers up by their whole description with nulls matching nulls, so
the fact keeps exactly one row per feed line.

Dimensions are distinct combinations of feed attributes.  Store, supplier
and date dimensions get dense surrogate ids in a stated order, computed by
``dense_number`` (range partitioning, no single-partition window).  The fact
looks every feed line up in the *written* dimensions, so its ids are the
ones stored; lookups are left joins, so an unmatched line keeps a null id,
and a name shared by several suppliers (or a day with two spellings)
repeats the line once per match.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.parse import mdy_date
from tallyard.operators.keys import dense_number, first_per_key


def _first_delivered(typed: DataFrame, key: str, values: list[str]) -> DataFrame:
    order = [F.col("src_file"), F.col("id").cast("long")]
    lines = typed.where(F.col(key).isNotNull())
    return first_per_key(lines, [key], order, values)


def dim_customer(typed: DataFrame, keys: str = "as_written") -> DataFrame:
    """Distinct (customer id, first name, last name, country); an id may repeat.

    In strict mode each id keeps the attributes of its first delivered line.
    """
    cols = ["customer_first_name", "customer_last_name", "customer_country"]
    if keys == "strict":
        return _first_delivered(typed.withColumnRenamed("sale_customer_id", "customer_id"),
                                "customer_id", cols)
    return typed.select(F.col("sale_customer_id").alias("customer_id"), *cols).distinct()


def dim_product(typed: DataFrame, keys: str = "as_written") -> DataFrame:
    """Distinct (product id, name, category, rating, reviews); an id may repeat.

    In strict mode each id keeps the attributes of its first delivered line.
    """
    cols = ["product_name", "product_category", "product_rating", "product_reviews"]
    if keys == "strict":
        return _first_delivered(typed.withColumnRenamed("sale_product_id", "product_id"),
                                "product_id", cols)
    return typed.select(F.col("sale_product_id").alias("product_id"), *cols).distinct()


def dim_store(feed: DataFrame) -> DataFrame:
    """Distinct (name, city, country), numbered by name then city, nulls first.

    Rows equal in name and city are numbered in country order, so the
    numbering is the same on every run.
    """
    stores = feed.select("store_name", "store_city", "store_country").distinct()
    numbered = dense_number(stores, ["store_name", "store_city", "store_country"], "store_id")
    return numbered.select("store_id", "store_name", "store_city", "store_country")


def dim_supplier(feed: DataFrame) -> DataFrame:
    """Distinct supplier descriptions, numbered by name, nulls first.

    Suppliers sharing a name are numbered in the order of their other
    columns, so the numbering is the same on every run.
    """
    cols = ["supplier_name", "supplier_email", "supplier_country", "supplier_city",
            "supplier_address", "supplier_phone"]
    suppliers = feed.select(*cols).distinct()
    return dense_number(suppliers, cols, "supplier_id").select("supplier_id", *cols)


def dim_date(feed: DataFrame, keys: str = "as_written") -> DataFrame:
    """One row per distinct sale-date spelling, numbered by the day it names.

    Unreadable spellings (and the null text) have a null day and come first.
    In strict mode there is one row per readable day and none for unreadable text.
    """
    if keys == "strict":
        days = (feed.select(mdy_date("sale_date").alias("full_date"))
                .where(F.col("full_date").isNotNull()).distinct()
                .withColumn("sale_date", F.lit(None).cast("string")))
    else:
        days = (feed.select("sale_date").distinct()
                .select("sale_date", mdy_date("sale_date").alias("full_date")))
    numbered = dense_number(days, ["full_date", "sale_date"], "date_id")
    return numbered.select("date_id", "full_date", F.year("full_date").alias("year"),
                           F.month("full_date").alias("month"),
                           F.dayofmonth("full_date").alias("day"))


SUPPLIER_COLUMNS = ["supplier_name", "supplier_email", "supplier_country", "supplier_city",
                    "supplier_address", "supplier_phone"]


def _lookup(lines: DataFrame, dim: DataFrame, on: list[str], id_col: str,
            null_safe: bool) -> DataFrame:
    if not null_safe:
        return lines.join(dim.select(*on, id_col), on, "left")
    d = dim.select(*[F.col(c).alias(f"_d_{c}") for c in on], id_col)
    cond = None
    for c in on:
        eq = lines[c].eqNullSafe(d[f"_d_{c}"])
        cond = eq if cond is None else cond & eq
    return lines.join(d, cond, "left").drop(*[f"_d_{c}" for c in on])


def fact_sales(typed: DataFrame, store: DataFrame, supplier: DataFrame,
               date: DataFrame, keys: str = "as_written") -> DataFrame:
    """One row per feed line and matching store, supplier and date row.

    In strict mode stores and suppliers match on their whole description,
    nulls matching nulls, so every line finds exactly one of each.
    """
    strict = keys == "strict"
    lines = typed.select(
        F.col("id").alias("transaction_id"), F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_product_id").alias("product_id"),
        F.col("sale_total_price").alias("revenue"), F.col("sale_quantity").alias("quantity"),
        F.col("product_rating").alias("review_rating"),
        "store_name", "store_city", "store_country", *SUPPLIER_COLUMNS,
        mdy_date("sale_date").alias("_day"))
    with_store = _lookup(lines, store, ["store_name", "store_city", "store_country"],
                         "store_id", strict)
    supplier_key = SUPPLIER_COLUMNS if strict else ["supplier_name"]
    with_supplier = _lookup(with_store, supplier, supplier_key, "supplier_id", strict)
    with_date = with_supplier.join(
        date.where(F.col("full_date").isNotNull())
        .select(F.col("full_date").alias("_day"), "date_id"), "_day", "left")
    return with_date.select("transaction_id", "customer_id", "product_id", "store_id",
                            "supplier_id", "date_id", "revenue", "quantity", "review_rating")


def build_star(typed: DataFrame, out_dir: str, keys: str = "as_written") -> DataFrame:
    """Write the five dimensions, then the fact looked up in the written dimensions.

    Every table is replaced.  Returns the written row count of each table.
    """
    if keys not in ("as_written", "strict"):
        raise ValueError(f"unknown key mode {keys!r}")
    spark: SparkSession = typed.sparkSession
    dims = {
        "dim_customer": dim_customer, "dim_product": dim_product, "dim_store": dim_store,
        "dim_date": dim_date, "dim_supplier": dim_supplier,
    }

    def write(item) -> None:
        name, build = item
        df = build(typed, keys) if name in ("dim_customer", "dim_product", "dim_date") \
            else build(typed)
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")

    # The five dimensions are independent and are built side by side.
    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        list(pool.map(write, dims.items()))
    written = {name: spark.read.parquet(f"{out_dir}/{name}") for name in dims}
    fact = fact_sales(typed, written["dim_store"], written["dim_supplier"], written["dim_date"],
                      keys)
    fact.write.mode("overwrite").parquet(f"{out_dir}/fact_sales")
    written["fact_sales"] = spark.read.parquet(f"{out_dir}/fact_sales")
    counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name, df in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
