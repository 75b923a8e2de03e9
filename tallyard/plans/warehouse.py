"""The eight-table normalized warehouse, built from the all-text feed.

Entity tables (customer, seller, product) keep one row per numeric id,
taken from the first delivered line with that id (files in name order, then
line number), by ``first_per_key`` -- a map-side combined aggregation, so a
hot id does not become one huge sort.  Store and supplier are distinct
descriptions with dense generated ids; the two bridges link them through
phone numbers.  Text is cut to the declared widths the way bounded text
columns cut it; numbers and dates that do not convert become null and are
listed by ``conversion_failures``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyard.functions.parse import cut, mdy_date, to_decimal, to_id, to_int, to_long
from tallyard.operators.keys import dense_number, first_per_key


def delivery_order() -> list[Column]:
    """Feed lines in delivery order: file name, then line number."""
    return [F.col("src_file"), to_long("id")]


# Declared warehouse columns: (table, output column, expression over the feed).
def _customer_columns() -> list[tuple[str, Column]]:
    return [
        ("customer_first_name", cut("customer_first_name", 50)),
        ("customer_last_name", cut("customer_last_name", 50)),
        ("customer_age", to_int("customer_age")),
        ("customer_email", cut("customer_email", 100)),
        ("customer_country", cut("customer_country", 100)),
        ("customer_postal_code", cut("customer_postal_code", 50)),
        ("customer_pet_type", cut("customer_pet_type", 20)),
        ("customer_pet_name", cut("customer_pet_name", 100)),
        ("customer_pet_breed", cut("customer_pet_breed", 100)),
        ("pet_category", cut("pet_category", 50)),
    ]


def _seller_columns() -> list[tuple[str, Column]]:
    return [
        ("seller_first_name", cut("seller_first_name", 50)),
        ("seller_last_name", cut("seller_last_name", 50)),
        ("seller_email", cut("seller_email", 100)),
        ("seller_country", cut("seller_country", 100)),
        ("seller_postal_code", cut("seller_postal_code", 50)),
    ]


def _product_columns() -> list[tuple[str, Column]]:
    return [
        ("product_name", cut("product_name", 100)),
        ("product_category", cut("product_category", 50)),
        ("product_price", to_decimal("product_price", 10, 2)),
        ("product_quantity", to_int("product_quantity")),
        ("product_weight", to_decimal("product_weight", 6, 2)),
        ("product_color", cut("product_color", 20)),
        ("product_size", cut("product_size", 20)),
        ("product_brand", cut("product_brand", 50)),
        ("product_material", cut("product_material", 50)),
        ("product_description", F.col("product_description")),
        ("product_rating", to_decimal("product_rating", 3, 1)),
        ("product_reviews", to_int("product_reviews")),
        ("pet_category", cut("pet_category", 50)),
        ("product_release_date", mdy_date("product_release_date")),
        ("product_expiry_date", mdy_date("product_expiry_date")),
    ]


STORE_WIDTHS = [("store_name", 100), ("store_location", 200), ("store_city", 50),
                ("store_state", 10), ("store_country", 100), ("store_phone", 20),
                ("store_email", 100)]
SUPPLIER_WIDTHS = [("supplier_name", 100), ("supplier_contact", 50), ("supplier_email", 100),
                   ("supplier_phone", 20), ("supplier_address", 50), ("supplier_city", 50),
                   ("supplier_country", 100)]


def entity_id(source: str) -> Column:
    """The id of a customer, which may have a sign, or of a seller or product, which has none."""
    return to_int(source) if source == "sale_customer_id" else to_id(source)


def _entity(feed: DataFrame, key: str, source: str,
            columns: list[tuple[str, Column]]) -> DataFrame:
    order = delivery_order()
    lines = feed.select(entity_id(source).alias(key), *[o.alias(f"_o{i}") for i, o in
                                                      enumerate(order)],
                        *[expr.alias(name) for name, expr in columns])
    lines = lines.where(F.col(key).isNotNull())
    return first_per_key(lines, [key], [F.col("_o0"), F.col("_o1")],
                         [name for name, _ in columns])


def wh_customer(feed: DataFrame) -> DataFrame:
    """One typed row per numeric customer id, from its first delivered line."""
    return _entity(feed, "customer_id", "sale_customer_id", _customer_columns())


def wh_seller(feed: DataFrame) -> DataFrame:
    """One typed row per numeric seller id, from its first delivered line."""
    return _entity(feed, "seller_id", "sale_seller_id", _seller_columns())


def wh_product(feed: DataFrame, keys: str = "strict") -> DataFrame:
    """One typed row per numeric product id, from its first delivered line.

    ``keys="as_written"`` first keeps one line per *seller* id and then one
    per product id among those, which loses every product that is never a
    seller's first line; it exists to reproduce loads made that way.
    """
    if keys == "as_written":
        per_seller = (feed.where(to_id("sale_seller_id").isNotNull()
                                 & to_id("sale_product_id").isNotNull())
                      .withColumn("_seller", to_id("sale_seller_id")))
        firsts = first_per_key(per_seller, ["_seller"], delivery_order(),
                               [c for c in feed.columns])
        return _entity(firsts, "product_id", "sale_product_id", _product_columns())
    return _entity(feed, "product_id", "sale_product_id", _product_columns())


def sale_lines(feed: DataFrame) -> DataFrame:
    """Every feed line as a typed sale, without its sequence number."""
    return feed.select(
        *[o.alias(f"_o{i}") for i, o in enumerate(delivery_order())],
        mdy_date("sale_date").alias("sale_date"),
        to_int("sale_customer_id").alias("customer_id"),
        to_id("sale_seller_id").alias("seller_id"),
        to_id("sale_product_id").alias("product_id"),
        to_id("sale_quantity").alias("sale_quantity"),
        to_decimal("sale_total_price", 10, 2).alias("sale_total_price"))


def wh_sale(feed: DataFrame) -> DataFrame:
    """Every feed line as a sale, numbered 1..n in delivery order."""
    lines = sale_lines(feed)
    numbered = dense_number(lines, ["_o0", "_o1"], "sale_id")
    return numbered.select("sale_id", "sale_date", "customer_id", "seller_id", "product_id",
                           "sale_quantity", "sale_total_price")


def _described(feed: DataFrame, widths: list[tuple[str, int]], key: str) -> DataFrame:
    rows = feed.select(*[cut(c, n).alias(c) for c, n in widths]).distinct()
    names = [c for c, _ in widths]
    return dense_number(rows, names, key).select(key, *names)


def wh_store(feed: DataFrame) -> DataFrame:
    """Distinct cut store descriptions with generated ids."""
    return _described(feed, STORE_WIDTHS, "store_id")


def wh_supplier(feed: DataFrame) -> DataFrame:
    """Distinct cut supplier descriptions with generated ids."""
    return _described(feed, SUPPLIER_WIDTHS, "supplier_id")


def wh_seller_store(feed: DataFrame, store: DataFrame) -> DataFrame:
    """Seller-store links, finding each line's stores by phone number.

    Lines are reduced to distinct (seller, phone) pairs before the lookup.
    """
    pairs = (feed.select(to_id("sale_seller_id").alias("seller_id"),
                         cut("store_phone", 20).alias("store_phone"))
             .where(F.col("seller_id").isNotNull() & F.col("store_phone").isNotNull())
             .distinct())
    return (pairs.join(store.select("store_phone", "store_id"), "store_phone")
            .select("seller_id", "store_id").distinct())


def wh_supplier_store(feed: DataFrame, supplier: DataFrame, store: DataFrame) -> DataFrame:
    """Supplier-store links from (supplier phone, store phone) pairs seen on one line."""
    pairs = (feed.select(cut("supplier_phone", 20).alias("supplier_phone"),
                         cut("store_phone", 20).alias("store_phone"))
             .where(F.col("supplier_phone").isNotNull() & F.col("store_phone").isNotNull())
             .distinct())
    linked = (pairs.join(supplier.select("supplier_phone", "supplier_id"), "supplier_phone")
              .select("supplier_id", "store_phone").distinct())
    return (linked.join(store.select("store_phone", "store_id"), "store_phone")
            .select("supplier_id", "store_id").distinct())


def wh_sales_detail(feed: DataFrame, customer: DataFrame, product: DataFrame,
                    n: int = 10) -> DataFrame:
    """The ``n`` lowest-numbered sales that have both a customer and a product.

    Numbering every sale would sort the whole feed to keep ``n`` rows.
    Instead the first ``n`` lines with both ids are taken in delivery order
    with a distributed top-k, and only their customers and products are
    looked up.  Should some have none, more lines are taken.  Each one's
    sale number is found by counting the lines delivered before it, in one
    scan with at most ``n`` counts.  Copies of a line take consecutive
    numbers, as in ``wh_sale``.
    """
    spark = feed.sparkSession
    lines = sale_lines(feed)
    in_order = [F.col("_o0").asc_nulls_first(), F.col("_o1").asc_nulls_first()]
    usable = lines.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    wanted = n
    while True:
        # A few rows reach the driver: the feature is a ten-row sample.
        head = usable.orderBy(*in_order, "sale_total_price").limit(wanted).collect()
        buyers = customer.where(F.col("customer_id").isin([r["customer_id"] for r in head]))
        goods = product.where(F.col("product_id").isin([r["product_id"] for r in head]))
        joined = (spark.createDataFrame(head, usable.schema)
                  .join(buyers.select("customer_id", "customer_first_name"), "customer_id")
                  .join(goods.select("product_id", "product_name"), "product_id"))
        first = (joined.orderBy(*in_order, "customer_first_name", "product_name", "sale_total_price")
                 .limit(n).select("_o0", "_o1", "customer_first_name", "product_name",
                                  "sale_total_price").collect())
        if len(first) == n or len(head) < wanted:
            break
        wanted *= 4
    keys = sorted({(r["_o0"], r["_o1"]) for r in first},
                  key=lambda k: (k[0] is not None, k[0] or "", k[1] is not None, k[1] or 0))

    def before(key):
        f, i = F.lit(key[0]), F.lit(key[1])
        return (F.col("_o0") < f) | ((F.col("_o0") == f) & (F.col("_o1") < i))

    counts = lines.agg(*[F.count(F.when(before(k), 1)).alias(f"_b{j}")
                         for j, k in enumerate(keys)]).first() if keys else None
    rows, taken = [], {}
    for r in first:
        key = (r["_o0"], r["_o1"])
        j = keys.index(key)
        taken[key] = taken.get(key, 0) + 1
        rows.append((counts[f"_b{j}"] + taken[key], r["customer_first_name"],
                     r["product_name"], r["sale_total_price"]))
    schema = T.StructType([T.StructField("sale_id", T.LongType()),
                           joined.schema["customer_first_name"],
                           joined.schema["product_name"], joined.schema["sale_total_price"]])
    return spark.createDataFrame(rows, schema).orderBy("sale_id")


def wh_category_revenue(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Exact revenue per product category, over sales that have a product.

    ``sales`` needs ``product_id`` and ``sale_total_price`` only, so the
    sequence numbers are not computed.  Sales are summed per product first.
    """
    per = (sales.where(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(F.sum("sale_total_price").alias("_total")))
    g = (per.join(product.select("product_id", "product_category"), "product_id")
         .groupBy("product_category").agg(F.sum("_total").alias("total_revenue")))
    return g.select("product_category", F.col("total_revenue").cast("decimal(20,2)")
                    .alias("total_revenue")) \
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_category"))


# --- conversion failures ------------------------------------------------------

def conversion_failures(feed: DataFrame, only: str | None = None) -> DataFrame:
    """Feed values that do not convert to their warehouse column, with table and column.

    Only non-null text whose converted value is null is listed.  ``only`` names one table.
    """
    typed = [
        ("customer", "customer_id", "sale_customer_id", to_int("sale_customer_id")),
        ("customer", "customer_age", "customer_age", to_int("customer_age")),
        ("seller", "seller_id", "sale_seller_id", to_id("sale_seller_id")),
        ("product", "product_id", "sale_product_id", to_id("sale_product_id")),
        ("product", "product_price", "product_price", to_decimal("product_price", 10, 2)),
        ("product", "product_quantity", "product_quantity", to_int("product_quantity")),
        ("product", "product_weight", "product_weight", to_decimal("product_weight", 6, 2)),
        ("product", "product_rating", "product_rating", to_decimal("product_rating", 3, 1)),
        ("product", "product_reviews", "product_reviews", to_int("product_reviews")),
        ("product", "product_release_date", "product_release_date",
         mdy_date("product_release_date")),
        ("product", "product_expiry_date", "product_expiry_date",
         mdy_date("product_expiry_date")),
        ("sale", "sale_date", "sale_date", mdy_date("sale_date")),
        ("sale", "sale_quantity", "sale_quantity", to_id("sale_quantity")),
        ("sale", "sale_total_price", "sale_total_price", to_decimal("sale_total_price", 10, 2)),
    ]
    found = F.array(*[
        F.when(F.col(src).isNotNull() & expr.isNull(),
               F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                        F.col(src).alias("value")))
        for table, col, src, expr in typed if only in (None, table)])
    return (feed.select("src_file", "id", F.explode(F.filter(found, lambda x: x.isNotNull()))
                        .alias("f"))
            .select("f.table_name", "f.column_name", "src_file", "id", "f.value"))


# --- the whole warehouse ------------------------------------------------------

# Warehouse tables in load order: parents before the tables that refer to them.
LOAD_ORDER = ["customer", "seller", "product", "store", "supplier", "sale", "seller_store",
              "supplier_store"]
PRIMARY_KEYS = {"customer": ["customer_id"], "seller": ["seller_id"],
                "product": ["product_id"], "store": ["store_id"],
                "supplier": ["supplier_id"], "sale": ["sale_id"],
                "seller_store": ["seller_id", "store_id"],
                "supplier_store": ["supplier_id", "store_id"]}
# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [("sale", "customer_id", "customer", "customer_id"),
                ("sale", "seller_id", "seller", "seller_id"),
                ("sale", "product_id", "product", "product_id"),
                ("seller_store", "seller_id", "seller", "seller_id"),
                ("seller_store", "store_id", "store", "store_id"),
                ("supplier_store", "supplier_id", "supplier", "supplier_id"),
                ("supplier_store", "store_id", "store", "store_id")]


def warehouse_tables(feed: DataFrame) -> dict[str, DataFrame]:
    """All eight warehouse tables, lazily (store and supplier ids are materialized)."""
    store = wh_store(feed)
    supplier = wh_supplier(feed)
    return {
        "customer": wh_customer(feed), "seller": wh_seller(feed),
        "product": wh_product(feed), "store": store, "supplier": supplier,
        "sale": wh_sale(feed), "seller_store": wh_seller_store(feed, store),
        "supplier_store": wh_supplier_store(feed, supplier, store),
    }


def warehouse_schemas(feed: DataFrame) -> dict[str, T.StructType]:
    """The declared schema of every warehouse table, without computing any table."""
    def numbered(key: str, df: DataFrame, cols: list[str]) -> T.StructType:
        return T.StructType([T.StructField(key, T.LongType(), False)]
                            + [df.schema[c] for c in cols])

    sale = sale_lines(feed)
    stores = feed.select(*[cut(c, n).alias(c) for c, n in STORE_WIDTHS])
    suppliers = feed.select(*[cut(c, n).alias(c) for c, n in SUPPLIER_WIDTHS])
    return {
        "customer": wh_customer(feed).schema, "seller": wh_seller(feed).schema,
        "product": wh_product(feed).schema,
        "store": numbered("store_id", stores, [c for c, _ in STORE_WIDTHS]),
        "supplier": numbered("supplier_id", suppliers, [c for c, _ in SUPPLIER_WIDTHS]),
        "sale": numbered("sale_id", sale, ["sale_date", "customer_id", "seller_id",
                                           "product_id", "sale_quantity", "sale_total_price"]),
        "seller_store": T.StructType([T.StructField("seller_id", T.IntegerType()),
                                      T.StructField("store_id", T.LongType())]),
        "supplier_store": T.StructType([T.StructField("supplier_id", T.LongType()),
                                        T.StructField("store_id", T.LongType())]),
    }


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key repeats or nulls and dangling foreign keys, one row per problem kind."""
    parts = []
    for name, keys in PRIMARY_KEYS.items():
        t = tables[name]
        null_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 \
            else F.col(keys[0]).isNull()
        dup = t.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(dup.agg(F.lit(name).alias("table_name"),
                             F.lit("repeated primary key").alias("problem"),
                             F.count(F.lit(1)).alias("n")))
        parts.append(t.where(null_key).agg(F.lit(name).alias("table_name"),
                                           F.lit("null primary key").alias("problem"),
                                           F.count(F.lit(1)).alias("n")))
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        refs = tables[child].where(F.col(ccol).isNotNull()).select(F.col(ccol).alias("_k"))
        missing = refs.join(tables[parent].select(F.col(pcol).alias("_k")), "_k", "left_anti")
        parts.append(missing.agg(F.lit(child).alias("table_name"),
                                 F.lit(f"dangling {ccol}").alias("problem"),
                                 F.count(F.lit(1)).alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n") > 0)


def build_warehouse(feed: DataFrame, out_dir: str, parallelism: int = 8) -> DataFrame:
    """Rebuild all eight tables: stage, quarantine, check keys, then publish parents first.

    Tables are written to ``<out_dir>/_staging``, values that do not convert
    go to ``<out_dir>/quarantine``, and the staged tables are checked for
    key violations.  Only when none is found are the tables published to
    ``<out_dir>/<table>``, each replacing its previous contents.  Returns
    the row count of every published table.

    Independent tables are built side by side; the bridges are built from
    the staged store and supplier tables, so they carry the staged ids.
    """
    spark: SparkSession = feed.sparkSession
    stage = f"{out_dir}/_staging"

    def staged(name: str) -> DataFrame:
        return spark.read.parquet(f"{stage}/{name}")

    builders = {
        "quarantine": lambda: conversion_failures(feed),
        "customer": lambda: wh_customer(feed), "seller": lambda: wh_seller(feed),
        "product": lambda: wh_product(feed), "store": lambda: wh_store(feed),
        "supplier": lambda: wh_supplier(feed), "sale": lambda: wh_sale(feed),
    }
    bridges = {
        "seller_store": lambda: wh_seller_store(feed, staged("store")),
        "supplier_store": lambda: wh_supplier_store(feed, staged("supplier"), staged("store")),
    }

    def write(item) -> None:
        name, build = item
        path = f"{out_dir}/quarantine" if name == "quarantine" else f"{stage}/{name}"
        build().write.mode("overwrite").parquet(path)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(write, builders.items()))
        list(pool.map(write, bridges.items()))
    tables = {name: staged(name) for name in LOAD_ORDER}
    problems = key_violations(tables).collect()
    if problems:
        raise ValueError(f"warehouse key checks failed: {[tuple(p) for p in problems]}")
    for name in LOAD_ORDER:
        tables[name].write.mode("overwrite").parquet(f"{out_dir}/{name}")
    counts = [spark.read.parquet(f"{out_dir}/{name}")
              .agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name in LOAD_ORDER]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
