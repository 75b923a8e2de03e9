"""Incremental loads: entity tables fed file by file, and merging a delivery into the star.

Both are insert-only: rows whose key is already present are ignored, so
applying the same delivery twice changes nothing.  Progress is recorded
after each applied file, and a rerun resumes with the first file not yet
recorded; because inserts are idempotent, a stop between writing a batch
and recording it is harmless.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyard.functions.parse import mdy_date
from tallyard.operators.keys import dense_number, first_per_key
from tallyard.plans import star as star_plan
from tallyard.plans import warehouse as wh
from tallyard.sources.tables import Star

#: Batches that the waiting files are dealt into at most.
MAX_BATCHES = 8

# Entity tables kept by the incremental load: (table, key, feed id column, declared columns).
ENTITIES = [
    ("customer", "customer_id", "sale_customer_id", wh._customer_columns),
    ("seller", "seller_id", "sale_seller_id", wh._seller_columns),
    ("product", "product_id", "sale_product_id", wh._product_columns),
]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _first_lines(batch: DataFrame, key: str, source: str, columns) -> DataFrame:
    order = wh.delivery_order()
    lines = batch.select(wh.entity_id(source).alias(key), F.col("src_file").alias("first_file"),
                         *[o.alias(f"_o{i}") for i, o in enumerate(order)],
                         *[expr.alias(name) for name, expr in columns()])
    lines = lines.where(F.col(key).isNotNull())
    values = ["first_file"] + [name for name, _ in columns()]
    return first_per_key(lines, [key], [F.col("_o0"), F.col("_o1")], values)


def load_files_incrementally(feed: DataFrame, state_dir: str,
                             max_files: int | None = None,
                             files_per_batch: int | None = None) -> list[str]:
    """Apply unapplied feed files, in name order, to the entity tables in ``state_dir``.

    Each file inserts the ids it brings that the tables lack, with the
    attributes of the file's first line for that id, and is then recorded in
    ``<state_dir>/_applied``.  At most ``max_files`` files are applied per
    call.  ``files_per_batch`` consecutive files are applied as one batch: an
    id still keeps its first delivered line, so the tables come out the same.
    Every batch compares its ids with all known ones, so by default many
    waiting files are dealt into ``MAX_BATCHES`` batches, and few are applied
    one by one.
    Returns the files applied by this call.
    """
    spark = feed.sparkSession
    applied_path = f"{state_dir}/_applied"
    applied = _read_or_none(spark, applied_path)
    files = feed.select("src_file").distinct()
    if applied is not None:
        files = files.join(applied, "src_file", "left_anti")
    # The file list is one name per delivered file, the unit of work of this loop.
    pending = sorted(r.src_file for r in files.collect())
    if max_files is not None:
        pending = pending[:max_files]
    def insert(batch: DataFrame, table: str, key: str, source: str, columns) -> None:
        path = f"{state_dir}/{table}"
        fresh = _first_lines(batch, key, source, columns)
        current = _read_or_none(spark, path)
        if current is not None:
            # All known ids, which grow with every delivery, are not to pass through the driver.
            fresh = fresh.join(current.select(key).hint("merge"), key, "left_anti")
        fresh.write.mode("append").parquet(path)

    step = max(1, files_per_batch or -(-len(pending) // MAX_BATCHES))
    with ThreadPoolExecutor(max_workers=len(ENTITIES)) as pool:
        for start in range(0, len(pending), step):
            names = pending[start:start + step]
            # Read once for the three entity tables, whose inserts are independent and run side by side.
            batch = feed.where(F.col("src_file").isin(names)).persist()
            list(pool.map(lambda e: insert(batch, *e), ENTITIES))
            batch.unpersist()
            spark.createDataFrame([(n,) for n in names], "src_file string") \
                .write.mode("append").parquet(applied_path)
    return pending


# --- star merge ---------------------------------------------------------------

def merged_star(current: Star, out_dir: str) -> Star:
    """The star after ``merge_delivery``: its new dimensions, and the old fact with what was added."""
    def read(name: str) -> DataFrame:
        return current.fact.sparkSession.read.parquet(f"{out_dir}/{name}")
    return Star(fact=current.fact.unionByName(read("fact_added")), customer=read("dim_customer"),
                product=read("dim_product"), store=read("dim_store"), date=read("dim_date"),
                supplier=read("dim_supplier"))


def merge_delivery(current: Star, typed: DataFrame, out_dir: str,
                   merged_files: DataFrame | None = None) -> DataFrame:
    """Merge a typed feed delivery into the star, writing what is new to ``out_dir``.

    ``merged_files`` names the files (``src_file``) that the star already holds; their lines are
    passed over, so a delivery that comes again changes nothing.  The list with the new files is
    written to ``merged_files``, the dimensions under their names and the new facts to
    ``fact_added``.  The stored fact is not copied; ``merged_star`` reads both parts.

    Unseen stores, suppliers and days get ids after the current highest;
    unseen customer and product combinations are added; the delivery's
    lines are looked up in the merged dimensions and appended to the fact.
    Returns, per table, the rows it had, the rows added and the total.
    """
    spark = typed.sparkSession
    files = typed.select("src_file").distinct()
    if merged_files is not None:
        merged_files = merged_files.select("src_file")
        typed = typed.join(merged_files, "src_file", "left_anti")
        files = files.unionByName(merged_files).distinct()
    merged: dict[str, DataFrame] = {}
    added: dict[str, DataFrame] = {}

    def extend(name: str, existing: DataFrame, incoming: DataFrame, id_col: str,
               match: list[str], order: list[str]) -> None:
        cond = None
        for c in match:
            eq = incoming[c].eqNullSafe(existing[c])
            cond = eq if cond is None else cond & eq
        unseen = incoming.join(existing, cond, "left_anti")
        top = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
        new_rows = (dense_number(unseen, order, "_n")
                    .withColumn(id_col, top + F.col("_n"))
                    .select(*existing.columns))
        added[name] = new_rows
        merged[name] = existing.unionByName(new_rows)

    stores = typed.select("store_name", "store_city", "store_country").distinct()
    extend("dim_store", current.store, stores, "store_id",
           ["store_name", "store_city", "store_country"],
           ["store_name", "store_city", "store_country"])
    sup_cols = ["supplier_name", "supplier_email", "supplier_country", "supplier_city",
                "supplier_address", "supplier_phone"]
    extend("dim_supplier", current.supplier, typed.select(*sup_cols).distinct(),
           "supplier_id", sup_cols, sup_cols)
    days = (typed.select(mdy_date("sale_date").alias("full_date"))
            .where(F.col("full_date").isNotNull()).distinct()
            .select("full_date", F.year("full_date").alias("year"),
                    F.month("full_date").alias("month"),
                    F.dayofmonth("full_date").alias("day")))
    extend("dim_date", current.date, days, "date_id", ["full_date"], ["full_date"])
    for name, existing, incoming in [
        ("dim_customer", current.customer, star_plan.dim_customer(typed)),
        ("dim_product", current.product, star_plan.dim_product(typed)),
    ]:
        incoming = incoming.select(*[F.col(c).cast(existing.schema[c].dataType).alias(c)
                                     for c in existing.columns])
        cond = None
        for c in existing.columns:
            eq = incoming[c].eqNullSafe(existing[c])
            cond = eq if cond is None else cond & eq
        added[name] = incoming.join(existing, cond, "left_anti")
        merged[name] = existing.unionByName(added[name])

    for name in ["dim_customer", "dim_product", "dim_store", "dim_date", "dim_supplier"]:
        merged[name].write.mode("overwrite").parquet(f"{out_dir}/{name}")
    written = {n: spark.read.parquet(f"{out_dir}/{n}") for n in merged}
    new_facts = star_plan.fact_sales(typed, written["dim_store"], written["dim_supplier"],
                                     written["dim_date"])
    new_facts = new_facts.select(*[F.col(c).cast(current.fact.schema[c].dataType).alias(c)
                                   for c in current.fact.columns])
    new_facts.write.mode("overwrite").parquet(f"{out_dir}/fact_added")
    files.write.mode("overwrite").parquet(f"{out_dir}/merged_files")
    written["fact_sales"] = merged_star(current, out_dir).fact
    before = current.tables()
    parts = []
    for name in ["dim_customer", "dim_product", "dim_store", "dim_date", "dim_supplier",
                 "fact_sales"]:
        total = written[name].agg(F.count(F.lit(1))).scalar()
        parts.append(before[name].agg(F.count(F.lit(1)).alias("existing_rows")).select(
            F.lit(name).alias("table_name"), "existing_rows",
            (total - F.col("existing_rows")).alias("added_rows"), total.alias("total_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
