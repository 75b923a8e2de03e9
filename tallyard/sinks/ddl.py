"""Declared target tables: drop and recreate each store's tables with types and keys.

Every table is declared as what publishing writes into it, so declarations never drift from the
data.  Key columns are declared as never null.  Creating a table writes an empty, typed table in
its place, so a load that follows starts from exactly the declared columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyard.plans.reports import REPORTS, ReportSpec
from tallyard.sinks.publish import payload, target_name
from tallyard.sinks.stores import Store
from tallyard.sources.tables import Star


def create_typed_table(spark: SparkSession, store: Store, target: str,
                       schema: T.StructType) -> DataFrame:
    """Replace ``target`` with an empty table of ``schema``; returns the table read back."""
    store.replace(spark.createDataFrame([], schema), target)
    return store.read(spark, target)


def _with_key(schema: T.StructType, key: Sequence[str]) -> T.StructType:
    """The same columns, null allowed in all but the key."""
    return T.StructType([T.StructField(f.name, f.dataType, f.name not in key) for f in schema.fields])


def _report_key(spec: ReportSpec, store_kind: str) -> Sequence[str]:
    """What addresses a row of a report in this kind of store; nothing does in a columnar one."""
    return {"wide_column": spec.key, "document": ("doc_id",), "graph": ("key",),
            "key_value": ("key",)}.get(store_kind, ())


def recreate_targets(star: Star, stores: Mapping[str, Store],
                     warehouse: Mapping[str, tuple[T.StructType, Sequence[str]]] | None = None,
                     parallelism: int = 8) -> DataFrame:
    """Recreate every report table of every store (and the warehouse tables, if given).

    Returns one row per column: store, table, column and type as found in the store afterwards,
    and as declared whether it may be null and its position in the primary key.
    """
    spark = star.fact.sparkSession
    jobs: list[tuple[str, Store, str, T.StructType, Sequence[str]]] = []
    for spec in REPORTS.values():
        report = spec.build(star)
        for kind, store in stores.items():
            if kind != "relational":
                jobs.append((kind, store, target_name(spec, kind), payload(spec, kind, report).schema,
                             _report_key(spec, kind)))
    relational = stores.get("relational") or stores["columnar"]
    for name, (schema, key) in (warehouse or {}).items():
        jobs.append(("relational", relational, name, schema, key))

    def create(job: tuple[str, Store, str, T.StructType, Sequence[str]]) -> list[tuple]:
        kind, store, target, schema, key = job
        declared = _with_key(schema, key)
        created = create_typed_table(spark, store, target, declared).schema
        return [(kind, target, f.name, created[f.name].dataType.simpleString(), f.nullable,
                 list(key).index(f.name) + 1 if f.name in key else None) for f in declared.fields]

    # Targets are independent; Spark runs the small create jobs side by side.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = [r for part in pool.map(create, jobs) for r in part]
    return spark.createDataFrame(
        rows, "store string, table_name string, column_name string, data_type string, "
              "nullable boolean, key_position int")
