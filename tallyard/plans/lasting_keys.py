"""Ids for descriptions that keep their meaning over all later rebuilds.

The map from description to id is stored and only grows: descriptions that it lacks get the next
numbers.  Rebuilding from the same deliveries again therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.keys import dense_number
from tallyard.sinks.releases import Releases


def extend_keys(stored: DataFrame, delivered: DataFrame, added_by: str, id_col: str = "id") -> DataFrame:
    """The stored map, and behind it each new description with the next id.

    `stored` has the id, the columns that describe an entity, and added_by.  `delivered` has the
    describing columns.  Text is compared exactly and nulls equal nulls.  New descriptions are
    numbered in ascending order, column by column, nulls first.  Stored rows stay as they are, also
    where two are alike or no delivery has them any more.
    """
    details = [c for c in stored.columns if c not in (id_col, "added_by")]
    same = F.lit(True)
    for c in details:
        same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    fresh = delivered.select(*details).distinct().alias("new").join(stored.alias("old"), same, "left_anti")
    highest = stored.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    numbered = dense_number(fresh, details, "_next")
    return stored.unionByName(numbered.select((F.col("_next") + highest).cast(stored.schema[id_col].dataType)
                                              .alias(id_col), *details, F.lit(added_by).alias("added_by")))


def _described(lines: DataFrame, entity: str) -> list[Column]:
    """The details of a line's store or supplier, without the entity's name in theirs."""
    details = ["name", "city", "country"] + (["email", "address", "phone"] if entity == "supplier" else [])
    return [lines[f"{entity}_{c}"].alias(c) for c in details]


def start_keys(kept: Releases, stores: DataFrame, suppliers: DataFrame) -> None:
    """Store the maps of the stores and suppliers of an existing star."""
    def keyed(table: DataFrame, entity: str) -> DataFrame:
        return table.select(table[f"{entity}_id"].alias("id"), *_described(table, entity),
                            F.lit(None).cast("string").alias("added_by"))
    kept.publish({"store": lambda: keyed(stores, "store"), "supplier": lambda: keyed(suppliers, "supplier")})


def rebuild_keys(kept: Releases, feed: DataFrame, added_by: str) -> None:
    """Extend the stored maps by the stores and suppliers of all deliveries so far."""
    known = kept.current()
    kept.publish({entity: lambda e=entity: extend_keys(kept.read(e, known), feed.select(*_described(feed, e)), added_by)
                  for entity in ("store", "supplier")})


def read_keys(kept: Releases) -> DataFrame:
    """Both maps together; the details that stores lack are null."""
    stores, suppliers = (kept.read(e).withColumn("entity", F.lit(e)) for e in ("store", "supplier"))
    return (suppliers.unionByName(stores, allowMissingColumns=True)
            .select("entity", "id", "name", "city", "country", "email", "address", "phone", "added_by"))
