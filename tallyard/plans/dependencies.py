"""Finding which columns determine which others, to choose keys that don't multiply rows.

A rule says that one or two columns determine another.  Its broken lines are the fewest whose
removal leaves one value of the other column per value, or pair of values, of the first ones.
All rules of a level are counted together.  Rules with two columns are only tried where neither
column is enough by itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.sources.tables import FEED_COLUMNS

#: The columns that describe each party and thing on a feed line.
FEED_ENTITIES = {entity: [c for c in FEED_COLUMNS if c.startswith(f"{entity}_") or c == f"sale_{entity}_id"]
                 for entity in ("customer", "seller", "product", "store", "supplier")}

#: Rules are tried on one part of their determining values in this many before they are counted in full.
PARTS = 8

#: Descriptions with the same determining values that one task takes together at most.
GROUP = 100_000


class Rule(NamedTuple):
    """Positions of the determining columns (twice the same for a single one) and of the dependent one."""

    entity: str
    first: int
    second: int
    dependent: int


def _value(c: str) -> Column:
    """A number for each text: values are only compared, and every rule would shuffle them again.

    Among 20 million texts of a column, two get the same number once in about 90,000 cases.
    """
    text = F.col(c).cast("string")
    return F.xxhash64(text, text.isNull())


def _descriptions(lines: DataFrame, entities: Mapping[str, Sequence[str]]) -> DataFrame:
    """entity, its values in column order, and the number of lines that hold them together."""
    held = [F.struct(F.lit(entity).alias("entity"), F.array(*map(_value, columns)).alias("row"))
            for entity, columns in entities.items()]
    return lines.select(F.inline(F.array(*held))).groupBy("entity", "row").agg(F.count("*").alias("lines"))


def _broken(held: DataFrame, rules: Sequence[Rule], parts: int = 1) -> dict[Rule, int]:
    """Lines that break each rule, counted for one part of the determining values in so many."""
    if not rules:
        return {}
    listed = held.sparkSession.createDataFrame(
        [(n, *rule) for n, rule in enumerate(rules)], "rule int, entity string, first int, second int, dependent int")
    first, second, dependent = (F.get("row", F.col(name)) for name in Rule._fields[1:])
    # The list of rules depends on the number of columns only, so it is small at any size of the data.
    values = (held.join(F.broadcast(listed), "entity")
              .select("rule", F.xxhash64(first, second).alias("determining"), dependent.alias("value"), "lines"))
    if parts > 1:
        values = values.where(F.pmod("determining", F.lit(parts)) == 0)
    counts = (values.groupBy("rule", "determining", "value").agg(F.sum("lines").alias("lines"))
              .groupBy("rule", "determining").agg((F.sum("lines") - F.max("lines")).alias("broken"))
              .groupBy("rule").agg(F.sum("broken").alias("broken")).collect())
    return dict.fromkeys(rules, 0) | {rules[row.rule]: row.broken for row in counts}


def _by_determinant(held: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The descriptions once for each determinant of the rules, with a number for its values."""
    determinants = sorted({rule[:3] for rule in rules})
    listed = held.sparkSession.createDataFrame(determinants, "entity string, first int, second int")
    return (held.join(F.broadcast(listed), "entity")
            .withColumn("determining", F.xxhash64(F.get("row", F.col("first")), F.get("row", F.col("second")))))


def _broken_in_groups(held: DataFrame, rules: Sequence[Rule]) -> dict[Rule, int]:
    """The same as ``_broken``, where few descriptions share each determining value.

    These are brought together once for all rules with that determinant.
    """
    if not rules:
        return {}
    group = ["entity", "first", "second", "determining"]
    listed = held.sparkSession.createDataFrame(
        [(n, *rule) for n, rule in enumerate(rules)], "rule int, entity string, first int, second int, dependent int")
    # A description that is alone with its determining values breaks no rule.
    together = (_by_determinant(held, rules).repartition(*group)
                .withColumn("rows", F.count("*").over(Window.partitionBy(*group))).where("rows > 1"))
    counts = (together.join(F.broadcast(listed), group[:3])
              .groupBy(*group, "rule", F.get("row", F.col("dependent")).alias("value")).agg(F.sum("lines").alias("lines"))
              .groupBy(*group, "rule").agg((F.sum("lines") - F.max("lines")).alias("broken"))
              .groupBy("rule").agg(F.sum("broken").alias("broken")).collect())
    return dict.fromkeys(rules, 0) | {rules[row.rule]: row.broken for row in counts}


def _holding(held: DataFrame, rules: Sequence[Rule], allowed: float) -> dict[Rule, int]:
    """The rules that no more than the allowed lines break.

    Lines that break a rule in one part break it in the whole, so most rules that don't hold are
    found out at a fraction of the cost.
    """
    hopeful = [rule for rule, broken in _broken(held, rules, PARTS).items() if broken <= allowed]
    if not hopeful:
        return {}
    determinant = ["entity", "first", "second"]
    largest = {row[:3]: row.rows for row in
               _by_determinant(held, hopeful).groupBy(*determinant, "determining").agg(F.count("*").alias("rows"))
               .groupBy(*determinant).agg(F.max("rows").alias("rows")).collect()}
    # Without descriptions there are no groups, and where each has a value of its own no line breaks a rule.
    sizes = {rule: largest.get(rule[:3], 0) for rule in hopeful}
    counted = ({rule: 0 for rule in hopeful if sizes[rule] <= 1}
               | _broken_in_groups(held, [rule for rule in hopeful if 1 < sizes[rule] <= GROUP])
               | _broken(held, [rule for rule in hopeful if sizes[rule] > GROUP]))
    return {rule: counted[rule] for rule in hopeful if counted[rule] <= allowed}


def column_dependencies(lines: DataFrame, entities: Mapping[str, Sequence[str]] = FEED_ENTITIES,
                        share: float = 0.05) -> DataFrame:
    """entity, determinant, dependent and broken_lines of each rule that at most this share of lines breaks.

    Null is a value like any other and repeated lines count.  Two determining columns are joined by
    a comma, in the entity's column order.  Without lines every single column determines all others.
    Only counts per rule reach the driver, and their number depends on the columns alone.
    """
    held = _descriptions(lines, entities).checkpoint()
    allowed = share * lines.count()
    single = _holding(held, [Rule(entity, a, a, c) for entity, columns in entities.items()
                             for a, c in permutations(range(len(columns)), 2)], allowed)
    double = _holding(held, [Rule(entity, a, b, c) for entity, columns in entities.items()
                             for a, b in combinations(range(len(columns)), 2) for c in range(len(columns))
                             if c not in (a, b) and Rule(entity, a, a, c) not in single
                             and Rule(entity, b, b, c) not in single], allowed)
    found = []
    for rule, broken in (single | double).items():
        names = entities[rule.entity]
        determinant = ",".join(dict.fromkeys((names[rule.first], names[rule.second])))
        found.append((rule.entity, determinant, names[rule.dependent], broken))
    return lines.sparkSession.createDataFrame(
        found, "entity string, determinant string, dependent string, broken_lines bigint")
