"""Profiling, checks and validation against their DuckDB statements."""

import pytest

from tallyard import catalog
from tallyard.plans.statements import statement

QUERIES = [
    "length_histogram", "longest_values", "shortest_values", "distinct_key_count",
    "attribute_variants", "table_row_counts", "primary_key_violations",
    "foreign_key_violations", "fact_fanout_audit", "fact_repeated_sales",
    "supplier_name_collisions", "feed_duplicate_lines", "shared_store_phones",
    "date_spelling_conflicts", "customer_attribute_conflicts", "country_name_variants",
    "late_rows_by_file", "conform_types", "feed_validation",
]


def test_preview_rows_come_from_the_fact(spark, sf001):
    from collections import Counter
    rows = Counter(tuple(r) for r in catalog.preview_rows(spark, sf001).collect())
    fact = Counter(tuple(r) for r in spark.read.parquet(f"{sf001}/fact_sales.parquet").collect())
    assert sum(rows.values()) == 20
    assert all(fact[r] >= n for r, n in rows.items())


def test_fanout_audit_accounts_for_every_fact_row(spark, odd):
    total = spark.read.parquet(f"{odd}/fact_sales.parquet").count()
    for r in catalog.fact_fanout_audit(spark, odd).collect():
        assert r.null_refs + r.unmatched + r.single + r.multiple == total
