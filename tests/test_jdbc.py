"""Partitioned JDBC reads need their bounds; no server is contacted here."""

import pytest

from tallyard.sources.jdbc import jdbc_scan


def test_partitioned_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:none://nowhere", "sale", {}, column="sale_id", lower=1)
