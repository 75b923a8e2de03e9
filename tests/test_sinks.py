"""Shaping and replacing report targets in the file-backed stores."""

import json
import tempfile

import numpy as np
import pytest

from tallyard import catalog


def test_publish_manifest_reads_back_every_target(spark, sf0001):
    rows = catalog.publish_manifest(spark, sf0001).collect()
    assert len(rows) == 70
    assert all(r.ok for r in rows)


def test_graph_payload_keeps_lowest_revenue_row_per_country(spark, sf001):
    nodes = {r.key: json.loads(r.props) for r in catalog.graph_node_payload(spark, sf001).collect()}
    report = [r for r in catalog.stores_by_location(spark, sf001).collect()
              if r.store_country is not None]
    assert set(nodes) == {r.store_country for r in report}
    for country, node in nodes.items():
        rows = [r for r in report if r.store_country == country]
        lowest = min(r.total_revenue for r in rows)
        assert any(node["city"] == r.store_city and node["store_count"] == r.store_count
                   and np.float32(node["total_revenue"]) == np.float32(r.total_revenue)
                   for r in rows if r.total_revenue == lowest)
