"""Grouping by shared values, against brute-force reachability, and on hand-made chains."""

import random

import pytest
from pyspark.sql import functions as F

from tallyard import catalog
from tallyard.operators.graph import connected_components
from tallyard.plans.statements import statement
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("name", ["customer_identity_groups", "store_phone_groups"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_match_reachability(spark, name, folder, sf001, odd):
    data_dir = sf001 if folder == "sf0.01" else odd
    df = getattr(catalog, name)(spark, data_dir)
    cols, expected = duck_rows(data_dir, statement(name))
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)


def test_long_chain_settles_on_smallest_id(spark):
    n = 200
    nodes = spark.range(1, n + 1).withColumnRenamed("id", "node")
    # A path 200-199-...-1 plus a separate pair, written in descending order.
    edges = spark.range(2, n + 1).select(F.col("id").alias("src"), (F.col("id") - 1).alias("dst"))
    extra = spark.createDataFrame([(1000, 1001)], "src long, dst long")
    all_nodes = nodes.unionByName(spark.createDataFrame([(1000,), (1001,), (5000,)], "node long"))
    labels = {r.node: r.component for r in
              connected_components(all_nodes, edges.unionByName(extra)).collect()}
    assert all(labels[i] == 1 for i in range(1, n + 1))
    assert labels[1000] == labels[1001] == 1000
    assert labels[5000] == 5000


@pytest.mark.parametrize("order", ["descending", "shuffled"])
def test_chain_of_any_length_is_one_group(spark, order):
    n = 5000
    path = list(range(2, n + 1))
    if order == "descending":
        path.reverse()
    else:
        random.Random(3).shuffle(path)
    path = [1, *path]
    edges = spark.createDataFrame(list(zip(path, path[1:])), "src long, dst long")
    nodes = spark.range(1, n + 1).withColumnRenamed("id", "node")
    labels = connected_components(nodes, edges)
    assert labels.count() == n
    assert labels.select("component").distinct().collect() == [(1,)]


def test_shared_value_links_as_a_star_not_all_pairs(spark):
    from tallyard.operators.graph import star_edges
    # Made-up memberships: a third of the nodes share one hot value, the rest hold their own.
    members = spark.range(0, 3000).select(
        F.col("id").alias("node"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string"))
        .alias("value"))
    edges = star_edges(members, "node", "value")
    assert edges.count() == 3000
    labels = {r.node: r.component for r in
              connected_components(members.select("node"), edges).collect()}
    assert {labels[i] for i in range(0, 3000, 3)} == {0}
    assert labels[1] == 1 and labels[2] == 2
