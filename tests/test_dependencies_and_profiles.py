"""Dependencies between columns, and profiles kept from delivery to delivery."""

from collections import Counter
from statistics import median_low

import pytest

from tallyard import catalog
from tallyard.plans import dependencies
from tallyard.plans.dependencies import column_dependencies
from tallyard.plans.statements import statement
from tallyard.sources.tables import FEED_COLUMNS, read_feed, read_table
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_dependencies_match_statement(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    df = catalog.column_dependencies(spark, data_dir)
    cols, expected = duck_rows(data_dir, statement("column_dependencies"))
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)


def test_dependencies_of_a_hand_made_table(spark):
    # The key decides the name but for one line of twenty; row and seat together decide the guest.
    names = ["Ann" if n % 4 < 2 else None for n in range(20)]
    rows = [(n % 4, "Bob" if n == 0 else name, n // 4, n % 4 // 2, f"{n // 4}{n % 4 // 2}" + "x" * 40)
            for n, name in enumerate(names)]
    lines = spark.createDataFrame(rows, "key int, name string, row int, seat int, guest string")
    found = column_dependencies(lines, {"person": ["key", "name"], "place": ["row", "seat", "guest"]}, share=0.05)
    assert sorted(map(tuple, found.collect())) == [
        ("person", "key", "name", 1), ("place", "guest", "row", 0), ("place", "guest", "seat", 0),
        ("place", "row,seat", "guest", 0)]
    nothing = column_dependencies(lines.limit(0), {"person": ["key", "name"]})
    assert sorted(map(tuple, nothing.collect())) == [("person", "key", "name", 0), ("person", "name", "key", 0)]


@pytest.mark.parametrize("group", [1, 2, 100])
def test_dependencies_with_groups_of_any_size(spark, sf0001, monkeypatch, group):
    monkeypatch.setattr(dependencies, "GROUP", group)
    counted = []
    plain = dependencies._broken
    monkeypatch.setattr(dependencies, "_broken", lambda held, rules, parts=1: counted.append(
        (parts, len(rules))) or plain(held, rules, parts))
    found = catalog.column_dependencies(spark, sf0001).collect()
    _, expected = duck_rows(sf0001, statement("column_dependencies"))
    assert_same_rows([tuple(r) for r in found], expected)
    # Small groups are brought together once for all rules, and not once for each.
    in_full = sum(rules for parts, rules in counted if parts == 1)
    assert in_full < sum(rules for parts, rules in counted if parts > 1) / (4 if group == 100 else 1)


def _check_profile(profiles, lines):
    """Compare profiles with counts over all values, within the errors that sketches may make."""
    files = sorted({r.src_file for r in lines})
    assert len(profiles) == len(files) * len(FEED_COLUMNS)
    found = {(r.src_file, r.column_name): r for r in profiles}
    for column in FEED_COLUMNS:
        so_far = set()
        for file in files:
            row, held = found[file, column], [r[column] for r in lines if r.src_file == file]
            values = [v for v in held if v is not None]
            so_far.update(values)
            assert (row.lines, row.nulls) == (len(held), len(held) - len(values))
            assert abs(row.distinct_values - len(set(values))) <= 0.05 * len(set(values))
            assert abs(row.distinct_so_far - len(so_far)) <= 0.05 * len(so_far)
            if not values:
                assert row.longest is row.median_length is row.frequent_value is None
                continue
            lengths, counts = [len(v) for v in values], Counter(values)
            assert row.longest == max(lengths) and row.median_length == median_low(lengths)
            assert counts[row.frequent_value] >= max(counts.values()) - 0.01 * len(held)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profiles_match_all_values(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = read_feed(spark, data_dir).unionByName(read_table(spark, data_dir, "pet_feed_next")).collect()
    _check_profile(catalog.profile_deliveries(spark, data_dir).collect(), lines)
