"""Jobs that follow deliveries: totals, lasting keys, differences after a load, mistyped names."""

import random

import pytest

from tallyard import catalog
from tallyard.plans import differences, lasting_keys, totals
from tallyard.plans.near_names import near_names
from tallyard.plans.statements import statement
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("job, name", [(catalog.update_reports, "update_reports"),
                                       (catalog.rebuilt_keys, "lasting_keys")])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_statement(spark, request, job, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = job(spark, data_dir)
    cols, expected = duck_rows(data_dir, statement(name))
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)


def test_differences_of_hand_made_tables(spark):
    schema = "id string, a string, b string, src_file string"
    old = [("1", "x", None, "f"), ("2", "x", "y", "f"), ("2", "x", "y", "f"), ("3", None, "z", "f"), ("4", "", "z", "f"),
           ("5", "same", "z", "f"), ("6", "p", "q", "f"), ("5", "same", "z", "g"), ("7", "u", "u", "g")]
    new = [("1", None, "x", "f"), ("2", "x", "y", "f"), ("3", "z", None, "f"), ("4", None, "z", "f"),
           ("5", "same", "z", "f"), ("6", "P", "q", "f"), ("6", "P", "q", "f"), ("5", "same", "z", "g"), ("8", "", "", "g")]
    source, target = (spark.createDataFrame(rows, schema) for rows in (old, new))
    expected = [("f", "1", 1, 1, "a,b"), ("f", "2", 2, 1, None), ("f", "3", 1, 1, "a,b"), ("f", "4", 1, 1, "a"),
                ("f", "6", 1, 2, "a"), ("g", "7", 1, 0, None), ("g", "8", 0, 1, None)]
    assert sorted(map(tuple, differences.load_differences(source, target).collect())) == expected
    assert sorted(map(tuple, differences.load_differences(target, source).collect())) == [
        (f, i, t, s, c) for f, i, s, t, c in expected]
    assert differences.load_differences(source, source.orderBy("a")).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_names_equal_all_pairs(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abé ", k=draw.randrange(0, 9))) for _ in range(150)] + ["long name of a shop 東京"]
    known = [(k, w) for w in words for k in draw.sample(["store", "supplier"], draw.randrange(1, 3))] + [("store", None)]
    asked = [(k, w[:i] + draw.choice(["", "x", "xy"]) + w[i + draw.randrange(3):]) for k, w in known[:-1]
             for i in [draw.randrange(len(w) + 1)]] + [("store", None)]
    for most in (1, 2):
        found = near_names(*(spark.createDataFrame(rows, "kind string, name string") for rows in (asked, known)), most)
        expected = {(k, a, b, _edits(a, b)) for k, a in set(asked) for q, b in set(known)
                    if k == q and a is not None and b is not None and _edits(a, b) <= most}
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == expected
