"""The exact search against brute force."""

import numpy as np
import pytest

from tallyard.llm.vector_search import nearest, scaled

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_matches_brute_force_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(0, 0.2, 24).astype(np.float32).tolist(), "x") for i in range(900)]
    rows += [(1000 + i, rows[5][1], "x") for i in range(300)]  # one vector many times
    unusable = [None, [None] * 24, [float("nan")] * 24, [float("inf")] * 24]
    vectors = scaled(spark.createDataFrame(rows + [(2000 + i, v, None) for i, v in enumerate(unusable)], SCHEMA))
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), k=10).collect()
    ids = np.array([r[0] for r in rows])
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024).astype(np.int64)
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores, others = whole @ whole[q], np.flatnonzero(ids != ids[q])
        best = others[np.lexsort((ids[others], -scores[others]))[:10]]
        want += [(ids[q], k, ids[b], scores[b]) for k, b in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_few_and_no_vectors(spark):
    few = scaled(spark.createDataFrame([(1, [1.0], ""), (2, [-0.5, 1.0], ""), (3, [], "")], SCHEMA))
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest(few, few).collect()} == {
        (1, 1, 3, 0), (1, 2, 2, -524288), (2, 1, 3, 0), (2, 2, 1, -524288), (3, 1, 1, 0), (3, 2, 2, 0)}
    none = scaled(spark.createDataFrame([], SCHEMA))
    assert nearest(none, none).count() == 0


def test_large_components_and_repeated_ids(spark):
    rows = [(i, [70000.0 + 10000 * i, -3.5], "") for i in range(14)] + [(3, [1.0, 1.0], ""), (0, [70000.0, -3.5], "")]
    vectors = scaled(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string"))
    found = nearest(vectors, vectors.where("vec_id = 0"), k=10).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == list(range(13, 3, -1))
    assert max(r.score for r in found) == 70000 * 1024 * 200000 * 1024 + 3584 ** 2
    huge = scaled(spark.createDataFrame([(i, [2e6 * i, 5e9, -5e9], "") for i in (1, 2, 3)], "vec_id long, embedding array<double>, x string"))
    with pytest.raises(Exception, match="does not fit 64 bits"):
        nearest(huge, huge).collect()
    crossed = scaled(spark.createDataFrame([(1, [2.9e6, 1e7], ""), (2, [2.9e6, -9e5], ""), (3, [2.9e6, 0.0], "")],
                                           "vec_id long, embedding array<double>, x string"))
    found = {(r.query_id, r.vec_id): r.score for r in nearest(crossed, crossed).collect()}
    assert found[2, 3] == (2_900_000 * 1024) ** 2 and found[1, 2] == 1024 ** 2 * (2_900_000 ** 2 - 9 * 10 ** 12)
