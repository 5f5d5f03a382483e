import itertools

import numpy as np
import pyarrow as pa
import pytest

from pactum.llm import nearest as N


def test_hilbert_keys_visit_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = N.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def _exact(ids, x, k):
    out = {}
    for q, v in zip(ids, x):
        if q % 3 == 0:
            out[q] = sorted((-(v.astype(float) * w.astype(float)).sum(), i) for i, w in zip(ids, x) if i != q)[:k]
    return out


@pytest.mark.parametrize("clustered", [True, False])
def test_most_of_the_nearest_are_found(spark, monkeypatch, clustered):
    monkeypatch.setattr(N, "BLOCK_ROWS", 64)
    monkeypatch.setattr(N, "QUERIES_PER_TASK", 100)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 8)) * (0.2 if clustered else 1) + (rng.normal(size=(30, 8))[rng.integers(0, 30, 900)] if clustered else 0)
    x = x.astype(np.float32)
    x[7] *= 9
    x[300:400] = x[7]  # many copies of one long vector, which are nearest to each other
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(2001, None, 0), (2002, [0.0] * 8, 0), (2003, [float("nan")] * 8, 0), (2004, [1.0, None] * 4, 0), (2007, [1.0], 0),
           (2010, [float("inf")] * 8, 0), (None, [1.0] * 8, 0), rows[6]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, node int")
    got = {}
    for r in N.nearest(df, "vec_id % 3 = 0", k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    expected = _exact(range(900), x, 5)
    assert set(got) == set(expected) and all(len(v) == 5 and v == sorted(v) for v in got.values())
    found = [len({i for _, i in got[q]} & {i for _, i in e}) / 5 for q, e in expected.items()]
    assert np.mean(found) >= 0.9
    assert [i for _, i in got[300]] == [7, 301, 302, 303, 304]


def test_ties_go_to_the_smaller_id():
    # Different vectors that all have the same product with the query.
    x = [[1.0, *map(float, f"{i:08b}")] for i in range(256)]
    ids = np.random.default_rng(2).permutation(256).tolist()
    members = pa.table({"ids": [[i] for i in ids], "vector": pa.array(x, pa.list_(pa.float32()))})
    queries = pa.table({"node": [1], "vector": pa.array([[1.0] + [0.0] * 8], pa.list_(pa.float32()))})
    assert [f["vec_id"] for f in N._best(queries, members, 5)["found"][0].as_py()] == [0, 1, 2, 3, 4]


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert N.nearest(spark.createDataFrame([], schema), "true").collect() == []
    got = N.nearest(spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 1.0])], schema), "vec_id = 0").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0)]


def test_members_are_copied_only_for_the_queries_of_their_block(spark, monkeypatch):
    monkeypatch.setattr(N, "QUERIES_PER_TASK", 10)
    calls = spark.sparkContext.accumulator(0)
    best = N._best
    monkeypatch.setattr(N, "_best", lambda queries, members, k: calls.add(len(members)) or best(queries, members, k))
    members = spark.createDataFrame([(b, b * 100 + i, [b * 100 + i], [float(i)]) for b in range(5) for i in range(20)],
                                    "block long, node long, ids array<long>, vector array<float>")
    queries = spark.createDataFrame([(0, i, [1.0]) for i in range(100)] + [(3, 500, [1.0])], "block long, node long, vector array<float>")
    got = {r.node: [f.vec_id for f in r.found] for r in N._search_blocks(queries, members, 2).collect()}
    assert got == {i: [19, 18] for i in range(100)} | {500: [319, 318]}
    # Ten tasks for the hundred queries of the first block, one for the other.
    assert calls.value == 11 * 20
