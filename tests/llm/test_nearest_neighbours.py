import numpy as np
import pytest

from roadpulse.llm import nearest_neighbours as nn


def brute(rows, queries, count):
    found = {}
    for q, v in queries:
        score = lambda w: float(np.dot(v, w) / np.sqrt(np.dot(v, v) * np.dot(w, w)))
        found[q] = sorted(((-round(score(w), 12), i) for i, w in rows if i != q))[:count]
    return found


def test_finds_nearly_all_of_brute_force(spark, monkeypatch):
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + chance.normal(size=16)).tolist()) for i in range(3000)]
    rows += [(i, rows[7][1]) for i in range(3000, 3700)]  # many copies of one vector
    monkeypatch.setattr(nn, "BLOCK", 300)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    got = nn.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    want = brute(rows, [r for r in rows if r[0] % 50 == 0], 5)
    pairs = {(r.query_id, r.vec_id) for r in got}
    assert len(got) == len(pairs) == 5 * len(want)
    assert len(pairs & {(q, i) for q, near in want.items() for _, i in near}) >= 0.93 * len(pairs)
    # Equal scores stand in order of ids: copies of the vector find the smallest ids.
    assert [r.vec_id for r in sorted((r for r in got if r.query_id == 3050), key=lambda r: r.rank)] == [7, 3000, 3001, 3002, 3003]


@pytest.mark.parametrize("size", [2, 3])
def test_few_and_unusable_vectors(spark, size):
    good = [(i, [1.0 + i] + [1.0] * (size - 1), "x") for i in range(4)]
    bad = [(9, None, "x"), (10, [], "x"), (11, [0.0] * size, "x"), (12, [None] * size, "x"), (13, [float("nan")] * size, "x"), (14, [float("inf")] * size, "x"), (15, [1.0] * 5, "x"), (None, [1.0] * size, "x")]
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>, cell string")
    got = sorted((r.query_id, r.rank, r.vec_id) for r in nn.nearest_neighbours(table, table).collect())
    want = brute([r[:2] for r in good], [r[:2] for r in good], 5)
    assert got == [(q, k, i) for q, near in want.items() for k, (_, i) in enumerate(near, 1)]


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert nn.nearest_neighbours(table, table).count() == 0
