"""Vector operators against brute force."""

import numpy as np
import pytest

from civicledger.llm import vectors


@pytest.fixture(scope="module")
def rows():
    """Clusters around a few directions, equal vectors, and vectors that can't be compared."""
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((30, 16))
    near = [c + rng.standard_normal(16) * s for c in centres for s in (0, 0.05, 0.1, 0.3)] + [centres[0]] * 5
    out = [(i * 5, [float(x) for x in v]) for i, v in enumerate([*near, *rng.standard_normal((200, 16))])]
    return [*out, (9001, None), (9005, [0.0] * 16), (9010, [1.0, None] * 8), (9050, [float("nan")] * 16), (9100, [float("inf")] * 16)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, v string").repartition(3).checkpoint()


@pytest.fixture(scope="module")
def cosines(rows):
    ids = [i for i, v in rows if i < 9001]
    x = np.array([v for i, v in rows if i < 9001])
    x = x / np.linalg.norm(x, axis=1)[:, None]
    return ids, x @ x.T


def test_near_duplicates(table, rows, cosines):
    ids, near = cosines
    linked = near >= 0.95
    label = np.arange(len(ids))
    for _ in ids:
        label = np.array([label[row].min() for row in linked])
    want = {i: (int(row.sum()) - 1, ids[k]) for i, row, k in zip(ids, linked, label, strict=True)}
    want |= {i: (0, i) for i, _ in rows if i >= 9001}
    assert {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicates(table).collect()} == want


def test_dense_group_keeps_all_links_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(vectors, "WINDOW", 32)
    rng = np.random.default_rng(3)
    dense = rng.standard_normal(16) + 0.1 * rng.standard_normal((300, 16))
    x = np.concatenate([dense, rng.standard_normal((300, 16))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    x = x / np.linalg.norm(x, axis=1)[:, None]
    want = (x @ x.T >= 0.95).sum(axis=1) - 1
    shuffles = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "20")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = {r.vec_id: r.n_links for r in vectors.near_duplicates(table).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffles)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == dict(enumerate(want.tolist()))


def test_passes_grow_with_the_table():
    few, many = (vectors.passes_for(n, 1.0, 0.95) for n in (2000, 5_000_000))
    assert few == vectors.PASSES < many < vectors.passes_for(5_000_000, 0.5, 0.95)


def test_nearest_are_exact_with_ties_to_smaller_ids(table, cosines):
    ids, near = cosines
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vectors.nearest(table, "vec_id % 50 = 0").collect()}
    queries = [i for i in ids if i % 50 == 0]
    assert len(got) == 5 * len(queries)
    for q in queries:
        row = near[ids.index(q)].round(12)
        best = sorted((-row[k], i) for k, i in enumerate(ids) if i != q)[:5]
        assert [got[q, k + 1][0] for k in range(5)] == [i for _, i in best]
        assert [got[q, k + 1][1] for k in range(5)] == pytest.approx([-s for s, _ in best])


def test_empty_and_single(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.near_duplicates(empty).count() == 0 and vectors.nearest(empty, "true").count() == 0
    single = spark.createDataFrame([(0, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [r.n_links for r in vectors.near_duplicates(single).collect()] == [0]
    assert vectors.nearest(single, "true").count() == 0
