import os

import numpy as np
import pytest

from parcelflow.llm import queries, whitening


def plain_version(vectors, count=32):
    """n, exact deviations, eigenvalues, their share and the whitened vectors, from the whole covariance matrix."""
    steps = np.floor(64 * np.array(vectors, float)).astype(np.int64)
    n, sums = len(steps), steps.sum(axis=0)
    centred = steps - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:count], directions[:, ::-1][:, :count]
    return n, np.square(n * steps - sums).sum(axis=1), values / np.square(centred).sum() * n, centred @ directions / np.sqrt(values)


def same_as_plain(rows, ids, vectors):
    n, deviations, explained, whitened = plain_version(vectors)
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(rows) == len(got) == len(ids) * len(explained)
    assert all((r.n, r.deviation) == (n, deviations[ids.index(r.vec_id)]) and r.identity_error < 1e-9 for r in rows)
    found = np.array([[got[i, k + 1].whitened for k in range(len(explained))] for i in ids])
    found *= np.sign((found * whitened).sum(axis=0))
    assert np.abs(found - whitened).max() < 1e-7
    assert [got[ids[0], k + 1].explained for k in range(len(explained))] == pytest.approx(explained, rel=1e-9)


def test_same_as_the_whole_covariance_matrix(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(900, 80)) * np.linspace(3, 1, 80) + 5).round(6)
    rows = spark.createDataFrame([(k, v.tolist(), "x") for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, n string")
    same_as_plain(whitening.whiten(rows.repartition(5)).collect(), list(range(900)), vectors)


def test_vectors_of_the_tables(spark, data_root):
    source = os.path.join(data_root, "odd")
    kept = {r.vec_id: r.embedding for r in spark.read.parquet(f"{source}/embeddings.parquet").collect()
            if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)}
    same_as_plain(queries.whitened_embeddings(spark, source).collect(), list(kept), list(kept.values()))


def test_odd_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    good = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (2, [0.0, 1.0]), (None, [3.0, 1.0])]
    bad = [(5, None), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [1.0]), (10, [])]
    rows = whitening.whiten(spark.createDataFrame(good + bad, kind)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in rows) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    assert all(r.n == 4 for r in rows)
    # No variance in the second direction, and none at all.
    assert {r.component for r in whitening.whiten(spark.createDataFrame([(1, [1.0, 1.0]), (2, [2.0, 2.0])], kind)).collect()} == {1}
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 1.0])] * 2, kind)).collect() == []
    assert whitening.whiten(spark.createDataFrame(bad[:4], kind)).collect() == []
    assert whitening.whiten(spark.createDataFrame([], kind)).collect() == []
    huge = whitening.whiten(spark.createDataFrame([(1, [1e30, 1.0]), (2, [0.0, 2.0])], kind)).collect()
    assert {r.deviation for r in huge} == {None}
