"""Whitening and clustering of vectors against plain versions, on vectors made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from arrears.llm import centroids, spectrum, whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, distance string, cluster string"


def rows(width):
    """Vectors with copies, ties, nulls, non-finite entries and columns named like results."""
    r = np.random.default_rng(5)
    vectors = (r.normal(size=(300, width)) * np.linspace(1, 3, width)).round(2).tolist()
    vectors += [vectors[0]] * 40 + [[0.0] * width] * 3 + [None, [None] * width, [math.nan] * width, [math.inf] * width]
    return [(i, v, "old", "old", "old") for i, v in enumerate(vectors)] + [(None, vectors[7], None, None, None)]


def clean(width):
    return [(i, v) for i, v, *_ in rows(width) if v and v[0] is not None and math.isfinite(v[0])]


def test_characteristic_polynomial_and_its_roots_are_exact(spark):
    matrix = [[2, 1, 0], [1, 2, 0], [0, 0, 3]]          # roots 3, 3 and 1
    polynomial = spectrum.characteristic_polynomial(spark, matrix)
    assert polynomial == [-9, 15, -7, 1]
    roots, shift = spectrum.largest_roots(polynomial, 4)
    assert [round(r / (1 << shift), 12) for r in roots] == [3, 3, 1]
    found = spectrum.eigenvectors(matrix, roots, shift)
    assert np.allclose(found @ found.T, np.eye(3), atol=1e-15)
    assert np.allclose(np.array(matrix) @ found.T, found.T * [3, 3, 1], atol=1e-14)


def test_whitening_equals_a_plain_decomposition(spark):
    df = spark.createDataFrame(rows(9), SCHEMA).repartition(5)
    model = whitening.fit_whitening(df)
    x = np.floor(256 * np.array([v for _, v in clean(9)], np.float32).astype(float))
    fitted = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert model.n == len(fitted) and model.identity_error < 1e-12
    assert np.allclose(model.variances, values[:-5:-1], rtol=1e-12)
    assert np.allclose(model.explained, values[:-5:-1] / values.sum(), rtol=1e-12)
    got = {r["vec_id"]: r for r in whitening.whiten(df, model).collect()}
    assert len(got) == len(clean(9)) and got[None]["distance"] is None
    for (i, _), own in zip(clean(9), x):
        want = (own - fitted.mean(axis=0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
        assert np.allclose(np.abs(got[i]["whitened"]), np.abs(want), atol=1e-10)
        sums = [int(s) for s in fitted.sum(axis=0)]
        assert got[i]["deviation"] == sum((len(fitted) * int(a) - s) ** 2 for a, s in zip(own, sums))


@pytest.mark.parametrize("vectors, components", [
    ([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0), ([[0.0, 1.0], [1.0]], 1), ([[1e300, 0.0], [-1e300, 1.0], [0.0, 5.0]], 2)])
def test_whitening_of_odd_tables(spark, vectors, components):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(df)
    out = whitening.component_rows(whitening.whiten(df, model), model).collect()
    assert len(out) == components * len(vectors)
    assert all(math.isfinite(r["whitened"]) for r in out)


def plain_clusters(data, k, rounds, scale=64):
    x = np.floor(scale * np.array([v for _, v in data], np.float32).astype(float)).astype(np.int64)
    order = sorted(range(len(x)), key=lambda j: (data[j][0] is None, hashlib.sha256(f"1:{data[j][0]}".encode()).hexdigest()))
    centre = x[order[:k]]
    for step in range(rounds + 1):
        distance = ((x[:, None] - centre) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if step < rounds:
            centre = np.array([x[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centre[c]
                               for c in range(len(centre))])
    return cluster, distance.min(axis=1), centre


@pytest.mark.parametrize("k", [3, 16, 1000])
def test_clusters_equal_a_plain_version(spark, k):
    data = clean(7)
    df = spark.createDataFrame(rows(7) + [(9000, [1.0] * 6, None, None, None), (9001, [], None, None, None)], SCHEMA)
    got = {r["vec_id"]: r for r in centroids.cluster_vectors(df.repartition(4), k=k, width=7).collect()}
    cluster, distance, centre = plain_clusters(data, k, 3)
    assert len(got) == len(data)
    for (i, _), c, d in zip(data, cluster, distance):
        assert (got[i]["cluster"], got[i]["distance"]) == (c, d)
        assert got[i]["cluster_inertia"] == distance[cluster == c].sum() and got[i]["inertia"] == distance.sum()
        assert got[i]["centroid_sha256"] == hashlib.sha256(",".join(map(str, centre[c])).encode()).hexdigest()


def test_no_vectors_give_no_clusters(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    assert centroids.cluster_vectors(df).count() == 0
