"""Whitened embeddings against the eigenvectors of the covariance matrix."""

import numpy as np
import pytest

from panelspark.llm.whitening import Centre, divided, whiten, whole_numbers

SCHEMA = "vec_id long, embedding array<float>, n long, whitened string, x string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "", "") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def whitened(spark, vectors, components=32):
    found = whiten(whole_numbers(table(spark, vectors)), components).toPandas()
    return found, found.pivot(index="vec_id", columns="component", values="whitened").to_numpy() if len(found) else None


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    mixing = rng.normal(size=(6, 6)) * [5, 1, 0.5, 3, 2, 0.1]
    rows = (rng.normal(size=(300, 6)) @ mixing + 7).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    found, result = whitened(spark, odd + rows + [rows[0]], components=4)

    x = np.floor(64 * np.array(rows + [rows[0]], dtype=np.float32).astype(float)).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    variance, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    signs = np.sign((expected * result).sum(axis=0))
    assert np.allclose(result, expected * signs, atol=1e-9)
    assert np.allclose(found.groupby("component")["explained"].first(), variance[::-1][:4] / variance.sum(), rtol=1e-9)
    exact = [sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    assert found.drop_duplicates("vec_id").sort_values("vec_id")["deviation"].tolist() == exact
    assert set(found["n"]) == {301} and found["identity_error"].nunique() == 1
    assert found["identity_error"].iloc[0] < 1e-12


def test_dimensions_that_depend_on_each_other_give_fewer_components(spark):
    rng = np.random.default_rng(4)
    half = np.round(rng.normal(size=(80, 3)) * 64) / 64
    rows = np.concatenate([half, half[:, :1] + half[:, 1:2], np.full((80, 1), 2.5)], axis=1).tolist()
    found, result = whitened(spark, rows)
    assert result.shape == (80, 3)
    assert np.allclose(result.T @ result / 80, np.eye(3), atol=1e-9)
    assert found.drop_duplicates("component")["explained"].sum() == pytest.approx(1)


def test_shorter_vectors_are_filled_with_zeros(spark):
    _, short = whitened(spark, [[1.0], [0.0, 2.0], [3.0, 1.0]])
    _, full = whitened(spark, [[1.0, 0.0], [0.0, 2.0], [3.0, 1.0]])
    assert np.allclose(short, full)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_without_variance_there_are_no_rows(spark, vectors):
    assert whitened(spark, vectors)[0].empty


def test_deviations_beyond_64_bits_are_null():
    assert Centre(2, (0,)).deviations(np.array([[1 << 40], [3]])) == [None, 36]


def test_division_by_triangular_factors():
    rng = np.random.default_rng(5)
    rows, factors = rng.normal(size=(9, 4)), [np.triu(rng.normal(size=(4, 4))) + 3 * np.eye(4) for _ in range(2)]
    assert np.allclose(divided(rows, factors) @ factors[1] @ factors[0], rows)
