"""Whitened components against a direct eigendecomposition, on made-up vectors."""

import numpy as np
import pytest

from fxlake.llm.whitening import whitened_embeddings


def write(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string") \
        .write.parquet(f"{folder}/embeddings.parquet")
    return whitened_embeddings(spark, str(folder))


def test_components_equal_eigenvectors_and_broken_vectors_are_left_out(spark, tmp_path):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 12)) @ draw.normal(size=(12, 12))).astype(np.float32)
    vectors[:, 11] = 0.25          # a constant dimension
    vectors[:, 10] = vectors[:, 0]  # a repeated one
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0] * 11 + [None], "x"), (903, [float("nan")] * 12, "x"),
           (904, [float("inf")] * 12, "x"), (905, [1.0, 2.0], "x")]
    rows = [(k % 390, [float(c) for c in v], None) for k, v in enumerate(vectors)]  # ten ids twice
    found = write(spark, tmp_path, rows + odd).toPandas()
    assert len(found) == 400 * 8 and set(found["n"]) == {400}

    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    apart = 400 * x - x.sum(0)
    assert sorted(found["deviation"]) == sorted(np.repeat((apart**2).sum(1), 8))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    expected = (x - x.mean(0)) @ axes / np.sqrt(values)
    for k in range(8):
        part = found[found["component"] == k + 1]
        assert np.allclose(part["explained"], values[k] / np.trace(np.cov(x.T, bias=True)))
        own = np.sort(part["whitened"])
        assert np.allclose(own, np.sort(expected[:, k]), atol=1e-8) or np.allclose(own, np.sort(-expected[:, k]), atol=1e-8)
    assert found["identity_error"].max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [0.5, 0.5], None), (2, [0.5, 0.5], None)]])
def test_tables_without_variance_give_no_component(spark, tmp_path, rows):
    assert write(spark, tmp_path, rows).count() == 0
