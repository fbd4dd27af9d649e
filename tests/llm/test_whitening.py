import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthset.llm import queries, whitening
from hearthset.llm.bidiagonal import (
    bidiagonalise,
    compute_right_singular_vectors,
    compute_singular_values,
)
from hearthset.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.corpus import read_test_rows, write_corpus
from tests.support import get_test_data_dir, collect_rows

RNG = np.random.default_rng(11)


def rotation(size):
    return np.linalg.qr(RNG.normal(size=(size, size)))[0]


def matrix_with_singular_values(values):
    return rotation(len(values)) * values @ rotation(len(values))


def make_vectors_df(spark, vectors, n_partitions=3):
    table = pa.table(
        {
            "id": np.arange(len(vectors)),
            "vector": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    conflicting_columns = {name: F.lit(name) for name in ("pos", "col", "count")}
    return (
        spark.createDataFrame(table)
        .repartition(n_partitions)
        .withColumns(conflicting_columns)
    )


def whitened(vectors_df, model):
    return [
        coordinates
        for _, coordinates in sorted(
            collect_rows(vectors_df.select("id", whiten(model)))
        )
    ]


MATRICES = {
    "random": RNG.normal(size=(60, 60)),
    "single": np.array([[-3.0]]),
    "identity": np.eye(9),
    "rotation": rotation(40),
    "ties": matrix_with_singular_values([3] * 7 + [2] * 7 + [1] * 7),
    "near ties": matrix_with_singular_values(1 + np.logspace(-16, -6, 30)),
    "graded": matrix_with_singular_values(np.logspace(0, -11, 25)),
    "deficient": matrix_with_singular_values([5, 4, 1, 0, 0, 0]),
    "zeros on the diagonal": np.diag([0, 1.0, 0, 2, 0]) + np.diag([1, 1.0, 3, 1], 1),
    "glued": np.diag(np.tile([3, 2, 1, 2, 3.0], 6))
    + np.diag(np.tile([1, 1, 1, 1, 1e-13], 6)[:-1], 1),
}


@pytest.mark.parametrize("name", MATRICES)
def test_bidiagonal_solver_matches_dense_svd(name):
    matrix = MATRICES[name]
    diagonal, superdiagonal, right_transform = bidiagonalise(matrix)
    singular_values = compute_singular_values(diagonal, superdiagonal)
    assert singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False), abs=1e-13 * singular_values[0], rel=0
    )
    nonzero_values = singular_values[singular_values > 1e-13 * singular_values[0]]
    right_vectors = right_transform @ compute_right_singular_vectors(
        diagonal, superdiagonal, nonzero_values
    )
    assert (
        np.abs(right_vectors.T @ right_vectors - np.eye(len(nonzero_values))).max()
        < 1e-13
    )
    assert (
        np.abs(
            matrix.T @ (matrix @ right_vectors) - right_vectors * nonzero_values**2
        ).max()
        < 1e-12 * singular_values[0] ** 2
    )


def test_small_singular_values_retain_relative_accuracy():
    diagonal = RNG.permutation(np.logspace(0, -40, 21))
    singular_values = compute_singular_values(
        diagonal, diagonal[:-1] * RNG.uniform(0.5, 2, 20)
    )
    assert np.log(singular_values).sum() == pytest.approx(
        np.log(diagonal).sum(), abs=1e-11, rel=0
    )


def test_whitens_ill_conditioned_data_with_large_mean_using_multilevel_reduction(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(whitening, "TRIANGLES_PER_TASK", 3)
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    points = RNG.normal(size=(900, 5)) * [1e4, 10, 1, 1e-2, 1e-5] @ rotation(5) + 1e4
    vectors_df = make_vectors_df(spark, points.tolist(), 11)
    model = fit_whitening(vectors_df, 16)
    expected = np.linalg.svd(points - points.mean(axis=0), compute_uv=False) / 30
    assert model.spreads == pytest.approx(expected, rel=1e-6)
    assert np.cov(
        np.transpose(whitened(vectors_df, model)), bias=True
    ) == pytest.approx(np.eye(5), abs=1e-6)
    assert identity_error(vectors_df, model) < 1e-6
    assert identity_error(
        make_vectors_df(spark, (2 * points).tolist()), model
    ) == pytest.approx(3, abs=1e-4)


def test_whitens_components_with_equal_variance(spark):
    vectors_df = make_vectors_df(spark, np.vstack([np.eye(6), -np.eye(6)] * 2).tolist())
    model = fit_whitening(vectors_df, 4)
    assert model.n_vectors == 24
    assert model.explained == pytest.approx([1 / 6] * 4)
    assert identity_error(vectors_df, model) < 1e-12


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    vectors_df = make_vectors_df(
        spark, [[], [6.0, 8.0], None, [1.0, None], [math.nan, 1.0], [-math.inf]]
    )
    model = fit_whitening(vectors_df, 2)
    assert (model.n_vectors, model.directions.ravel().tolist()) == (
        2,
        pytest.approx([0.6, 0.8]),
    )
    assert whitened(vectors_df, model) == [
        pytest.approx([-1]),
        pytest.approx([1]),
        None,
        None,
        None,
        None,
    ]
    assert whitened(make_vectors_df(spark, [[6.0, 8.0, 99.0]]), model) == [
        pytest.approx([1])
    ]


@pytest.mark.parametrize(
    "points", [[], [[]], [[0.1, 7.3]] * 3], ids=["no rows", "no entries", "equal rows"]
)
def test_zero_variance_input_has_no_components(spark, points):
    vectors_df = make_vectors_df(spark, points)
    model = fit_whitening(vectors_df, 2)
    assert whitened(vectors_df, model) == [[]] * len(points)
    assert identity_error(vectors_df, model) == 0


def test_job_matches_eigendecomposition_of_distinct_vectors(spark, tmp_path):
    source_rows = read_test_rows("embeddings", "vec_id", "embedding")
    valid_rows = [*source_rows, *((-i, source_rows[0][1]) for i in range(1, 200))]
    write_corpus(
        tmp_path,
        [],
        [],
        [],
        [*valid_rows, (9000, None), (9001, [math.nan] * 64), (9002, [1e30] * 64)],
    )
    quantised = (
        np.floor(64 * np.array([vector for _, vector in sorted(valid_rows)])).astype(
            np.int64
        )
        + 10**6
    )
    distinct = np.unique(quantised, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    result = queries.whiten_embeddings(spark, str(tmp_path)).toArrow()
    result = result.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: result[name].to_numpy().reshape(len(valid_rows), 16)
        for name in result.column_names
    }
    expected = (quantised - sums / n) @ eigenvectors[:, :16] / np.sqrt(variances[:16])
    assert (actual["component"] == np.arange(1, 17)).all() and (actual["n"] == n).all()
    assert (actual["deviation"].T == ((n * quantised - sums) ** 2).sum(axis=1)).all()
    assert (
        np.abs(
            actual["whitened"] * np.sign((actual["whitened"] * expected).sum(axis=0))
            - expected
        ).max()
        < 1e-8
    )
    assert np.abs(actual["explained"] - variances[:16] / variances.sum()).max() < 1e-12
    assert actual["identity_error"].max() < 1e-12


def test_job_returns_one_row_per_embedding_and_component(spark):
    result_df = queries.whiten_embeddings(spark, get_test_data_dir("sf0.001"))
    assert result_df.count() == 16 * len(
        read_test_rows("embeddings", "vec_id", scale="sf0.001")
    )
