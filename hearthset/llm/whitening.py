"""PCA whitening of embeddings: project onto the principal components and scale each to unit variance.

Each task reduces its centred rows, block by block, to the R factor of a QR decomposition. Stacked R factors
are reduced the same way (tall-skinny QR) until one remains, which has the singular values and right singular
vectors of the full matrix. Only that factor is collected to the driver, where ``bidiagonal`` computes its SVD.
The covariance matrix is never formed, so a component 1e8 times smaller than the largest is still accurate.

A vector is invalid if it is null or contains a null or non-finite entry. Shorter vectors are zero-padded.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthset.llm.bidiagonal import (
    EPSILON,
    bidiagonalise,
    compute_right_singular_vectors,
    compute_singular_values,
)
from hearthset.llm.texts import sizes_to_offsets, shared
from hearthset.workspace import ScratchTables, observe_count, ship_package

BLOCK_ROWS = 4096
TRIANGLES_PER_TASK = 256


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean`` and principal components of ``n_vectors`` vectors, in descending order of variance.

    Each component has a unit column in ``directions``, a population standard deviation in ``spreads``
    (the divisor is ``n_vectors``) and an explained variance ratio in ``explained``.
    """

    n_vectors: int
    mean: np.ndarray
    directions: np.ndarray
    spreads: np.ndarray
    explained: np.ndarray


def fit_whitening(
    df: DataFrame, n_components: int, vector: Column | str = "vector"
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components on all valid vectors, including duplicates.

    Components whose variance is within rounding error cannot be whitened and are dropped, so empty or constant
    input yields no components. Tied components get an arbitrary orthonormal basis of their subspace. Each
    direction's largest-magnitude entry is positive. Other columns are ignored.
    """
    if n_components < 1:
        raise ValueError("at least one component is needed")
    n_vectors, mean, r_factor = _compute_summary_stats(df, vector)
    scale = np.abs(r_factor).max(initial=0)
    if scale == 0:
        return WhiteningModel(
            n_vectors, mean, np.zeros((len(mean), 0)), np.zeros(0), np.zeros(0)
        )
    diagonal, superdiagonal, rotation = bidiagonalise(r_factor / scale)
    singular_values = compute_singular_values(diagonal, superdiagonal)
    std_scale = scale / math.sqrt(n_vectors)
    tolerance = (
        4
        * len(mean)
        * EPSILON
        * max(singular_values[0], np.abs(mean).max() / std_scale)
    )
    top_values = singular_values[singular_values > tolerance][:n_components]
    directions = rotation @ compute_right_singular_vectors(
        diagonal, superdiagonal, top_values
    )
    directions *= np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(len(top_values))]
    )
    return WhiteningModel(
        n_vectors,
        mean,
        directions,
        top_values * std_scale,
        top_values**2 / np.sum(singular_values**2),
    )


def whiten(model: WhiteningModel, vector: Column | str = "vector") -> Column:
    """Return the whitened vector, or null for invalid input. Entries beyond the fitted width are ignored."""
    ship_package(SparkSession.active())
    shared_params = shared((model.mean, model.directions / model.spreads))

    def project(vectors: pa.Array) -> pa.Array:
        mean, projection = shared_params.value
        coordinates = (_to_matrix(vectors, len(mean)) - mean) @ projection
        sizes = vectors.is_valid().to_numpy(zero_copy_only=False) * projection.shape[1]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), coordinates.ravel(), mask=vectors.is_null()
        )

    return F.arrow_udf(project, "array<double>")(
        _pad_or_truncate(_finite_vector_or_null(vector), len(model.mean))
    )


def identity_error(
    df: DataFrame, model: WhiteningModel, vector: Column | str = "vector"
) -> float:
    """Return the maximum absolute difference between the whitened covariance matrix and the identity; 0 if empty."""
    n_vectors, mean, r_factor = _compute_summary_stats(df, whiten(model, vector))
    return float(
        np.abs(r_factor.T @ r_factor / max(1, n_vectors) - np.eye(len(mean))).max(
            initial=0
        )
    )


def _compute_summary_stats(
    df: DataFrame, vector: Column | str
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count and mean of the valid vectors, and the square R factor of the centred data."""
    rows = df.select(_finite_vector_or_null(vector).alias("vector"))
    # Prepend a 1 so that the same aggregation also counts the rows.
    exploded_df = rows.select(F.posexplode(F.array_prepend("vector", 1.0)))
    sums = np.array(
        [total for _, total in sorted(exploded_df.groupBy("pos").sum("col").collect())]
        or [0.0]
    )
    n_vectors, mean = int(sums[0]), sums[1:] / sums[0]
    width = len(mean)
    r_factor = np.zeros((len(mean), len(mean)))
    if width == 0:
        return n_vectors, mean, r_factor
    ship_package(df.sparkSession)
    scratch = ScratchTables()
    rows = _reduce_partitions_by_qr(
        rows.select(_pad_or_truncate(F.col("vector"), width).alias("vector")), mean
    )
    while True:
        rows, get_row_count = observe_count(rows)
        rows = scratch.store(rows)
        if get_row_count() <= width:
            break
        rows = _reduce_partitions_by_qr(
            rows.repartition(math.ceil(get_row_count() / width / TRIANGLES_PER_TASK)),
            np.zeros(width),
        )
    r_factor[: get_row_count()] = np.linalg.qr(
        _to_matrix(rows.toArrow()["vector"].combine_chunks(), width), mode="r"
    )
    scratch.clear()
    return n_vectors, mean, r_factor


def _reduce_partitions_by_qr(rows: DataFrame, centre: np.ndarray) -> DataFrame:
    """Subtract ``centre`` from each vector and reduce each partition to the rows of its R factor."""
    width = len(centre)
    block_rows = max(BLOCK_ROWS, len(centre))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [np.zeros((0, width))]
        for batch in batches:
            blocks.append(_to_matrix(batch["vector"], width) - centre)
            if sum(map(len, blocks)) >= width + block_rows:
                blocks = [np.linalg.qr(np.vstack(blocks), mode="r")]
        r_factor = np.linalg.qr(np.vstack(blocks), mode="r")
        offsets = width * np.arange(len(r_factor) + 1)
        yield pa.record_batch(
            [pa.ListArray.from_arrays(offsets, r_factor.ravel())], ["vector"]
        )

    return rows.mapInArrow(reduce_partition, "vector array<double>")


def _finite_vector_or_null(vector: Column | str) -> Column:
    doubles = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    return F.when(F.forall(doubles, lambda x: F.abs(x) < math.inf), doubles)


def _pad_or_truncate(vector: Column, width: int) -> Column:
    return F.slice(F.concat(vector, F.array_repeat(F.lit(0.0), width)), 1, width)


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return a matrix with one row per non-null vector."""
    return (
        vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, width)
    )
