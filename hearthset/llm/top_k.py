"""Exact top-k inner-product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Queries and candidates are partitioned into blocks, and each pair of blocks is processed in a Spark task. The task
builds one list of candidates per dimension, sorted by descending magnitude, and scans the lists sequentially.
The entries read so far give lower and upper bounds on each candidate's score, since no unread entry is larger in
magnitude than the one at the current scan depth. A query terminates once no candidate outside its top k
lower bounds can still reach them. The partial results, k per query and block, are then merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthset.llm.rows import assign_row_ids
from hearthset.llm.texts import sizes_to_parent_indices, concat_ranges
from hearthset.workspace import ship_package

_QUERY_BATCH_SIZE = 32
_LONG = np.iinfo(np.int64)


def quantise(embedding: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``. Return null if the vector is null or has null or non-finite values."""
    is_valid = F.forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_valid, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_block: int = 4096,
    candidates_per_block: int = 8192,
) -> DataFrame:
    """Return up to k top-scoring candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both DataFrames need a ``vec_id`` and an integer array ``vector``; rows with a null id, vector or component
    are dropped. A query never matches a candidate with the same id. Rows with duplicate ids are otherwise treated
    as independent queries or candidates. Ties are broken by ascending id. Shorter vectors are zero-padded,
    and scores are clamped to the range of a long. Extra columns are ignored, and the result is empty if either
    input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df, n_query_blocks = _assign_blocks(queries, "query_block", queries_per_block)
    candidate_df, n_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", candidates_per_block
    )
    block_keys = ["query_block", "candidate_block"]
    query_df = query_df.withColumn(
        block_keys[1], F.explode(F.sequence(F.lit(0), F.lit(n_candidate_blocks - 1)))
    )
    candidate_df = candidate_df.withColumn(
        block_keys[0], F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1)))
    )
    ship_package(queries.sparkSession)
    block_top_k_df = (
        query_df.groupBy(block_keys)
        .cogroup(candidate_df.groupBy(block_keys))
        .applyInArrow(
            lambda left, right: _search_block(left, right, k),
            "query_row long, query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    )
    return block_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _assign_blocks(
    df: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    """Assign valid rows to blocks by hashing the row id rather than ``vec_id`` or the vector, to avoid data skew."""
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    indexed_df, n_rows = assign_row_ids(
        typed_df.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))
    )
    n_blocks = max(1, math.ceil(n_rows / block_size))
    return (
        indexed_df.withColumn(block_col, F.pmod(F.hash("row_id"), F.lit(n_blocks))),
        n_blocks,
    )


class SortedLists:
    """Per-dimension candidate lists sorted by descending magnitude, all scanned to the same ``depth``."""

    def __init__(self, vectors: np.ndarray):
        self._holders = np.argsort(-np.abs(vectors.T), axis=1)
        self._values = np.take_along_axis(vectors.T, self._holders, axis=1)
        self._seen, self._unread = np.zeros_like(self._values), np.ones_like(
            self._values
        )
        self.depth, self.length = 0, len(vectors)

    def read_on(self) -> None:
        """Advance the scan through half of the remaining entries in each list."""
        scan_slice = np.s_[:, self.depth : (self.depth + self.length + 1) // 2]
        np.put_along_axis(
            self._seen, self._holders[scan_slice], self._values[scan_slice], axis=1
        )
        np.put_along_axis(self._unread, self._holders[scan_slice], 0, axis=1)
        self.depth = scan_slice[1].stop

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds for each query-candidate pair."""
        frontier = (
            np.abs(self._values[:, self.depth]) if self.depth < self.length else 0
        )
        partial_scores = queries @ self._seen
        max_error = (np.abs(queries) * frontier) @ self._unread
        return partial_scores - max_error, np.add(
            partial_scores, max_error, out=max_error
        )


def find_top_k_candidates(
    lists: SortedLists, queries: np.ndarray, is_self_match: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's index and its top-k candidate indices, including ties, as soon as they are determined."""
    pending = np.arange(len(queries))
    while len(pending):
        lists.read_on()
        finished = []
        for query_indices in np.array_split(
            pending, math.ceil(len(pending) / _QUERY_BATCH_SIZE)
        ):
            lower, upper = lists.bounds(queries[query_indices])
            self_matches = np.nonzero(is_self_match[query_indices])
            lower[self_matches] = -math.inf
            kth_index = max(0, lists.length - k)
            can_qualify = (
                upper >= np.partition(lower, kth_index, axis=1)[:, kth_index, None]
            )
            can_qualify[self_matches] = False
            is_exact = ~(can_qualify & (lower != upper)).any(axis=1)
            for row in np.flatnonzero(
                is_exact | (np.count_nonzero(can_qualify, axis=1) <= k)
            ):
                finished.append(query_indices[row])
                yield query_indices[row], np.flatnonzero(can_qualify[row])
        pending = np.setdiff1d(pending, finished)


def _search_block(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if query_block.num_rows and candidate_block.num_rows:
        queries, vectors = _to_exact_matrices(
            query_block["vector"].combine_chunks(),
            candidate_block["vector"].combine_chunks(),
        )
        ids = candidate_block["vec_id"].to_numpy()
        is_self_match = query_block["vec_id"].to_numpy()[:, None] == ids
        for query_index, candidate_indices in find_top_k_candidates(
            SortedLists(vectors), queries, is_self_match, k
        ):
            scores = (
                (vectors[candidate_indices] @ queries[query_index])
                .clip(_LONG.min, _LONG.max)
                .astype(np.int64)
            )
            best = np.lexsort([ids[candidate_indices], ~scores])[:k]
            results.append(
                np.stack(
                    [
                        np.full(len(best), query_index),
                        ids[candidate_indices[best]],
                        scores[best],
                    ]
                )
            )
    query_indices, matched_ids, scores = np.concatenate(results, axis=1)
    columns = [
        query_block["row_id"].take(query_indices),
        query_block["vec_id"].take(query_indices),
        matched_ids,
        scores,
    ]
    return pa.table(columns, ["query_row", "query_id", "vec_id", "score"])


def _to_exact_matrices(*blocks: pa.ListArray) -> list[np.ndarray]:
    """Convert blocks to zero-padded matrices of equal width, using the fastest dtype that keeps dot products exact."""
    sizes = [block.value_lengths().to_numpy() for block in blocks]
    width = max(1, *(vector_sizes.max() for vector_sizes in sizes))
    matrices = [np.zeros((len(block), width), np.int64) for block in blocks]
    for matrix, block, vector_sizes in zip(matrices, blocks, sizes, strict=True):
        matrix[
            sizes_to_parent_indices(vector_sizes), concat_ranges(0, vector_sizes)
        ] = block.flatten().to_numpy()
    score_bound = np.prod(
        [np.abs(matrix.astype(float)).max(axis=0) for matrix in matrices], axis=0
    ).sum()
    exact_dtype = (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else object
    )
    return [matrix.astype(exact_dtype) for matrix in matrices]
