"""Exact top-k BM25 ranking that groups documents by matched terms and prunes groups by their score upper bound.

A document's presence mask has one bit for each query term it contains. Its score is bounded by the sum of the
maximum contributions of those terms. Distinct masks are therefore processed by descending upper bound, and a
query stops scanning an index segment once the next bound falls below its current k-th best score.

Segments are partitioned into shards and queries into blocks, and each (block, shard) pair goes to a task. This
spreads a frequent term across all shards, and only k rows per query and shard are merged. Scores are integers,
so they do not depend on partitioning.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthset.llm.postings import (
    DOC_INDEX_DTYPE,
    build_index,
    extract_terms,
    unpack_postings,
)
from hearthset.llm.texts import sizes_to_offsets, sizes_to_parent_indices, concat_ranges
from hearthset.operators.joins import salted_join
from hearthset.workspace import materialize, ship_package

# A query vocabulary of up to this many bytes is broadcast, to avoid building postings for other terms.
MAX_VOCABULARY_BYTES = 2**21

SHARD_BYTES = 2**24
BLOCK_TERMS = 2**18

# Masks are built this many terms at a time. The rest of the 64 bits hold the group id from earlier terms.
_MASK_BITS = 64 - np.iinfo(DOC_INDEX_DTYPE).bits
_INITIAL_BATCH_SIZE = 32
_MAX_LOOKUPS = 2**20
_EMPTY_RESULTS = np.zeros((2, 0), np.int64)


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: k1 (term frequency saturation) in tenths, and b (length normalization) in hundredths."""

    saturation: int = 8
    length_share: int = 90


def search(
    items: DataFrame, docs: DataFrame, k: int = 10, scoring: BM25Params = BM25Params()
) -> DataFrame:
    """Return ``item_id``, 1-based ``rank``, ``doc_id`` and ``score`` for each item's top k documents scoring above 0.

    With N documents that have terms, L terms in total, document length n and document frequency df, each distinct
    query term with term frequency tf adds ``w * (10**9 * tf // (1000 * tf + saturation * m))``, where
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m = 100 - length_share + length_share * n * N // L``.

    Texts are not truncated; null and empty texts never match on either side. Ties break by ascending ``doc_id``,
    nulls last. Duplicate documents are counted and returned separately. Rows of ``items`` with the same ``item_id``
    (including null) form one query. Extra columns are ignored, and the result is empty if either input is empty.
    """
    terms = _extract_query_terms(items)
    vocabulary = terms.select("term").distinct()
    n_bytes = vocabulary.agg(F.sum(F.octet_length("term") + 4)).first()[0] or 0
    term_filter = (
        vocabulary.toArrow()["term"].combine_chunks()
        if n_bytes <= MAX_VOCABULARY_BYTES
        else None
    )
    return _rank_documents(
        terms, materialize(build_index(docs, term_filter)), k, scoring
    )


def search_index(
    items: DataFrame, index: DataFrame, k: int = 10, scoring: BM25Params = BM25Params()
) -> DataFrame:
    """Run ``search`` against a stored ``build_index`` result, or a union of several."""
    return _rank_documents(_extract_query_terms(items), index, k, scoring)


class Segment:
    """One row of the index, with each posting's impact: its score contribution per unit of term weight."""

    def __init__(
        self, row: pa.StructScalar, n_documents: int, n_terms: int, scoring: BM25Params
    ):
        self.size, self.n_scored = len(row["doc_ids"]), 0
        self._places, term_freqs = unpack_postings(row)
        lengths = row["lengths"].values.to_numpy().astype(object)
        relative_lengths = (
            scoring.length_share * n_documents * lengths // max(1, n_terms)
        ).astype(np.int64)
        length_norms = scoring.saturation * (
            100 - scoring.length_share + relative_lengths
        )
        self._impacts = (
            10**9 * term_freqs // (1000 * term_freqs + length_norms[self._places])
        )
        self._n_holders = row["n_holders"].values.to_numpy()
        self._starts = sizes_to_offsets(self._n_holders)[:-1]
        self._highest = np.maximum.reduceat(self._impacts, self._starts)
        self._keys = sizes_to_parent_indices(self._n_holders) * self.size + self._places

    def groups(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group documents by presence mask; return each document's group id and each group's score upper bound."""
        group_ids = np.zeros(self.size, np.int64)
        upper_bounds = np.zeros(1, np.int64)
        for start in range(0, len(terms), _MASK_BITS):
            term_batch = terms[start : start + _MASK_BITS]
            doc_freqs = self._n_holders[term_batch]
            masks = group_ids.astype(np.uint64) << _MASK_BITS
            bits = np.repeat(
                1 << np.arange(len(term_batch), dtype=np.uint64), doc_freqs
            )
            # No bit is set twice, so addition is equivalent to bitwise OR, and much faster.
            np.add.at(
                masks,
                self._places[concat_ranges(self._starts[term_batch], doc_freqs)],
                bits,
            )
            unique_masks, group_ids = np.unique(masks, return_inverse=True)
            has_term = np.unpackbits(
                unique_masks.view(np.uint8).reshape(-1, 8),
                axis=1,
                count=len(term_batch),
                bitorder="little",
            )
            max_term_scores = (
                weights[start : start + _MASK_BITS] * self._highest[term_batch]
            )
            upper_bounds = (
                upper_bounds[unique_masks >> _MASK_BITS] + has_term @ max_term_scores
            )
        return group_ids, upper_bounds

    def scores(
        self, terms: np.ndarray, weights: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for the documents at ``doc_indices``."""
        self.n_scored += len(doc_indices)
        lookup_keys = terms[:, None] * self.size + doc_indices
        positions = np.searchsorted(self._keys, lookup_keys).clip(
            max=len(self._keys) - 1
        )
        return weights @ np.where(
            self._keys[positions] == lookup_keys, self._impacts[positions], 0
        )

    def improve(
        self,
        best: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        ties: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Merge this segment into a query's top k, ``best``: scores in row 0, tie-breakers from ``ties`` in row 1."""
        group_ids, upper_bounds = self.groups(terms, weights)
        candidates = np.flatnonzero(
            upper_bounds[group_ids] >= _top_k_threshold(best, k)
        )
        candidates = candidates[np.argsort(-upper_bounds[group_ids[candidates]])]
        batch_size = _INITIAL_BATCH_SIZE
        while len(candidates) and upper_bounds[
            group_ids[candidates[0]]
        ] >= _top_k_threshold(best, k):
            batch = np.sort(candidates[:batch_size])
            candidates = candidates[batch_size:]
            scored = np.stack([self.scores(terms, weights, batch), ties[batch]])
            best = np.hstack([best, scored[:, scored[0] >= _top_k_threshold(best, k)]])
            best = best[:, np.lexsort([best[1], -best[0]])[:k]]
            batch_size = min(2 * batch_size, _MAX_LOOKUPS // len(terms) + 1)
        return best


def _top_k_threshold(best: np.ndarray, k: int) -> int:
    """Return the minimum score a document needs to be a top-k candidate."""
    return best[0, -1] if best.shape[1] == k else 1


def _extract_query_terms(items: DataFrame) -> DataFrame:
    return materialize(
        items.select(
            F.col("item_id").cast("long"), F.explode(extract_terms()).alias("term")
        ).distinct()
    )


def _rank_documents(
    terms: DataFrame, index: DataFrame, k: int, scoring: BM25Params
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index.sparkSession
    n_documents, n_terms, n_bytes, n_segments = index.selectExpr(
        "coalesce(sum(size(array_remove(lengths, 0L))), 0)",
        "coalesce(sum(aggregate(lengths, 0L, (total, n) -> total + n)), 0)",
        "coalesce(sum(aggregate(n_holders, 16L * size(lengths), (total, n) -> total + 20 + 4 * n)), 0)",
        "count(*)",
    ).first()
    n_tasks = spark.sparkContext.defaultParallelism
    n_shards = max(1, math.ceil(n_bytes / SHARD_BYTES), min(n_segments, 2 * n_tasks))
    n_blocks = max(1, math.ceil(terms.count() / BLOCK_TERMS))
    queries = (
        _weight_query_terms(terms, index, n_documents)
        .repartition(n_tasks, "item_id")
        .selectExpr(
            "*",
            f"int(pmod(xxhash64(item_id), {n_blocks})) AS block",
            f"explode(sequence(0, {n_shards - 1})) AS shard",
        )
    )
    segments = index.selectExpr(
        "struct(doc_ids, lengths, terms, n_holders, places, counts) AS segment",
        f"explode(sequence(0, {n_blocks - 1})) AS block",
        f"int(pmod(xxhash64(segment_id), {n_shards})) AS shard",
    )
    ship_package(spark)
    shard_top_k = (
        queries.groupBy("block", "shard")
        .cogroup(segments.groupBy("block", "shard"))
        .applyInArrow(
            lambda block, shard: _search_shard(
                block,
                shard["segment"].combine_chunks(),
                k,
                n_documents,
                n_terms,
                scoring,
            ),
            "item_id long, doc_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
    )
    return shard_top_k.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= k
    )


def _weight_query_terms(
    terms: DataFrame, index: DataFrame, n_documents: int
) -> DataFrame:
    """Return each ``item_id`` with the ``terms`` that can contribute to a score, and their IDF ``weights``."""
    segment_doc_freqs = index.selectExpr(
        "inline(arrays_zip(terms, n_holders)) AS (term, n)"
    )
    idf = F.expr(
        f"floor(1000 * ln({2 * n_documents + 2}D / double(2 * sum(n) + 1))) AS weight"
    )
    weights = segment_doc_freqs.groupBy("term").agg(idf).filter("weight > 0")
    pairs = (
        salted_join(terms, weights, ["term"])
        .groupBy("item_id")
        .agg(F.expr("collect_list((term, weight)) AS pairs"))
    )
    return pairs.selectExpr("item_id", "pairs.term AS terms", "pairs.weight AS weights")


def _search_shard(
    queries: pa.Table,
    segments: pa.StructArray,
    k: int,
    n_documents: int,
    n_terms: int,
    scoring: BM25Params,
) -> pa.Table:
    terms = pc.list_flatten(queries["terms"]).combine_chunks().dictionary_encode()
    weights = pc.list_flatten(queries["weights"]).to_numpy()
    offsets = sizes_to_offsets(pc.list_value_length(queries["terms"]).to_numpy())
    doc_ids = segments.field("doc_ids").flatten()
    doc_id_order = pc.sort_indices(doc_ids).to_numpy()
    tie_breakers = np.argsort(doc_id_order)
    best = [_EMPTY_RESULTS] * len(queries)
    for row in segments:
        segment = Segment(row, n_documents, n_terms, scoring)
        term_ids = (
            pc.index_in(terms.dictionary, row["terms"].values)
            .fill_null(-1)
            .cast(pa.int64())
        )
        term_ids = term_ids.take(terms.indices).to_numpy()
        for query in range(len(queries)):
            matched = offsets[query] + np.flatnonzero(
                term_ids[offsets[query] : offsets[query + 1]] >= 0
            )
            best[query] = segment.improve(
                best[query], term_ids[matched], weights[matched], tie_breakers, k
            )
        tie_breakers = tie_breakers[segment.size :]
    scores, doc_id_ranks = np.hstack([_EMPTY_RESULTS, *best])
    item_ids = queries["item_id"].take(
        sizes_to_parent_indices(np.array([hits.shape[1] for hits in best], np.int64))
    )
    return pa.table(
        [item_ids, doc_ids.take(doc_id_order[doc_id_ranks]), scores],
        ["item_id", "doc_id", "score"],
    )
