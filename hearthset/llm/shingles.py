"""Build word shingle sets from texts and find the shingles shared between sets.

Each shingle is represented by a 64-bit hash, and each set by a 128-bit digest. For two texts of 10,000 words,
the probability that a hash collision changes their overlap by one is below 10**-11.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from hearthset.llm.rows import text_hash
from hearthset.llm.texts import (
    LARGE_CHUNK_BYTES,
    build_list_array,
    map_texts,
    sizes_to_offsets,
    sizes_to_parent_indices,
    build_struct_array,
)
from hearthset.llm.words import dictionary_encode_words
from hearthset.workspace import materialize, temporary

# Approximate number of hashes a task holds in memory at a time, on either side of the shuffle.
HASHES_AT_ONCE = 2**20

_CHUNK_BYTES = LARGE_CHUNK_BYTES // 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BUCKET_SCHEMA = "bucket long, first_row long, marks binary, holders binary"
_COUNTS_SCHEMA = "sender long, hashes binary, counts binary"

# Sentinel row offset for a hash that occurs in multiple rows of a block. Real offsets are always smaller.
_MULTIPLE_ROWS_SENTINEL = np.iinfo(np.uint16).max


def build_shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return a struct of each text's ``shingles`` (distinct, sorted 8-byte hashes) and their ``digest``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` words forms
    a single shingle. Nulls and texts without words have no shingles.
    """

    def build_sets(texts: pa.Array) -> pa.Array:
        hashes, bounds = _hash_shingles(texts, shingle_words)
        return build_struct_array(
            digest=_compute_digests(hashes, bounds), shingles=_pack_runs(hashes, bounds)
        )

    return map_texts(build_sets, text, "digest binary, shingles binary", _CHUNK_BYTES)


def sort_shingles_by_frequency(shingle_sets: DataFrame, n_hashes: int) -> DataFrame:
    """Return each set's ``digest``, ``size`` and the shingles ``shared`` with other sets, in ascending frequency.

    The sets come from ``build_shingle_set``, contain about ``n_hashes`` shingles in total, and are hash-partitioned
    into blocks. Counts are pre-aggregated per block, summed per hash bucket and cogrouped back with the blocks,
    so even a shingle that occurs in every set needs only one entry per block.
    """
    n_blocks = 2 * n_hashes // HASHES_AT_ONCE + 1
    blocks = shingle_sets.withColumn(
        "block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks))
    ).groupBy("block")
    partial_counts = blocks.applyInArrow(
        lambda block: _count_block_hashes(block, n_blocks),
        f"bucket long, {_COUNTS_SCHEMA}",
    )
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        _count_shared_hashes, _COUNTS_SCHEMA
    )
    cogrouped = blocks.cogroup(global_counts.groupBy("sender"))
    return cogrouped.applyInArrow(
        _sort_shared_shingles, "digest binary, size long, shared array<long>"
    )


def prefilter_documents(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Materialize ``doc_id``, ``text_hash``, ``digest``, ``n_shingles`` and ``may_link`` for each row of ``docs``.

    A set cannot match another if more than ``100 - percent`` percent of its shingles are exclusive to its row, since
    its rarest-first prefix then contains only exclusive shingles. For most texts, the low end of the hash range has
    enough of them to establish this, so only those hashes are shuffled, at six bytes each. If the check is inconclusive,
    or truncated hashes collide, ``may_link`` stays true: the prefilter saves work without false negatives.
    """
    max_hash = np.uint64(min(2**64 - 1, 2**64 * 2 * (100 - percent) // 100))

    def build_sketches(texts: pa.Array) -> pa.Array:
        hashes, bounds = _hash_shingles(texts, shingle_words)
        low_indices = np.flatnonzero(hashes <= max_hash)
        low_hashes = _pack_runs(
            hashes[low_indices], np.searchsorted(low_indices, bounds)
        )
        return build_struct_array(
            digest=_compute_digests(hashes, bounds),
            n_shingles=np.diff(bounds),
            low=low_hashes,
        )

    sketch = map_texts(
        build_sketches,
        "text",
        "digest binary, n_shingles long, low binary",
        _CHUNK_BYTES,
    ).alias("sketch")
    rows = docs.select("doc_id", text_hash(), sketch).select(
        "doc_id", "text_hash", "sketch.*"
    )
    with temporary(rows.withColumn("row_id", F.monotonically_increasing_id())) as rows:
        n_hashes = (rows.agg(F.sum("n_shingles")).first()[0] or 0) * (
            int(max_hash) / 2**64
        )
        n_buckets = math.ceil(n_hashes / HASHES_AT_ONCE) or 1
        block_size = HASHES_AT_ONCE
        bucketed = rows.select("row_id", "low").mapInArrow(
            lambda batches: (
                _bucket_hashes(*block, n_buckets)
                for block in _iter_row_blocks(batches, block_size)
            ),
            _HASH_BUCKET_SCHEMA,
        )
        partial_counts = bucketed.groupBy("bucket").applyInArrow(
            _count_exclusive_hashes, "first_row long, holders binary, counts binary"
        )
        exclusive_counts = partial_counts.groupBy("first_row").applyInArrow(
            _sum_exclusive_counts, "row_id long, n_own long"
        )
        may_link = f"n_shingles > 0 AND 100 * coalesce(n_own, 0) <= {100 - percent} * n_shingles AS may_link"
        with_counts = rows.join(exclusive_counts.hint("shuffle_hash"), "row_id", "left")
        return materialize(
            with_counts.selectExpr(
                "doc_id", "text_hash", "digest", "n_shingles", may_link
            )
        )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(hashes, bounds)``, where text i's distinct, sorted shingle hashes are ``hashes[bounds[i]:bounds[i + 1]]``."""
    words = dictionary_encode_words(texts)
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    ).take(words.numbers)
    n_words = np.diff(words.bounds) - 1
    ends = words.bounds[1:] - 1
    # Pad short texts to one full shingle by repeating the trailing empty word.
    n_padding = np.maximum(shingle_words - n_words, 0)
    word_hashes = np.insert(word_hashes, np.repeat(ends, n_padding), word_hashes[-1])
    hashes = word_hashes[: len(word_hashes) - shingle_words + 1].copy()
    for offset in range(1, shingle_words):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    starts = sizes_to_offsets(n_words + n_padding + 1)
    sizes = np.maximum(n_words - shingle_words + 1, n_words > 0)
    is_shingle = np.zeros(len(hashes), bool)
    for start, size in zip(starts[:-1].tolist(), sizes.tolist(), strict=True):
        hashes[start : start + size].sort()
        is_shingle[start : start + size] = True
    is_run_start = _flag_run_starts(hashes)
    is_run_start[starts[:-1]] = True
    distinct_indices = np.flatnonzero(is_shingle & is_run_start)
    return hashes[distinct_indices], np.searchsorted(distinct_indices, starts)


def _compute_digests(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [
            xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(bounds.tolist())
        ],
        pa.binary(),
    )


def _iter_row_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (base row ID, hashes, row offset of each hash) for each block of rows with nearby IDs."""
    base_row_id, hashes, row_offsets = None, [], []
    for batch in batches:
        range_ids, batch_row_offsets = np.divmod(
            batch["row_id"].to_numpy(), _MULTIPLE_ROWS_SENTINEL
        )
        for start, end in pairwise(
            [*np.flatnonzero(_flag_run_starts(range_ids)), len(batch)]
        ):
            if hashes and (
                range_ids[start] * _MULTIPLE_ROWS_SENTINEL != base_row_id
                or sum(map(len, hashes)) >= block_size
            ):
                yield base_row_id, np.concatenate(hashes), np.concatenate(row_offsets)
                hashes, row_offsets = [], []
            base_row_id = range_ids[start] * _MULTIPLE_ROWS_SENTINEL
            values, parent_indices = _unpack_runs(batch["low"][start:end], np.uint64)
            hashes.append(values)
            row_offsets.append(
                batch_row_offsets[start:end].astype(np.uint16)[parent_indices]
            )
    if hashes:
        yield base_row_id, np.concatenate(hashes), np.concatenate(row_offsets)


def _bucket_hashes(
    base_row_id: int, hashes: np.ndarray, row_offsets: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Return one row per bucket, with its hashes truncated to 32 bits and deduplicated within the block."""
    keys = ((hashes >> 32) % np.uint64(n_buckets) << 32) | (hashes & 0xFFFFFFFF)
    order = np.argsort(keys)
    run_starts = np.flatnonzero(_flag_run_starts(keys[order]))
    row_offsets = np.where(
        np.diff(run_starts, append=len(keys)) == 1,
        row_offsets[order[run_starts]],
        np.uint16(_MULTIPLE_ROWS_SENTINEL),
    )
    keys = keys[order[run_starts]]
    bucket_starts = np.flatnonzero(_flag_run_starts(keys >> 32))
    bounds = np.append(bucket_starts, len(keys))
    columns = [
        (keys[bucket_starts] >> 32).astype(np.int64),
        np.full(len(bucket_starts), base_row_id),
    ]
    columns += [
        _pack_runs(keys.astype(np.uint32), bounds),
        _pack_runs(row_offsets, bounds),
    ]
    return pa.record_batch(columns, ["bucket", "first_row", "marks", "holders"])


def _count_exclusive_hashes(packets: pa.Table) -> pa.Table:
    """Count the hashes in a bucket that are exclusive to each row, packed into one output row per ``first_row``."""
    hashes, parent_indices = _unpack_runs(packets["marks"].combine_chunks(), np.uint32)
    row_offsets, _ = _unpack_runs(packets["holders"].combine_chunks(), np.uint16)
    order = np.argsort(hashes)
    run_starts = np.flatnonzero(_flag_run_starts(hashes[order]))
    exclusive_indices = order[run_starts[np.diff(run_starts, append=len(hashes)) == 1]]
    exclusive_indices = exclusive_indices[
        row_offsets[exclusive_indices] != _MULTIPLE_ROWS_SENTINEL
    ]
    row_ids = (
        packets["first_row"].to_numpy()[parent_indices[exclusive_indices]]
        + row_offsets[exclusive_indices]
    )
    row_ids, counts = np.unique(row_ids, return_counts=True)
    range_ids, row_offsets = np.divmod(row_ids, _MULTIPLE_ROWS_SENTINEL)
    range_starts = np.flatnonzero(_flag_run_starts(range_ids))
    bounds = np.append(range_starts, len(range_ids))
    columns = [
        _pack_runs(row_offsets.astype(np.uint16), bounds),
        _pack_runs(counts.astype(np.uint32), bounds),
    ]
    return pa.table(
        [range_ids[range_starts] * _MULTIPLE_ROWS_SENTINEL, *columns],
        ["first_row", "holders", "counts"],
    )


def _sum_exclusive_counts(answers: pa.Table) -> pa.Table:
    row_offsets, _ = _unpack_runs(answers["holders"].combine_chunks(), np.uint16)
    totals = np.bincount(
        row_offsets, _unpack_runs(answers["counts"].combine_chunks(), np.uint32)[0]
    ).astype(np.int64)
    return pa.table(
        {
            "row_id": answers["first_row"][0].as_py() + np.flatnonzero(totals),
            "n_own": totals[totals > 0],
        }
    )


def _count_block_hashes(block: pa.Table, n_buckets: int) -> pa.Table:
    """Count the sets in a block that contain each hash, returning one row per bucket (hash range)."""
    hashes, counts = np.unique(
        _unpack_runs(block["shingles"].combine_chunks(), np.uint64)[0],
        return_counts=True,
    )
    buckets = ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
    bucket_starts = np.flatnonzero(_flag_run_starts(buckets))
    bounds = np.append(bucket_starts, len(hashes))
    block_ids = np.full(len(bucket_starts), block["block"][0].as_py())
    columns = [
        buckets[bucket_starts],
        block_ids,
        _pack_runs(hashes, bounds),
        _pack_runs(counts.astype(np.uint32), bounds),
    ]
    return pa.table(columns, ["bucket", "sender", "hashes", "counts"])


def _count_shared_hashes(bucket: pa.Table) -> pa.Table:
    """For each source block (``sender``), return its hashes that occur in multiple sets and their global counts."""
    hashes, parent_indices = _unpack_runs(bucket["hashes"].combine_chunks(), np.uint64)
    hash_ids = np.unique(hashes, return_inverse=True)[1]
    totals = np.bincount(
        hash_ids, _unpack_runs(bucket["counts"].combine_chunks(), np.uint32)[0]
    )[hash_ids]
    shared_indices = np.flatnonzero(totals > 1)
    bounds = np.searchsorted(parent_indices[shared_indices], np.arange(len(bucket) + 1))
    totals = totals[shared_indices].clip(max=2**32 - 1)
    columns = [
        bucket["sender"],
        _pack_runs(hashes[shared_indices], bounds),
        _pack_runs(totals.astype(np.uint32), bounds),
    ]
    return pa.table(columns, ["sender", "hashes", "counts"])


def _sort_shared_shingles(block: pa.Table, answers: pa.Table) -> pa.Table:
    hashes, parent_indices = _unpack_runs(block["shingles"].combine_chunks(), np.int64)
    shared_hashes, _ = _unpack_runs(answers["hashes"].combine_chunks(), np.int64)
    shared_hashes = shared_hashes[
        np.lexsort(
            [
                shared_hashes,
                _unpack_runs(answers["counts"].combine_chunks(), np.uint32)[0],
            ]
        )
    ]
    ranks = pc.index_in(hashes, pa.array(shared_hashes)).fill_null(-1).to_numpy()
    sort_keys = np.sort((parent_indices << 32 | ranks)[ranks >= 0])
    sorted_shingles = build_list_array(
        shared_hashes[sort_keys & 0xFFFFFFFF], sort_keys >> 32, len(block)
    )
    return pa.table(
        {
            "digest": block["digest"],
            "size": np.bincount(parent_indices, minlength=len(block)),
            "shared": sorted_shingles,
        }
    )


def _flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _pack_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each run of ``values`` into a binary value, which Spark transfers much faster than an array."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def _unpack_runs(runs: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``_pack_runs`` into flat values of dtype ``kind`` and the run index of each value."""
    sizes = pc.binary_length(runs).to_numpy() // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(runs.to_pylist()), kind), sizes_to_parent_indices(
        sizes
    )
