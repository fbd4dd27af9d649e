"""Detect benchmark contamination in a corpus using spaced seeds, which tolerate word substitutions.

A text overlaps an item if 13 tokens match by position in an aligned window of 17. Tokens are
lowercased runs of letters and digits. A seed is the hash of the tokens selected by a mask, which
skips some positions. ``SEED_MASKS`` guarantees that every overlap shares a seed with its item.

The corpus is scanned once. A Bloom filter of the benchmark's seeds selects the few candidate excerpts,
and only those leave the scan task. Each distinct excerpt is joined to the items on its seeds, and
verified token by token around the hits. The benchmark can be of any size. For a seed shared by many items,
such as one in a question stem, the join key also includes one of the item's nearby rare tokens.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthset.llm.rows import assign_row_ids, text_hash, exclude_by_keys
from hearthset.llm.texts import (
    build_list_array,
    map_texts,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    shared,
    build_struct_array,
)
from hearthset.llm.tokens import Tokens, tokenize_in_chunks
from hearthset.operators.joins import salted_join
from hearthset.workspace import materialize, materialize_with_count

WINDOW_SIZE = 17
MIN_MATCHES = 13

# Positions marked 1 must match, and those marked 0 are wildcards.
SEED_MASKS = ("11111", "111011", "11001011")

# Items with fewer tokens than this use separate masks.
_LONG_ITEM_TOKENS = 10

# Percentage of a short item's tokens that may mismatch, rounded down. This is the most the masks support.
TOLERANCE = 20

# A seed with more occurrences in the benchmark than this is treated as a hot key.
MAX_PLAIN_HOLDERS = 8

# The Bloom filter uses 64 bits per seed up to this limit. Beyond it, more false positives reach the join.
MAX_FILTER_BITS = 2**29

# An excerpt covers the seeds that start in a block of this many tokens, plus one window on each side.
_STRETCH = 64
_PROBE_SHIFTS = (35, 23, 11, 0)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def select_seed_masks(n_tokens: int) -> tuple[str, ...]:
    """Return masks that guarantee a seed hit for any overlap with an item of this length."""
    if n_tokens >= _LONG_ITEM_TOKENS:
        return SEED_MASKS
    return (
        ("1111", "10111", "11011", "11101")
        if n_tokens * TOLERANCE >= 100
        else ("1" * n_tokens,)
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Return one row per overlapping pair of rows from ``docs`` and ``benchmark`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, the item's token counts ``item_tokens`` and ``matched_tokens``,
    and the match's ``start`` and ``end`` code point offsets in the text. An item of any length also matches
    if at most ``tolerance`` percent of its tokens differ, so very short items must match exactly. Exclude items
    short enough to appear in any corpus. Null and empty texts never match. Texts are not truncated, rows with
    null or duplicate ids are processed independently, and extra columns are ignored. If either
    DataFrame is empty, so is the result.
    """
    return _compute_overlaps(docs, benchmark, tolerance)[1].drop("row_id", "text_hash")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the matching ``item_ids`` for each row of ``docs``.

    ``matched_tokens`` is the size of the row's largest overlap, or 0. See ``find_overlaps``.
    """
    scanned, overlaps = _compute_overlaps(docs, benchmark, tolerance)
    by_row = overlaps.groupBy("row_id").agg(
        F.collect_set("item_id").alias("ids"), F.max("matched_tokens").alias("n")
    )
    return (
        scanned.select("row_id", "doc_id")
        .join(by_row, "row_id", "left")
        .selectExpr(
            "doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(array_sort(ids), array()) AS item_ids",
            "bigint(zeroifnull(n)) AS matched_tokens",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: int = TOLERANCE
) -> DataFrame:
    """Drop rows of ``docs`` that overlap an item, keeping all columns. Rows sharing an id are checked separately."""
    return exclude_by_keys(docs, _compute_overlaps(docs, benchmark, tolerance)[1])


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned ``docs`` with row ids assigned, and their overlaps."""
    if not 0 <= tolerance <= TOLERANCE:
        raise ValueError(f"the tolerance is 0 to {TOLERANCE} percent")
    items, _ = assign_row_ids(
        benchmark.select(
            "item_id",
            map_texts(_tokenize_to_hashes, "text", "array<bigint>").alias("item"),
        )
    )
    min_matches = f"int(least({MIN_MATCHES}, size(item) - size(item) * {tolerance}L div 100)) AS needed"
    items = items.filter("size(item) > 0").selectExpr(
        "row_id AS item_row", "item_id", "item", min_matches
    )
    lengths = (
        items.selectExpr(f"least(size(item), {_LONG_ITEM_TOKENS})").distinct().collect()
    )
    masks = (
        sorted({mask for (length,) in lengths for mask in select_seed_masks(length)})
        or SEED_MASKS
    )
    item_seeds = materialize(
        _explode_seeds(items, "item_row", "item", masks).withColumnRenamed(
            "at", "item_at"
        )
    )
    bloom = shared(_build_bloom_filter(item_seeds))
    excerpts_type = (
        "array<struct<tokens: array<bigint>, starts: array<int>, ends: array<int>>>"
    )
    excerpts = map_texts(
        lambda texts: _extract_excerpts(masks, bloom.value, texts),
        "text",
        excerpts_type,
    )
    scanned, _ = assign_row_ids(
        docs.select("doc_id", text_hash(), excerpts.alias("excerpts"))
    )
    doc_excerpts = scanned.selectExpr(
        "row_id", "doc_id", "text_hash", "inline(excerpts)"
    )
    doc_excerpts = doc_excerpts.withColumn(
        "excerpt", F.unhex(F.md5(F.col("tokens").cast("string")))
    )
    deduped = materialize(doc_excerpts.select("excerpt", "tokens").distinct())
    seeds = materialize(_explode_seeds(deduped, "excerpt", "tokens", masks, bloom))
    verified = _verify(
        salted_join(
            _find_candidate_alignments(deduped, seeds, items, item_seeds),
            items,
            ["item_row"],
        ),
        deduped,
    )
    item_positions = "transform(matched, at -> at + shift)"
    overlaps = (
        salted_join(doc_excerpts.drop("tokens"), verified, ["excerpt"])
        .groupBy("row_id", "doc_id", "text_hash", "item_row", "item_id", "item_tokens")
        .agg(
            F.expr(
                f"size(array_distinct(flatten(collect_set({item_positions})))) AS matched_tokens"
            ),
            F.expr("min(starts[matched[0]]) AS start"),
            F.expr("max(ends[element_at(matched, -1)]) AS end"),
        )
    )
    return scanned, overlaps.drop("item_row")


def _find_candidate_alignments(
    excerpts: DataFrame, seeds: DataFrame, items: DataFrame, item_seeds: DataFrame
) -> DataFrame:
    """Return candidate alignments as ``excerpt``, ``item_row`` and the ``shift`` between their token positions.

    Hot seeds use prefix filtering: with at most k mismatches per window, one of any k + 1 tokens must match. So items
    are indexed by the k + 1 rarest tokens of each window around the seed, and excerpts probe with every nearby token.
    """
    hot_seeds, n_hot = materialize_with_count(
        item_seeds.groupBy("seed").count().filter(f"count > {MAX_PLAIN_HOLDERS}")
    )
    if n_hot:
        extended = _extend_seeds(
            salted_join(item_seeds, hot_seeds, ["seed"], "semi"),
            items,
            "item_row",
            "item",
            "item_at",
        )
        extended = materialize(
            extended.selectExpr("item_row", "item_at", "needed", "place", "seed")
        )
        grouped = salted_join(
            extended, extended.groupBy("seed").count(), ["seed"]
        ).groupBy("item_row", "item_at", "needed")
        rarest = f"slice(sort_array(slice(near, first, {WINDOW_SIZE})), 1, least({WINDOW_SIZE}, size(near)) - needed + 1).seed"
        prefixes = f"transform(sequence(1, greatest(1, size(near) - {WINDOW_SIZE - 1})), first -> {rarest})"
        index = grouped.agg(
            F.expr(
                "sort_array(collect_list((place, (count, seed) AS rated))).rated AS near"
            )
        )
        index = index.selectExpr(
            "item_row",
            "item_at",
            f"explode(array_distinct(flatten({prefixes}))) AS seed",
        )
        probes = _extend_seeds(
            salted_join(seeds, hot_seeds, ["seed"], "semi"),
            excerpts,
            "excerpt",
            "tokens",
            "at",
        )
        item_seeds = salted_join(item_seeds, hot_seeds, ["seed"], "anti").unionByName(
            index
        )
        seeds = seeds.union(materialize(probes.select(seeds.columns)))
    hits = salted_join(seeds, item_seeds, ["seed"])
    return materialize(
        hits.selectExpr("excerpt", "item_row", "item_at - at AS shift").distinct()
    )


def _extend_seeds(
    seeds: DataFrame, sequences: DataFrame, key: str, tokens: str, at: str
) -> DataFrame:
    """Emit a row per seed and position within a window of it, rehashing ``seed`` with that token and its offset."""
    positions = f"sequence(greatest(0, {at} - {WINDOW_SIZE - 1}), least(size({tokens}) - 1, {at} + {WINDOW_SIZE - 1}))"
    extended = f"transform({positions}, place -> (place, xxhash64(seed, place - {at}, {tokens}[place])))"
    with_tokens = salted_join(seeds, sequences, [key])
    return with_tokens.selectExpr(
        f"* EXCEPT (seed, {tokens})", f"inline({extended}) AS (place, seed)"
    )


def _verify(alignments: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Keep the alignments that contain an overlap, adding the ``matched`` token positions in the excerpt."""
    shifted_item = f"transform(sequence(shift, shift + {_STRETCH + 2 * WINDOW_SIZE}), at -> get(item, at)) AS facing"
    aligned = alignments.selectExpr(
        "* EXCEPT (item)", "size(item) AS item_tokens", shifted_item
    )
    match_positions = (
        "filter(sequence(0, size(tokens) - 1), at -> tokens[at] = facing[at]) AS equal"
    )
    has_enough_matches = f"get(equal, i + needed - 1) - at < {WINDOW_SIZE}"
    windows = f"transform(equal, (at, i) -> IF({has_enough_matches}, slice(equal, i + 1, needed), NULL))"
    return (
        aligned.join(excerpts, "excerpt")
        .selectExpr("*", match_positions)
        .selectExpr(
            "*", f"array_distinct(flatten(array_compact({windows}))) AS matched"
        )
        .filter("size(matched) > 0")
        .select("excerpt", "item_row", "item_id", "item_tokens", "shift", "matched")
    )


def _compute_seeds(
    tokens: np.ndarray,
    text_indices: np.ndarray,
    masks: Sequence[str],
    bloom: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each seed that lies within one text and passes the filter, sorted by position.

    Without a Bloom filter, the texts are treated as benchmark items and each uses only the masks for its length.
    """
    positions, seeds = [], []
    for mask in masks:
        n_positions = max(0, len(tokens) - len(mask) + 1)
        hashes = np.full(n_positions, int(mask, 2), np.uint64)
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            hashes += tokens[offset : offset + n_positions]
            hashes *= _HASH_MULTIPLIER
        candidates = np.arange(n_positions)
        if bloom is None:
            uses_mask = np.array(
                [
                    mask in select_seed_masks(length)
                    for length in range(_LONG_ITEM_TOKENS + 1)
                ]
            )
            candidates = candidates[
                uses_mask.take(np.bincount(text_indices), mode="clip")[
                    text_indices[candidates]
                ]
            ]
        for shift in _PROBE_SHIFTS if bloom is not None else ():
            bits = (hashes[candidates] >> shift).view(np.int64) & (8 * len(bloom) - 1)
            candidates = candidates[
                (bloom.take(bits >> 3) >> (bits.astype(np.uint8) & 7) & 1).view(bool)
            ]
        candidates = candidates[
            text_indices[candidates] == text_indices[candidates + len(mask) - 1]
        ]
        positions.append(candidates)
        seeds.append(hashes[candidates].view(np.int64))
    order = np.argsort(np.concatenate(positions))
    return np.concatenate(positions)[order], np.concatenate(seeds)[order]


def _explode_seeds(
    rows: DataFrame,
    key: str,
    tokens: str,
    masks: Sequence[str],
    bloom: Broadcast | None = None,
) -> DataFrame:
    """Explode the ``tokens`` column into one row per ``seed``, with the row's ``key`` and the start position ``at``."""

    def compute_seed_lists(token_lists: pa.Array) -> pa.Array:
        sizes = token_lists.value_lengths().to_numpy()
        text_indices = sizes_to_parent_indices(sizes)
        positions, seeds = _compute_seeds(
            token_lists.flatten().to_numpy().view(np.uint64),
            text_indices,
            masks,
            bloom and bloom.value,
        )
        starts = positions - sizes_to_offsets(sizes)[text_indices[positions]]
        return build_list_array(
            build_struct_array(at=starts.astype(np.int32), seed=seeds),
            text_indices[positions],
            len(sizes),
        )

    seed_lists = F.arrow_udf(
        compute_seed_lists, "array<struct<at: int, seed: bigint>>"
    )(tokens)
    return rows.select(key, F.inline_outer(seed_lists)).dropna()


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter as a byte array. The bits are aggregated in Spark, so only the filter is collected."""
    n_bits = min(MAX_FILTER_BITS, 64 << seeds.count().bit_length())
    probes = F.array(
        *(
            F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    bits = seeds.select(F.explode(probes).alias("bit"))
    bitmasks = bits.groupBy(F.expr("bit div 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    bitmasks = bitmasks.toArrow()
    words = np.zeros(n_bits // 64, "<i8")
    words[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return words.view(np.uint8)


def _tokenize_to_hashes(texts: pa.Array) -> pa.Array:
    tokens = Tokens(texts.to_pylist())
    return pa.ListArray.from_arrays(tokens.bounds, tokens.hashes.view(np.int64))


def _extract_excerpts(
    masks: Sequence[str], bloom: np.ndarray, texts: pa.Array
) -> pa.Array:
    parts = [
        _extract_chunk_excerpts(masks, bloom, *chunk)
        for chunk in tokenize_in_chunks(texts.to_pylist(), WINDOW_SIZE)
    ]
    excerpts = pa.concat_arrays([part[0] for part in parts])
    text_indices = np.concatenate([part[1] for part in parts])
    return build_list_array(
        excerpts.take(np.argsort(text_indices)), np.sort(text_indices), len(texts)
    )


def _extract_chunk_excerpts(
    masks: Sequence[str],
    bloom: np.ndarray,
    tokens: Tokens,
    first_text_index: int,
    start: int,
) -> tuple[pa.StructArray, np.ndarray]:
    positions, _ = _compute_seeds(tokens.hashes, tokens.owners, masks, bloom)
    block_starts = np.unique(
        positions - (positions - tokens.bounds[tokens.owners[positions]]) % _STRETCH
    )
    text_indices = tokens.owners[block_starts]
    excerpt_starts = np.maximum(block_starts - WINDOW_SIZE, tokens.bounds[text_indices])
    sizes = (
        np.minimum(
            block_starts + _STRETCH + WINDOW_SIZE, tokens.bounds[text_indices + 1]
        )
        - excerpt_starts
    )
    token_indices = concat_ranges(excerpt_starts, sizes)
    origins = tokens.origins[tokens.owners[token_indices]] - start
    to_lists = partial(pa.ListArray.from_arrays, sizes_to_offsets(sizes))
    excerpts = build_struct_array(
        tokens=to_lists(tokens.hashes[token_indices].view(np.int64)),
        starts=to_lists((tokens.starts[token_indices] - origins).astype(np.int32)),
        ends=to_lists((tokens.ends[token_indices] - origins).astype(np.int32)),
    )
    return excerpts, text_indices + first_text_index
