"""Near-duplicate detection using an exact, tiled comparison of SimHash fingerprints.

The difference in population count (popcount) is a lower bound on the Hamming distance, both for whole
fingerprints and for each bit segment. Fingerprints with equal popcounts in all segments form a cell, which
is split into tiles of bounded size. Tile pairs whose popcounts differ by more than the radius are never
generated; the rest are compared with XOR and popcount. The segment count grows with the number of
fingerprints, so cell size stays roughly constant and cost is almost linear. No pair within the radius is missed.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearthset.llm.rows import (
    assign_row_ids,
    deduplicate_by_keys,
    text_hash,
    exclude_by_keys,
)
from hearthset.llm.texts import (
    map_texts,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from hearthset.llm.words import split_words
from hearthset.operators.graphs import connected_components
from hearthset.operators.joins import salted_join
from hearthset.workspace import materialize, materialize_with_count, ship_package

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

TILE_SIZE = 1024
MIN_CELL_SIZE = 256

_SEED = 42
_MAX_SEGMENTS = 16
_MAX_NEIGHBOUR_CELLS = 600
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute each text's 64-bit SimHash as a long. A bit is set if over half of the shingles' XXH64 hashes have it set.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` words forms
    a single shingle. Nulls and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_words), text, "bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Rows are linked if their Hamming distance is at most ``radius``. ``component_id`` is the smallest ID in the
    row's connected component, and is null only if all IDs in it are null. Texts are never truncated, and null
    and empty texts count as duplicates of each other. Duplicate rows are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    return _assign_representatives(docs, shingle_words, radius).selectExpr(
        "doc_id", "fingerprint", "keeper.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each near-duplicate group, with all its columns.

    Ties are broken by text hash. Among rows with the same ID and text, an arbitrary one is kept.
    """
    rows = _assign_representatives(docs, shingle_words, radius)
    is_representative = F.expr(
        "doc_id <=> keeper.id AND text_hash = keeper.text_hash"
    ).alias("is_kept")
    key_counts = rows.groupBy("doc_id", "text_hash", is_representative).count()
    duplicate_keys, n_kept_keys = materialize_with_count(
        key_counts.filter("count > 1 OR NOT is_kept"), "is_kept"
    )
    unique_docs = exclude_by_keys(docs, duplicate_keys)
    return (
        unique_docs.union(
            deduplicate_by_keys(docs, duplicate_keys.filter("is_kept"), n_kept_keys)
        )
        if n_kept_keys
        else unique_docs
    )


def links(
    fingerprints: DataFrame, n_fingerprints: int, radius: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return edges (``origin``, ``node``) with the same connectivity as all distinct fingerprint pairs within ``radius``."""
    if radius < 0:
        raise ValueError("the radius cannot be negative")

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [
                find_pairs_within_radius(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                for left, right in zip(batch["left"], batch["right"], strict=True)
            ]
            yield pa.record_batch(
                list(_to_star_edges(np.concatenate(pairs, axis=1))), ["origin", "node"]
            )

    ship_package(fingerprints.sparkSession)
    tile_pairs = build_tile_pairs(
        fingerprints, choose_segment_widths(n_fingerprints, radius), radius
    )
    return tile_pairs.mapInArrow(compare_tiles, "origin bigint, node bigint")


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return a 2 x n array of the unequal fingerprint pairs from two tiles within Hamming distance ``radius``."""
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
    return np.stack([left[rows], right[columns]])[:, left[rows] != right[columns]]


def choose_segment_widths(n_fingerprints: int, radius: int) -> list[int]:
    """Return the finest split of 64 bits that keeps a typical cell large enough to be worth comparing."""
    best_widths = [64]
    for n_segments in range(2, _MAX_SEGMENTS + 1):
        widths = [(64 + i) // n_segments for i in range(n_segments)]
        cell_size = n_fingerprints * math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if (
            cell_size < MIN_CELL_SIZE
            or len(_neighbour_cell_offsets(widths, radius)) > _MAX_NEIGHBOUR_CELLS
        ):
            break
        best_widths = widths
    return best_widths


def build_tile_pairs(
    fingerprints: DataFrame, widths: list[int], radius: int
) -> DataFrame:
    """Return the ``left`` and ``right`` fingerprint arrays of every tile pair whose popcounts allow a match."""
    cell = F.lit(0).cast("long")
    remaining_bits = F.col("fingerprint")
    for width in widths:
        cell = cell * (width + radius + 1) + F.bit_count(
            F.shiftleft(remaining_bits, 64 - width)
        )
        remaining_bits = F.shiftright(remaining_bits, width)
    with_cell = fingerprints.select("fingerprint", cell.alias("cell"))
    cells = materialize(
        with_cell.groupBy("cell").agg(F.ceil(F.count("*") / TILE_SIZE).alias("n_tiles"))
    )
    with_tile = salted_join(with_cell, cells, ["cell"]).selectExpr(
        "*", "pmod(xxhash64(fingerprint), n_tiles) AS tile"
    )
    tiles = materialize(
        with_tile.groupBy("cell", "tile").agg(
            F.collect_list("fingerprint").alias("members")
        )
    )
    offsets = F.array(
        *(
            F.lit(offset).cast("long")
            for offset in _neighbour_cell_offsets(widths, radius)
            if offset >= 0
        )
    )
    neighbours = cells.withColumn("offset", F.explode(offsets)).selectExpr(
        "*", "cell + offset AS other_cell"
    )
    # Explode each side's tile IDs only just before its join, so a skewed cell is spread across tasks.
    return (
        neighbours.join(cells.toDF("other_cell", "n_others"), "other_cell")
        .selectExpr("*", "explode(sequence(0, n_tiles - 1)) AS tile")
        .join(tiles.toDF("cell", "tile", "left"), ["cell", "tile"])
        .selectExpr(
            "left",
            "other_cell",
            "explode(sequence(IF(offset = 0, tile, 0), n_others - 1)) AS other_tile",
        )
        .join(
            tiles.toDF("other_cell", "other_tile", "right").hint("shuffle_hash"),
            ["other_cell", "other_tile"],
        )
        .select("left", "right")
    )


def _neighbour_cell_offsets(widths: list[int], radius: int) -> list[int]:
    """Return the ID offsets to all cells whose segment popcounts differ by at most ``radius`` in total."""
    offsets = [(0, radius)]
    for width in widths:
        offsets = [
            (offset * (width + radius + 1) + delta, remaining_radius - abs(delta))
            for offset, remaining_radius in offsets
            for delta in range(
                -min(remaining_radius, width), min(remaining_radius, width) + 1
            )
        ]
    return [offset for offset, _ in offsets]


def _assign_representatives(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's keys, ``fingerprint`` and group representative (``keeper``), comparing only distinct fingerprints."""
    rows, _ = assign_row_ids(
        docs.select(
            "doc_id",
            text_hash(),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    representative = F.expr(
        "min(struct(doc_id IS NULL AS lacks_id, doc_id AS id, text_hash)) AS keeper"
    )
    distinct_fingerprints, n_distinct = materialize_with_count(
        rows.groupBy("fingerprint").agg(representative)
    )
    components = connected_components(
        links(distinct_fingerprints, n_distinct, radius)
    ).selectExpr("node AS fingerprint", "least_node")
    linked = materialize(distinct_fingerprints.join(components, "fingerprint"))
    component_representatives = linked.groupBy("least_node").agg(
        F.min("keeper").alias("keeper")
    )
    merged = salted_join(
        linked.drop("keeper"), component_representatives, ["least_node"]
    ).select("fingerprint", "keeper")
    representatives = (
        distinct_fingerprints.union(merged)
        .groupBy("fingerprint")
        .agg(F.min("keeper").alias("keeper"))
    )
    return salted_join(rows, representatives, ["fingerprint"])


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star graph rooted at its smallest fingerprint."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    parents = np.arange(len(nodes))
    while ((roots := parents[endpoints])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return np.stack([nodes[parents], nodes])[:, nodes[parents] != nodes]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts)
    text_bytes = " ".join(pc.binary_join(words, " ").to_pylist()).encode()
    word_starts = sizes_to_offsets(pc.binary_length(words.values).to_numpy() + 1)
    n_words = words.value_lengths().to_numpy() - 1
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices = sizes_to_parent_indices(n_shingles)
    first_word_indices = concat_ranges(words.offsets.to_numpy()[:-1], n_shingles)
    ends = (
        word_starts[
            first_word_indices + np.minimum(n_words, shingle_words)[text_indices]
        ]
        - 1
    )
    shingles = (
        text_bytes[start:end]
        for start, end in zip(
            memoryview(word_starts[first_word_indices]), memoryview(ends), strict=True
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(text_indices)
    )
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None]).view(np.int64)
    )
