"""Helpers for applying vectorised functions to a text column in chunks of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthset.session import set_defaults
from hearthset.workspace import ship_package

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18

# For workloads that benefit from repeated words within a chunk.
LARGE_CHUNK_BYTES = 2**22

# Cap the batch size: a task holds several off-heap copies of a batch, and the default 10,000 rows can be large.
_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(LARGE_CHUNK_BYTES)}


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``text`` in an Arrow UDF. It must return one result per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, _iter_chunks(batches, chunk_bytes))

    _configure_session(SparkSession.active())
    return F.arrow_udf(process_batches, result_type)(sanitize_text(text))


def map_text_partitions(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    df: DataFrame,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of ``text`` chunks and return the resulting rows."""
    _configure_session(df.sparkSession)
    return df.select(sanitize_text("text").alias("text")).mapInArrow(
        lambda batches: func(
            _iter_chunks((batch["text"] for batch in batches), chunk_bytes)
        ),
        schema,
    )


def map_row_partitions(
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    df: DataFrame,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_text_partitions``, but each chunk is a record batch containing all columns."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(batch.slice, *_cuts(batch["text"], chunk_bytes))

    _configure_session(df.sparkSession)
    return df.withColumn("text", sanitize_text("text")).mapInArrow(
        lambda batches: func(split_batches(batches)), schema
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def shared(model: object) -> Broadcast:
    """Broadcast a bounded-size model so each Python worker loads it once and reuses its caches across tasks."""
    return SparkSession.active().sparkContext.broadcast(model)


def _configure_session(spark: SparkSession) -> None:
    ship_package(spark)
    set_defaults(spark, _BATCH_DEFAULTS)


def _iter_chunks(batches: Iterable[pa.Array], chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield slices of about ``chunk_bytes``. Texts are never split, so peak memory depends on the longest text."""
    for texts in batches:
        yield from map(texts.slice, *_cuts(texts, chunk_bytes))
        pa.default_memory_pool().release_unused()


def _cuts(texts: pa.Array, chunk_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and row count of each chunk."""
    chunk_ids = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // chunk_bytes
    return np.unique(chunk_ids, return_index=True, return_counts=True)[1:]


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield ``(index, text)`` for each text containing a match. Uses Arrow, which is many times faster than ``re``."""
    for index in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
        yield index, texts[index].as_py()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def build_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into lists by ``parent_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)), values
    )


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
