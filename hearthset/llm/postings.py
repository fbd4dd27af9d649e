"""An inverted index split into size-bounded segments, each built locally within an input partition.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthset.llm.texts import (
    LARGE_CHUNK_BYTES,
    map_row_partitions,
    sizes_to_offsets,
    sizes_to_parent_indices,
    sanitize_text,
    shared,
)

# A segment stores document ids and lengths (in terms), terms and their document frequencies, and packed postings
# grouped by term: segment-local document indices (places) and term frequencies (counts).
SEGMENT_SCHEMA = """doc_ids array<long>, lengths array<long>, terms array<string>, n_holders array<long>,
    places binary, counts binary"""
DOC_INDEX_DTYPE = np.uint16

SEGMENT_DOCUMENTS = 2**16
POSTINGS_PER_SEGMENT = 2**20

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class _Postings(NamedTuple):
    """Postings for a batch: term ``terms[numbers[i]]`` occurs ``counts[i]`` times in document ``places[i]``."""

    doc_ids: pa.Array
    lengths: np.ndarray
    terms: pa.Array
    numbers: np.ndarray
    places: np.ndarray
    counts: np.ndarray


def extract_terms(text: Column | str = "text") -> Column:
    """Extract a text's terms in order, keeping duplicates. A null text gives an empty array."""
    lowercased = F.translate(
        sanitize_text(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0)


def build_index(docs: DataFrame, vocabulary: pa.Array | None = None) -> DataFrame:
    """Build an inverted index with one row per segment of consecutive documents.

    Rows follow ``SEGMENT_SCHEMA`` plus a ``segment_id``. Write the result to storage to reuse it across searches.
    If given, ``vocabulary`` is broadcast and only its terms are indexed; document lengths still count all terms.
    """
    broadcast_vocabulary = shared(vocabulary)
    max_documents = SEGMENT_DOCUMENTS
    max_postings = POSTINGS_PER_SEGMENT

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_documents, n_postings = [], 0, 0
        for batch in batches:
            for start in range(0, len(batch), max_documents):
                postings = _build_postings(
                    batch.slice(start, max_documents), broadcast_vocabulary.value
                )
                if (
                    n_documents + len(postings.doc_ids) > max_documents
                    or n_postings >= max_postings
                ):
                    yield _build_segment(buffer)
                    buffer, n_documents, n_postings = [], 0, 0
                buffer.append(postings)
                n_documents = n_documents + len(postings.doc_ids)
                n_postings = n_postings + len(postings.places)
        if buffer:
            yield _build_segment(buffer)

    segments = map_row_partitions(
        index_partition,
        docs.select(F.col("doc_id").cast("long"), "text"),
        SEGMENT_SCHEMA,
        LARGE_CHUNK_BYTES // 4,
    )
    return segments.withColumn("segment_id", F.monotonically_increasing_id())


def unpack_postings(segment: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Decode a segment's document indices (``places``) and term frequencies (``counts``)."""
    doc_indices = np.frombuffer(segment["places"].as_buffer(), DOC_INDEX_DTYPE)
    term_freqs = segment["counts"].as_buffer()
    itemsize = len(term_freqs) // len(doc_indices) if len(doc_indices) else 1
    return doc_indices.astype(np.int64), np.frombuffer(
        term_freqs, f"u{itemsize}"
    ).astype(np.int64)


def _build_postings(docs: pa.RecordBatch, vocabulary: pa.Array | None) -> _Postings:
    texts = docs["text"].cast(pa.binary()).to_pylist()
    tokens = pc.ascii_split_whitespace(
        pa.array([text.translate(_TERM_TRANSLATION_TABLE) for text in texts]).view(
            pa.string()
        )
    )
    encoded = tokens.values.dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    doc_indices = sizes_to_parent_indices(tokens.value_lengths().to_numpy())
    # Leading or trailing whitespace produces empty tokens, which are not terms.
    is_term = pc.binary_length(encoded.dictionary).to_numpy() > 0
    doc_lengths = np.bincount(doc_indices[is_term[term_ids]], minlength=len(docs))
    if vocabulary is not None:
        is_term &= pc.is_in(encoded.dictionary, vocabulary).to_numpy(
            zero_copy_only=False
        )
    valid_indices = np.flatnonzero(is_term[term_ids])
    term_doc_keys, term_freqs = np.unique(
        (np.cumsum(is_term) - 1)[term_ids[valid_indices]] * len(docs)
        + doc_indices[valid_indices],
        return_counts=True,
    )
    # Copy the ids, since a slice would keep the whole batch of texts in memory.
    doc_ids = docs["doc_id"].take(np.arange(len(docs)))
    return _Postings(
        doc_ids,
        doc_lengths,
        encoded.dictionary.filter(is_term),
        *np.divmod(term_doc_keys, len(docs)),
        term_freqs,
    )


def _build_segment(postings_batches: list[_Postings]) -> pa.RecordBatch:
    doc_ids, doc_lengths, terms, term_ids, doc_indices, term_freqs = zip(
        *postings_batches, strict=True
    )
    merged_terms = pa.concat_arrays(terms).dictionary_encode()
    term_ids = merged_terms.indices.to_numpy()[_concat_indices(term_ids, terms)]
    doc_indices = _concat_indices(doc_indices, doc_ids)
    order = np.argsort(term_ids, kind="stable")
    term_freqs = np.concatenate(term_freqs)
    list_values = [
        pa.concat_arrays(doc_ids),
        np.concatenate(doc_lengths),
        merged_terms.dictionary,
        np.bincount(term_ids),
    ]
    packed_values = [
        doc_indices[order].astype(DOC_INDEX_DTYPE),
        term_freqs[order].astype(np.min_scalar_type(term_freqs.max(initial=0))),
    ]
    columns = [
        pa.ListArray.from_arrays([0, len(values)], values) for values in list_values
    ]
    columns += [pa.array([values.tobytes()]) for values in packed_values]
    return pa.record_batch(
        columns, ["doc_ids", "lengths", "terms", "n_holders", "places", "counts"]
    )


def _concat_indices(
    indices: tuple[np.ndarray, ...], arrays: tuple[pa.Array, ...]
) -> np.ndarray:
    """Convert per-array indices to indices into the concatenation of ``arrays``."""
    offsets = sizes_to_offsets(np.array([len(array) for array in arrays]))[:-1]
    return np.concatenate(
        [
            local_indices + offset
            for local_indices, offset in zip(indices, offsets, strict=True)
        ]
    )
