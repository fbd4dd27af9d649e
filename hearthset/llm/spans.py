"""Shared schema, summary columns and masking for text spans detected by a scan."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class Span(NamedTuple):
    """The code point range ``[start, end)``. ``score`` is set for model predictions and None for pattern matches."""

    kind: str
    start: int
    end: int
    score: float | None = None


SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

_ARROW_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, preserving the input order of ties."""
    return sorted(spans, key=lambda span: span.start)


def spans_to_arrow(spans: Sequence[Sequence[Span]]) -> pa.ListArray:
    """Convert per-text span lists to an Arrow array matching ``SPANS_TYPE``."""
    return pa.array(spans, pa.list_(_ARROW_SPAN_TYPE))


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each of the sorted ``spans`` with a tag such as ``<EMAIL>``, merging overlaps under the first tag."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def mask_texts(texts: pa.Array, spans: Sequence[Sequence[Span]]) -> pa.Array:
    """Return the masked texts, with null for texts without spans to avoid sending most texts back to the JVM."""
    pairs = zip(texts, spans, strict=True)
    return pa.array(
        [
            mask_spans(text.as_py(), matches) if matches else None
            for text, matches in pairs
        ],
        pa.string(),
    )


def digest(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return summary columns for comparing two scans without exposing the matched text.

    ``n_<kind>`` is the span count for each of the ``base_kinds``, ``spans`` lists all spans as ``kind:start:end``,
    and ``base_sha256`` is the hash of that list filtered to the base kinds.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialise(array: Column) -> Column:
        return F.array_join(
            F.transform(
                array, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    return [
        *counts,
        F.sha2(serialise(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialise(spans).alias("spans"),
    ]
