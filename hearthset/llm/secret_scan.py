"""Detect credentials with regex patterns and by testing long strings for randomness.

Random strings have uniform p-values, while those of identifiers and paths concentrate near 0, increasingly
so with length. A first pass therefore builds a corpus-wide p-value histogram, stratified by encoding and
length. In each stratum, the upper half estimates the number of random strings (Storey, 2002), and the
excess in the lower half estimates the number of non-random ones. A stratum's threshold is the lowest that
keeps the estimated fraction of non-random findings within the false discovery rate. Wordlike strings are
reported only if their stratum is shown to be mostly random. Only the strings' hashes are shuffled.

Texts are never truncated, duplicate rows get identical results, no other column is read,
and empty input produces empty output.
"""

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthset.llm.randomness import infer_encoding, compute_randomness_p_values
from hearthset.llm.spans import SPANS_TYPE, Span, sort_spans, mask_texts, spans_to_arrow
from hearthset.llm.texts import map_texts, map_text_partitions, iter_matching_texts

# Maps each credential kind to its regex and the minimum length of the "value" capture group.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 18),
    "hex": (r"(?P<value>[0-9a-f]{16,})", 16),
}

# Length of the shortest secret that any of the patterns accepts.
MIN_LENGTH = 12

# Letter-only strings shorter than this may be ordinary words.
_BEYOND_WORDS = 32
_MIN_WORDLIKE_KEYS = 20
_MAX_WORDLIKE_THRESHOLD = 0.05

# Candidate reporting thresholds for a stratum. Strings with a p-value below the first are never reported.
P_VALUE_THRESHOLDS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5)

# A secret may be a whole token, or a substring delimited by characters outside its alphabet.
_CANDIDATE_PATTERN = re.compile(f"[A-Za-z0-9+/_-]{{{MIN_LENGTH},}}")
_ENCODING_PATTERNS = [
    re.compile(f"[A-Za-z0-9{symbols}]{{{MIN_LENGTH},}}") for symbols in ("", "+/", "_-")
]

_CHUNK_BYTES = 2**20


class Stratum(NamedTuple):
    """A group of strings with the same encoding whose lengths differ by less than a factor of sqrt(2)."""

    encoding: str
    length_class: int

    @property
    def is_wordlike(self) -> bool:
        """Whether these strings could be words, so a p-value alone is not enough to flag one as a secret."""
        return self.encoding == "letters" and self.length_class < 2 * math.log2(
            _BEYOND_WORDS
        )


def fit_thresholds(
    docs: DataFrame, false_discovery_rate: float = 0.05
) -> dict[Stratum, float]:
    """Return the minimum p-value to report for each stratum found in ``text``, or infinity to report nothing.

    Only distinct strings are counted, and only the excess beyond two standard errors is considered,
    so neither a heavily duplicated string nor noise in a small sample distorts the estimate.
    """

    def score_candidates(chunks: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        for texts in chunks:
            rows = [
                {
                    **stratum._asdict(),
                    "level": bisect_right(P_VALUE_THRESHOLDS, span.score) - 1,
                    "value": string,
                }
                for _, stratum, span, string in _find_random_strings(texts)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    schema = "encoding string, length_class bigint, level bigint, value string"
    by_level = map_text_partitions(
        score_candidates, docs, schema, _CHUNK_BYTES
    ).groupBy(*Stratum._fields, "level")
    counts = defaultdict(lambda: np.zeros(len(P_VALUE_THRESHOLDS)))
    for *stratum, level, n in by_level.agg(
        F.count_distinct(F.xxhash64("value"))
    ).collect():
        counts[Stratum(*stratum)][: level + 1] += n
    return {
        stratum: _find_lowest_threshold(stratum, tail_counts, false_discovery_rate)
        for stratum, tail_counts in counts.items()
    }


def find_secrets(
    thresholds: Mapping[Stratum, float], text: Column | str = "text"
) -> Column:
    """Return each text's secret spans, sorted by start and then kind. Null and empty texts have no spans.

    Each of the ``PATTERNS`` is applied independently, giving leftmost, non-overlapping matches. Spans of kind
    ``random`` use their p-value as the score and may overlap spans of other kinds. A stratum missing from
    ``thresholds`` defaults to the lowest candidate threshold, or is not reported if it is wordlike.
    """
    return map_texts(
        lambda texts: spans_to_arrow(scan(texts, thresholds)),
        text,
        SPANS_TYPE,
        _CHUNK_BYTES,
    )


def mask_secrets(
    thresholds: Mapping[Stratum, float], text: Column | str = "text"
) -> Column:
    """Replace detected secrets with tags. Nulls and texts without secrets are returned unchanged."""
    masked = map_texts(
        lambda texts: mask_texts(texts, scan(texts, thresholds)),
        text,
        "string",
        _CHUNK_BYTES,
    )
    return F.coalesce(masked, text)


def find_credential_spans(texts: pa.Array, kinds: Iterable[str]) -> list[list[Span]]:
    """Return each text's matches for the given ``kinds`` of ``PATTERNS``, grouped by kind."""
    spans = [[] for _ in range(len(texts))]
    for kind in kinds:
        pattern, min_length = PATTERNS[kind]
        for text_index, text in iter_matching_texts(texts, pattern):
            matches = re.finditer(pattern, text, re.ASCII)
            spans[text_index] += [
                Span(kind, *match.span())
                for match in matches
                if len(match["value"]) >= min_length
            ]
    return spans


def scan(texts: pa.Array, thresholds: Mapping[Stratum, float]) -> list[list[Span]]:
    """Return the secret spans for a chunk of texts, as described in ``find_secrets``."""
    spans = find_credential_spans(texts, PATTERNS)
    for text_index, stratum, span, _ in _find_random_strings(texts):
        if span.score >= thresholds.get(
            stratum, math.inf if stratum.is_wordlike else P_VALUE_THRESHOLDS[0]
        ):
            spans[text_index].append(span)
    return [sort_spans(text_spans) for text_spans in spans]


def _find_lowest_threshold(
    stratum: Stratum, tail_counts: np.ndarray, false_discovery_rate: float
) -> float:
    """Return the lowest threshold that meets the false discovery rate, or infinity to report nothing.

    ``tail_counts`` counts the strings at or above each threshold. The last threshold has no excess by construction.
    """
    n_random = (
        tail_counts[-1]
        * (1 - np.array(P_VALUE_THRESHOLDS))
        / (1 - P_VALUE_THRESHOLDS[-1])
    )
    if stratum.is_wordlike:
        is_eligible = (tail_counts - n_random <= false_discovery_rate * tail_counts) & (
            tail_counts >= _MIN_WORDLIKE_KEYS
        )
        threshold = P_VALUE_THRESHOLDS[np.argmax(is_eligible)]
        return (
            threshold
            if is_eligible.any() and threshold <= _MAX_WORDLIKE_THRESHOLD
            else math.inf
        )
    excess = tail_counts - n_random - 2 * np.sqrt(tail_counts)
    return P_VALUE_THRESHOLDS[np.argmax(excess <= false_discovery_rate * tail_counts)]


def _find_random_strings(texts: pa.Array) -> Iterator[tuple[int, Stratum, Span, str]]:
    """Yield (text index, stratum, span, string) for matches that meet the lowest threshold; if nested, only the outermost."""
    by_encoding = defaultdict(dict)
    for text_index, text in iter_matching_texts(texts, _CANDIDATE_PATTERN.pattern):
        for candidate in _CANDIDATE_PATTERN.finditer(text):
            for pattern in (
                _ENCODING_PATTERNS[:1] if candidate[0].isalnum() else _ENCODING_PATTERNS
            ):
                for match in pattern.finditer(text, *candidate.span()):
                    by_encoding[infer_encoding(match[0])][
                        text_index, match.start(), -match.end()
                    ] = match[0]
    findings = []
    for encoding, strings in by_encoding.items():
        scored = zip(
            strings.items(),
            compute_randomness_p_values(list(strings.values()), encoding),
            strict=True,
        )
        findings += [
            (*position, encoding, string, p_value)
            for (position, string), p_value in scored
            if p_value >= P_VALUE_THRESHOLDS[0]
        ]
    last_span_end = Counter()
    for text_index, start, _, encoding, string, p_value in sorted(findings):
        if start + len(string) > last_span_end[text_index]:
            last_span_end[text_index] = start + len(string)
            stratum = Stratum(encoding, int(2 * math.log2(len(string))))
            yield text_index, stratum, Span(
                "random", start, last_span_end[text_index], float(p_value)
            ), string
