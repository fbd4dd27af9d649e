"""Detect and mask PII with regex patterns and a skip-chain conditional random field (CRF).

The CRF labels each token based on its shape, its neighbours and the regex matches. Skip edges link
repeated mentions of a capitalised word or number within a text, so a name recognised in one context
is also detected at its other occurrences. Tagging requires no shuffle.

Rows are processed independently: texts are never truncated, duplicate rows get identical results, only
the text column is read, and empty input gives empty output. Very long texts are tagged in blocks with
cross-block skip edges, which yields the same spans; memory usage then scales with the longest word
and the number of distinct mentions.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthset.llm.pii_examples import GIVEN_NAMES, generate_synthetic_examples
from hearthset.llm.pii_patterns import PII_KINDS, find_pattern_spans
from hearthset.llm.rows import sample_distinct
from hearthset.llm.secret_scan import find_credential_spans
from hearthset.llm.skip_chain import SWEEPS, Block, Graph, SkipChainCRF
from hearthset.llm.spans import SPANS_TYPE, Span, sort_spans, mask_texts, spans_to_arrow
from hearthset.llm.texts import map_texts, concat_ranges, sanitize_text, shared
from hearthset.llm.tokens import (
    DIGIT,
    IDEOGRAPH,
    UPPER,
    Tokens,
    tokenize_in_chunks,
    find_sorted_indices,
)

LABELS = (None, *PII_KINDS, "name")

# A run of same-label tokens is reported only if the per-label minimum number of tokens reach this probability.
MIN_PROBABILITY = 0.9
_MIN_CONFIDENT_TOKENS = {"email": 4, "ip": 4, "card": 1, "phone": 2, "name": 1}

# Known token separators. Two extra types cover all other separators and text boundaries.
_SEPARATORS = (
    " ",
    ". ",
    ", ",
    ": ",
    ".",
    ",",
    "-",
    "@",
    "(",
    ")",
    " (",
    ") ",
    " [",
    "] ",
    " <",
    " +",
    "\n",
    ",\n",
    ".\n",
)
_OTHER_GAP = len(_SEPARATORS)
_EDGE = len(_SEPARATORS) + 1
_N_SEPARATOR_TYPES = len(_SEPARATORS) + 2
_WITHIN_PHRASE = np.array(
    [sep not in (". ", ", ") and "\n" not in sep for sep in _SEPARATORS]
    + [False, False]
)

# Token shapes: lowercase, capitalised, all caps, mixed, ideograph, adjacent repeat, or a digit-count bin for numbers.
_DIGIT_COUNT_BINS = np.array([1, 2, 3, 4, 5, 7, 9, 13, 20])
_CAPITALISED, _CAPITALS, _MIXED, _IDEOGRAPH, _STUTTER, _ONE_DIGIT = range(1, 7)
_N_SHAPES = _ONE_DIGIT + len(_DIGIT_COUNT_BINS)

# A word must appear in this many examples to get its own weights, which keeps the model from memorising names.
_MIN_EXAMPLES_PER_WORD = 20
_MAX_VOCABULARY_SIZE = 500

_EXAMPLES_PER_BATCH = 64
_EPOCHS = 4

# Tagging a text of this many characters at once uses about 80 MB. Tagging in blocks is several times slower.
MAX_UNSPLIT_TEXT_LENGTH = 2**20

# Features depend on at most four tokens on either side, and each sweep propagates them one token further.
_BLOCK_MARGIN = 4 + SWEEPS


class _TaggedTokens(NamedTuple):
    """Labelled tokens outside the regex matches. ``numbers`` holds their indices in the full token sequence."""

    numbers: np.ndarray
    labels: np.ndarray
    probabilities: np.ndarray
    continues_phrase: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Tagger:
    """CRF tagger over token features. ``words`` is the vocabulary, as sorted word hashes."""

    def __init__(self, words: np.ndarray):
        self._words = words
        n_features = sum(
            cardinality
            for _, cardinality in self._templates(Tokens([]), *np.zeros((2, 0), int))
        )
        self.field = SkipChainCRF(n_features, len(LABELS), discounts_repeats=True)

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans for each text in a batch. See ``find_pii``."""
        strings = texts.to_pylist()
        spans = find_pattern_spans(texts)
        short_indices = [
            i for i, text in enumerate(strings) if len(text) <= MAX_UNSPLIT_TEXT_LENGTH
        ]
        tokens = Tokens([strings[i] for i in short_indices])
        regex_labels = _label_tokens(tokens, [spans[i] for i in short_indices])
        for text_index, span in _extract_confident_spans(
            _select_tagged_tokens(
                tokens,
                self.field.marginals(self.graph(tokens, regex_labels)),
                regex_labels == 0,
            )
        ):
            spans[short_indices[text_index]].append(span)
        for text, text_spans in zip(strings, spans, strict=True):
            if len(text) > MAX_UNSPLIT_TEXT_LENGTH:
                text_spans += [
                    span
                    for _, span in _extract_confident_spans(
                        _LongText(self, text, text_spans).tagged()
                    )
                ]
        return [sort_spans(text_spans) for text_spans in spans]

    def graph(self, tokens: Tokens, regex_labels: np.ndarray) -> Graph:
        """Build the CRF features and edges for ``tokens``, given their labels from the regex matches."""
        shape, (mentions, groups) = _compute_token_shapes(
            tokens
        ), _find_repeated_mentions(tokens)
        has_capitalised_form = np.bincount(groups, shape[mentions] == _CAPITALISED) > 0
        return self.linked_graph(
            tokens, shape, regex_labels, mentions, groups, has_capitalised_form
        )

    def linked_graph(
        self,
        tokens: Tokens,
        shape: np.ndarray,
        regex_labels: np.ndarray,
        mentions: np.ndarray,
        groups: np.ndarray,
        has_capitalised_form: np.ndarray,
    ) -> Graph:
        """Build the CRF graph from precomputed mention groups.

        An all-caps word is treated as capitalised, not as an abbreviation, if its group has a capitalised mention.
        """
        shape[
            mentions[has_capitalised_form[groups] & (shape[mentions] == _CAPITALS)]
        ] = _CAPITALISED
        features, offset = [], 0
        for values, cardinality in self._templates(tokens, shape, regex_labels):
            features.append(values + offset)
            offset += cardinality
        return Graph(
            np.stack(features),
            np.flatnonzero(np.diff(tokens.owners, prepend=-1)),
            mentions,
            groups,
        )

    def _templates(
        self, tokens: Tokens, shape: np.ndarray, regex_labels: np.ndarray
    ) -> list[tuple[np.ndarray, int]]:
        """Return each feature template's per-token values and cardinality. Features never cross text boundaries."""
        sep = _classify_separators(tokens)
        n_words = len(self._words) + 1
        word = find_sorted_indices(self._words, tokens.hashes) + 1
        next_sep = np.roll(sep, -1)
        has_previous = sep != _EDGE
        has_next = next_sep != _EDGE
        previous_word = np.roll(word, 1) * has_previous
        next_word = np.roll(word, -1) * has_next
        sep_shape = sep * _N_SHAPES + shape
        # Cross word features with the token's shape, since context means different things for names, numbers, etc.
        shape_offset = np.minimum(shape, _ONE_DIGIT) * n_words
        n_shape_words = (_ONE_DIGIT + 1) * n_words
        is_name_start = (
            (shape == _CAPITALISED)
            & (np.roll(shape, -1) == _CAPITALISED)
            & (next_sep == _SEPARATORS.index(" "))
        )
        is_name_start[is_name_start] = (
            find_sorted_indices(_given_name_hashes(), tokens.hashes[is_name_start]) >= 0
        )
        return [
            (is_name_start + 2 * np.roll(is_name_start, 1), 4),
            (regex_labels, len(LABELS)),
            (
                np.roll(regex_labels, -1) * has_next * _N_SEPARATOR_TYPES + next_sep,
                len(LABELS) * _N_SEPARATOR_TYPES,
            ),
            (shape, _N_SHAPES),
            (
                sep_shape * _N_SEPARATOR_TYPES + next_sep,
                _N_SEPARATOR_TYPES**2 * _N_SHAPES,
            ),
            (
                sep_shape * _N_SHAPES + np.roll(shape, 1) * has_previous,
                _N_SEPARATOR_TYPES * _N_SHAPES**2,
            ),
            (
                np.roll(sep_shape, -1) * has_next * _N_SHAPES + shape,
                _N_SEPARATOR_TYPES * _N_SHAPES**2,
            ),
            (shape_offset + word, n_shape_words),
            (
                (shape_offset + previous_word) * _N_SEPARATOR_TYPES + sep,
                n_shape_words * _N_SEPARATOR_TYPES,
            ),
            (
                shape_offset + np.roll(previous_word, 1) * _WITHIN_PHRASE[sep],
                n_shape_words,
            ),
            (shape_offset + next_word, n_shape_words),
            (
                shape_offset + np.roll(next_word, -1) * _WITHIN_PHRASE[next_sep],
                n_shape_words,
            ),
        ]


class _LongText:
    """A long text split into overlapping blocks, which are rebuilt on every iteration."""

    def __init__(self, tagger: Tagger, text: str, matches: Sequence[Span]):
        self._tagger = tagger
        self._text = text
        self._matches = _spans_to_array([matches], [0])
        self._cuts = [
            (start, start + len(tokens.codes) - 2)
            for tokens, _, start in tokenize_in_chunks([text], 2 * _BLOCK_MARGIN)
        ]
        stems, counts = [], []
        for tokens, _, _, is_core in self._pieces():
            mentions, hashes = _find_mentions(tokens)
            unique_stems, inverse = np.unique_inverse(hashes[is_core[mentions]])
            is_capitalised = (
                _compute_token_shapes(tokens)[mentions[is_core[mentions]]]
                == _CAPITALISED
            )
            stems.append(unique_stems)
            counts.append(
                np.stack([np.bincount(inverse), np.bincount(inverse, is_capitalised)])
                .clip(max=2)
                .astype(np.uint8)
            )
        unique_stems, inverse = np.unique_inverse(np.concatenate(stems))
        n_mentions, n_capitalised = (
            np.bincount(inverse, count) for count in np.hstack(counts)
        )
        self._stems = unique_stems[n_mentions > 1]
        self._has_plain_form = n_capitalised[n_mentions > 1] > 0

    def __iter__(self) -> Iterator[Block]:
        for tokens, char_offset, token_offset, is_core in self._pieces():
            mentions, hashes = _find_mentions(tokens)
            groups = find_sorted_indices(self._stems, hashes)
            links = mentions[groups >= 0], groups[groups >= 0], self._has_plain_form
            graph = self._tagger.linked_graph(
                tokens,
                _compute_token_shapes(tokens),
                self._matched(tokens, char_offset),
                *links,
            )
            yield Block(graph, token_offset, is_core)

    def tagged(self) -> _TaggedTokens:
        parts = []
        block_marginals = self._tagger.field.marginals_by_block(self, len(self._stems))
        for marginals, (tokens, char_offset, token_offset, is_core) in zip(
            block_marginals, self._pieces(), strict=True
        ):
            part = _select_tagged_tokens(
                tokens, marginals, is_core & (self._matched(tokens, char_offset) == 0)
            )
            shifted = {
                "numbers": part.numbers + token_offset,
                "starts": part.starts + char_offset,
                "ends": part.ends + char_offset,
            }
            parts.append(part._replace(**shifted))
        return _TaggedTokens(*map(np.concatenate, zip(*parts, strict=True)))

    def _pieces(self) -> Iterator[tuple[Tokens, int, int, np.ndarray]]:
        """Yield each block's tokens, character offset, token offset and mask of core (non-margin) tokens."""
        token_offset = 0
        for start, end in self._cuts:
            if start == end:
                continue
            tokens = Tokens([self._text[start:end]])
            is_core = np.zeros(len(tokens), bool)
            is_core[
                _BLOCK_MARGIN if start else 0 : (
                    -_BLOCK_MARGIN if end < len(self._text) else None
                )
            ] = True
            yield tokens, start, token_offset, is_core
            token_offset += len(tokens) - 2 * _BLOCK_MARGIN

    def _matched(self, tokens: Tokens, char_offset: int) -> np.ndarray:
        starts, ends, span_labels = self._matches
        shift = tokens.origins[0] - char_offset
        return _label_overlapping_tokens(
            tokens, starts + shift, ends + shift, span_labels
        )


def find_pii(tagger: Tagger, text: Column | str = "text") -> Column:
    """Return each text's PII spans, sorted by start offset and then kind. Null or empty texts have no spans.

    All regex matches are kept. Outside them, the CRF adds spans of kind ``name``,
    ``likely_phone``, etc., scored by their mean token probability.
    """
    broadcast_tagger = shared(tagger)
    return map_texts(
        lambda texts: spans_to_arrow(broadcast_tagger.value.spans(texts)),
        text,
        SPANS_TYPE,
    )


def mask_pii(
    tagger: Tagger, text: Column | str = "text", secret_kinds: Sequence[str] = ()
) -> Column:
    """Replace PII spans with tags such as ``<EMAIL>``. Nulls and texts without spans are unchanged.

    Matches of the secret scanner's patterns for ``secret_kinds`` are masked in the same pass.
    """
    broadcast_tagger = shared(tagger)

    def mask_batch(texts: pa.Array) -> pa.Array:
        spans_by_text = zip(
            find_credential_spans(texts, secret_kinds),
            broadcast_tagger.value.spans(texts),
            strict=True,
        )
        return mask_texts(
            texts,
            [
                sort_spans(secret_spans + pii_spans)
                for secret_spans, pii_spans in spans_by_text
            ],
        )

    return F.coalesce(map_texts(mask_batch, text, "string"), text)


def train_weakly_supervised_tagger(
    docs: DataFrame, n_examples: int = 3200, passage_length: int = 500
) -> Tagger:
    """Train a tagger on ``n_examples`` corpus passages, labelled by regex and augmented with synthetic PII.

    At most ``n_examples`` passages of ``passage_length`` characters are collected to the driver.
    """
    sample = sample_distinct(
        docs.select(sanitize_text("text").alias("text")), n_examples
    )
    start = F.pmod(
        F.hash("text"), F.greatest(F.lit(1), F.length("text") - passage_length)
    )
    passages = sorted(
        passage
        for (passage,) in sample.select(
            F.substring("text", start + 1, passage_length)
        ).collect()
    )
    return train(generate_synthetic_examples(passages, n_examples))


def train(examples: Iterable[tuple[str, Sequence[Span]]]) -> Tagger:
    """Train a tagger on (text, spans) pairs with span kinds from ``LABELS``. Regex matches also serve as labels."""
    batches, words = [], [np.zeros(0, np.uint64)]
    for batch in batched(examples, _EXAMPLES_PER_BATCH):
        texts, annotated_spans = zip(*batch, strict=True)
        tokens = Tokens(texts)
        regex_labels = _label_tokens(tokens, find_pattern_spans(pa.array(texts)))
        labels = _label_tokens(tokens, annotated_spans) * (
            _compute_token_shapes(tokens) != _STUTTER
        )
        batches.append(
            (tokens, regex_labels, np.where(regex_labels > 0, regex_labels, labels))
        )
        words += [
            np.unique(token_hashes)
            for token_hashes in np.split(tokens.hashes, tokens.bounds[1:-1])
        ]
    words, counts = np.unique(np.concatenate(words), return_counts=True)
    most_frequent = np.argsort(-counts, kind="stable")[:_MAX_VOCABULARY_SIZE]
    tagger = Tagger(
        np.sort(words[most_frequent[counts[most_frequent] >= _MIN_EXAMPLES_PER_WORD]])
    )
    tagger.field.fit(
        [
            (tagger.graph(tokens, regex_labels), labels)
            for tokens, regex_labels, labels in batches
        ],
        _EPOCHS,
    )
    return tagger


def _select_tagged_tokens(
    tokens: Tokens, marginals: np.ndarray, is_candidate: np.ndarray
) -> _TaggedTokens:
    """Select the candidate tokens that have a PII label with a marginal probability above 0.5."""
    token_indices, labels = np.nonzero(((marginals[1:] > 0.5) & is_candidate).T)
    text_indices = tokens.owners[token_indices]
    starts, ends = (
        offsets[token_indices] - tokens.origins[text_indices]
        for offsets in (tokens.starts, tokens.ends)
    )
    continues_phrase = _WITHIN_PHRASE[_classify_separators(tokens)[token_indices]]
    return _TaggedTokens(
        token_indices,
        labels + 1,
        marginals[labels + 1, token_indices],
        continues_phrase,
        text_indices,
        starts,
        ends,
    )


def _extract_confident_spans(tagged: _TaggedTokens) -> Iterator[tuple[int, Span]]:
    """Yield (text index, span) for each same-label run within a phrase that meets the confidence threshold."""
    continues_run = (
        (np.diff(tagged.numbers) == 1)
        & (np.diff(tagged.labels) == 0)
        & tagged.continues_phrase[1:]
    )
    for run in filter(
        len,
        np.split(np.arange(len(tagged.numbers)), np.flatnonzero(~continues_run) + 1),
    ):
        kind = LABELS[tagged.labels[run[0]]]
        probabilities = tagged.probabilities[run]
        if (
            np.count_nonzero(probabilities >= MIN_PROBABILITY)
            >= _MIN_CONFIDENT_TOKENS[kind]
        ):
            start = int(tagged.starts[run[0]])
            end = int(tagged.ends[run[-1]])
            kind = f"likely_{kind}" if kind in PII_KINDS else kind
            yield tagged.owners[run[0]], Span(
                kind, start, end, float(probabilities.mean())
            )


def _label_tokens(tokens: Tokens, spans: Sequence[Sequence[Span]]) -> np.ndarray:
    """Assign each token the label of an overlapping span, or 0 if there is none."""
    return _label_overlapping_tokens(tokens, *_spans_to_array(spans, tokens.origins))


def _spans_to_array(
    spans: Sequence[Sequence[Span]], text_offsets: Sequence[int]
) -> np.ndarray:
    """Convert spans to a (3, n) array of starts, ends and labels, with positions shifted by ``text_offsets``."""
    shifted_spans = [
        (offset + span.start, offset + span.end, LABELS.index(span.kind))
        for offset, text_spans in zip(text_offsets, spans)
        for span in text_spans
    ]
    return np.array(shifted_spans, np.int64).reshape(-1, 3).T


def _label_overlapping_tokens(
    tokens: Tokens, starts: np.ndarray, ends: np.ndarray, span_labels: np.ndarray
) -> np.ndarray:
    first_token_indices = tokens.ends.searchsorted(starts, "right")
    token_counts = tokens.starts.searchsorted(ends) - first_token_indices
    labels = np.zeros(len(tokens), np.int64)
    labels[concat_ranges(first_token_indices, token_counts)] = np.repeat(
        span_labels, token_counts
    )
    return labels


def _compute_token_shapes(tokens: Tokens) -> np.ndarray:
    first_kind = tokens.kinds[tokens.starts]
    last_kind = tokens.kinds[tokens.ends - 1]
    shapes = (first_kind == UPPER) * np.where(
        last_kind == UPPER, _CAPITALS, _CAPITALISED
    )
    shapes[(first_kind == DIGIT) != (last_kind == DIGIT)] = _MIXED
    shapes[first_kind == IDEOGRAPH] = _IDEOGRAPH
    shapes[_flag_adjacent_repeats(tokens)] = _STUTTER
    numeric_indices = np.flatnonzero((first_kind == DIGIT) & (last_kind == DIGIT))
    n_digits = tokens.ends[numeric_indices] - tokens.starts[numeric_indices]
    shapes[numeric_indices] = _ONE_DIGIT + _DIGIT_COUNT_BINS[1:].searchsorted(
        n_digits, "right"
    )
    return shapes


def _classify_separators(tokens: Tokens) -> np.ndarray:
    """Return the type of the separator preceding each token."""
    widths = tokens.starts - np.roll(tokens.ends, 1)
    preceding_codes = [
        np.minimum(tokens.codes[tokens.starts - lag], 127) for lag in (2, 1)
    ]
    separator_types = _build_separator_table().take(
        preceding_codes[0] * (widths == 2) * 128 + preceding_codes[1]
    )
    separator_types[widths > 2] = _OTHER_GAP
    separator_types[tokens.bounds[tokens.bounds < len(tokens)]] = _EDGE
    return separator_types


@cache
def _given_name_hashes() -> np.ndarray:
    return np.sort(Tokens(GIVEN_NAMES).hashes)


@cache
def _build_separator_table() -> np.ndarray:
    table = np.full((128, 128), _OTHER_GAP)
    for i, sep in enumerate(_SEPARATORS):
        table[tuple(sep.rjust(2, "\0").encode())] = i
    return table


def _find_mentions(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the token indices of capitalised words and numbers, with hashes that ignore case and a trailing s."""
    first_kind = tokens.kinds[tokens.starts]
    mentions = np.flatnonzero(
        ((first_kind == UPPER) | (first_kind == DIGIT))
        & ~_flag_adjacent_repeats(tokens)
    )
    ends = tokens.ends[mentions]
    return mentions, tokens.hash_ranges(
        tokens.starts[mentions], ends - np.isin(tokens.codes[ends - 1], list(b"sS"))
    )


def _find_repeated_mentions(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the token indices and group ids of mentions that occur more than once in the same text."""
    mentions, stems = _find_mentions(tokens)
    unique_stems = np.unique_all(stems + tokens.owners[mentions].astype(np.uint64))
    is_repeated = unique_stems.counts[unique_stems.inverse_indices] > 1
    return (
        mentions[is_repeated],
        np.unique_inverse(unique_stems.inverse_indices[is_repeated]).inverse_indices,
    )


def _flag_adjacent_repeats(tokens: Tokens) -> np.ndarray:
    """Flag tokens that belong to a word or bigram occurring twice in a row."""
    word_keys = tokens.hashes + tokens.owners.astype(np.uint64)
    is_repeated = np.zeros(len(tokens), bool)
    lag2_matches = word_keys[2:] == word_keys[:-2]
    for length, is_repeat_start in (
        (2, word_keys[1:] == word_keys[:-1]),
        (4, lag2_matches[1:] & lag2_matches[:-1]),
    ):
        is_repeated[np.flatnonzero(is_repeat_start)[:, None] + np.arange(length)] = True
    return is_repeated
