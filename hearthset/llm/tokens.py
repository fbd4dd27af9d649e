"""Vectorised word tokenisation and case-insensitive hashing for chunks of texts."""

import sys
from collections.abc import Iterator, Sequence
from functools import cache, cached_property

import numpy as np

from hearthset.llm.texts import sizes_to_offsets, sizes_to_parent_indices

SEPARATOR, DIGIT, LOWER, UPPER, IDEOGRAPH = range(5)

# Code points of kana and Han characters, which are written without spaces.
_CJK_RANGES = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x32000))

# The arrays for this many characters use about 10 MB.
PIECE_LENGTH = 2**18

_HASH_BASE = 0x9E3779B97F4A7C15


class Tokens:
    """Tokenised texts, where a token is a run of letters and digits or a single ideograph.

    ``starts`` and ``ends`` are offsets into ``codes``, the code points of all texts joined and padded with newlines.
    Text i starts at offset ``origins[i]`` and contains the tokens in ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.kinds = _char_class_table().take(self.codes)
        self.origins = 1 + sizes_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        in_token = self.kinds != SEPARATOR
        is_word_char = in_token & (self.kinds != IDEOGRAPH)
        is_boundary = ~(is_word_char[:-1] & is_word_char[1:])
        self.starts = np.flatnonzero(is_boundary & in_token[1:]) + 1
        self.ends = np.flatnonzero(is_boundary & in_token[:-1]) + 1
        self.bounds = np.searchsorted(self.starts, self.origins)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return sizes_to_parent_indices(np.diff(self.bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each token."""
        return self.hash_ranges(self.starts, self.ends)

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return unsigned 64-bit hashes of lowercased ranges of ``codes``, in constant time per range."""
        prefix_sums, shifts = self._polynomial
        hashes = (
            (prefix_sums[ends] - prefix_sums[starts])
            * shifts[starts]
            * np.uint64(pow(_HASH_BASE, -len(self.codes), 2**64))
        )
        for _ in range(2):
            hashes = (hashes ^ (hashes >> 32)) * np.uint64(_HASH_BASE)
        return hashes ^ (hashes >> 32)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums for the polynomial rolling hash, and the powers that make range hashes position-independent."""
        powers = np.cumprod(np.full(len(self.codes), _HASH_BASE, np.uint64))
        return (
            np.cumulative_sum(
                powers * _lowercase_table().take(self.codes), include_initial=True
            ),
            powers[::-1],
        )


def tokenize_in_chunks(
    texts: Sequence[str], overlap: int = 0
) -> Iterator[tuple[Tokens, int, int]]:
    """Tokenise ``texts``, splitting very long ones at token boundaries into chunks that share ``overlap`` tokens.

    Yields each chunk's tokens, the offset to add to its ``owners``, and the offset to add to positions in its texts.
    """
    yield Tokens([text if len(text) <= PIECE_LENGTH else "" for text in texts]), 0, 0
    for text_index, text in enumerate(texts):
        start, length = 0, PIECE_LENGTH
        while start + length < len(text):
            starts = Tokens([text[start : start + length]]).starts - 1
            if len(starts) < 2 * overlap + 2:
                length *= 2
                continue
            yield Tokens([text[start : start + starts[-1]]]), text_index, start
            start = start + starts[-1 - overlap]
            length = PIECE_LENGTH
        if len(text) > PIECE_LENGTH:
            yield Tokens([text[start:]]), text_index, start


def find_sorted_indices(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``sorted_hashes``, or -1 if it is not found."""
    if len(sorted_hashes) == 0:
        return np.full(len(hashes), -1)
    indices = np.searchsorted(sorted_hashes, hashes)
    return np.where(sorted_hashes.take(indices, mode="clip") == hashes, indices, -1)


@cache
def _char_class_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_classes = np.full(len(characters), SEPARATOR, np.uint8)
    char_classes[np.strings.isalpha(characters)] = LOWER
    char_classes[np.strings.isupper(characters)] = UPPER
    char_classes[np.strings.isdecimal(characters)] = DIGIT
    for start, end in _CJK_RANGES:
        char_classes[start:end] = IDEOGRAPH
    return char_classes


@cache
def _lowercase_table() -> np.ndarray:
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(_char_class_table() == UPPER)
    codes[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return codes
