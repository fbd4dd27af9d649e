"""Vectorised word lookups whose cost is independent of the vocabulary size."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_EMPTY_SLOT = np.iinfo(np.int32).max

# Odd multipliers with well-mixed bits.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class WordIndexCache:
    """A direct-mapped cache of indices into ``words``, hashed on each word's length and first and last eight bytes.

    Cache hits are always correct. On a hash collision only the first word can be found, so add the most
    frequent words first. Callers need an exact fallback for cache misses.
    """

    def __init__(self, n_slots: int, words: pa.StringArray | None = None):
        self.words = pa.array([], pa.string())
        self._places = np.full(max(1, n_slots), _EMPTY_SLOT, np.int32)
        if words is not None:
            self.append(words)

    def __reduce__(self):
        return type(self), (len(self._places), self.words)

    def append(self, words: pa.StringArray) -> None:
        """Add words to the end of the list."""
        np.minimum.at(
            self._places,
            self._slots(words),
            len(self.words) + np.arange(len(words), dtype=np.int32),
        )
        self.words = pa.concat_arrays([self.words, words])

    def find(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's index in the list, or -1 on a cache miss."""
        indices = self._places.take(self._slots(words))
        is_hit = pc.equal(
            self.words.take(pa.array(indices, mask=indices == _EMPTY_SLOT)), words
        ).fill_null(False)
        return np.where(is_hit.to_numpy(zero_copy_only=False), indices, -1)

    def _slots(self, words: pa.StringArray) -> np.ndarray:
        if not len(words):
            return np.zeros(0, np.intp)
        data, offsets = get_bytes_and_offsets(words)
        padded = np.pad(data, 8)
        lengths = np.diff(offsets).astype(np.uint64)
        byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        excess_bits = 64 - 8 * np.minimum(lengths, 8)
        parts = (
            byte_windows[offsets[:-1] + 8] << excess_bits,
            byte_windows[offsets[1:]] >> excess_bits,
            lengths,
        )
        hashes = sum(
            (part ^ part >> 32) * multiplier
            for part, multiplier in zip(parts, _HASH_MULTIPLIERS, strict=True)
        )
        return ((hashes >> 32) * len(self._places) >> 32).view(np.intp)


def get_bytes_and_offsets(
    values: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy views of the array's data buffer and offsets, including the final end offset."""
    _, offsets, data = values.buffers()
    return np.frombuffer(data, np.uint8), np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    )
