"""Word splitting and subword tokenization for language models."""

import base64
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession

from hearthset.llm.vocabularies import BYTE_PAIR_RANKS, read_vocabulary
from hearthset.llm.word_table import WordIndexCache, get_bytes_and_offsets

# Size limit of each worker's token id cache. It holds the first words seen, which include all the common ones.
_MAX_REMEMBERED_BYTES = 20 * 2**20
_CACHE_SLOTS = 3 * 2**20

_ID_DTYPE = np.dtype(np.int32)


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of a batch of texts.

    Text i has the words ``distinct[numbers[bounds[i]:bounds[i + 1]]]``; the last is an empty end-of-text marker.
    """

    distinct: pa.StringArray
    numbers: np.ndarray
    bounds: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value per distinct word) over the words of each text."""
        return np.add.reduceat(word_values.take(self.numbers), self.bounds[:-1])


def split_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z, split on ASCII whitespace and append an empty word to mark the end of each text."""
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    return pc.ascii_split_whitespace(pc.ascii_lower(terminated))


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """Split the texts with ``split_words`` and dictionary-encode the result."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), words.offsets.to_numpy()
    )


class Subwords:
    """A byte-level BPE vocabulary that can encode any text, plus an end-of-text token."""

    def __init__(self, rank_file: bytes):
        self._rank_file = rank_file
        self._known = WordIndexCache(_CACHE_SLOTS)
        self._known_ids = pa.array([], pa.binary())

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Subwords":
        """Load a ``.tiktoken`` file, defaulting to the one in ``TOKENIZER_DIR``."""
        return cls(read_vocabulary(spark, path, BYTE_PAIR_RANKS))

    def __reduce__(self):
        return _get_cached_subwords, (self._rank_file,)

    @cached_property
    def n_ids(self) -> int:
        """The vocabulary size. The last id is the end-of-text token."""
        return max(map(int, self._rank_file.split()[1::2])) + 2

    def ids(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Each text ends with the end-of-text token."""
        indices = self._known.find(words.distinct)
        hits = np.flatnonzero(indices >= 0)
        misses = np.flatnonzero(indices < 0)
        new_words = words.distinct.take(misses)
        new_ids = self._merged(new_words)
        ids = pa.concat_arrays([self._known_ids.take(indices[hits]), new_ids])
        indices[np.append(hits, misses)] = np.arange(len(indices))
        n_bytes = sum(
            array.nbytes
            for array in (self._known.words, self._known_ids, new_words, new_ids)
        )
        if n_bytes <= _MAX_REMEMBERED_BYTES:
            self._known.append(new_words)
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        packed, offsets = get_bytes_and_offsets(ids.take(indices.take(words.numbers)))
        return (
            packed[: offsets[-1]].view(_ID_DTYPE),
            offsets[words.bounds] // _ID_DTYPE.itemsize,
        )

    def _merged(self, words: pa.StringArray) -> pa.BinaryArray:
        """BPE-encode each word, with a leading space, into packed ids. The empty word maps to the end-of-text token."""
        encoder, is_word_start = self._encoder
        joined_text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), " "
        )[0].as_py()
        ids = encoder.encode_to_numpy(f" {joined_text}", disallowed_special=()).astype(
            _ID_DTYPE
        )
        starts = np.flatnonzero(is_word_start[ids])[: len(words)]
        ids[starts[pc.binary_length(words).to_numpy() == 0]] = self.n_ids - 1
        offsets = (_ID_DTYPE.itemsize * np.append(starts, len(ids))).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )

    @cached_property
    def _encoder(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        lines = map(bytes.split, self._rank_file.splitlines())
        ranks = {base64.b64decode(subword): int(rank) for subword, rank in lines}
        is_word_start = np.zeros(self.n_ids, bool)
        is_word_start[
            [rank for subword, rank in ranks.items() if subword.startswith(b" ")]
        ] = True
        # With no special tokens, the encoder restarts its search for one at every byte. This one never occurs in a word.
        placeholder_tokens = {"\n": self.n_ids - 1}
        return (
            tiktoken.Encoding(
                "words",
                pat_str=" [^ ]*",
                mergeable_ranks=ranks,
                special_tokens=placeholder_tokens,
            ),
            is_word_start,
        )


@lru_cache(maxsize=1)
def _get_cached_subwords(rank_file: bytes) -> Subwords:
    """Return a per-worker instance, so that jobs using the same vocabulary share its encoder and word cache."""
    return Subwords(rank_file)
