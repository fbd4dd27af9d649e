"""Count tokens without materialising token ids, using dynamic programming over a trie of distinct pre-tokens.

Each trie node represents a prefix and stores the forward score and token count of its best path, so both
are computed once regardless of how many pre-tokens share the prefix. A pre-token's count is read from its
terminal node. No shuffle is needed. A BPE model emits the path determined by its merge rules, which may
differ from the highest-scoring path, so each node also stores that path's token count.

Rows are processed independently: texts are never truncated, duplicate rows get identical results, only the
text column is read, and empty input produces empty output.
"""

import math
from collections import deque

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from hearthset.llm.pieces import PieceModel, PreTokenCache
from hearthset.llm.texts import (
    LARGE_CHUNK_BYTES,
    map_texts,
    sizes_to_offsets,
    shared,
    build_struct_array,
)

# Sorting makes pre-tokens with a common prefix adjacent, so small tries get nearly as much reuse as one large trie.
_PRE_TOKENS_PER_TRIE = 1024

# Longer prefixes are rarely shared, so they are scored in a sliding window of the maximum piece length and not stored.
_MAX_TRIE_DEPTH = 64


def count_tokens(model: PieceModel, text: Column | str = "text") -> Column:
    """Return a struct column with each text's ``n_pre_tokens``, ``n_tokens`` and ``n_unigram_tokens``.

    ``n_tokens`` is the number of ids produced by encoding, and ``n_unigram_tokens`` is the token count of the path with
    the highest forward score; they are equal for a unigram model. All counts are 0 for null or empty text. Score ties
    are broken in favour of the path with the longer last piece.
    """
    broadcast_cache = shared(PreTokenCache(model, _terminal_counts))

    def count_chunk(texts: pa.Array) -> pa.Array:
        counts, offsets = broadcast_cache.value(texts)
        n_tokens, n_unigram = (
            np.diff(sizes_to_offsets(field.to_numpy())[offsets])
            for field in counts.flatten()
        )
        return build_struct_array(
            n_pre_tokens=np.diff(offsets), n_tokens=n_tokens, n_unigram_tokens=n_unigram
        )

    return map_texts(
        count_chunk,
        text,
        "n_pre_tokens bigint, n_tokens bigint, n_unigram_tokens bigint",
        LARGE_CHUNK_BYTES,
    )


class CountingTrie:
    """A trie that caches token counts for pre-token prefixes. Node 0 is the root (the empty prefix).

    For each node, ``forward`` stores the score, last piece and token count of the highest-scoring path, while
    ``steps`` and ``counts`` store the same values for the path emitted by the model.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._children: dict[tuple[int, str], int] = {}
        self.steps = [model.start]
        self.counts = [0]
        self.forward = [(0.0, "", 0)]

    def insert(self, pre_token: str) -> int:
        """Insert any missing prefixes of ``pre_token`` and return its terminal node."""
        node, window = 0, self._model.longest_piece
        steps = deque(self.steps[:1], window)
        counts = deque([0], window)
        forward = deque(self.forward[:1], window)
        for character in pre_token[:_MAX_TRIE_DEPTH]:
            node = self._children.setdefault((node, character), len(self.steps))
            if node < len(self.steps):
                steps.append(self.steps[node])
                counts.append(self.counts[node])
                forward.append(self.forward[node])
            else:
                self._extend(steps, counts, forward, character)
                self._add_node(steps, counts, forward)
        for character in pre_token[_MAX_TRIE_DEPTH:]:
            self._extend(steps, counts, forward, character)
        return (
            node
            if len(pre_token) <= _MAX_TRIE_DEPTH
            else self._add_node(steps, counts, forward)
        )

    def _extend(
        self, steps: deque, counts: deque, forward: deque, character: str
    ) -> None:
        """Extend the current prefix by one character and append its entries to the sliding windows."""
        _, piece, state = step = self._model.advance(steps, character)
        counts.append(
            counts[-len(piece)] + len(self._model.ids_of(piece, steps[-len(piece)][1]))
        )
        steps.append(step)
        best_score = -math.inf
        for suffix, offset, piece_score, _ in state.endings:
            if (score := forward[offset][0] + piece_score) > best_score:
                best_score, piece = score, suffix
        _, previous_piece, count = forward[-len(piece)]
        forward.append(
            (best_score, piece, count + len(self._model.ids_of(piece, previous_piece)))
        )

    def _add_node(self, steps: deque, counts: deque, forward: deque) -> int:
        self.steps.append(steps[-1])
        self.counts.append(counts[-1])
        self.forward.append(forward[-1])
        return len(self.steps) - 1


def _terminal_counts(model: PieceModel, pre_tokens: pa.StringArray) -> pa.Array:
    order = pc.sort_indices(pre_tokens).to_numpy()
    emitted_counts, best_path_counts = np.zeros((2, len(order)), np.int32)
    for start in range(0, len(order), _PRE_TOKENS_PER_TRIE):
        batch_indices, trie = order[start : start + _PRE_TOKENS_PER_TRIE], CountingTrie(
            model
        )
        terminals = list(
            map(
                trie.insert,
                pre_tokens.take(batch_indices).to_numpy(zero_copy_only=False),
            )
        )
        emitted_counts[batch_indices] = [trie.counts[node] for node in terminals]
        best_path_counts[batch_indices] = [trie.forward[node][2] for node in terminals]
    return build_struct_array(emitted=emitted_counts, best=best_path_counts)
