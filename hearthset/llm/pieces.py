"""SentencePiece tokenization as a Viterbi lattice search, one character at a time.

The best path to a boundary is the best of the paths to earlier boundaries, each extended by the
piece in between. Unigram models choose by score alone. BPE scores are merge ranks, and maximizing
their sum does not reproduce the trained encoding, so a piece may follow another only if BPE merging
keeps the two separate. Exactly one path satisfies this throughout, and it is the BPE encoding. In
both cases, the ids match those of the SentencePiece library.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from hearthset.llm.texts import sizes_to_offsets
from hearthset.llm.vocabularies import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    PIECE_MODEL,
    UNIGRAM,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    PieceFile,
    read_vocabulary,
)

# SentencePiece encodes a space as this character. In this module, pieces and normalized texts use plain spaces.
_SPACE_MARKER = "▁"

# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# Per-worker cache limits: entries for piece-pair checks and matcher transitions, and bytes of results.
_MAX_REMEMBERED_LINKS = 2**19
_MAX_REMEMBERED_BYTES = 16 * 2**20

_NEG_INF = -math.inf


class _MatcherState(dict):
    """A state of an Aho-Corasick matcher over the pieces, mapping each character seen so far to the next state.

    ``prefix`` is the longest suffix of the input that is a prefix of a piece. ``endings`` lists the pieces that
    end here, longest first, each with its negated length, its score, and a cache of which pieces it may follow.
    """

    __slots__ = ("prefix", "endings")


# The best path to a boundary: its score, its last piece, and the matcher state at that boundary.
Step = tuple[float, str, _MatcherState]


class PieceModel:
    """A unigram or BPE model. Only the model file is serialized to tasks, which rebuild their own lookup tables."""

    def __init__(self, content: bytes):
        self.content = content
        self.file = PieceFile.parse(content)
        if self.file.model_type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        if self.file.has_trailing_spaces:
            raise ValueError("models that put the space after a word are not supported")
        if any(piece.type in (USER_DEFINED, UNUSED) for piece in self.file.pieces):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        self._is_unigram = self.file.model_type == UNIGRAM
        normal_pieces = [
            (id_, piece)
            for id_, piece in enumerate(self.file.pieces)
            if piece.type == NORMAL
        ]
        self._ids = {
            piece.text.replace(_SPACE_MARKER, " "): (id_,)
            for id_, piece in normal_pieces
        }
        self._scores = {
            text: piece.score
            for text, (_, piece) in zip(self._ids, normal_pieces, strict=True)
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self.longest_piece = max(map(len, self._ids))
        self._states: dict[str, _MatcherState] = {}
        self._endings: dict[str, tuple[str, int, float, dict[str, bool]]] = {}
        self._n_links = 0

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "PieceModel":
        """Load a ``.model`` file, defaulting to the one in ``TOKENIZER_DIR``."""
        return cls(read_vocabulary(spark, path, PIECE_MODEL))

    def __reduce__(self):
        return type(self), (self.content,)

    def normalise(self, text: str) -> str:
        """Apply the model's normalization rules to ``text``."""
        return self._library.normalize(text).replace(_SPACE_MARKER, " ")

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Normalize texts and split at boundaries no piece can span; return the pre-tokens and per-text offsets."""
        normalized = [self.normalise(text.as_py()).encode() for text in texts]
        text_offsets = sizes_to_offsets(
            np.array([len(text) for text in normalized], np.int64)
        )
        content = np.frombuffer(b"".join(normalized), np.uint8)
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._cuts[content[:-1], content[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        pre_tokens = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        return pre_tokens, np.searchsorted(boundaries, text_offsets.astype(np.int32))

    @cached_property
    def start(self) -> Step:
        """The initial step, representing the empty path."""
        return 0.0, "", self._state_of("")

    def advance(self, steps: Sequence[Step], character: str) -> Step:
        """Return the best path after ``character``, looking back in ``steps`` by at most the longest piece length."""
        state = steps[-1][2].get(character)
        if state is None:
            state = self._link(
                steps[-1][2], character, self._state_of(steps[-1][2].prefix + character)
            )
        best_score, best_piece = _NEG_INF, character
        for piece, back_offset, piece_score, may_follow in state.endings:
            score, prev_piece, _ = steps[back_offset]
            if self._is_unigram:
                if score + piece_score > best_score:
                    best_score = score + piece_score
                    best_piece = piece
                continue
            is_allowed = may_follow.get(prev_piece)
            if is_allowed is None:
                is_allowed = self._link(
                    may_follow, prev_piece, self._stay_apart(prev_piece, piece)
                )
            if is_allowed:
                return score + piece_score, piece, state
        return best_score, best_piece, state

    def ids_of(self, piece: str, prev_piece: str) -> Sequence[int]:
        """Return a piece's ids. Unknown characters use byte fallback if enabled, otherwise one unknown id per run."""
        if ids := self._ids.get(piece):
            return ids
        if self.file.has_byte_fallback:
            return [
                self._library.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()
            ]
        return (
            ()
            if prev_piece and prev_piece not in self._ids
            else (self._library.unk_id(),)
        )

    def surfaces(self) -> list[bytes]:
        """Return the bytes that each id decodes to."""
        special_surfaces = {CONTROL: "", UNKNOWN: " ⁇ "}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, text.replace(_SPACE_MARKER, " ")
                ).encode()
            )
            for text, _, kind in self.file.pieces
        ]

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Return whether BPE on the concatenation (best rank first, then leftmost) yields exactly these two pieces."""
        get_score = self._scores.get
        symbols = list(prev_piece + piece)
        scores = [
            get_score(left + right, _NEG_INF)
            for left, right in zip(symbols, symbols[1:])
        ]
        while scores and (best_score := max(scores)) > _NEG_INF:
            i = scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del scores[i]
            if i > 0:
                scores[i - 1] = get_score(symbols[i - 1] + symbols[i], _NEG_INF)
            if i < len(scores):
                scores[i] = get_score(symbols[i] + symbols[i + 1], _NEG_INF)
        return symbols == ([prev_piece, piece] if prev_piece else [piece])

    def _link[Value](self, cache: dict[str, Value], key: str, value: Value) -> Value:
        """Cache a piece-pair check or a transition, evicting all other entries when the limit is reached."""
        self._n_links += 1
        if self._n_links % _MAX_REMEMBERED_LINKS == 0:
            for entries in (
                *self._states.values(),
                *(ending[-1] for ending in self._endings.values()),
            ):
                entries.clear()
        cache[key] = value
        return value

    def _state_of(self, text: str) -> _MatcherState:
        while len(text) > 1 and text not in self._prefixes:
            text = text[1:]
        if text not in self._states:
            pieces = [
                text[i:]
                for i in range(len(text))
                if text[i:] in self._ids or i == len(text) - 1
            ]
            state = self._states[text] = _MatcherState()
            state.prefix = text
            state.endings = [
                self._endings.setdefault(
                    piece,
                    (
                        piece,
                        -len(piece),
                        self._scores.get(piece, self._unknown_score),
                        {},
                    ),
                )
                for piece in pieces
            ]
        return self._states[text]

    @cached_property
    def _prefixes(self) -> set[str]:
        return {
            piece[: length + 1] for piece in self._ids for length in range(len(piece))
        }

    @cached_property
    def _cuts(self) -> np.ndarray:
        """Lookup table of byte pairs that are safe to split: on a character boundary and not inside any piece."""
        can_split = np.zeros((256, 256), bool)
        if self.file.has_byte_fallback:
            can_split[:, np.arange(256) >> 6 != 0b10] = True
        else:
            # Consecutive unknown characters share one id, so they must not be split.
            can_split[:, ord(" ")] = " " in self._ids
        # 0xFF never occurs in UTF-8 text, so it is a safe separator.
        pieces = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._ids), np.uint8
        )
        can_split[pieces[:-1], pieces[1:]] = False
        return can_split

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        """The SentencePiece processor, used for normalization and id lookups but not for segmentation."""
        return SentencePieceProcessor(model_proto=self.content)


class PreTokenCache:
    """Computes a result once per distinct pre-token, with a size-bounded cache for later chunks."""

    def __init__(
        self,
        model: PieceModel,
        compute: Callable[[PieceModel, pa.StringArray], pa.Array],
    ):
        self._model, self._compute = model, compute
        self._known = pa.array([], pa.string())
        self._results: list[pa.Array] = []

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the result for each pre-token of ``texts``, and per-text offsets into those results."""
        pre_tokens, offsets = self._model.pre_tokens(texts)
        encoded = pa.concat_arrays([self._known, pre_tokens]).dictionary_encode()
        indices = encoded.indices[len(self._known) :]
        uncached = encoded.dictionary[len(self._known) :]
        results = pa.concat_arrays(
            [*self._results, self._compute(self._model, uncached)]
        )
        self._known, self._results = encoded.dictionary, [results]
        if self._known.nbytes + results.nbytes > _MAX_REMEMBERED_BYTES:
            # Retain this chunk's pre-tokens and the oldest half of the cache, which contains the frequent ones.
            retained = pa.concat_arrays(
                [indices, pa.array(np.arange(len(results) // 2, dtype=np.int32))]
            ).unique()
            self._known, self._results = self._known.take(retained), [
                results.take(retained)
            ]
        return results.take(indices), offsets
