"""SentencePiece encoding (by streaming Viterbi search) and decoding. Neither requires a shuffle.

Rows are processed independently: texts are never truncated, duplicate rows get identical results, no other
column is read, and empty input gives empty output.
"""

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hearthset.llm.pieces import PieceModel, PreTokenCache, Step
from hearthset.llm.texts import (
    LARGE_CHUNK_BYTES,
    map_texts,
    sizes_to_offsets,
    shared,
    build_struct_array,
)
from hearthset.workspace import ship_package


def encode(model: PieceModel, text: Column | str = "text") -> Column:
    """Encode each text as token ids, without BOS or EOS tokens. Null and empty texts produce no ids.

    Ties between equally scored paths are broken in favour of the longer last piece.
    """
    codec = shared(_Codec(model))
    return map_texts(
        lambda texts: codec.value.encode(texts), text, "array<int>", LARGE_CHUNK_BYTES
    )


def decode(model: PieceModel, ids: Column | str) -> Column:
    """Decode each list of token ids to text. A null list decodes to null.

    Control, null and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes become
    the replacement character.
    """
    codec = shared(_Codec(model))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return codec.value.decode(id_lists)

    ship_package(SparkSession.active())
    return F.make_valid_utf8(F.arrow_udf(decode_batch, "binary")(ids).cast("string"))


def encode_with_round_trip_check(
    model: PieceModel, text: Column | str = "text"
) -> Column:
    """Return a struct of the ``ids`` from ``encode`` and a ``round_trip`` flag, true if they decode to the input.

    The round trip fails if the model's normaliser changes the text, or if the text contains U+2581, which
    SentencePiece treats as a space.
    """
    codec = shared(_Codec(model))

    def encode_and_check(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return build_struct_array(
            ids=ids,
            round_trip=pc.equal(codec.value.decode(ids), texts.cast(pa.binary())),
        )

    return map_texts(
        encode_and_check,
        text,
        "struct<ids: array<int>, round_trip: boolean>",
        LARGE_CHUNK_BYTES,
    )


def stream_ids(model: PieceModel, characters: Iterable[str]) -> Iterator[list[int]]:
    """Encode a stream of normalised ``characters`` incrementally, yielding chunks of token ids.

    A future piece can only start within one piece length of the current position. Once the best paths to all
    those boundaries converge, the ids before the convergence point are final and their steps are discarded.
    """
    steps = [model.start]
    check_threshold = model.longest_piece
    for character in characters:
        steps.append(model.advance(steps, character))
        if len(steps) > check_threshold:
            boundary = _find_convergence_point(steps)
            yield _backtrack_ids(model, steps, boundary)
            del steps[:boundary]
            # Back off exponentially while the paths have not converged, to keep the running time linear.
            check_threshold = max(model.longest_piece, 2 * len(steps))
    yield _backtrack_ids(model, steps, len(steps) - 1)


def _find_convergence_point(steps: list[Step]) -> int:
    """Return the last boundary shared by all paths that can still be extended."""
    _, _, state = steps[-1]
    boundaries = set(range(len(steps) - 1 - len(state.prefix), len(steps)))
    while len(boundaries) > 1:
        latest = max(boundaries)
        boundaries.remove(latest)
        boundaries.add(latest - len(steps[latest][1]))
    return boundaries.pop()


def _backtrack_ids(model: PieceModel, steps: list[Step], boundary: int) -> list[int]:
    ids, piece = [], steps[boundary][1]
    while boundary:
        boundary -= len(piece)
        prev_piece = steps[boundary][1]
        ids += model.ids_of(piece, prev_piece)[::-1]
        piece = prev_piece
    return ids[::-1]


def _encode_pre_tokens(model: PieceModel, pre_tokens: pa.StringArray) -> pa.ListArray:
    """Encode each pre-token independently, which is safe because all paths converge at pre-token boundaries."""
    ids, offsets = array("i"), array("i", [0])
    for pre_token in pre_tokens.to_numpy(zero_copy_only=False):
        for committed_ids in stream_ids(model, pre_token):
            ids.fromlist(committed_ids)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


class _Codec:
    """Encodes and decodes Arrow arrays."""

    def __init__(self, model: PieceModel):
        self._searched = PreTokenCache(model, _encode_pre_tokens)
        self._surfaces = pa.array([*model.surfaces(), b""])
        self._has_dummy_space = model.file.has_dummy_space

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_token_ids, text_offsets = self._searched(texts)
        return pa.ListArray.from_arrays(
            pre_token_ids.offsets.take(text_offsets), pre_token_ids.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_index = len(self._surfaces) - 1
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < empty_index), ids, empty_index)
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces, mask=id_lists.is_null()), b""
        )
        if not self._has_dummy_space:
            return joined
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, ""),
            joined,
        )
