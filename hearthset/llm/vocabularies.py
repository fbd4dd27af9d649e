"""Locate and parse the vocabulary files of pretrained tokenizers."""

import os
import struct
from collections.abc import Iterator
from io import BytesIO
from typing import NamedTuple

from pyspark.sql import SparkSession

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"

# SentencePiece enum values for piece types and model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    """An entry of a SentencePiece vocabulary."""

    text: str
    score: float
    type: int


class PieceFile(NamedTuple):
    """The vocabulary and segmentation settings of a SentencePiece ``.model`` file. A piece's index is its id."""

    pieces: list[Piece]
    model_type: int
    has_trailing_spaces: bool
    has_byte_fallback: bool
    has_dummy_space: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceFile":
        """Parse a serialised model, using the field numbers and defaults of the ``ModelProto`` message."""
        fields = list(_fields(content))
        entries = (
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        )
        pieces = [
            Piece(
                e[1].decode(),
                *struct.unpack("<f", e.get(2, bytes(4))),
                e.get(3, NORMAL),
            )
            for e in entries
        ]
        trainer_spec, normalizer_spec = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        flags = (
            trainer_spec.get(24, False),
            trainer_spec.get(35, False),
            normalizer_spec.get(3, True),
        )
        return cls(pieces, trainer_spec.get(3, UNIGRAM), *map(bool, flags))


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read ``path`` from any Spark-supported file system, defaulting to the local file in ``TOKENIZER_DIR``."""
    if path is not None:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the tokenizer's path, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    with open(os.path.join(os.environ["TOKENIZER_DIR"], default_name), "rb") as file:
        return file.read()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
