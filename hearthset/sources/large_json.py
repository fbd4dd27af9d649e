"""Read a single large JSON object in parallel, with each task holding only one byte range.

A task that starts mid-file knows neither whether it is inside a string nor its nesting depth, so there are three passes:

1. Each range reports its quote parity and its depth change for both possible starting states (outside or inside
   a string). A prefix scan over these gives the parser state at the start of every range.
2. Using that state, each range finds its first comma between top-level members or between their elements.
3. The file is split at those commas, and each split is wrapped as a small standalone JSON object.

The file is valid JSON if and only if every fragment is, so a standard parser can both validate and read it. As with
any file split, only a few numbers per range are collected to the driver.
"""

import json
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hearthset.sources.folders import resolve_filesystem
from hearthset.workspace import qualify_path, ship_package, size_in_bytes

MIN_RANGE_BYTES = 2**12
MAX_RANGE_BYTES = 2**23

# Each element is parsed whole. A longer span with no split point most likely indicates an unbalanced quote.
MAX_ELEMENT_BYTES = 2**28

_NO_POSITION = -1
_WHITESPACE = b" \t\r\n"
_FIRST_KEY = re.compile(r'\s*\{\s*("(?:[^"\\]++|\\.)*+")')
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_CHANGE = np.isin(np.arange(256), list(b"[{")).astype(np.int8) - np.isin(
    np.arange(256), list(b"]}")
)


class UnreadableFileError(ValueError):
    """Raised when the file is not a single complete JSON object."""


class _SplitPoint(NamedTuple):
    """Byte offsets of a comma, the comma preceding its top-level ``member``, and its enclosing opening ``bracket``.

    A comma between members has ``member == at`` and no ``bracket``. The first member has no preceding comma.
    """

    at: int
    member: int = _NO_POSITION
    bracket: int = _NO_POSITION


def read_fragments(
    spark: SparkSession, path: str, range_bytes: int | None = None
) -> DataFrame:
    """Split the JSON object in a UTF-8 file into small single-member objects that together cover all of it.

    ``body`` is the fragment's JSON, or null if the text at a split point is malformed, and ``key`` is its member name.
    Fragments of the same member share a ``member`` ID and are ordered by ``start``, their byte offset
    in the file. Raises ``UnreadableFileError`` if quotes or brackets are unbalanced.
    """
    address = qualify_path(spark, path)
    size = size_in_bytes(spark, path)
    bytes_per_task = math.ceil(size / spark.sparkContext.defaultParallelism)
    range_bytes = range_bytes or min(
        max(bytes_per_task, MIN_RANGE_BYTES), MAX_RANGE_BYTES
    )
    ranges = [
        (start, min(start + range_bytes, size)) for start in range(0, size, range_bytes)
    ]

    states, in_string, depth = [], 0, 0
    state_changes_df = _map_file_parts(
        spark,
        address,
        ranges,
        _scan_state_changes,
        "start long, end long, flips int, changes array<long>",
    )
    for start, end, quote_parity, depth_changes in sorted(state_changes_df.collect()):
        states.append((start, end, in_string, depth))
        in_string, depth = in_string ^ quote_parity, depth + depth_changes[in_string]
    if in_string or depth:
        raise UnreadableFileError("it is cut off, or has a quote or bracket too many")

    split_points = [_SplitPoint(_NO_POSITION)]
    member = _NO_POSITION
    bracket = _NO_POSITION
    summaries_df = _map_file_parts(
        spark,
        address,
        states,
        _summarise_range,
        "start long, first array<long>, member long, bracket long",
    )
    for _, first_point, last_member, last_bracket in sorted(summaries_df.collect()):
        if first_point:
            split_points.append(
                _resolve_split_point(_SplitPoint(*first_point), member, bracket)
            )
        member = max(member, last_member)
        bracket = max(bracket, last_bracket)
    splits = list(pairwise([*split_points, _SplitPoint(size, size)]))
    for left, right in splits:
        if (
            max(right.at - left.at - range_bytes, left.bracket - left.member)
            > MAX_ELEMENT_BYTES
        ):
            raise UnreadableFileError(
                f"an element near byte {left.at + 1} has more than {MAX_ELEMENT_BYTES} bytes"
            )
    bounds = [(*left, *right) for left, right in splits]
    return _map_file_parts(
        spark,
        address,
        bounds,
        _iter_fragments,
        "start long, member long, key string, body string",
    )


def _map_file_parts(
    spark: SparkSession,
    address: str,
    parts: Sequence[Sequence[int]],
    read: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``read(file, *part)`` for each part on the executors and return the rows as a DataFrame."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_filesystem(address)
        with filesystem.open_input_file(path) as file:
            for part in (
                part for batch in batches for part in batch["part"].to_pylist()
            ):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(list(read(file, *part)), row_type)
                )

    ship_package(spark)
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        size_in_bytes(spark, address) // MAX_RANGE_BYTES,
    )
    parts_df = spark.createDataFrame(
        pa.table({"part": pa.array(parts, pa.list_(pa.int64()))})
    )
    return parts_df.repartitionByRange(n_partitions, "part").mapInArrow(
        read_parts, schema
    )


def _find_structural_chars(
    file: pa.NativeFile, start: int, end: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return offsets, byte values and running quote parity for a range's unescaped quotes, brackets and commas."""
    data = file.read_at(end - start, start)
    if _is_escaped(file, start):
        data = b"_" + data[1:]
    byte_values = np.frombuffer(
        data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(_IS_STRUCTURAL_CHAR[byte_values])
    chars = byte_values[offsets]
    return start + offsets, chars, np.logical_xor.accumulate(chars == ord('"'))


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes ``offset``."""
    run_start = offset
    while run_start > 0:
        chunk = file.read_at(min(run_start, 256), max(0, run_start - 256))
        run_start -= len(chunk) - len(chunk.rstrip(b"\\"))
        if chunk.strip(b"\\"):
            break
    return (offset - run_start) % 2 == 1


def _scan_state_changes(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple]:
    """Yield a range's quote parity and its net depth change when starting outside and inside a string."""
    _, chars, parities = _find_structural_chars(file, start, end)
    depth_changes = [
        int(_DEPTH_CHANGE[chars[parities == in_string]].sum())
        for in_string in (False, True)
    ]
    yield start, end, int(parities[-1:].any()), depth_changes


def _find_split_points(
    file: pa.NativeFile, start: int, end: int, in_string: int, depth: int
) -> tuple[np.ndarray, int, int]:
    """Return a range's unresolved split points and the offsets of its last member-level comma and opening bracket."""
    offsets, chars, parities = _find_structural_chars(file, start, end)
    offsets = offsets[parities == in_string]
    chars = chars[parities == in_string]
    depth_changes = _DEPTH_CHANGE[chars]
    depths = depth + np.cumsum(depth_changes)
    is_outer = (depths == 1) | (depths == 2)
    offsets = offsets[is_outer]
    is_comma = chars[is_outer] == ord(",")
    is_member = depths[is_outer] == 1
    members = np.maximum.accumulate(
        np.where(is_comma & is_member, offsets, _NO_POSITION)
    )
    brackets = np.maximum.accumulate(
        np.where((depth_changes[is_outer] > 0) & ~is_member, offsets, _NO_POSITION)
    )
    split_points = np.column_stack([offsets, members, brackets])[is_comma]
    return (
        split_points,
        int(members.max(initial=_NO_POSITION)),
        int(brackets.max(initial=_NO_POSITION)),
    )


def _summarise_range(
    file: pa.NativeFile, start: int, end: int, in_string: int, depth: int
) -> Iterator[tuple]:
    split_points, member, bracket = _find_split_points(
        file, start, end, in_string, depth
    )
    yield start, split_points[:1].ravel().tolist(), member, bracket


def _resolve_split_point(point: _SplitPoint, member: int, bracket: int) -> _SplitPoint:
    """Resolve a split point using the last ``member`` and ``bracket`` offsets from preceding ranges."""
    return _SplitPoint(
        point.at,
        max(point.member, member),
        _NO_POSITION if point.at == point.member else max(point.bracket, bracket),
    )


def _iter_fragments(file: pa.NativeFile, *bounds: int) -> Iterator[tuple]:
    """Yield the fragments between two split points, splitting again at each member boundary."""
    first = _SplitPoint(*bounds[:3])
    last = _SplitPoint(*bounds[3:])
    member_boundaries = []
    if first.member != last.member:
        points, _, _ = _find_split_points(
            file,
            first.at + 1,
            last.at,
            0,
            (first.at != _NO_POSITION) + (first.bracket != _NO_POSITION),
        )
        member_boundaries = [
            _SplitPoint(offset, offset)
            for offset in points[points[:, 0] == points[:, 1], 0].tolist()
        ]
    for left, right in pairwise([first, *member_boundaries, last]):
        body = _wrap_fragment(file, left, right)
        yield left.at + 1, left.member, _key(body), body


def _wrap_fragment(
    file: pa.NativeFile, left: _SplitPoint, right: _SplitPoint
) -> str | None:
    text = file.read_at(right.at - left.at - 1, left.at + 1).strip(_WHITESPACE)
    # Reject leading, trailing and repeated commas here, since wrapping would hide them from the parser.
    if not text or text[0] in b"]}" or text[-1] in b"[{":
        return None
    prefix = b"{" if left.member != _NO_POSITION else b""
    if left.bracket != _NO_POSITION:
        prefix += file.read_at(left.bracket - left.member, left.member + 1)
    suffix = (
        b""
        if right.bracket == _NO_POSITION
        else {b"[": b"]", b"{": b"}"}[file.read_at(1, right.bracket)]
    )
    return b"".join(
        [prefix, text, suffix, b"}" if right.at < file.size() else b""]
    ).decode("utf-8-sig", "replace")


def _key(body: str | None) -> str | None:
    with suppress(ValueError):
        if match := _FIRST_KEY.match(body or ""):
            return json.loads(match[1]).encode().decode()
    return None
