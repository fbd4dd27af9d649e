"""Helpers for building small tables and comparing results."""

import os
import struct
import zlib
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hearthset.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_test_data_dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(hours):
    """Return the timestamp ``hours`` hours after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. Missing dict keys become nulls."""
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def append_table_file(data_dir, table_name, rows):
    """Append a Parquet part file to a table, with a later modification time than its existing files."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    part_path = table_dir / f"part-{part_index:03d}.parquet"
    pq.write_table(arrow_table(SCHEMAS[table_name], rows), part_path)
    os.utime(part_path, (at(part_index).timestamp(),) * 2)


def collect_rows(df):
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def evaluate(spark, expression, schema, rows):
    """Evaluate a SQL expression on each row and return the values in input order."""
    return [
        value
        for (value,) in collect_rows(frame(spark, schema, rows).selectExpr(expression))
    ]


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or ``collect_rows`` result matches ``expected``, including duplicates, in any order."""
    rows = actual if isinstance(actual, list) else collect_rows(actual)
    counts = Counter(map(_normalize_value, rows))
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = list((counts - expected_counts).elements())
    missing = list((expected_counts - counts).elements())
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def jpeg_segment(marker, payload):
    return struct.pack(">BBH", 0xFF, marker, len(payload) + 2) + payload


def jpeg(width, height, size_bytes=6000, before_frame=b"", frame_marker=0xC0):
    """Build a synthetic JPEG of exactly ``size_bytes`` bytes with placeholder scan data."""
    frame_header = jpeg_segment(
        frame_marker, struct.pack(">BHHB", 8, height, width, 1) + b"\x01\x11\x00"
    )
    header = b"\xff\xd8" + jpeg_segment(0xE0, b"JFIF\0") + before_frame + frame_header
    header += jpeg_segment(0xC4, bytes(17)) + jpeg_segment(
        0xDA, b"\x01\x01\x00\x00\x3f\x00"
    )
    return (
        header
        + (b"\x2a\xff\x00" * size_bytes)[: size_bytes - len(header) - 3]
        + b"\x00\xff\xd9"
    )


def png_chunk(chunk_type, payload):
    return (
        struct.pack(">I", len(payload))
        + chunk_type
        + payload
        + struct.pack(">I", zlib.crc32(chunk_type + payload))
    )


def png(width, height, size_bytes=6000, before_data=b""):
    """Build a synthetic PNG of exactly ``size_bytes`` bytes with placeholder image data."""
    ihdr_chunk = png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    )
    header = b"\x89PNG\r\n\x1a\n" + ihdr_chunk + before_data
    return (
        header
        + png_chunk(b"IDAT", bytes(size_bytes - len(header) - 24))
        + png_chunk(b"IEND", b"")
    )


def webp(chunk_type, width, height, size_bytes=6000):
    """Build a synthetic WebP of exactly ``size_bytes`` bytes with placeholder image data."""
    headers = {
        b"VP8 ": b"\0\0\0\x9d\x01\x2a" + struct.pack("<HH", width | 0x4000, height),
        b"VP8L": b"\x2f"
        + struct.pack("<I", (width - 1) | (height - 1) << 14 | 1 << 28),
        b"VP8X": bytes(4)
        + (width - 1).to_bytes(3, "little")
        + (height - 1).to_bytes(3, "little"),
    }
    return struct.pack(
        "<4sI4s4sI", b"RIFF", size_bytes - 8, b"WEBP", chunk_type, size_bytes - 20
    ) + headers[chunk_type].ljust(size_bytes - 20, b"\0")
