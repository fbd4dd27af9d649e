"""Tests for reading and writing JSON and CSV. The malformed documents are synthetic."""

import csv
import io
import json
import random
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from hearthset.functions.documents import (
    parse_csv_fields,
    split_csv_records,
    parse_strict_json,
)
from hearthset.sources import metadata
from hearthset.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, evaluate, frame


def random_texts(seed, n):
    rng = random.Random(seed)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "a",
        "é",
        "😀",
        "#",
        "\t",
        "'",
        "null",
        "\0",
        "\ufeff",
    ]
    return ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(n)]


def parse_ids(spark, bodies):
    document_expr = parse_strict_json(
        "body", StructType.fromDDL("items array<struct<id: bigint>>")
    )
    return evaluate(spark, f"{document_expr}.items.id", "body string", zip(bodies))


def test_rejects_truncated_json(spark):
    body = json.dumps(
        {"items": [{"id": 1}, {"id": "x"}, 3], "more": {"a": [1, "]}"]}, "n": 12},
        indent=1,
    )
    *truncated_results, complete_result = parse_ids(
        spark, [body[:length] for length in range(len(body) + 1)]
    )
    assert truncated_results == [None] * len(body)
    assert complete_result == [1, None, None]


def test_rejects_json_with_trailing_content(spark):
    body = '{"items": [{"id": 1}]}'
    suffixes = [
        "x",
        "}",
        "]",
        ",",
        body,
        f",{body}",
        ', "k": 1',
        '], "k": [1',
        '], "closed": true}',
    ]
    assert parse_ids(spark, [f" \n{body}\r\n", *(body + s for s in suffixes)]) == [
        [1]
    ] + [None] * len(suffixes)


def test_invalid_array_elements_become_null_in_place(spark):
    elements = [
        {"id": 1},
        None,
        "a",
        [{"id": 9}],
        {"id": [2]},
        {"id": 2**64},
        {"id": 2.0},
        {"id": "2"},
        {"id": 3},
    ]
    assert parse_ids(spark, [json.dumps({"items": elements})]) == [[1, *[None] * 7, 3]]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parses_stdlib_csv_writer_output(spark, quoting):
    rows = [random_texts(seed, 3) for seed in range(1000)] + [
        ["x" * 300_000, '"' * 100_000, ""]
    ]
    body = io.StringIO()
    csv.writer(body, quoting=quoting).writerows(rows)
    fields_expr = (
        f"transform({split_csv_records('body')}, line -> {parse_csv_fields('line')})"
    )
    assert evaluate(spark, fields_expr, "body string", [(body.getvalue(),)]) == [rows]


def test_retains_malformed_records_with_error_reason(spark):
    csv_text = 'filename,source_url,coco_id\na,u,1\nb,u\n,u,1\nc,u,one\n"d"x,u,1\ne,u,"cut\noff,u,1'
    files = [
        (1, "m.csv", csv_text),
        (2, "m.json", '[{"filename": "f"}]'),
        (3, "m.json", "[{"),
    ]
    assert_same_rows(
        metadata.parse_files(frame(spark, SCHEMAS["metadata_files"], files)).select(
            "file_id", "problem", "raw"
        ),
        [
            (1, None, None),
            (1, "wrong_cell_count", "b,u"),
            (1, "incomplete", ",u,1"),
            (1, "unreadable_value", "c,u,one"),
            (1, "broken_quoting", '"d"x,u,1'),
            (1, "broken_quoting", 'e,u,"cut\noff,u,1'),
            (2, "incomplete", None),
            (3, "unreadable_file", "[{"),
        ],
    )


def test_csv_round_trips_through_project_and_stdlib_readers(spark, out):
    rows = list(
        zip(random_texts(4, 3000), random_texts(5, 3000), random_texts(6, 3000))
    )
    schema = "a string, b string, c string"
    assert metadata.write_csv(frame(spark, schema, rows), out) == len(rows)
    assert_same_rows(
        metadata.read_csv(spark, out, schema),
        [[text or None for text in row] for row in rows],
    )
    parsed_rows = []
    for path in Path(out).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file, strict=True)
        assert header == ["a", "b", "c"]
        parsed_rows += map(tuple, records)
    assert sorted(parsed_rows) == sorted(rows)


def test_json_round_trip_preserves_values(spark, out):
    rows = [
        (text, 2**63 - 1, 0.1 + 0.2, None) for text in [*random_texts(7, 1000), None]
    ]
    schema = "a string, b bigint, c double, d boolean"
    assert metadata.write_json(frame(spark, schema, rows), out) == len(rows)
    assert_same_rows(metadata.read_json(spark, out, schema), rows)


@pytest.mark.parametrize("read", [metadata.read_csv, metadata.read_json])
def test_missing_file_returns_empty_dataframe(spark, out, read):
    df = read(spark, out)
    assert df.isEmpty() and len(df.columns) == 13
