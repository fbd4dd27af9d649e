"""Parse CSV files whose columns and column order vary from file to file.

Spark's CSV reader applies one column order to all files, so these are parsed from raw text instead.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from hearthset.functions.documents import parse_csv_fields, split_csv_records
from hearthset.functions.sql import evaluate_once, quoted_list

_INTEGER = r"^\s*[+-]?[0-9]+\s*\z"
_CELL_PATTERNS = {
    "boolean": r"(?i)^(?:true|false)\z",
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z",
}


def parse_csv_rows(files: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse each file's ``body`` into one row per record, resolving the typed ``fields`` by header name.

    Rows keep their file's other columns and gain ``pos``, the raw text as ``line``, and a ``problem``
    if they cannot be fully parsed. Missing columns and empty cells become null.
    """
    indices_sql = f"transform(array({quoted_list(fields)}), name -> int(array_position(header, name)) - 1)"
    raw_values_sql = "transform(places, place -> nullif(get(cells, place), ''))"
    casts = [
        f"{_strict_cast_sql(f'texts[{i}]', dtype)} AS {name}"
        for i, (name, dtype) in enumerate(fields.items())
    ]
    cast_failed_sql = " OR ".join(
        f"({name} IS NULL AND texts[{i}] IS NOT NULL)" for i, name in enumerate(fields)
    )
    problem_sql = f"""CASE
        WHEN cells IS NULL THEN 'broken_quoting'
        WHEN size(cells) != n_columns THEN 'wrong_cell_count'
        WHEN {cast_failed_sql} THEN 'unreadable_value' END"""
    passthrough_cols = [name for name in files.columns if name != "body"]
    return (
        files.selectExpr(
            *passthrough_cols, f"{evaluate_once(split_csv_records('body'))} AS lines"
        )
        .selectExpr(
            "*", f"{evaluate_once(parse_csv_fields('get(lines, 0)'))} AS header"
        )
        .selectExpr(
            *passthrough_cols,
            "lines",
            "size(header) AS n_columns",
            f"{indices_sql} AS places",
        )
        .selectExpr(
            "* EXCEPT (lines)",
            "posexplode(slice(lines, 2, size(lines))) AS (pos, line)",
        )
        .selectExpr("*", f"{evaluate_once(parse_csv_fields('line'))} AS cells")
        .selectExpr("*", f"{evaluate_once(raw_values_sql)} AS texts")
        .selectExpr(
            *passthrough_cols, "pos", *casts, "line", f"{problem_sql} AS problem"
        )
    )


def _strict_cast_sql(expr: str, dtype: str) -> str:
    """Return SQL for a format-checked cast. A plain cast would accept 'yes' as a boolean and '1d' as a number."""
    if dtype == "string":
        return expr
    return f"IF({expr} RLIKE r'{_CELL_PATTERNS[dtype]}', try_cast({expr} AS {dtype}), NULL)"
