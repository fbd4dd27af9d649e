"""Parse metadata files delivered by collectors, and read and write JSON and CSV losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from hearthset.functions.documents import parse_strict_json
from hearthset.functions.sql import evaluate_once
from hearthset.sources.delimited import parse_csv_rows
from hearthset.sources.schemas import RECORD_FIELDS, RECORD_SCHEMA
from hearthset.workspace import observe_count, empty_frame, exists

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
ROWS_PER_CSV_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_IS_INCOMPLETE = "coalesce(filename, '') = '' OR coalesce(source_url, '') = ''"


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse all records from the delivered JSON and CSV files into a common schema.

    The columns are file_id, path, file_format, pos, the record fields, ``problem`` and ``raw``.
    ``problem`` is null for valid records; ``raw`` preserves the text of malformed input.
    """
    return parse_json_files(files_df).unionByName(parse_csv_files(files_df))


def parse_json_files(files_df: DataFrame) -> DataFrame:
    """Parse files that each hold a JSON array of records with varying keys. See ``parse_files`` for the schema."""
    records_expr = parse_strict_json(
        "body", ArrayType(StructType.fromDDL(RECORD_SCHEMA))
    )
    problem_expr = f"CASE WHEN pos IS NULL THEN 'unreadable_file' WHEN {_IS_INCOMPLETE} THEN 'incomplete' END"
    return (
        files_df.filter("endswith(path, '.json')")
        .selectExpr("*", f"{evaluate_once(records_expr)} AS records")
        .filter("records IS NULL OR size(records) > 0")
        .selectExpr(
            "file_id", "path", "records", "IF(records IS NULL, body, NULL) AS raw"
        )
        .selectExpr(
            "file_id", "path", "raw", "posexplode_outer(records) AS (pos, record)"
        )
        .selectExpr(
            "file_id", "path", "'json' AS file_format", "pos", "record.*", "raw"
        )
        .selectExpr("* EXCEPT (raw)", f"{problem_expr} AS problem", "raw")
    )


def parse_csv_files(files_df: DataFrame) -> DataFrame:
    """Parse CSV files whose headers define their columns and column order. See ``parse_files`` for the schema."""
    problem_expr = f"coalesce(problem, IF({_IS_INCOMPLETE}, 'incomplete', NULL))"
    return parse_csv_rows(
        files_df.filter("endswith(path, '.csv')"), RECORD_FIELDS
    ).selectExpr(
        "file_id",
        "path",
        "'csv' AS file_format",
        "pos",
        *RECORD_FIELDS,
        f"{problem_expr} AS problem",
        f"IF({problem_expr} IS NULL, NULL, line) AS raw",
    )


def write_json(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with JSON Lines files and return the row count."""
    observed_df, get_row_count = observe_count(df)
    observed_df.write.json(path, mode="overwrite")
    return get_row_count()


def read_json(
    spark: SparkSession, path: str, schema: StructType | str = RECORD_SCHEMA
) -> DataFrame:
    """Read the output of ``write_json``, or return an empty DataFrame if the path is missing."""
    if not exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with RFC 4180 CSV files, including headers, and return the row count.

    Null and '' are both written as an empty field and read back as null. All other text is preserved.
    """
    observed_df, get_row_count = observe_count(df)
    observed_df.write.options(
        **_CSV_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_CSV_FILE,
    ).csv(path, mode="overwrite")
    return get_row_count()


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str = RECORD_SCHEMA
) -> DataFrame:
    """Read the output of ``write_csv``, or return an empty DataFrame if the path is missing."""
    if not exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        path, schema=schema
    )
