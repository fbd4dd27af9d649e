"""Explicit schemas for all input tables and metadata records. Schema inference is never used."""

from collections.abc import Collection

from pyspark.sql import DataFrame

# The fields of a metadata record. Every collector populates the first three and a subset of the rest.
RECORD_FIELDS = {
    "filename": "string",
    "source_url": "string",
    "source": "string",
    "category": "string",
    "has_tv": "boolean",
    "search_term": "string",
    "unsplash_id": "string",
    "description": "string",
    "flickr_id": "string",
    "title": "string",
    "property_url": "string",
    "coco_id": "bigint",
    "downloaded_at": "double",
}
RECORD_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_FIELDS.items())

# The columns of an annotation sheet.
SHEET_FIELDS = {
    "filename": "string",
    "tv_present": "boolean",
    "fireplace_present": "boolean",
    "tv_bbox": "string",
    "fireplace_bbox": "string",
    "room_type": "string",
    "quality_score": "int",
}
SHEET_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in SHEET_FIELDS.items())

SCHEMAS = {
    "search_terms": "term_id bigint, source string, term string, page_count int, per_page int",
    "url_lists": "entry_id bigint, list_name string, ordinal bigint, url string",
    "gallery_pages": """page_id bigint, term_id bigint, term string, url string, html string,
        fetched_at timestamp""",
    "listing_pages": """page_id bigint, kind string, term_id bigint, page int, url string, html string,
        fetched_at timestamp""",
    "api_responses": """response_id bigint, source string, term_id bigint, term string, page int,
        status int, body string, fetched_at timestamp, landed_at timestamp""",
    "catalog_files": "file_id bigint, path string, body string",
    "image_fetches": """fetch_id bigint, source string, url string, status int, content_type string,
        content binary, fetched_at timestamp, landed_at timestamp""",
    "photo_records": f"record_id bigint, run_id bigint, {RECORD_SCHEMA}",
    "metadata_files": "file_id bigint, path string, body string",
    "stored_files": "path string, size_bytes bigint, modified_at timestamp",
    "annotation_rows": f"row_id bigint, {SHEET_SCHEMA}, saved_at timestamp",
    "filter_keywords": "keyword_id bigint, list_name string, keyword string",
}


def build_record_select_exprs(
    existing_cols: Collection[str], **overrides: str
) -> list[str]:
    """Build select expressions for all record fields in order, null unless in ``existing_cols`` or ``overrides``."""
    field_exprs = {
        name: name if name in existing_cols else f"CAST(NULL AS {dtype})"
        for name, dtype in RECORD_FIELDS.items()
    }
    return [f"{expr} AS {name}" for name, expr in (field_exprs | overrides).items()]


def conform_to_record_schema(df: DataFrame) -> DataFrame:
    """Project ``df`` onto the record schema, filling missing columns with nulls."""
    return df.selectExpr(*build_record_select_exprs(df.columns))
