"""Parse complete JSON and CSV documents stored in a string column."""

from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from hearthset.functions.sql import let, quoted

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'mismatch')"""

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|".*+)?+(?:[^,\r\n]++|\r(?!\n))*+'


def parse_strict_json(body: str, schema: DataType) -> str:
    """Parse ``body`` with ``schema``, returning null unless it is exactly one complete JSON value of that type.

    Fields of the wrong type become null, and an invalid array element never affects the other elements.
    Documents that match the schema are parsed once; the rest fall back to per-element parsing.
    """
    partially_parsed = let(
        "parsed",
        _parse_with_envelope(body, _with_raw_elements(schema)),
        _unwrap_envelope(body),
    )
    fallback = let("raw", partially_parsed, _parse_array_elements("raw", schema))
    return let(
        "parsed",
        _parse_with_envelope(body, schema),
        f"IF(parsed.mismatch IS NULL, {_unwrap_envelope(body)}, {fallback})",
    )


def _parse_with_envelope(body: str, schema: DataType) -> str:
    """Parse ``body`` inside a JSON envelope, followed by a sentinel entry keyed by its hash.

    On its own, ``from_json`` ignores trailing text and may return partial results for truncated input.
    With the envelope, either error changes the parsed entries and can be detected.
    """
    envelope = f"""concat('{{"entries": {{"body": ', {body}, ', "', xxhash64({body}), '": null}}}}')"""
    return f"from_json({envelope}, 'entries map<string, {schema.simpleString()}>, mismatch string', {_STRICT_JSON_OPTIONS})"


def _unwrap_envelope(body: str) -> str:
    return f"IF(map_keys(parsed.entries) = array('body', string(xxhash64({body}))), parsed.entries['body'], NULL)"


def _with_raw_elements(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(field.name, _with_raw_elements(field.dataType))
                for field in schema
            ]
        )
    return ArrayType(StringType()) if isinstance(schema, ArrayType) else schema


def _parse_array_elements(value: str, schema: DataType) -> str:
    """Parse each raw array element in ``value`` independently."""
    if isinstance(schema, StructType):
        fields = ", ".join(
            f"'{f.name}', {_parse_array_elements(f'{value}.{f.name}', f.dataType)}"
            for f in schema
        )
        return f"IF({value} IS NULL, NULL, named_struct({fields}))"
    if isinstance(schema, ArrayType):
        element_type = schema.elementType.simpleString()
        return f"transform({value}, element -> from_json(element, '{element_type}', {_STRICT_JSON_OPTIONS}))"
    return value


def split_csv_records(body: str) -> str:
    """Split an RFC 4180 document into records, preserving line breaks inside quoted fields."""
    pattern = rf"(?s)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
    return f"array_remove(regexp_extract_all({body}, {quoted(pattern)}, 1), '')"


def parse_csv_fields(record: str) -> str:
    """Split a record into unquoted fields, or return null if its quoting is malformed.

    ``from_csv`` needs the schema up front, but each input file defines its own columns.
    """
    field_pattern = rf'{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+'
    record_pattern = rf"^(?:{field_pattern})(?:,(?:{field_pattern}))*+\z"
    return f"""IF({record} RLIKE {quoted(record_pattern)}, transform(
        regexp_extract_all(concat({record}, ','), {quoted(f'({field_pattern}),')}, 1),
        cell -> IF(startswith(cell, '"'), replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)
    ), NULL)"""
