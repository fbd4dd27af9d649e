"""Extract tags and attribute values from HTML, following browser parsing rules.

The patterns use possessive quantifiers to avoid backtracking, so even long or malformed pages
are scanned in a single pass.
"""

import json
from html.entities import html5

from hearthset.functions.sql import let, quoted

_ATTRIBUTE_VALUE_PATTERN = r"""=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_TAG_BODY_PATTERN = rf"(?:[^>=]++|{_ATTRIBUTE_VALUE_PATTERN})*+"
_ATTRIBUTE_PATTERN = rf"[^\s/][^\s/=]*+(?:\s*+{_ATTRIBUTE_VALUE_PATTERN})?+"
_COMMENT_PATTERN = r"!--(?:-?>|.*?(?:--!?>|\z))"
_SCRIPT_OR_STYLE_PATTERN = (
    rf"(script|style)(?=[\s/>]){_TAG_BODY_PATTERN}.*?(?:</\1(?=[\s/>])|\z)"
)

# HTML interprets numeric character references 128 to 159 as Windows-1252, where that encoding defines them.
_CP1252_CODES = bytes(
    code for code in range(128, 160) if bytes([code]).decode("cp1252", "ignore")
)

_ENTITY_SUFFIX_PATTERN = (
    r"(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z][A-Za-z0-9]*+(?:;|(?!=)))"
)


def extract_tags(html: str, name: str) -> str:
    """Extract the attribute text of each ``name`` start tag, in document order.

    Comments, scripts, styles and other tags are also matched and then discarded, so that markup
    inside them is never mistaken for a tag.
    """
    target_tag = rf"{name}(?=[\s/>])({_TAG_BODY_PATTERN})>"
    pattern = rf"(?is)<(?:{_COMMENT_PATTERN}|{_SCRIPT_OR_STYLE_PATTERN}|{target_tag}|[a-z]{_TAG_BODY_PATTERN})"
    return f"array_remove(regexp_extract_all({html}, {quoted(pattern)}, 2), '')"


def extract_attribute(tag: str, name: str) -> str:
    """Return the decoded value of the tag's first ``name`` attribute, or '' if it is missing."""
    other_attributes = rf"(?:[\s/]*+(?!{name}(?![^\s/=])){_ATTRIBUTE_PATTERN})*+"
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|\S*+)"""
    pattern = rf"(?i)^{other_attributes}[\s/]*+{name}\s*+=\s*+{value_pattern}"
    return let(
        "raw", f"regexp_extract({tag}, {quoted(pattern)}, 1)", _decode_entities("raw")
    )


def _decode_entities(text: str) -> str:
    """Decode HTML entities. A bare ``&name=`` in a query string is not treated as an entity."""
    entities_json = json.dumps(html5, ensure_ascii=False, separators=(",", ":"))
    entity_map = f"from_json({quoted(entities_json)}, 'map<string,string>')"
    digits = "regexp_extract(piece, '^&#[xX]?0*([0-9a-fA-F]*)', 1)"
    code_point = (
        f"bigint(conv(left({digits}, 8), IF(piece RLIKE '^&#[xX]', 16, 10), 10))"
    )
    character = r"""IF(code BETWEEN 1 AND 1114111 AND code NOT BETWEEN 55296 AND 57343,
        decode(unhex(concat('0000FEFF', lpad(hex(code), 8, '0'))), 'UTF-32'), '\uFFFD')"""
    latin1_chars, cp1252_chars = (
        quoted(_CP1252_CODES.decode(charset)) for charset in ("latin-1", "cp1252")
    )
    character = f"translate({character}, {latin1_chars}, {cp1252_chars})"
    decoded = f"""array_join(transform(
        regexp_extract_all({text}, '&{_ENTITY_SUFFIX_PATTERN}?|[^&]++', 0),
        piece -> CASE
            WHEN startswith(piece, '&#') THEN {let('code', code_point, character)}
            WHEN startswith(piece, '&') THEN coalesce({entity_map}[substring(piece, 2)], piece)
            ELSE piece END), '')"""
    return f"IF({text} RLIKE '&(?!amp;){_ENTITY_SUFFIX_PATTERN}', {decoded}, replace({text}, '&amp;', '&'))"
