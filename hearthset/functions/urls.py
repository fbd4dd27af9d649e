"""Parse URLs, resolve links and encode query values.

Collected URLs contain spaces and often lack a scheme. ``parse_url`` rejects those, so components
are extracted with the RFC 3986 patterns, which accept any string.
"""

from hearthset.functions.sql import let

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN_PATTERN = f"(?:{_SCHEME_PATTERN})?(?://[^/?#]*)?"


def _regexp_extract(text: str, pattern: str) -> str:
    return f"regexp_extract({text}, r'{pattern}', 1)"


def _extract_origin(url: str) -> str:
    return _regexp_extract(url, f"^({_ORIGIN_PATTERN})")


def _extract_full_path(url: str) -> str:
    return _regexp_extract(url, f"^{_ORIGIN_PATTERN}([^?#]*)")


def extract_url_path(url: str) -> str:
    """Extract the path, excluding the scheme, host, query, fragment and the last segment's ``;`` parameters."""
    return rf"regexp_replace({_extract_full_path(url)}, r';[^/]*+\z', '')"


def extract_url_host(url: str) -> str:
    """Return the lowercase host without its port, or '' if the URL has no ``://``."""
    return rf"lower(regexp_replace({_regexp_extract(url, '://([^/?#]*)')}, r':[0-9]+\z', ''))"


def form_urlencode(text: str) -> str:
    """URL-encode a query value: ``_.-~`` are unchanged, spaces become ``+``, other special characters ``%XX``."""
    return f"replace(replace(url_encode({text}), '*', '%2A'), '%7E', '~')"


def resolve_url(base_url: str, link: str) -> str:
    """Resolve ``link`` against ``base_url`` to an absolute URL (RFC 3986, section 5.2)."""
    base_dir = f"""IF({base_url} RLIKE r'^{_SCHEME_PATTERN}//[^/?#]*+(?!/)',
        concat({_extract_origin(base_url)}, '/'), {_regexp_extract(base_url, '^([^?#]*/)')})"""
    base_prefix = f"""CASE
        WHEN link RLIKE '^{_SCHEME_PATTERN}' THEN ''
        WHEN startswith(link, '//') THEN {_regexp_extract(base_url, f'^({_SCHEME_PATTERN})')}
        WHEN startswith(link, '/') THEN {_extract_origin(base_url)}
        ELSE {base_dir} END"""
    absolute_url = f"""CASE
        WHEN link = '' OR startswith(link, '#') THEN concat({_regexp_extract(base_url, '^([^#]*)')}, link)
        WHEN startswith(link, '?') THEN concat({_regexp_extract(base_url, '^([^?#]*)')}, link)
        ELSE {let('merged', f'concat({base_prefix}, link)', _remove_dot_segments('merged'))} END"""
    return let("link", link, absolute_url)


def _remove_dot_segments(url: str) -> str:
    terminated_path = rf"regexp_replace({_extract_full_path(url)}, r'/\.\.?\z', '$0/')"
    normalized_path = rf"""aggregate(
        regexp_extract_all({terminated_path}, '/[^/]*|[^/]+', 0), '',
        (kept, segment) -> CASE segment
            WHEN '/.' THEN kept
            WHEN '/..' THEN regexp_replace(kept, r'(?:^|/)[^/]*+\z', '')
            ELSE concat(kept, segment) END)"""
    query_and_fragment = _regexp_extract(url, "(?s)([?#].*)")
    return f"IF(contains({url}, '/.'), concat({_extract_origin(url)}, {normalized_path}, {query_and_fragment}), {url})"
