import random
from urllib.parse import quote_plus

from hearthset.functions.naming import (
    file_name_from_url_path,
    file_name_from_full_url,
    sample_prefix,
)
from hearthset.functions.sql import quoted
from hearthset.functions.urls import form_urlencode, resolve_url, extract_url_host
from tests.brute_force import path_name, build_filename
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import evaluate

# Examples from RFC 3986, section 5.4, resolved against the base URL http://a/b/c/d;p?q.
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    ";x": "http://a/b/c/;x",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "./": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    ".g": "http://a/b/c/.g",
    "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


def test_url_resolution_follows_rfc_3986(spark):
    cases = [("http://a/b/c/d;p?q", *example) for example in RFC_EXAMPLES.items()] + [
        ("http://a", "g", "http://a/g"),
        ("http://a?x=/y/", "g", "http://a/g"),
        ("http://a/b//c/#f/g", "../d e/É", "http://a/b//d e/É"),
        ("HTTPS://A/b/", "//Host/x/../y", "HTTPS://Host/y"),
        ("http://a/b/", "http://c/d/./../e?", "http://c/e?"),
    ]
    assert evaluate(
        spark, resolve_url("base", "href"), "base string, href string", cases
    ) == [case[2] for case in cases]


def test_host_extraction(spark):
    cases = {
        "HTTP://A.Example:80/x": "a.example",
        "a.example/x": "",
        "x/?u=ftp://b#c": "b",
        "h://[::1]:8?q": "[::1]",
    }
    assert evaluate(
        spark, extract_url_host("url"), "url string", cases.items()
    ) == list(cases.values())


def test_form_encoding(spark):
    texts = ["".join(map(chr, range(1, 128))), "é 😀%7E", ""]
    assert evaluate(spark, form_urlencode("text"), "text string", zip(texts)) == list(
        map(quote_plus, texts)
    )


def test_filenames_for_known_urls(spark):
    rows = [
        ("coco_tv", "http://images.cocodataset.org/train2017/000000000009.jpg"),
        ("coco_tv", "http://images.cocodataset.org/train2017/000000000025.jpg"),
        ("t", "https://h.example/a.PNG?w=10"),
    ]
    filenames_expr = f"array({file_name_from_url_path('prefix', 'url')}, {file_name_from_full_url('prefix', 'url')})"
    assert evaluate(spark, filenames_expr, "prefix string, url string", rows) == [
        ["coco_tv_20a1ede3.jpg"] * 2,
        ["coco_tv_f10df69c.jpg"] * 2,
        ["t_bb55bc80.png", "t_bb55bc80.jpg"],
    ]


def test_filenames_for_random_urls_match_reference(spark):
    rng = random.Random(2)
    url_prefixes = ["https://h.png", "http://h:80/", "//h.webp", "h.example/", ""]
    url_parts = [
        "a",
        "/",
        ".",
        ".png",
        ".JPEG",
        "webp",
        ";v=1",
        "?q",
        "#f",
        "é ",
        ".gif",
    ]
    urls = [
        rng.choice(url_prefixes) + "".join(rng.choices(url_parts, k=rng.randrange(6)))
        for _ in range(3000)
    ]
    filenames_expr = f"array({file_name_from_url_path(quoted('p'), 'url')}, {file_name_from_full_url(quoted('p'), 'url')})"
    expected = [[path_name("p", url), build_filename("p", url)] for url in urls]
    assert evaluate(spark, filenames_expr, "url string", zip(urls)) == expected


def test_zero_padding_does_not_truncate(spark):
    assert evaluate(spark, sample_prefix("n"), "n bigint", [(7,), (12345,)]) == [
        "sample_007",
        "sample_12345",
    ]


def test_quoted_literals_round_trip_through_spark_sql(spark):
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "it's",
        "''",
        r"\%\_\n\u0041",
        "${env:HOME}",
        "\\${x}",
        "{a} -- /*",
        "\0",
    ]
    assert evaluate(
        spark, f"array({', '.join(map(quoted, texts))})", "n int", [(1,)]
    ) == [texts]
