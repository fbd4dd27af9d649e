"""Tests for HTML parsing. The malformed markup is synthetic."""

import random
from html import unescape
from html.entities import html5

import pytest

from hearthset.functions.markup import extract_attribute, extract_tags
from hearthset.sites import Sites
from hearthset.sources.pages import extract_gallery_photos
from tests.brute_force import parse_start_tags
from tests.support import evaluate, frame, collect_rows


def extract_image_sources(spark, pages):
    expression = f"transform({extract_tags('html', 'img')}, tag -> {extract_attribute('tag', 'src')})"
    return evaluate(spark, expression, "html string", zip(pages))


def test_tag_extraction_matches_browser_parsing(spark):
    cases = {
        "<!-- <img src=a> --><img src=b>": ["b"],
        "<!--><img src=a><!-- never closed <img src=b>": ["a"],
        "<script>x = '</scripts><img src=a>'</SCRIPT ><img src=b>": ["b"],
        "<script>'<!--'</script><img src=a><style><img src=b>": ["a"],
        "<scripted><img src=a></scripted>": ["a"],
        '<a title="<img src=a> <script>"><img src=b>': ["b"],
        "1 < 2 <img alt=it's src=a> it's <img src=b>": ["a", "b"],
        '<img alt="a > b"src="c"/><img/src=d><img src=e/>': ["c", "d", "e/"],
        '<img data-src=a srcset=b alt=" src=c "><img src src=d>': ["", ""],
        "<IMG\nSRC\t=\n' a '>": [" a "],
        '<img src=a><img src="b><img src=c>': ["a"],
    }
    assert extract_image_sources(spark, cases) == list(cases.values())


def test_entities_are_decoded_once(spark):
    cases = {
        "a&amp;b&amp;amp;c": "a&b&amp;c",
        "?w=1&h=2&copy=3&region&x": "?w=1&h=2&copy=3&region&x",
        "&lt;&gt;&quot;&apos;&#39;&#x2F;&sol;&amp;lt;": "<>\"''//&lt;",
        "&eacute;&euro;&#128512;&#0000000065&copy &AMP;": "é€😀A© &",
        "&#0;&#xD800;&#99999999999999999999;": "\ufffd" * 3,
        "&unknown; & &# &#x; &;": "&unknown; & &# &#x; &;",
    }
    assert extract_image_sources(spark, [f'<img src="{raw}">' for raw in cases]) == [
        [text] for text in cases.values()
    ]


def test_decodes_all_named_entities_and_windows_1252_codes(spark):
    entities = (
        [f"&{name}" for name in html5]
        + [f"&#{code};" for code in range(128, 161)]
        + ["&#x96;"]
    )
    image_sources = extract_image_sources(
        spark, [f'<img src="a{entity}/b">' for entity in entities]
    )
    assert image_sources == [[f"a{unescape(entity)}/b"] for entity in entities]


def test_matches_stdlib_parser_on_random_pages(spark):
    rng = random.Random(3)

    def generate_tag():
        values = [
            '"a > b"',
            "'it\"s'",
            "bare",
            '""',
            '"<img src=in>"',
            '"x&amp;y&z=1"',
            '" src=no "',
            "'<!--'",
        ]
        names = rng.choices(
            ["src", "SRC", "data-src", "alt", "class"], k=rng.randrange(1, 4)
        )
        attrs = [name + rng.choice(["=", " = "]) + rng.choice(values) for name in names]
        return f"<{rng.choice(['img', 'IMG', 'a', 'imgx'])}\n{' '.join(attrs)}{rng.choice(['>', ' />'])}"

    wrappers = ["{}", "{}", "<!-- {} -->", "<style>{}</style>", "<p>it's {}</p>"]
    pages = [
        "".join(rng.choice(wrappers).format(generate_tag()) for _ in range(6))
        for _ in range(500)
    ]
    assert extract_image_sources(spark, pages) == [
        [attrs["src"] for attrs in parse_start_tags(page, "img")] for page in pages
    ]


@pytest.mark.parametrize(
    "filler", ["<a b=c ", "<img ", "<!-", '<p a="1" b="2">', "<", "&amp;"]
)
def test_large_pages_are_fully_parsed(spark, filler):
    (image_sources,) = extract_image_sources(
        spark, [filler * 200_000 + "><img src=last>" + filler * 200_000]
    )
    assert image_sources[-1] == "last"


def test_per_page_limit_and_gallery_domain_are_configurable(spark):
    html = (
        "<img class=photo-item>"
        + '<img class=photo-item src="http://own.example/a?w=280&h=390">' * 3
    )
    pages_df = frame(
        spark,
        "page_id bigint, term_id bigint, term string, html string",
        [(1, 1, "tv", html)],
    )
    photos_df = extract_gallery_photos(
        pages_df, per_page=2, sites=Sites(gallery_domain="own.example")
    )
    assert collect_rows(photos_df.select("pos", "large_url")) == [
        (1, "http://own.example/a?w=800&h=600")
    ]
