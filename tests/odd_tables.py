"""Small input tables covering edge cases. All content, valid or malformed, is synthetic test data."""

import json

from tests.brute_force import catalog_url, path_name
from tests.support import at, jpeg, jpeg_segment, append_table_file, png

VALID_JPEG = jpeg(800, 600)
HOMES_BASE_URL = "https://www.homes.example"
PROMOTED_IMAGE_URL = "https://images.gallery.example/promoted-room.jpeg"
EDGE_CASE_TEXTS = (
    'a "TV", \\ and\nmore',
    "crlf\r\ninside",
    "lone\rreturn",
    " spaces ",
    "NA",
    "null",
    "",
    '"',
    '""',
    "ends in \\",
    "#hash",
    "TÉLÉ 😀 İ ΟΔΟΣ",
    "007",
    "tab\tand separator",
    None,
)


def find_colliding_urls():
    """Return two URLs whose hashes share the same eight-digit prefix."""
    seen = {}
    for i in range(1_000_000):
        url = f"http://c.example/{i}.jpg"
        first_url = seen.setdefault(path_name("", url), url)
        if first_url != url:
            return first_url, url
    raise AssertionError("no collision found")


def property_url(name):
    return f"{HOMES_BASE_URL}/homedetails/{name}/"


def card(href):
    return f'<a data-test="property-card-link" href="{href}">home</a>'


def img(css_class, src):
    return f'<img class="{css_class}" src="{src}">'


def unsplash_body(*photos):
    return json.dumps({"results": list(photos)})


def unsplash_photo(photo_id, description="a room"):
    return {
        "id": photo_id,
        "description": description,
        "urls": {"regular": f"http://u.example/{photo_id}"},
    }


def flickr_body(*photos):
    return json.dumps({"photos": {"photo": list(photos)}})


def fetch_row(fetch_id, url, hours, content=VALID_JPEG, status=200, source="pexels"):
    return fetch_id, source, url, status, "image/gif", content, at(hours), at(hours + 1)


def response_row(response_id, source, term_id, page, body, status=200, hours=0):
    return (
        response_id,
        source,
        term_id,
        f"term {term_id % 3}",
        page,
        status,
        body,
        at(hours),
        at(hours + 1),
    )


def _search_terms():
    terms = ["living  room, TV", "é & 100% ~*'+", "", None, "living  room, TV"]
    settings = zip(terms, [None, 2, 1, 1, 0], [None, 7, None, None, 5])
    rows = [
        (source, *setting)
        for setting in settings
        for source in ("pexels", "unsplash", "flickr", "zillow")
    ]
    return [
        (term_id, *row)
        for term_id, row in enumerate(
            [*rows, ("flickr", "x", -1, 1), ("other", "x", 1, 1)], 1
        )
    ]


def _url_lists():
    sample_urls = [
        "http://l.example/late.PNG?w=1",
        None,
        "",
        "http://l.example/once",
        " http://l.example/a b.webp;v=1",
    ]
    sample_urls += [
        "http://l.example/late.PNG?w=1",
        "l.example/no-scheme.jpeg#x.png",
        "http://l.example/never",
    ]
    tv_urls = [
        "http://l.example/once",
        "http://l.example/once",
        "",
        "http://v.example/3",
    ]
    rows = [
        ("sample", 998 + 3 * position, url) for position, url in enumerate(sample_urls)
    ]
    rows += [("tv", position, url) for position, url in enumerate(tv_urls)] + [
        ("other", 0, "http://u.example/a")
    ]
    return [(100 - i, *row) for i, row in enumerate(rows)]


def _gallery_pages():
    edge_case_html = f"""<!-- {img('photo-item', 'http://g.example/comment')} -->
        <SCRIPT>let s = '{img('photo-item', 'http://g.example/script')}';</SCRIPT>
        <div title="<!-- <img class=photo-item src=http://g.example/title>">
        <img class="a photo-item__img" alt="q > r" data-src="http://g.example/1.jpg?a=1&amp;b=2&c=3">
        <img src="" class='photo-item' data-src='http://g.example/2&#46;png'/>
        <IMG CLASS=photo-item SRC=http://g.example/3.webp><img class="photo-item"><img>
        <img class="Photo-Item" src="http://g.example/case"><img data-class="photo-item" src="http://g.example/4">
        <imgs class="photo-item" src="http://g.example/5"><img class="photo-item" src="data:,x" data-src="y">
        <img class = "photo-item" alt=" src=bad "
             src = "{PROMOTED_IMAGE_URL}?w=280&amp;h=390" src="http://g.example/second">
        <img class="photo-item" src="http://g.example/cut"""
    many_images_html = '<img class="photo-item">' + "".join(
        img("photo-item", f"http://g.example/n{n}") for n in range(12)
    )
    promoted_html = img("photo-item", f"{PROMOTED_IMAGE_URL}?w=800&h=600") + img(
        "photo-item", "http://g.example/t?w=280&h=390"
    )
    pages = [
        (9, "tv / wall", edge_case_html),
        (5, " two  words", promoted_html),
        (5, "again", many_images_html),
    ]
    pages += [(1, "x", None), (2, "y", "")]
    return [
        (n, term_id, term, "http://g.example/", html, at(n))
        for n, (term_id, term, html) in enumerate(pages, 1)
    ]


def _listing_pages():
    search_url = f"{HOMES_BASE_URL}/homes/town/1_p/?q=/a/b"
    links = [
        "",
        "../../../homedetails/b/",
        "//www.homes.example/homedetails/a/",
        "/HomeDetails/x/",
        property_url("a"),
    ]
    links += [
        "/homedetails/../agents/",
        "./../../../../homedetails/gone/?a=1&amp;b=../2#top",
        "/homedetails/empty/",
    ]
    non_matching_anchor = '<a data-test="property-card-links" href="/homedetails/z/">'
    pages = [
        ("search", 4, 1, search_url, "".join(map(card, links)) + non_matching_anchor),
        ("search", 8, 1, search_url, card(property_url("a"))),
        ("search", 8, 2, search_url, None),
        ("search", None, None, search_url, card(property_url("chain-0"))),
    ]
    detail_pages = [
        (
            property_url("a"),
            img("photo", "/p/shared-ROOM.jpg")
            + img("my-photos", "own.png")
            + card(property_url("a")),
        ),
        (
            property_url("a"),
            '<img class="photo" data-src="/p/lazy.jpg">' * 10
            + img("photo", "/p/eleventh-room.jpg"),
        ),
        (
            property_url("b"),
            img("photo", "../../p/shared-ROOM.jpg")
            + img("photo", "/p/link.jpg")
            + card("../a/"),
        ),
        (
            property_url("unlinked"),
            img("photo", "/p/link.jpg")
            + img("photo", "/p/kitchen.jpg")
            + card(property_url("behind")),
        ),
        (property_url("empty"), None),
    ]
    detail_pages += [
        (
            property_url(f"chain-{n}"),
            card(f"../chain-{(n + 1) % 9}/") + img("photo", PROMOTED_IMAGE_URL),
        )
        for n in range(21)
    ]
    pages += [("detail", None, None, url, html) for url, html in detail_pages]
    return [(page_id, *page, at(0)) for page_id, page in enumerate(pages, 1)]


def _api_responses():
    malformed_elements = [None, 5, [unsplash_photo("nested")], {"id": "x"}]
    malformed_elements += [{"id": "y", "urls": "text"}, {"urls": {"regular": "u"}}]
    captioned_photos = [
        unsplash_photo(f"t{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    flickr_payload = flickr_body(
        {
            "id": 70000000000000000001,
            "title": "TV wall",
            "url_b": "http://u.example/a",
            "url_c": "http://u.example/b",
        },
        {"id": "002", "url_b": "", "url_c": "http://u.example/c.PNG"},
        {"id": "3", "url_b": "http://v.example/0", "url_c": "http://u.example/d"},
        {"id": "4", "url_b": None},
    )
    valid_body = unsplash_body(unsplash_photo("lost"))
    responses = [
        (
            "unsplash",
            6,
            1,
            unsplash_body(unsplash_photo("a", "later term"), *captioned_photos),
        ),
        (
            "unsplash",
            2,
            1,
            unsplash_body(
                unsplash_photo("a", None), *malformed_elements, unsplash_photo("b")
            ),
        ),
        ("unsplash", 2, 2, valid_body[:-1]),
        ("unsplash", 2, 2, unsplash_body(unsplash_photo("d"))),
        ("unsplash", 2, 3, valid_body + " trailing"),
        ("unsplash", 2, 3, valid_body, 500),
        ("unsplash", 2, 4, valid_body.replace('"', "'")),
        ("unsplash", 2, 4, valid_body, None),
        ("unsplash", 2, 5, f"[{valid_body}]"),
        ("unsplash", 2, 5, f"{valid_body}, {valid_body}"),
        ("unsplash", 6, 2, '{"results": "none"}'),
        ("flickr", 3, 1, flickr_payload),
        ("flickr", 3, 2, '{"stat": "fail"}'),
        ("flickr", 3, 3, '{"photos": {"photo": {"id": "1"}}}'),
        ("flickr", 3, 4, flickr_body()),
        ("flickr", 7, 1, None),
        ("flickr", 7, 1, "null"),
        ("flickr", 7, 2, " "),
        ("other", 22, 1, valid_body),
    ]
    rows = [
        response_row(response_id, *response)
        for response_id, response in enumerate(responses, 1)
    ]
    return rows + rows[1:3]


def _catalog_files():
    def make_image(image_id, **overrides):
        return {
            "id": image_id,
            "file_name": "f.jpg",
            "coco_url": catalog_url(image_id),
            "width": 640,
            **overrides,
        }

    def make_annotations(*pairs):
        return [
            {"image_id": image_id, "category_id": category_id}
            for image_id, category_id in pairs
        ]

    malformed_entries = [
        None,
        "text",
        {"id": "7"},
        {"id": 7.5},
        {"width": 1},
        make_image(5, width="wide", height=4.5),
    ]
    first_catalog = {
        "images": [
            make_image(1),
            *malformed_entries,
            make_image(1),
            make_image(2),
            make_image(3),
            make_image(1234567890123),
        ],
        "annotations": [
            *make_annotations(
                (1, 1),
                (1, 1),
                (2, 2),
                (3, 4),
                (9, 1),
                (None, 1),
                (5, None),
                (1234567890123, 1),
            ),
            3,
        ],
        "categories": [
            {"id": category_id, "name": name}
            for category_id, name in [(1, "tv"), (1, "tv"), (1, "screen"), (2, "TV")]
        ],
    }
    first_catalog["categories"] += [
        {"id": 4, "name": "tv"},
        {"name": "no id"},
        {"id": 6},
        None,
    ]
    second_catalog = {
        "images": [
            make_image(3, coco_url=None),
            make_image(9),
            make_image(1),
            make_image(1, coco_url="http://l.example/once"),
        ],
        "annotations": make_annotations((9, 1), (1, 2)),
        "categories": [{"id": 1, "name": "sofa"}, {"id": 2, "name": "tv"}],
    }
    truncated_json = json.dumps(
        {"images": [make_image(77)], "annotations": make_annotations((77, 1))}
    )[:-2]
    bodies = [
        json.dumps(first_catalog),
        json.dumps(second_catalog, indent=2),
        truncated_json,
        json.dumps({"images": [make_image(8)]}),
    ]
    bodies += ["{}", "", "[]"]
    return [
        (file_id, f"catalog/{file_id}.json", body)
        for file_id, body in enumerate(bodies, 1)
    ]


def _image_fetches():
    exif_thumbnail = jpeg_segment(0xE1, b"Exif\0\0" + jpeg(160, 120, 300))
    dimensions = [(400, 300), (399, 300), (400, 299), (299, 300)]
    dimensions += [(1200, 400), (1201, 400), (1250, 400), (450, 1500), (400, 1334)]
    contents = [
        None,
        b"",
        b"<html>" * 1000,
        VALID_JPEG[:-1],
        png(800, 600)[:-1],
        b"RIFF\0\0\0\0WEBP" * 500,
        b"GIF89a" * 1000,
    ]
    contents += [jpeg(800, 600, size) for size in (1023, 1024, 4999, 5000)] + [
        png(*pair) for pair in dimensions
    ]
    contents += [
        jpeg(900, 700, before_frame=exif_thumbnail, frame_marker=0xC2),
        VALID_JPEG + b"trailer",
    ]
    attempts = [
        (f"http://v.example/{i}", 1, content) for i, content in enumerate(contents)
    ]
    successful_urls = [
        *(
            "http://l.example/once",
            " http://l.example/a b.webp;v=1",
            "l.example/no-scheme.jpeg#x.png",
            "",
        ),
        *(
            "http://g.example/1.jpg?a=1&b=2&c=3",
            "http://g.example/2.png",
            "http://g.example/3.webp",
        ),
        *(
            "http://g.example/n8",
            "http://g.example/n9",
            "http://g.example/comment",
            "HTTP://V.Example:8080?x=a:1",
        ),
        *(
            f"{PROMOTED_IMAGE_URL}?w=800&h=600",
            f"{PROMOTED_IMAGE_URL}?w=280&h=390",
            PROMOTED_IMAGE_URL,
            property_url("a") + "own.png",
        ),
        *(
            f"{HOMES_BASE_URL}/p/{name}.jpg"
            for name in ("shared-ROOM", "link", "kitchen", "eleventh-room")
        ),
        *map(catalog_url, (1, 3, 9, 77, 1234567890123)),
        *find_colliding_urls(),
    ]
    attempts += [
        (url, 5.000001, jpeg(800, 600, 6000 + i))
        for i, url in enumerate(successful_urls)
    ]
    retried_url = "http://l.example/late.PNG?w=1"
    attempts += [
        (retried_url, 9),
        (retried_url, 2, VALID_JPEG, 404),
        (retried_url, 3, VALID_JPEG, 304, "flickr"),
        (retried_url, 3),
        (retried_url, 70, None, None),
    ]
    attempts += [("http://l.example/once", 4, VALID_JPEG, 503)]
    stock_photo_ids = [
        "a",
        "b",
        "d",
        "lost",
        *(f"t{n}" for n in range(len(EDGE_CASE_TEXTS))),
    ]
    attempts += [
        (f"http://u.example/{photo_id}", 0.123456, png(300, 300), 200, "unsplash")
        for photo_id in stock_photo_ids
    ]
    attempts += [
        ("http://u.example/c.PNG", hours, VALID_JPEG, 200, "flickr")
        for hours in (-0.001, 0, 24, 24.001)
    ]
    rows = [
        fetch_row(fetch_id, *attempt) for fetch_id, attempt in enumerate(attempts, 1)
    ]
    return rows + rows[::4]


def _photo_records():
    def make_record(filename, url, source, run_id=1, **extra_fields):
        return {
            "run_id": run_id,
            "filename": filename,
            "source_url": url,
            "source": source,
            **extra_fields,
        }

    rows = [
        *[
            make_record(
                "a_1.jpg",
                "http://u.example/a",
                "unsplash",
                description="Flat",
                title="Screen tv",
            )
        ]
        * 2,
        make_record(
            "a_1.jpg",
            "http://u.example/a",
            "unsplash",
            2,
            description="Flat",
            title="Screen tv",
        ),
        make_record("a_1.jpg", "http://u.example/b", "Unsplash", title="a hearth"),
        make_record(
            "b_1.png",
            "http://u.example/b",
            "flickr",
            flickr_id="0012",
            downloaded_at=1740442249.986256,
        ),
        make_record("b_1.png", "http://u.example/b", None, description=""),
        make_record(
            "c.jpg",
            "http://r.example/LivingRoom?kitchen",
            "",
            coco_id=2**63 - 1,
            has_tv=False,
        ),
        make_record(
            "d.jpg",
            f"{PROMOTED_IMAGE_URL}?w=800&h=600",
            "pexels",
            has_tv=True,
            title="100% 4K+ (new) ${x}",
        ),
        *(
            make_record(f"tv_{n}.jpg", catalog_url(n), "unknown", category="tv")
            for n in (1, 9, 77, 10**18)
        ),
        *(
            make_record(f"t{n}.jpg", f"http://t.example/{n}", "flickr", title=text)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        make_record(' odd, "name"\n.jpg', "http://t.example/name", "flickr"),
    ]
    return [{"record_id": record_id, **row} for record_id, row in enumerate(rows, 1)]


def _metadata_files():
    def make_record(filename, **extra_fields):
        return {
            "filename": filename,
            "source_url": f"http://u.example/{filename}",
            **extra_fields,
        }

    records = [
        make_record("b", has_tv="yes", coco_id=1.5, downloaded_at="noon", note=[1]),
        None,
        7,
        {"filename": "", "source_url": "u"},
        make_record(
            "a",
            source="unsplash",
            has_tv=True,
            coco_id=2**40,
            downloaded_at=17,
            flickr_id=12,
            title="",
        ),
        make_record("a", source="unsplash", description='line\n"two"'),
    ]
    csv_text = (
        'source_url,extra,"filename",has_tv,coco_id,title,downloaded_at\r\n'
        'http://m.example/1,x,one,TRUE,12,"a ""b"",\r\nc\\",1.5\r\n'
        'http://m.example/1,,one,false,, NA 55" ,\r\n\r\n'
        "http://m.example/2,,two,yes,,,\r\nhttp://m.example/3,,three,,1x,,\r\nhttp://m.example/4,,four,,,,1d\r\n"
        'http://m.example/5,,five,,,,,\r\nhttp://m.example/6,,six\r\n,,seven,,,,\r\nhttp://m.example/8,,null,,,"",1e3'
    )
    files = [
        ("a.json", json.dumps(records, indent=2)),
        ("cut.json", json.dumps([make_record("x"), make_record("y")])[:-1]),
        ("object.json", json.dumps(make_record("z"))),
        ("none.json", "[]"),
        ("empty.json", ""),
        ("a.csv", csv_text),
        (
            "b.csv",
            "filename,source_url\nsame,http://m.example/9\nsame,http://m.example/9\n",
        ),
        ("header.csv", "filename,source_url"),
        ("empty.csv", ""),
        ("notes.txt", json.dumps([make_record("ignored")])),
    ]
    return [(file_id, *file) for file_id, file in enumerate(files, 1)]


def _stored_files():
    writes = [
        ("images/a_1.jpg", 10, 1),
        ("images/a_1.jpg", 7, 3),
        ("images/a_1.jpg", 5, 3),
        ("images/a_1.jpg", 99, 2),
    ]
    writes += [("images/b_1.png", 0, 1)] * 2 + [("images/_huge.jpg", 2**33, 1)]
    other_paths = [
        "images/c.jpg",
        "images/a_2.JPG",
        "images/a_3.jpeg",
        "images/jpg",
        "images/dot.",
        "images/sub/a_4.jpg",
    ]
    writes += [(path, 3, 1) for path in [*other_paths, "backup/images/d.jpg"]]
    return [(path, size, at(hours)) for path, size, hours in writes]


def _annotation_rows():
    annotations = [
        ("a_1.jpg", True, False, " 1, 2.5 ,3,4", "", " Living_Room ", 5, 5),
        ("a_1.jpg", False, True, "1,2,3,4", None, "kitchen", 3, 2),
        ("a_1.jpg", None, False, " ", "", "", 0, 9),
        ("b_1.png", True, True, "1,2,0,4", "1,2,3", "exterior", 1, 1),
        ("b_1.png", True, None, "1,2,3,4\n", "0,0,0.1,9", "  ", 2, 1),
        ("c.jpg", False, False, "-1,2,3,4", "1.,2,3,4", None, 6, 1),
        ("t0.jpg", False, True, "", "١,2,3,4", "EXTERIOR", 4, 1),
        ("unknown.jpg", False, False, "", "", "", 4, 1),
        ("", False, False, "", "", "", 0, 1),
        (None, None, None, None, None, None, None, 1),
        (None, True, False, "1,2,3,4", "", "office", 3, 1),
    ]
    rows = [
        (row_id, *row[:-1], at(row[-1])) for row_id, row in enumerate(annotations, 1)
    ]
    return rows + rows[2:4]


def _filter_keywords():
    keyword_lists = {
        "tv": ["tv", "tv", "flat screen", "télé", "OLED"],
        "fireplace": ["hearth", None],
        "signs": ["4k+", "(new)", "100%", "\\", '"', "'", "n.w", "${x}", "οδος"],
        "anything": [""],
        "unset": [None],
    }
    pairs = [
        (name, keyword)
        for name, keywords in keyword_lists.items()
        for keyword in keywords
    ]
    return [(keyword_id, *pair) for keyword_id, pair in enumerate(pairs, 1)]


TABLE_BUILDERS = {
    "search_terms": _search_terms,
    "url_lists": _url_lists,
    "gallery_pages": _gallery_pages,
    "listing_pages": _listing_pages,
    "api_responses": _api_responses,
    "catalog_files": _catalog_files,
    "image_fetches": _image_fetches,
    "photo_records": _photo_records,
    "metadata_files": _metadata_files,
    "stored_files": _stored_files,
    "annotation_rows": _annotation_rows,
    "filter_keywords": _filter_keywords,
}


def write_edge_case_tables(data_dir):
    """Write each table as two files, with its rows out of order."""
    for name, make_rows in TABLE_BUILDERS.items():
        rows = make_rows()[::-1]
        append_table_file(data_dir, name, rows[::2])
        append_table_file(data_dir, name, rows[1::2])


def write_empty_tables(data_dir):
    for name in TABLE_BUILDERS:
        append_table_file(data_dir, name, [])
