"""Reference implementations that compute each job's expected output in plain Python.

They are independent of Spark and of the package's own logic. Each public method is named after a
job and returns that job's rows as tuples, in the job's column order.
"""

import csv
import hashlib
import io
import json
import re
import struct
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cached_property
from html.parser import HTMLParser
from types import SimpleNamespace
from urllib.parse import quote_plus, urljoin, urlparse

import pyarrow.parquet as pq

FIELDS = (
    "filename source_url source category has_tv search_term unsplash_id description flickr_id title "
    "property_url coco_id downloaded_at"
).split()
CATALOG_ARRAYS = ("images", "annotations", "categories")
APIS = ("unsplash", "flickr")
INTERIOR_KEYWORDS = ("living", "room", "interior", "kitchen")


def md5(value):
    return hashlib.md5(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def group_by(rows, key):
    by_key = defaultdict(list)
    for row in rows:
        by_key[key(row)].append(row)
    return by_key


def firsts(rows, key):
    return {group_key: group[0] for group_key, group in group_by(rows, key).items()}


def extension(text):
    suffix = text.rpartition(".")[2].lower()
    return suffix if suffix in ("jpeg", "png", "webp") else "jpg"


def path_name(prefix, url):
    return f"{prefix}_{md5(url)[:8]}.{extension(urlparse(url).path)}"


def build_filename(prefix, url):
    return f"{prefix}_{md5(url)[:8]}.{extension(url)}"


def catalog_url(image_id):
    return f"http://images.catalog.example/train2017/{image_id:012d}.jpg"


def detect_image_format(data):
    signatures = {
        "jpeg": rb"\xff\xd8\xff",
        "png": rb"\x89PNG\r\n\x1a\n",
        "webp": rb"RIFF....WEBP",
        "gif": rb"GIF8",
    }
    return next(
        (
            name
            for name, signature in signatures.items()
            if re.match(signature, data, re.DOTALL)
        ),
        "other",
    )


def parse_dimensions(data):
    """Return (width, height) of a complete JPEG or PNG, or (None, None) otherwise."""
    stream, size = io.BytesIO(data), (None, None)
    try:
        if detect_image_format(data) == "png":
            stream.seek(8)
            chunk_type = None
            while chunk_type != b"IEND":
                length, chunk_type = struct.unpack(">I4s", stream.read(8))
                struct.unpack(f">{length}xI", stream.read(length + 4))
            return struct.unpack(">II", data[16:24])
        if detect_image_format(data) == "jpeg":
            stream.seek(2)
            marker = None
            while marker != 0xFFDA:
                marker, length = struct.unpack(">HH", stream.read(4))
                segment = stream.read(length - 2)
                if marker in (0xFFC0, 0xFFC1, 0xFFC2):
                    size = struct.unpack(">HH", segment[1:5])[::-1]
            return size if b"\xff\xd9" in stream.read() else (None, None)
    except struct.error:
        pass
    return None, None


def parse_webp_dimensions(data):
    """Return (width, height) of a complete WebP, or (None, None) otherwise."""
    if len(data) >= 30 and 22 <= int.from_bytes(data[4:8], "little") <= len(data) - 8:
        if data[12:16] == b"VP8 ":
            return tuple(dim % 2**14 for dim in struct.unpack("<HH", data[26:30]))
        if data[12:16] == b"VP8L":
            bits = int.from_bytes(data[21:25], "little")
            return bits % 2**14 + 1, bits // 2**14 % 2**14 + 1
        if data[12:16] == b"VP8X":
            return tuple(
                int.from_bytes(dim, "little") + 1 for dim in (data[24:27], data[27:30])
            )
    return None, None


def strict_validation_message(fetch):
    if not fetch.ok:
        return "Download failed"
    if fetch.size < 5000:
        return "File too small"
    if fetch.format == "webp":
        return "Unsupported format: webp"
    if fetch.width is None:
        return "Invalid image format"
    dimensions = f"{fetch.width}x{fetch.height}"
    ratio = fetch.width / fetch.height
    if fetch.width >= 400 and fetch.height >= 300:
        return (
            f"Valid image: {dimensions}"
            if 0.3 <= ratio <= 3
            else f"Invalid aspect ratio: {ratio:.2f}"
        )
    return f"Image too small: {dimensions}"


def parse_start_tags(html, tag_name):
    """Return the attributes of each ``tag_name`` tag. Missing attributes default to ''."""
    tags = []

    class StartTagParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == tag_name:
                tags.append(
                    defaultdict(
                        str, {key: value or "" for key, value in reversed(attrs)}
                    )
                )

    StartTagParser().feed(html or "")
    return tags


def parse_json_as(body, expected_type):
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, expected_type) else None


def member(value, key, *allowed_types):
    """Return ``value[key]`` if ``value`` is a dict and the field's type is in ``allowed_types``, else None."""
    field = value.get(key) if isinstance(value, dict) else None
    return field if type(field) in allowed_types else None


def build_catalog_index_rows(catalog):
    """Yield the expected index rows for one annotation file."""
    images, boxes, categories = (
        member(catalog, key, list) or [] for key in CATALOG_ARRAYS
    )
    boxes_by_image = group_by(
        boxes, lambda annotation: member(annotation, "image_id", int)
    )
    categories_by_id = group_by(
        (c for c in categories if member(c, "id", int) is not None), lambda c: c["id"]
    )
    for pos, image in enumerate(images):
        if (image_id := member(image, "id", int)) is not None:
            names = {
                c.get("name")
                for b in boxes_by_image[image_id]
                for c in categories_by_id[member(b, "category_id", int)]
            }
            entry = (
                image.get("file_name"),
                member(image, "width", int),
                member(image, "height", int),
            )
            yield pos, image_id, *entry, catalog_url(image_id), len(
                boxes_by_image[image_id]
            ), sorted(names - {None})


def box(text):
    parts = (text or "").split(",")
    if len(parts) == 4 and all(
        re.fullmatch(r" *[0-9]+(\.[0-9]+)? *", part) for part in parts
    ):
        coords = [float(part) for part in parts]
        return coords if min(coords[2:]) > 0 else None
    return None


def blank(text):
    return not (text or "").strip(" ")


def caption(record):
    return f"{record.description or ''} {record.title or ''}"


def fields(record):
    return tuple(getattr(record, name) for name in FIELDS)


def known(source):
    return "unknown" if source is None else source


def share(numerator, denominator):
    return numerator / denominator if denominator else None


class BruteForce:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    def _table(self, name, *sort_columns):
        """Read a table, deduplicated and sorted by ``sort_columns``. The last of them must identify a row."""
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]
        rows_by_key = {
            tuple(getattr(row, column) for column in sort_columns): row for row in rows
        }
        return [rows_by_key[key] for key in sorted(rows_by_key)]

    # Downloads

    @cached_property
    def fetches(self):
        fetches = self._table("image_fetches", "fetched_at", "fetch_id")
        for f in fetches:
            data = f.content or b""
            f.ok, f.size, f.format = (
                f.status is not None and f.status < 400,
                len(data),
                detect_image_format(data),
            )
            f.width, f.height = parse_dimensions(data)
            f.message = strict_validation_message(f)
            f.strict = f.message.startswith("Valid")
            f.loose = (
                f.ok and f.size >= 1024 and min(f.width or 0, f.height or 0) >= 300
            )
            f.pair = f.source, f.url
        return fetches

    @cached_property
    def strict(self):
        return firsts((f for f in self.fetches if f.strict), lambda f: f.url)

    @cached_property
    def loose(self):
        return firsts((f for f in self.fetches if f.loose), lambda f: f.url)

    def image_filenames(self):
        return [
            (*pair, path_name(*pair), build_filename(*pair))
            for pair in {f.pair for f in self.fetches}
        ]

    def validate_images_simple(self):
        for f in self.fetches:
            width, height = (
                parse_webp_dimensions(f.content)
                if f.format == "webp"
                else (f.width, f.height)
            )
            message = strict_validation_message(
                SimpleNamespace(
                    ok=f.ok, size=f.size, format=None, width=width, height=height
                )
            )
            yield f.fetch_id, message.startswith(
                "Valid"
            ), message, f.size, width, height

    def validate_images_api(self):
        return [
            (f.fetch_id, f.loose, f.format == "webp", f.size, f.width, f.height)
            for f in self.fetches
        ]

    def store_accepted_images(self):
        first_accepted = firsts((f for f in self.fetches if f.strict), lambda f: f.pair)
        by_filename = {path_name(*pair): f for pair, f in first_accepted.items()}
        return [
            (name, *f.pair, f.fetch_id, f.size, md5(f.content))
            for name, f in by_filename.items()
        ]

    def export_image_files(self):
        files = [(row[0], *row[4:]) for row in self.store_accepted_images()]
        files = [
            file
            for file in files
            if not re.search("[/\0]", file[0]) and len(file[0].encode()) <= 255
        ]
        counted = [file for file in files if file[0].endswith((".jpg", ".png"))]
        by_source = group_by(counted, lambda file: file[0].partition("_")[0])
        for name, size, checksum in files:
            source = name.partition("_")[0]
            subtotals, totals = (
                (len(group), sum(file[1] for file in group) / 2**30)
                for group in (by_source[source], counted)
            )
            yield name, size, checksum, source, name.endswith(
                (".jpg", ".png")
            ), *subtotals, *totals

    def first_accepted_fetch(self):
        for pair, attempts in group_by(self.fetches, lambda f: f.pair).items():
            for i, f in [(i, f) for i, f in enumerate(attempts) if f.strict][:1]:
                yield *pair, f.fetch_id, f.fetched_at, i, len(attempts) - i - 1

    def reject_reason_counts(self):
        for key, group in group_by(
            self.fetches, lambda f: (f.source, f.message.split(":")[0])
        ).items():
            yield *key, len(group), len({f.url for f in group}), sum(
                f.size for f in group
            )

    def validation_profile_comparison(self):
        for source, group in group_by(self.fetches, lambda f: f.source).items():
            urls = {f.url for f in group}
            strict_urls = {f.url for f in group if f.strict}
            loose_urls = {f.url for f in group if f.loose}
            yield source, len(urls), len(strict_urls), len(
                loose_urls - strict_urls
            ), len(urls - loose_urls)

    def extension_format_mismatch(self):
        counts = Counter((extension(url), f.format) for url, f in self.loose.items())
        valid_pairs = {("jpg", "jpeg"), ("jpeg", "jpeg"), ("png", "png")}
        return [(*key, n, key not in valid_pairs) for key, n in counts.items()]

    def fetch_errors_by_host(self):
        def extract_host(f):
            return re.sub(
                r":[0-9]+\Z", "", re.split("[/?#]", f.url.partition("://")[2])[0]
            ).lower()

        for host, group in group_by(self.fetches, extract_host).items():
            error_counts = Counter(f.status for f in group if not f.ok)
            n_other = error_counts.total() - error_counts[404] - error_counts[None]
            yield host, len(group), error_counts[404], n_other, error_counts[
                None
            ], error_counts.total() / len(group)

    # Searches and API responses

    def _terms(self, *sources):
        return [
            t
            for t in self._table("search_terms", "term_id")
            if t.source in sources and t.term
        ]

    def _planned(self, *sources):
        terms = self._terms(*sources)
        return [
            (t, page + 1)
            for t in terms
            for page in range(5 if t.page_count is None else t.page_count)
        ]

    def gallery_search_urls(self):
        for t in self._terms("pexels"):
            words = t.term.split(" ")
            yield t.term_id, f"https://www.gallery.example/search/{'%20'.join(words)}/", "_".join(
                ["pexels", *words]
            )

    def listing_search_urls(self):
        for t, page in self._planned("zillow"):
            url = f"https://www.homes.example/homes/{'-'.join(t.term.split(' '))}_rb/{page}_p/"
            yield t.term_id, page, url, url.replace(",", "")

    def api_request_plan(self):
        templates = {
            "unsplash": (
                "https://api.stock.example/search/photos?query={}&per_page={}&page={}",
                30,
            ),
            "flickr": (
                "https://api.albums.example/services/rest/?method=flickr.photos.search&tags={}&tag_mode=any"
                "&media=photos&per_page={}&page={}&format=json&nojsoncallback=1&extras=url_c%2Curl_b",
                100,
            ),
        }
        for t, page in self._planned(*APIS):
            template, default_per_page = templates[t.source]
            url = template.format(
                quote_plus(t.term),
                default_per_page if t.per_page is None else t.per_page,
                page,
            )
            yield t.term_id, page, t.source, url

    @cached_property
    def answers(self):
        responses = [
            r
            for r in self._table("api_responses", "term_id", "page", "response_id")
            if r.source in APIS
        ]
        for r in responses:
            body = parse_json_as(r.body, dict)
            flickr_photos = member(member(body, "photos", dict), "photo", list)
            elements = (
                flickr_photos
                if r.source == "flickr"
                else member(body, "results", list) or []
            )
            checks = {
                "no_response": r.status is None,
                "http_error": (r.status or 0) >= 400,
                "bad_json": body is None,
                "no_photo_list": elements is None,
            }
            r.failure = next(
                (reason for reason, failed in checks.items() if failed), None
            )
            r.photos = (
                []
                if r.failure
                else [self._photo(r, *indexed) for indexed in enumerate(elements)]
            )
        return responses

    @staticmethod
    def _photo(response, pos, element):
        if response.source == "unsplash":
            url = member(member(element, "urls", dict), "regular", str)
            text = member(element, "description", str)
        else:
            url = member(element, "url_b", str) or member(element, "url_c", str)
            text = member(element, "title", str)
        photo_id = member(element, "id", str, int)
        error = "no_url" if not url else "no_id" if photo_id is None else None
        return SimpleNamespace(
            answer=response,
            pos=pos,
            id=str(photo_id),
            url=url,
            caption=text or "",
            problem=error,
        )

    @cached_property
    def api_offers(self):
        return [p for r in self.answers for p in r.photos if not p.problem]

    def api_photo_candidates(self):
        for p in self.api_offers:
            response = p.answer
            yield response.response_id, p.pos, response.source, response.term_id, response.page, p.id, p.url, p.caption

    def api_response_quarantine(self):
        for response in self.answers:
            errors = [(-1, response.failure)] + [
                (p.pos, p.problem) for p in response.photos
            ]
            yield from (
                (response.response_id, pos, response.source, reason)
                for pos, reason in errors
                if reason
            )

    def pending_api_requests(self):
        responses_by_request = group_by(
            self.answers, lambda r: (r.term_id, r.page, r.source)
        )
        for t, page in self._planned(*APIS):
            attempts = sorted(
                responses_by_request[t.term_id, page, t.source],
                key=lambda r: (r.fetched_at, r.response_id),
            )
            if all(r.failure for r in attempts):
                yield t.term_id, page, t.source, len(attempts), (
                    attempts[-1].status if attempts else None
                )

    def api_paging_stops(self):
        first_failures = firsts(
            (r for r in self.answers if r.failure), lambda r: (r.source, r.term_id)
        )
        return [
            (*key, r.page, r.response_id, r.failure)
            for key, r in first_failures.items()
        ]

    def search_page_yield(self):
        def get_page_key(photo):
            return photo.answer.source, photo.answer.page

        candidate_counts = Counter(map(get_page_key, self.api_offers))
        new_counts = Counter(
            map(
                get_page_key,
                firsts(self.api_offers, lambda p: (p.answer.source, p.url)).values(),
            )
        )
        request_counts = Counter((r.source, r.page) for r in self.answers)
        return [
            (*key, n, candidate_counts[key], new_counts[key], new_counts[key] / n)
            for key, n in request_counts.items()
        ]

    def search_term_cover(self):
        return greedy_set_cover(
            [(p.answer.term_id, p.url) for p in self.api_offers], 20
        )

    # HTML pages

    @cached_property
    def gallery(self):
        return self._table("gallery_pages", "term_id", "page_id")

    @cached_property
    def gallery_offers(self):
        candidates = []
        for page in self.gallery:
            photos = [
                tag
                for tag in parse_start_tags(page.html, "img")
                if "photo-item" in tag["class"]
            ]
            for pos, tag in enumerate(photos[:10]):
                if url := tag["src"] or tag["data-src"]:
                    large_url = (
                        url.replace("?w=280&h=390", "?w=800&h=600")
                        if "gallery.example" in url
                        else url
                    )
                    candidates.append(
                        SimpleNamespace(page=page, pos=pos, url=url, large=large_url)
                    )
        return candidates

    @cached_property
    def listings(self):
        pages = self._table("listing_pages", "page_id")
        for page in pages:
            hrefs = [
                tag["href"]
                for tag in parse_start_tags(page.html, "a")
                if tag["data-test"] == "property-card-link"
            ]
            links = [
                (pos, urljoin(page.url, href)) for pos, href in enumerate(hrefs) if href
            ]
            page.links = [(pos, url) for pos, url in links if "/homedetails/" in url]
            photo_srcs = [
                tag["src"]
                for tag in parse_start_tags(page.html, "img")
                if "photo" in tag["class"]
            ]
            page.photos = [
                (pos, urljoin(page.url, src))
                for pos, src in enumerate(photo_srcs[:10])
                if src
            ]
        return group_by(pages, lambda page: page.kind)

    @cached_property
    def homes(self):
        return group_by(self.listings["detail"], lambda page: page.url)

    def _is_captured(self, url):
        return any(page.html is not None for page in self.homes.get(url, []))

    def gallery_image_candidates(self):
        return [
            (c.page.page_id, c.pos, c.page.term_id, c.url, c.large)
            for c in self.gallery_offers
        ]

    def listing_property_links(self):
        return [
            (p.page_id, pos, p.term_id, url)
            for p in self.listings["search"]
            for pos, url in p.links
        ]

    def listing_photo_candidates(self):
        return [
            (p.page_id, pos, p.url, url)
            for p in self.listings["detail"]
            for pos, url in p.photos
        ]

    def listing_coverage(self):
        pages_by_term = group_by(self.listings["search"], lambda page: page.term_id)
        urls_with_photos = {page.url for page in self.listings["detail"] if page.photos}
        for t in self._table("search_terms", "term_id"):
            if t.source == "zillow":
                links = [
                    url for page in pages_by_term[t.term_id] for _, url in page.links
                ]
                unique_urls = set(links)
                counts = (
                    len(unique_urls),
                    sum(map(self._is_captured, unique_urls)),
                    len(unique_urls & urls_with_photos),
                )
                yield t.term_id, t.term, len(pages_by_term[t.term_id]), len(
                    links
                ), *counts

    def listing_link_depth(self):
        edges = [
            (page.url, url) for page in self.listings["detail"] for _, url in page.links
        ]
        depths = bfs_depths(edges, {row[-1] for row in self.listing_property_links()})
        return [(url, depth, self._is_captured(url)) for url, depth in depths.items()]

    def listings_sharing_photos(self):
        by_photo_url = group_by(
            {row[2:] for row in self.listing_photo_candidates()}, lambda pair: pair[1]
        )
        edges = [
            (a, b)
            for pairs in by_photo_url.values()
            if len(pairs) <= 20
            for a, _ in pairs
            for b, _ in pairs
        ]
        components = groups(edges)
        return [(url, *components.get(url, (url, 1))) for url in self.homes]

    @cached_property
    def offer_counts(self):
        gallery = [("pexels", c.large) for c in self.gallery_offers]
        listings = [("zillow", row[-1]) for row in self.listing_photo_candidates()]
        return Counter(
            gallery + listings + [(p.answer.source, p.url) for p in self.api_offers]
        )

    def search_offers(self):
        return [pair for pair in self.offer_counts.elements() if pair[0] != "zillow"]

    def offered_urls(self):
        return [(*pair, n) for pair, n in self.offer_counts.items()]

    def download_queue(self):
        downloaded = {f.url for f in self.fetches if f.ok}
        candidates = self.offer_counts.items()
        return [
            (*pair, n)
            for pair, n in candidates
            if pair not in self.recorded and pair[1] not in downloaded
        ]

    def collection_funnel(self):
        attempted = {f.url for f in self.fetches}
        downloaded = {f.url for f in self.fetches if f.ok}
        for source, pairs in group_by(self.offer_counts, lambda pair: pair[0]).items():
            urls = {url for _, url in pairs}
            accepted = urls & set(self.strict if source == "pexels" else self.loose)
            new_urls = [url for url in accepted if (source, url) not in self.recorded]
            stages = urls, urls & attempted, urls & downloaded, accepted, new_urls
            yield source, sum(self.offer_counts[pair] for pair in pairs), *map(
                len, stages
            )

    # Catalog

    @cached_property
    def catalog(self):
        """Parsed catalog: image entries, category names and a (category name, image ID) pair per valid annotation."""
        catalog = SimpleNamespace(images=[], names=set(), boxes=[])
        for file in self._table("catalog_files", "file_id"):
            body = parse_json_as(file.body, dict)
            images, boxes, categories = (
                member(body, key, list) or [] for key in CATALOG_ARRAYS
            )
            entries = [
                (file.file_id, *entry)
                for entry in enumerate(images)
                if member(entry[1], "id", int) is not None
            ]
            names = {
                (member(c, "id", int), c["name"])
                for c in categories
                if member(c, "name", str) is not None
            }
            image_ids = {image["id"] for *_, image in entries}
            catalog.images += entries
            catalog.names |= {name for _, name in names}
            for annotation in boxes:
                image_id, category_id = member(annotation, "image_id", int), member(
                    annotation, "category_id", int
                )
                if image_id in image_ids and category_id is not None:
                    catalog.boxes += [
                        (name, image_id) for key, name in names if key == category_id
                    ]
        catalog.last_entry = {image["id"]: image for *_, image in catalog.images}
        catalog.shuffled = sorted(
            catalog.last_entry, key=lambda image_id: md5(f"42:{image_id}")
        )
        catalog.tv = Counter(
            image_id for name, image_id in catalog.boxes if name == "tv"
        )
        return catalog

    def catalog_images(self):
        for file_id, pos, image in self.catalog.images:
            dimensions = member(image, "width", int), member(image, "height", int)
            yield file_id, pos, image["id"], image.get(
                "file_name"
            ), *dimensions, catalog_url(image["id"])

    def catalog_tv_images(self):
        return self.catalog.tv.items()

    def catalog_id_sample(self):
        return [
            (image_id, rank)
            for rank, image_id in enumerate(self.catalog.shuffled[:1000], 1)
        ]

    def catalog_fill_quota(self, quota=1000):
        ranked = [
            (image_id, rank, catalog_url(image_id))
            for rank, image_id in enumerate(self.catalog.shuffled, 1)
        ]
        return [row for row in ranked if row[2] in self.strict][:quota]

    def prefill_catalog_annotations(self):
        entries_by_url = defaultdict(list)
        for file in self._table("catalog_files", "file_id"):
            images, annotations, categories = (
                member(parse_json_as(file.body, dict), key, list) or []
                for key in CATALOG_ARRAYS
            )
            for image_id in {member(image, "id", int) for image in images} - {None}:
                entries_by_url[catalog_url(image_id)].append(
                    (image_id, annotations, categories)
                )

        def get_presence_and_bbox(url, category_name):
            present, boxes = None, []
            for image_id, annotations, categories in entries_by_url[url]:
                category_ids = {
                    member(c, "id", int)
                    for c in categories
                    if member(c, "name", str) == category_name
                }
                image_annotations = [
                    a for a in annotations if member(a, "image_id", int) == image_id
                ]
                matches = [
                    a
                    for a in image_annotations
                    if member(a, "category_id", int) in category_ids - {None}
                ]
                boxes += [member(a, "bbox", list) or [] for a in matches]
                present = bool(boxes) if category_ids else present
            boxes = [
                box
                for box in boxes
                if [type(x) in (int, float) for x in box] == [True] * 4
                and min(box[2:]) > 0
            ]
            return present, max(boxes, key=lambda box: box[2] * box[3], default=None)

        for name, record in self.last_records.items():
            if record.source_url in entries_by_url:
                flags, boxes = zip(
                    *(
                        get_presence_and_bbox(record.source_url, target)
                        for target in ("tv", "fireplace")
                    )
                )
                yield name, entries_by_url[record.source_url][0][0], *flags, *boxes

    def catalog_category_counts(self):
        boxes = group_by(self.catalog.boxes, lambda pair: pair[0])
        return [
            (name, len(boxes[name]), len(set(boxes[name])))
            for name in self.catalog.names
        ]

    def tv_label_audit(self):
        for url in {
            r.source_url
            for r in self.records
            if r.category in ("tv_detection", "tv") or r.has_tv
        }:
            id_match = re.search(r"/([0-9]{1,18})\.jpg\Z", url)
            image_id = int(id_match[1]) if id_match else None
            unconfirmed_status = (
                "no_tv" if image_id in self.catalog.last_entry else "not_in_catalog"
            )
            yield url, image_id, (
                "confirmed" if image_id in self.catalog.tv else unconfirmed_status
            )

    # Collectors

    def _entries(self, list_name):
        return [
            e
            for e in self._table("url_lists", "ordinal", "entry_id")
            if e.list_name == list_name and e.url
        ]

    def _strictly_kept(self, candidates):
        """Yield a record for each (prefix, URL, *extra fields) candidate whose URL passes strict validation."""
        for prefix, url, *extra_fields in candidates:
            if url in self.strict:
                yield path_name(prefix, url), url, *extra_fields, self.strict[
                    url
                ].fetch_id

    def collect_catalog_sample(self, size=1000):
        urls = map(catalog_url, self.catalog.shuffled[:size])
        return self._strictly_kept(
            ("coco_sample", url, "coco_dataset", "tv_detection") for url in urls
        )

    def collect_sample_list(self):
        entries = firsts(self._entries("sample"), lambda e: e.url).values()
        return self._strictly_kept(
            (f"sample_{e.ordinal:03d}", e.url, "sample_dataset", "living_room")
            for e in entries
        )

    def collect_tv_list(self):
        for e in self._entries("tv"):
            for record in self._strictly_kept(
                [("coco_tv", e.url, "coco_dataset", True, "tv_detection")]
            ):
                yield e.entry_id, *record

    def collect_tv_category(self):
        lowest_ids = sorted(self.catalog.tv)[:50]
        urls = {
            image_id: self.catalog.last_entry[image_id].get("coco_url")
            for image_id in lowest_ids
        }
        return self._strictly_kept(
            ("coco_tv", url, "coco", image_id, "tv")
            for image_id, url in urls.items()
            if url
        )

    def retry_with_later_ordinal(self):
        fetches_by_url = group_by(self.fetches, lambda f: f.url)
        for url, entries in group_by(self._entries("sample"), lambda e: e.url).items():
            for attempt, (e, f) in enumerate(zip(entries, fetches_by_url[url]), 1):
                if f.strict:
                    yield url, e.ordinal, attempt, f.fetch_id, path_name(
                        f"sample_{e.ordinal:03d}", url
                    )
                    break

    def _gallery_records(self, get_url):
        terms = {
            url: candidate.page.term
            for url, candidate in firsts(self.gallery_offers, get_url).items()
        }
        return self._strictly_kept(
            ("_".join(["pexels", *t.split(" ")]), url, "pexels", t)
            for url, t in terms.items()
        )

    def collect_gallery_photos(self):
        return self._gallery_records(lambda candidate: candidate.url)

    def collect_gallery_large_photos(self):
        return self._gallery_records(lambda candidate: candidate.large)

    def collect_keyless_dataset(self):
        yield from ((*row[:4], None, None) for row in self.collect_sample_list())
        yield from (
            (*row[:3], None, row[3], None)
            for row in self.collect_gallery_large_photos()
        )
        yield from ((*row[1:4], row[5], None, True) for row in self.collect_tv_list())

    def _kept_api_offers(self, candidates):
        return [
            p
            for p in firsts(candidates, lambda p: (p.answer.source, p.url)).values()
            if p.url in self.loose
        ]

    def _api_records(self, candidates):
        for p in self._kept_api_offers(candidates):
            source = p.answer.source
            source_fields = (
                (p.id, p.caption, None, None)
                if source == "unsplash"
                else (None, None, p.id, p.caption)
            )
            yield build_filename(
                source, p.url
            ), p.url, source, *source_fields, self.loose[p.url].fetched_at.timestamp()

    def collect_unsplash_photos(self):
        return [
            (*r[:2], *r[3:5], r[2], r[7])
            for r in self._api_records(self.api_offers)
            if r[2] == "unsplash"
        ]

    def collect_flickr_photos(self):
        return [
            (*r[:2], *r[5:7], r[2], r[7])
            for r in self._api_records(self.api_offers)
            if r[2] == "flickr"
        ]

    def collect_api_dataset(self):
        return [
            [value or None for value in record]
            for record in self._api_records(self.api_offers)
        ]

    def collect_api_until_error(self):
        failed_searches, candidates = set(), []
        for response in self.answers:
            if response.failure:
                failed_searches.add((response.source, response.term_id))
            if (response.source, response.term_id) not in failed_searches:
                candidates += [p for p in response.photos if not p.problem]
        return self._api_records(candidates)

    def resume_api_collection(self):
        return [
            r
            for r in self._api_records(self.api_offers)
            if (r[2], r[1]) not in self.recorded
        ]

    def collect_listing_photos(self):
        linked_pages = [
            page
            for *_, property_url in self.listing_property_links()
            for page in self.homes.get(property_url, [])
        ]
        candidates = [
            (url, page.url)
            for page in linked_pages
            for _, url in page.photos
            if url in self.loose
        ]
        for url, property_url in firsts(
            candidates, lambda candidate: candidate[0]
        ).values():
            yield build_filename(
                "zillow", url
            ), url, property_url, "zillow", self.loose[url].fetched_at.timestamp()

    def collect_listing_interiors(self):
        return [
            row
            for row in self.collect_listing_photos()
            if re.search("|".join(INTERIOR_KEYWORDS), row[1].lower())
        ]

    def accepted_by_term(self):
        accepted_counts = Counter(row[2:4] for row in self.collect_gallery_photos())
        accepted_counts.update(
            (p.answer.source, p.answer.term)
            for p in self._kept_api_offers(self.api_offers)
        )
        searches = {("pexels", page.term) for page in self.gallery} | {
            (r.source, r.term) for r in self.answers
        }
        yield from (("term", *search, accepted_counts[search]) for search in searches)
        for source, group in group_by(searches, lambda search: search[0]).items():
            yield "source", source, "", sum(accepted_counts[search] for search in group)
        yield "total", "", "", accepted_counts.total()

    # Metadata

    @cached_property
    def records(self):
        return self._table("photo_records", "record_id")

    @cached_property
    def recorded(self):
        return {(r.source, r.source_url) for r in self.records}

    @cached_property
    def last_records(self):
        return {r.filename: r for r in self.records}

    def _delivered(self, suffix):
        return [
            file
            for file in self._table("metadata_files", "file_id")
            if file.path.endswith(suffix)
        ]

    def read_metadata_json(self):
        field_types = {
            "has_tv": (bool,),
            "coco_id": (int,),
            "downloaded_at": (float, int),
        }
        for file in self._delivered(".json"):
            for pos, element in enumerate(parse_json_as(file.body, list) or []):
                values = []
                for name in FIELDS:
                    allowed_types = field_types.get(name, (str, int))
                    value = member(element, name, *allowed_types)
                    values.append(None if value is None else allowed_types[0](value))
                if values[0] and values[1]:
                    yield file.file_id, pos, *values

    def read_metadata_csv(self):
        booleans = {"true": True, "false": False}
        parsers = {
            "has_tv": lambda cell: booleans[cell.lower()],
            "coco_id": int,
            "downloaded_at": float,
        }
        for file in self._delivered(".csv"):
            header, *rows = list(csv.reader(io.StringIO(file.body, newline=""))) or [[]]
            for row in rows:
                try:
                    cells = dict(zip(header, row, strict=True))
                    values = [
                        parsers.get(name, str)(cells[name]) if cells.get(name) else None
                        for name in FIELDS
                    ]
                except (KeyError, ValueError):
                    continue
                if values[0] and values[1]:
                    yield file.file_id, *values

    def union_metadata_files(self):
        yield from ((row[0], "json", *row[2:]) for row in self.read_metadata_json())
        yield from ((row[0], "csv", *row[1:]) for row in self.read_metadata_csv())

    def export_metadata_json(self):
        return [(r.record_id, *fields(r)) for r in self.records]

    def export_metadata_csv(self):
        return [
            [None if value == "" else value for value in row]
            for row in self.export_metadata_json()
        ]

    def upsert_metadata(self):
        def index_by_merge_key(rows):
            return {
                (known(row[2]), row[1]): (*row[:2], known(row[2]), *row[3:])
                for row in rows
            }

        existing = index_by_merge_key(map(fields, self.records))
        incoming = index_by_merge_key(
            row[2:]
            for row in sorted(self.union_metadata_files(), key=lambda row: row[0])
        )
        for key, row in (existing | incoming).items():
            yield *row, (
                "kept"
                if key not in incoming
                else "updated" if key in existing else "inserted"
            )

    def drop_reemitted_records(self):
        for r, *duplicates in group_by(
            self.records, lambda r: (r.run_id, fields(r))
        ).values():
            yield r.record_id, r.run_id, r.filename, r.source_url, r.source, len(
                duplicates
            ) + 1

    def counts_by_source(self):
        return [
            (*count, len(self.records))
            for count in Counter(known(r.source) for r in self.records).items()
        ]

    def filename_collisions(self):
        for filename, group in group_by(self.records, lambda r: r.filename).items():
            urls = {r.source_url: r.record_id for r in group}
            if len(urls) > 1:
                yield from (
                    (filename, url, len(urls), last_id, last_id == group[-1].record_id)
                    for url, last_id in urls.items()
                )

    def urls_across_sources(self):
        for url, group in group_by(
            (r for r in self.records if r.source), lambda r: r.source_url
        ).items():
            sources = sorted({r.source.lower() for r in group})
            if len(sources) > 1:
                yield url, sources, len({r.filename for r in group}), len(group)

    # Filtering and annotation

    @cached_property
    def keywords(self):
        rows = [
            k
            for k in self._table("filter_keywords", "keyword_id")
            if k.keyword is not None
        ]
        return {
            name: {k.keyword for k in group}
            for name, group in group_by(rows, lambda k: k.list_name).items()
        }

    def _hits(self, list_name):
        keywords = self.keywords.get(list_name, ())
        return [
            (r, {keyword for keyword in keywords if keyword in caption(r).lower()})
            for r in self.records
        ]

    def keyword_filter(self):
        return [
            (name, r.record_id, r.filename)
            for name in self.keywords
            for r, hits in self._hits(name)
            if hits
        ]

    def keyword_hit_counts(self):
        for name, keywords in self.keywords.items():
            all_hits = self._hits(name)
            for keyword in keywords:
                filenames = [r.filename for r, hits in all_hits if keyword in hits]
                yield name, keyword, len(filenames), len(set(filenames)), sum(
                    hits == {keyword} for _, hits in all_hits
                )

    def interior_url_filter(self):
        matches = {
            r.source_url: [
                word for word in INTERIOR_KEYWORDS if word in r.source_url.lower()
            ]
            for r in self.records
        }
        return [row for row in matches.items() if row[1]]

    @cached_property
    def sheet_rows(self):
        return self._table("annotation_rows", "saved_at", "row_id")

    @cached_property
    def labels(self):
        scored_rows = [
            row for row in self.sheet_rows if row.quality_score in range(1, 6)
        ]
        return {
            row.filename: row
            for row in scored_rows
            if row.filename in self.last_records
        }

    def keyword_filter_quality(self):
        for target in ("tv", "fireplace"):
            selected = {r.filename for r, hits in self._hits(target) if hits}
            confusion = Counter(
                (name in selected, getattr(row, f"{target}_present"))
                for name, row in self.labels.items()
            )
            tp = confusion[True, True]
            fp = confusion[True, False]
            fn = confusion[False, True]
            tn = confusion[False, False]
            yield target, tp, fp, fn, tn, share(tp, tp + fp), share(tp, tp + fn)

    def annotation_sheet(self):
        return [
            (name, False, False, "", "", "", 0)
            for name in self.last_records
            if name not in self.labels
        ]

    def check_annotations(self):
        for row in self.sheet_rows:
            checks = {
                "no_filename": blank(row.filename),
                "unknown_file": not blank(row.filename)
                and row.filename not in self.last_records,
                "missing_flag": None in (row.tv_present, row.fireplace_present),
                "bad_score": row.quality_score not in range(1, 6),
            }
            for target in ("tv", "fireplace"):
                present = getattr(row, f"{target}_present")
                bbox_text = getattr(row, f"{target}_bbox")
                checks[f"bad_{target}_bbox"] = not blank(bbox_text) and not box(
                    bbox_text
                )
                checks[f"{target}_mismatch"] = present is blank(bbox_text)
            yield from (
                (row.row_id, reason) for reason, failed in checks.items() if failed
            )

    def merge_annotations(self):
        for name, row in self.labels.items():
            flags = (row.tv_present, row.fireplace_present)
            boxes = (box(row.tv_bbox), box(row.fireplace_bbox))
            yield name, row.row_id, *flags, *boxes, (row.room_type or "").strip(
                " "
            ).lower() or None, row.quality_score

    def annotation_progress(self):
        for source, files in group_by(
            self.last_records.values(), lambda r: known(r.source)
        ).items():
            rows = [self.labels[r.filename] for r in files if r.filename in self.labels]
            positives = sum(row.tv_present is True for row in rows), sum(
                row.fireplace_present is True for row in rows
            )
            yield source, len(files), len(rows), *positives, share(
                sum(row.quality_score for row in rows), len(rows)
            )

    # Image folder

    @cached_property
    def file_sizes(self):
        writes = self._table("stored_files", "modified_at", "size_bytes", "path")
        return {
            w.path[7:]: w.size_bytes
            for w in writes
            if re.fullmatch("images/[^/]*", w.path)
        }

    def folder_stats(self):
        def compute_stats(names):
            return len(names), sum(self.file_sizes[name] for name in names) / 2**30

        counted = [name for name in self.file_sizes if name.endswith((".jpg", ".png"))]
        by_source = group_by(counted, lambda name: name.partition("_")[0])
        totals = compute_stats(counted)
        return [
            (source, *compute_stats(names), *totals)
            for source, names in by_source.items()
        ]

    def folder_stats_by_extension(self):
        for suffix, names in group_by(
            self.file_sizes, lambda name: name.split(".")[-1] if "." in name else ""
        ).items():
            sizes = [self.file_sizes[name] for name in names]
            yield suffix, len(sizes), sizes.count(0), sum(sizes), suffix in (
                "jpg",
                "png",
            )

    def metadata_file_audit(self):
        record_counts = Counter(r.filename for r in self.records)
        for name in {*record_counts, *self.file_sizes}:
            size = self.file_sizes.get(name)
            if not record_counts[name]:
                yield name, "no_record", 0, size
            elif not size:
                yield name, (
                    "missing_file" if size is None else "empty_file"
                ), record_counts[name], size

    def restore_missing_images(self):
        fetched_urls = {f.url for f in self.fetches}
        for name, issue, n_records, _ in self.metadata_file_audit():
            if n_records:
                record = self.last_records[name]
                url = record.source_url
                valid = (
                    self.loose if record.source in (*APIS, "zillow") else self.strict
                )
                if url in valid:
                    yield name, issue, url, "restored", valid[url].fetch_id, valid[
                        url
                    ].size, md5(valid[url].content)
                else:
                    yield name, issue, url, (
                        "rejected" if url in fetched_urls else "not_fetched"
                    ), None, None, None

    def curate_dataset(self):
        n_selected = sum(
            bool(re.search("tv|fireplace", caption(r).lower())) for r in self.records
        )
        source_stats = self.folder_stats()
        return [
            (
                len(self.records),
                n_selected,
                *(source_stats[0][3:] if source_stats else (0, 0.0)),
                len(source_stats),
            )
        ]

    # Streaming jobs whose final result does not depend on arrival order

    def stream_folder_stats(self):
        return [row[:3] for row in self.folder_stats()]

    def stream_validate_images(self):
        for f in self.fetches:
            destination, filename = (
                ("accepted", path_name(*f.pair)) if f.strict else ("rejected", None)
            )
            yield f.fetch_id, destination, f.message, filename

    def stream_new_images(self):
        new_fetches = firsts(
            (f for f in self.fetches if f.loose and f.pair not in self.recorded),
            lambda f: f.pair,
        )
        return [
            (*pair, build_filename(*pair), f.fetch_id, f.fetched_at.timestamp())
            for pair, f in new_fetches.items()
        ]

    def stream_hourly_fetch_outcomes(self):
        windows = group_by(
            self.fetches,
            lambda f: (
                f.source,
                f.fetched_at.replace(minute=0, second=0, microsecond=0),
            ),
        )
        for key, group in windows.items():
            n_ok = sum(f.ok for f in group)
            n_not_found = sum(f.status == 404 for f in group)
            yield *key, len(group), n_ok, n_not_found, len(
                group
            ) - n_ok - n_not_found, sum(f.size for f in group)

    def stream_match_downloads(self):
        downloads = group_by((f for f in self.fetches if f.ok), lambda f: f.pair)
        for p in self.api_offers:
            for f in downloads[p.answer.source, p.url]:
                if (
                    timedelta(0)
                    <= f.fetched_at - p.answer.fetched_at
                    <= timedelta(hours=24)
                ):
                    yield p.answer.response_id, p.pos, f.fetch_id, *f.pair, p.id, p.caption


def bfs_depths(edges, start_nodes):
    """Return the BFS depth of each node reachable from ``start_nodes``, which have depth 1."""
    out_edges = group_by(edges, lambda edge: edge[0])
    depths, frontier, depth = {}, set(start_nodes), 1
    while frontier:
        depths.update(dict.fromkeys(frontier, depth))
        frontier, depth = {
            target for node in frontier for _, target in out_edges[node]
        } - set(depths), depth + 1
    return depths


def groups(edges):
    """Map each node to the (minimum node, size) of its connected component, excluding singletons."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: (min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    }


def greedy_set_cover(candidates, max_terms):
    """Run greedy set cover on (term, URL) pairs and return (rank, term, new URL count, total covered) rows."""
    selected, uncovered, n_covered = [], set(candidates), 0
    while uncovered and len(selected) < max_terms:
        term, gain = min(
            Counter(term for term, _ in uncovered).items(),
            key=lambda item: (-item[1], item[0]),
        )
        urls = {url for candidate_term, url in uncovered if candidate_term == term}
        uncovered, n_covered = {
            pair for pair in uncovered if pair[1] not in urls
        }, n_covered + gain
        selected.append((len(selected) + 1, term, gain, n_covered))
    return selected
