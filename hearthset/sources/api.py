"""Parse responses from the two photo search APIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from hearthset.functions.documents import parse_strict_json
from hearthset.functions.sql import evaluate_once, quoted_list

API_SOURCES = ("unsplash", "flickr")

_STOCK_PHOTO = (
    StructType()
    .add("id", "string")
    .add("description", "string")
    .add("urls", StructType().add("regular", "string"))
)
_ALBUM_PHOTO = (
    StructType()
    .add("id", "string")
    .add("title", "string")
    .add("url_b", "string")
    .add("url_c", "string")
)
RESPONSE_SCHEMA = (
    StructType()
    .add("results", ArrayType(_STOCK_PHOTO))
    .add("photos", StructType().add("photo", ArrayType(_ALBUM_PHOTO)))
)

_FAILURE_SQL = """CASE
    WHEN status IS NULL THEN 'no_response'
    WHEN status >= 400 THEN 'http_error'
    WHEN answer IS NULL THEN 'bad_json'
    WHEN source = 'flickr' AND answer.photos.photo IS NULL THEN 'no_photo_list' END"""

_PHOTOS_SQL = """IF(source = 'unsplash',
    transform(answer.results, photo -> named_struct(
        'photo_id', photo.id,
        'url', nullif(photo.urls.regular, ''),
        'caption', coalesce(photo.description, ''))),
    transform(answer.photos.photo, photo -> named_struct(
        'photo_id', photo.id,
        'url', CASE WHEN photo.url_b != '' THEN photo.url_b WHEN photo.url_c != '' THEN photo.url_c END,
        'caption', coalesce(photo.title, ''))))"""

_PROBLEMS_SQL = """IF(failure IS NOT NULL,
    array(named_struct('pos', -1, 'reason', failure)),
    filter(
        transform(photos, (photo, pos) -> named_struct('pos', pos, 'reason',
            CASE WHEN photo.url IS NULL THEN 'no_url' WHEN photo.photo_id IS NULL THEN 'no_id' END)),
        problem -> problem.reason IS NOT NULL))"""

_REQUEST_COLUMNS = ("response_id", "source", "term_id", "term", "page")


def parse_responses(
    responses: DataFrame, sources: Sequence[str] = API_SOURCES
) -> DataFrame:
    """Parse raw responses from ``sources`` into a schema common to both APIs, one row per response.

    ``failure`` is the reason the entire response is invalid, or null. ``photos`` holds the photo_id,
    url and caption of every element. ``problems`` lists the position (-1 for the entire response)
    and reason of each validation error. ``body`` is retained only for responses with errors.
    """
    parse_sql = parse_strict_json("IF(status < 400, body, NULL)", RESPONSE_SCHEMA)
    return (
        responses.filter(f"source IN ({quoted_list(sources)})")
        .selectExpr(
            *_REQUEST_COLUMNS,
            "status",
            "fetched_at",
            "body AS raw_body",
            f"{evaluate_once(parse_sql)} AS answer",
        )
        .selectExpr(
            "* EXCEPT (answer)",
            f"{_FAILURE_SQL} AS failure",
            f"{_PHOTOS_SQL} AS photos",
        )
        .selectExpr("*", f"{_PROBLEMS_SQL} AS problems")
        .selectExpr(
            "* EXCEPT (raw_body)", "IF(size(problems) > 0, raw_body, NULL) AS body"
        )
    )


def parse_distinct_responses(responses: DataFrame) -> DataFrame:
    """Parse responses and deduplicate redeliveries. Parsing first keeps the bodies out of the shuffle."""
    return parse_responses(responses).dropDuplicates(["response_id"])


def extract_photos(parsed_responses: DataFrame) -> DataFrame:
    """Return one row per valid photo, with its request columns, fetched_at, pos, photo_id, url and caption."""
    return (
        parsed_responses.selectExpr(
            *_REQUEST_COLUMNS, "fetched_at", "posexplode_outer(photos) AS (pos, photo)"
        )
        .select(*_REQUEST_COLUMNS, "fetched_at", "pos", "photo.*")
        .filter("photo_id IS NOT NULL AND url IS NOT NULL")
    )


def find_invalid_responses(parsed_responses: DataFrame) -> DataFrame:
    """Return the distinct responses that have validation errors, with their raw bodies."""
    invalid = parsed_responses.filter("size(problems) > 0").select(
        *_REQUEST_COLUMNS, "status", "problems", "body"
    )
    return invalid.dropDuplicates(["response_id"])
