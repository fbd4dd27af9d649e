"""Join requested URLs with stored downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthset.functions.naming import file_name_from_url_path, sample_prefix
from hearthset.functions.sql import exprs
from hearthset.functions.times import epoch_seconds
from hearthset.operators.dedup import first_per_key, last_per_key
from hearthset.operators.joins import salted_join, prefilter_by_keys
from hearthset.operators.places import ROW_LOCATION, filter_by_locations
from hearthset.operators.ranking import with_row_number
from hearthset.operators.validation import (
    FETCH_ORDER,
    ValidationLimits,
    get_first_valid_fetches,
    validate_downloads,
    measure,
)
from hearthset.sources.schemas import build_record_select_exprs

_DOWNLOAD_COLUMNS = ("fetch_id", "size_bytes", "width", "height")
_ORDINALS_PER_BUCKET = 10_000


def match_downloads(
    records: DataFrame,
    fetches: DataFrame,
    limits: ValidationLimits,
    n_records: int | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Join each record to the earliest valid download of its URL from any collector.

    ``outcome`` is 'accepted', with the bytes in ``content``, or 'rejected', with the first
    attempt's ``message``. The bytes are read once and shuffled once. Before the shuffle, each task
    drops failed attempts, all but one attempt per URL and, if ``records`` is small, unrequested URLs.
    Only the record fields and ``extra_columns`` are retained from ``records``.
    """
    attempts = prefilter_by_keys(
        fetches.withColumnRenamed("url", "source_url"),
        records,
        ["source_url"],
        n_records,
    )
    validated = validate_downloads(attempts, limits).selectExpr(
        "source_url",
        "fetched_at",
        "is_valid",
        "message",
        *_DOWNLOAD_COLUMNS,
        "IF(is_valid, content, NULL) AS content",
    )
    best_attempts = first_per_key(
        validated, ["source_url"], ["NOT is_valid", *FETCH_ORDER]
    )
    # Force a sort-merge join: the aggregation already sorts by URL, and compressed sizes could trigger a broadcast.
    return records.join(best_attempts.hint("merge"), "source_url", "left").selectExpr(
        *build_record_select_exprs(
            records.columns, downloaded_at=epoch_seconds("fetched_at")
        ),
        *_DOWNLOAD_COLUMNS,
        "coalesce(message, 'Not downloaded') AS message",
        "content",
        "IF(is_valid, 'accepted', 'rejected') AS outcome",
        *extra_columns,
    )


def resolve_final_files(validated: DataFrame) -> DataFrame:
    """Return the final download for each filename across all collectors.

    Each source and URL contributes its earliest valid fetch. When two URLs map to the same
    filename, the later download overwrites the earlier one.
    """
    valid = validated.filter("is_valid").selectExpr(
        "source", "url AS source_url", *FETCH_ORDER, *ROW_LOCATION
    )
    earliest = first_per_key(valid, ["source", "source_url"], FETCH_ORDER)
    with_filename = earliest.selectExpr(
        f"{file_name_from_url_path('source', 'source_url')} AS filename", "*"
    )
    return last_per_key(with_filename, ["filename"], FETCH_ORDER)


def with_content(final_files: DataFrame, fetches: DataFrame) -> DataFrame:
    """Load the bytes for materialized ``resolve_final_files`` output by row location, without sorting them."""
    filename_expr = f"{file_name_from_url_path('source', 'url')} AS filename"
    downloads = measure(filter_by_locations(fetches, final_files))
    return downloads.selectExpr(
        filename_expr,
        "source",
        "url AS source_url",
        "fetched_at",
        *_DOWNLOAD_COLUMNS,
        "content",
    )


def replay_list(
    entries: DataFrame, fetches: DataFrame, limits: ValidationLimits
) -> DataFrame:
    """Match each URL's nth list entry to its nth download, and keep the first successful entry."""
    attempts = prefilter_by_keys(
        fetches.withColumnRenamed("url", "source_url"), entries, ["source_url"]
    )
    successes = get_first_valid_fetches(attempts, ["source_url"], limits).selectExpr(
        "source_url", "n_rejected_before + 1 AS attempt", "fetch_id"
    )
    bucket_expr = f"ordinal div {_ORDINALS_PER_BUCKET}"
    numbered = with_row_number(
        entries, ["source_url"], ["ordinal", "entry_id"], bucket_expr, "attempt"
    )
    filename_expr = file_name_from_url_path(sample_prefix("ordinal"), "source_url")
    return numbered.join(successes, ["source_url", "attempt"]).selectExpr(
        "source_url", "ordinal", "attempt", "fetch_id", f"{filename_expr} AS filename"
    )


def expand_to_list_entries(entries: DataFrame, images: DataFrame) -> DataFrame:
    """Repeat each accepted image's record for every list entry with the same URL."""
    return salted_join(entries, images.drop("content"), ["source_url"])


def counts_by_term(accepted: DataFrame, searches: DataFrame) -> DataFrame:
    """Roll up ``n_accepted`` at the 'term', 'source' and 'total' levels.

    ``accepted`` has a source and search_term per image. ``searches`` has the source and term
    of every search, so that searches with no accepted images appear with a count of 0.
    """
    accepted_counts = accepted.selectExpr("source", "search_term AS term", "1L AS n")
    zero_counts = searches.selectExpr("source", "term", "0L AS n")
    levels_expr = "stack(3, 'term', source, term, 'source', source, '', 'total', '', '') AS (level, source, term)"
    zero_total = accepted.sparkSession.sql("SELECT 'total', '', '', 0L")
    counts = (
        accepted_counts.union(zero_counts)
        .selectExpr(levels_expr, "n")
        .union(zero_total)
    )
    return counts.groupBy("level", "source", "term").agg(*exprs("sum(n) AS n_accepted"))
