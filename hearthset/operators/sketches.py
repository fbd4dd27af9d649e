"""Sketches and Bloom filters for approximate queries over large sets of URLs and images."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthset.functions.sql import exprs
from hearthset.functions.times import utc_day
from hearthset.operators.bloom import probe_filter, build_filter

# 2 ** 14 HyperLogLog registers: 8 KB per sketch, with a standard error of 0.8%.
HLL_BITS = 14

# The relative error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A Bloom filter block is 72 bytes, so this gives 3 bytes per URL and a false positive rate under 0.1%.
URLS_PER_BLOCK = 24


def build_daily_url_sketches(fetches: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the requested URLs per source and UTC day."""
    daily_urls = fetches.selectExpr("source", f"{utc_day('fetched_at')} AS day", "url")
    return daily_urls.groupBy("source", "day").agg(
        *exprs(f"hll_sketch_agg(xxhash64(url), {HLL_BITS}) AS sketch")
    )


def estimate_distinct_urls(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct URL counts using only the daily sketches."""
    cumulative_sketch_sql = (
        "hll_union_agg(sketch) OVER (PARTITION BY source ORDER BY day)"
    )
    return sketches.selectExpr(
        "source",
        "day",
        "hll_sketch_estimate(sketch) AS urls_that_day",
        f"hll_sketch_estimate({cumulative_sketch_sql}) AS urls_to_date",
    )


def estimate_picture_quantiles(
    images: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of byte size, width, height and aspect ratio for measured images, per source."""
    metrics = {
        "bytes": "size_bytes",
        "width": "width",
        "height": "height",
        "aspect": "width / height",
    }
    quantiles_sql = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    map_args = ", ".join(
        f"'{name}', percentile_approx(double({metric_sql}), {quantiles_sql}, {QUANTILE_ACCURACY})"
        for name, metric_sql in metrics.items()
    )
    percentile_map_sql = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), estimates)"
    )
    return (
        images.groupBy("source")
        .agg(*exprs(f"map({map_args}) AS by_measure"))
        .selectExpr("source", "explode(by_measure) AS (measure, estimates)")
        .selectExpr(
            "source", "measure", f"explode({percentile_map_sql}) AS (percent, estimate)"
        )
    )


def find_frequent_urls(candidates: DataFrame, min_fraction: float) -> DataFrame:
    """Return URLs whose ``estimated_offers`` count is at least ``min_fraction`` of their source's candidates.

    Only one frequent-items sketch per task and source is shuffled. It is sized to keep the
    estimation error below a fifth of ``min_fraction``.
    """
    max_frequent_urls = int(1 / min_fraction) + 1
    sketch_sql = f"approx_top_k(url, {2 * max_frequent_urls}, {15 * max_frequent_urls}) AS frequent"
    return (
        candidates.groupBy("source")
        .agg(*exprs(sketch_sql, "count(*) AS n_offers"))
        .selectExpr("source", "n_offers", "inline(frequent) AS (url, estimated_offers)")
        .filter(f"estimated_offers >= {min_fraction}D * n_offers")
        .drop("n_offers")
    )


def build_seen_filter(urls: DataFrame) -> DataFrame:
    """Build a Bloom filter on ``url``, sized by an approximate distinct count to avoid shuffling URLs."""
    n_urls = urls.selectExpr("approx_count_distinct(url, 0.05)").first()[0]
    n_blocks = n_urls // URLS_PER_BLOCK + 1
    return build_filter(urls, ["url"], n_blocks).selectExpr(
        "*", f"{n_blocks}L AS n_blocks"
    )


def probe_seen_filter(urls: DataFrame, seen_filter: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with ``maybe_seen``. False positives are possible, false negatives are not."""
    any_block = seen_filter.select("n_blocks").first()
    return probe_filter(
        urls.select("url").distinct(),
        ["url"],
        seen_filter,
        any_block.n_blocks if any_block else 1,
    )
