"""Tests that approximate aggregations stay within their error bounds."""

from collections import Counter

from hearthset.operators import sketches
from hearthset.plans import estimates
from tests.brute_force import group_by
from tests.support import collect_rows


def test_distinct_urls(spark, tables):
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_distinct_urls(spark, tables.data_dir))
    }
    daily_fetches = group_by(tables.fetches, lambda f: (f.source, f.fetched_at.date()))
    assert actual.keys() == daily_fetches.keys()
    for (source, day), fetches in daily_fetches.items():
        cumulative_urls = {
            f.url
            for f in tables.fetches
            if f.source == source and f.fetched_at.date() <= day
        }
        for estimate, exact in zip(
            actual[source, day], (len({f.url for f in fetches}), len(cumulative_urls))
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_merges_persisted_daily_sketches(spark, out):
    columns = (
        "'s' AS source",
        "string(id % 300000) AS url",
        "timestamp_seconds(id) AS fetched_at",
    )
    sketches.build_daily_url_sketches(
        spark.range(6 * 86_400).selectExpr(*columns)
    ).write.parquet(out)
    actual = sorted(
        collect_rows(sketches.estimate_distinct_urls(spark.read.parquet(out)))
    )
    assert len(actual) == 6
    for n_days, (_, _, daily_count, cumulative_count) in enumerate(actual, 1):
        assert abs(daily_count / 86_400 - 1) < 0.03
        assert abs(cumulative_count / min(300_000, n_days * 86_400) - 1) < 0.03


def test_quantiles(spark, tables):
    images_by_source = group_by(
        (f for f in tables.fetches if f.ok and f.width), lambda f: f.source
    )
    actual = collect_rows(estimates.approx_image_quantiles(spark, tables.data_dir))
    assert len({row[:3] for row in actual}) == len(actual) == 20 * len(images_by_source)
    for source, metric, percentile, estimate in actual:
        values = [
            {
                "bytes": f.size,
                "width": f.width,
                "height": f.height,
                "aspect": f.width / f.height,
            }[metric]
            for f in images_by_source[source]
        ]
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 1) / 100 * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 1) / 100 * len(values) - 1
        )


def assert_frequent(actual_df, exact_counts):
    totals = Counter(source for source, _ in exact_counts.elements())
    estimated_counts = {row[:2]: row[2] for row in collect_rows(actual_df)}
    assert {
        key for key, n in exact_counts.items() if n >= 0.002 * totals[key[0]]
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert (
            abs(estimate - exact_counts[key])
            <= 0.001 * totals[key[0]]
            <= exact_counts[key]
        )


def test_most_offered_urls(spark, tables):
    exact_counts = Counter(
        {key: n for key, n in tables.offer_counts.items() if key[0] != "zillow"}
    )
    assert_frequent(
        estimates.approx_most_offered_urls(spark, tables.data_dir), exact_counts
    )


def test_frequent_urls_when_cardinality_exceeds_sketch_capacity(spark):
    url_expr = "string(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 THEN id ELSE -floor(sqrt(id) / 2) END) AS url"
    offers_df = spark.range(300_000).selectExpr("'s' AS source", url_expr)
    assert_frequent(
        sketches.find_frequent_urls(offers_df, 0.0015), Counter(collect_rows(offers_df))
    )


def test_seen_filter(spark, tables):
    results = collect_rows(estimates.approx_seen_filter(spark, tables.data_dir))
    collected_urls = {record.source_url for record in tables.records}
    assert sorted(url for url, _ in results) == sorted({f.url for f in tables.fetches})
    assert all(maybe_seen for url, maybe_seen in results if url in collected_urls)
    assert (
        sum(maybe_seen for url, maybe_seen in results if url not in collected_urls) <= 5
    )


def test_large_seen_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    urls_df = spark.range(400_000).selectExpr("string(id) AS url")
    sketches.build_seen_filter(urls_df.filter("url % 2 = 0")).write.parquet(
        str(tmp_path / "filter")
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        < 4 * 200_000
    )
    hits_df = sketches.probe_seen_filter(
        urls_df, spark.read.parquet(str(tmp_path / "filter"))
    ).filter("maybe_seen")
    n_true_positives, n_false_positives = hits_df.selectExpr(
        "count_if(url % 2 = 0)", "count_if(url % 2 = 1)"
    ).first()
    assert n_true_positives == 200_000 and n_false_positives < 200
