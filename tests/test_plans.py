"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from hearthset.operators import wanted
from hearthset.operators.collecting import (
    match_downloads,
    resolve_final_files,
    with_content,
)
from hearthset.operators.places import with_row_locations
from hearthset.operators.validation import STRICT_LIMITS, validate_downloads
from hearthset.plans import (
    annotations,
    catalog,
    downloads,
    estimates,
    folder,
    metadata,
    offers,
    selection,
    yields,
)
from hearthset.sources.tables import read_table
from hearthset.workspace import materialize


@pytest.fixture
def plan_of(capsys, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        offers.gallery_image_candidates,
        offers.listing_property_links,
        offers.listing_photo_candidates,
        selection.keyword_filter,
    ],
)
def test_extraction_avoids_shuffles_and_python_udfs(spark, given, plan_of, job):
    assert not re.search(
        "Exchange|Python|InArrow|InPandas", plan_of(job(spark, given.data_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        annotations.annotation_progress,
        catalog.catalog_tv_images,
        downloads.extension_format_mismatch,
        downloads.first_accepted_fetch,
        folder.folder_stats,
        metadata.counts_by_source,
        metadata.filename_collisions,
        selection.keyword_filter_quality,
        yields.accepted_by_term,
        yields.collection_funnel,
    ],
)
def test_reports_avoid_windows_cross_joins_broadcasts_and_python_udfs(
    spark, given, plan_of, job
):
    assert not re.search(
        "Window|Cartesian|Broadcast|Python", plan_of(job(spark, given.data_dir))
    )


def test_match_downloads_scans_and_shuffles_content_once(spark, given, plan_of):
    records_df = materialize(
        wanted.from_sample_list(read_table(spark, given.data_dir, "url_lists"))
    )
    plan = plan_of(
        match_downloads(
            records_df,
            read_table(spark, given.data_dir, "image_fetches"),
            STRICT_LIMITS,
        )
    )
    assert plan.count("content:binary") == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert (
        plan.index("partial_min_by")
        < plan.index("Generate inline")
        < plan.index("LeftSemi")
    )


def test_with_content_does_not_sort_or_shuffle_image_bytes(spark, given, plan_of):
    fetches_df = with_row_locations(read_table(spark, given.data_dir, "image_fetches"))
    plan = plan_of(
        with_content(
            materialize(
                resolve_final_files(validate_downloads(fetches_df, STRICT_LIMITS))
            ),
            fetches_df,
        )
    )
    plan_above_content_scan = plan[: plan.index("content:binary")]
    assert "BroadcastHashJoin" in plan_above_content_scan and not re.search(
        "Sort|Exchange", plan_above_content_scan
    )


@pytest.mark.parametrize(
    "job", [downloads.image_filenames, downloads.fetch_errors_by_host]
)
def test_unused_content_column_is_pruned(spark, given, plan_of, job):
    assert "content" not in plan_of(job(spark, given.data_dir))


def test_folder_stats_does_not_read_file_content(spark, tmp_path, plan_of):
    (tmp_path / "images").mkdir()
    plan = plan_of(folder.folder_stats(spark, str(tmp_path)))
    assert "file_name" in plan and "content" not in plan


def test_filters_are_pushed_down(spark, given, plan_of):
    assert "EqualTo(kind,search)" in plan_of(
        offers.listing_property_links(spark, given.data_dir)
    )
    assert "StringStartsWith(path,images/)" in plan_of(
        folder.folder_stats(spark, given.data_dir)
    )
    assert "LessThan(status,400)" in plan_of(
        estimates.approx_image_quantiles(spark, given.data_dir)
    )
