"""Expected output schema for each job."""

from pyspark.sql.types import StructType

RESULT_SCHEMAS = {
    "accepted_by_term": "level string, source string, term string, n_accepted bigint",
    "annotation_progress": (
        "source string, n_files bigint, n_labelled bigint, n_tv bigint, n_fireplace bigint, mean_quality double"
    ),
    "annotation_sheet": (
        "filename string, tv_present boolean, fireplace_present boolean, tv_bbox string, fireplace_bbox string, "
        "room_type string, quality_score int"
    ),
    "api_paging_stops": "source string, term_id bigint, page int, response_id bigint, failure string",
    "api_photo_candidates": (
        "response_id bigint, pos int, source string, term_id bigint, page int, photo_id string, url string, caption "
        "string"
    ),
    "api_request_plan": "term_id bigint, page int, source string, url string",
    "api_response_quarantine": "response_id bigint, pos int, source string, reason string",
    "approx_distinct_urls": "source string, day date, urls_that_day bigint, urls_to_date bigint",
    "approx_image_quantiles": "source string, measure string, percent int, estimate double",
    "approx_most_offered_urls": "source string, url string, estimated_offers bigint",
    "approx_seen_filter": "url string, maybe_seen boolean",
    "capture_gallery_pages": (
        "page_id bigint, term_id bigint, term string, url string, status int, html string, fetched_at timestamp, "
        "landed_at timestamp, error string, is_pending boolean"
    ),
    "capture_listing_pages": (
        "kind string, request_url string, term_id bigint, page int, status int, final_url string, html_md5 string"
    ),
    "catalog_category_counts": "category string, n_annotations bigint, n_images bigint",
    "catalog_fill_quota": "image_id bigint, sample_rank bigint, source_url string",
    "catalog_id_sample": "image_id bigint, sample_rank bigint",
    "catalog_images": "file_id bigint, pos int, image_id bigint, file_name string, width int, height int, url string",
    "catalog_tv_images": "image_id bigint, n_boxes bigint",
    "check_annotations": "row_id bigint, problem string",
    "collect_api_dataset": (
        "filename string, source_url string, source string, unsplash_id string, description string, flickr_id string,"
        " title string, downloaded_at double"
    ),
    "collect_api_until_error": (
        "filename string, source_url string, source string, unsplash_id string, description string, flickr_id string,"
        " title string, downloaded_at double"
    ),
    "collect_catalog_sample": "filename string, source_url string, source string, category string, fetch_id bigint",
    "collect_flickr_photos": (
        "filename string, source_url string, flickr_id string, title string, source string, downloaded_at double"
    ),
    "collect_gallery_large_photos": (
        "filename string, source_url string, source string, search_term string, fetch_id bigint"
    ),
    "collect_gallery_photos": "filename string, source_url string, source string, search_term string, fetch_id bigint",
    "collect_keyless_dataset": (
        "filename string, source_url string, source string, category string, search_term string, has_tv boolean"
    ),
    "collect_listing_interiors": (
        "filename string, source_url string, property_url string, source string, downloaded_at double"
    ),
    "collect_listing_photos": (
        "filename string, source_url string, property_url string, source string, downloaded_at double"
    ),
    "collect_sample_list": "filename string, source_url string, source string, category string, fetch_id bigint",
    "collect_tv_category": (
        "filename string, source_url string, source string, coco_id bigint, category string, fetch_id bigint"
    ),
    "collect_tv_list": (
        "entry_id bigint, filename string, source_url string, source string, has_tv boolean, category string, "
        "fetch_id bigint"
    ),
    "collect_unsplash_photos": (
        "filename string, source_url string, unsplash_id string, description string, source string, downloaded_at "
        "double"
    ),
    "collection_funnel": (
        "source string, n_offers bigint, n_urls bigint, n_attempted bigint, n_downloaded bigint, n_accepted bigint, "
        "n_new bigint"
    ),
    "counts_by_source": "source string, n_records bigint, total_records bigint",
    "curate_dataset": "n_records bigint, n_selected bigint, total_images bigint, size_gb double, n_sources bigint",
    "decode_downloaded_images": (
        "fetch_id bigint, is_decoded boolean, width int, height int, brightness double, is_valid boolean, "
        "message string"
    ),
    "decode_image_folder": "file_name string, is_decodable boolean, width int, height int",
    "download_catalog_sample": (
        "fetch_id bigint, source string, url string, status int, content_type string, content binary, fetched_at "
        "timestamp, landed_at timestamp, error string, is_pending boolean"
    ),
    "download_catalog_until_quota": (
        "image_id bigint, sample_rank bigint, source_url string, status int, is_accepted boolean, filename string, "
        "content_md5 string"
    ),
    "download_images": (
        "fetch_id bigint, source string, url string, status int, content_type string, content binary, fetched_at "
        "timestamp, landed_at timestamp, error string, is_pending boolean"
    ),
    "download_offered_images": (
        "fetch_id bigint, source string, url string, status int, content_type string, content binary, fetched_at "
        "timestamp, landed_at timestamp, error string, is_pending boolean"
    ),
    "download_queue": "source string, url string, n_offers bigint",
    "drop_reemitted_records": (
        "record_id bigint, run_id bigint, filename string, source_url string, source string, n_copies bigint"
    ),
    "export_detection_dataset": (
        "filename string, outcome string, split string, tv_box array<double>, fireplace_box array<double>, "
        "content_md5 string"
    ),
    "export_image_files": (
        "filename string, size_bytes bigint, content_md5 string, source string, is_counted boolean, n_images bigint, "
        "size_gb double, total_images bigint, total_size_gb double"
    ),
    "export_metadata_csv": (
        "record_id bigint, filename string, source_url string, source string, category string, has_tv boolean, "
        "search_term string, unsplash_id string, description string, flickr_id string, title string, property_url "
        "string, coco_id bigint, downloaded_at double"
    ),
    "export_metadata_json": (
        "record_id bigint, filename string, source_url string, source string, category string, has_tv boolean, "
        "search_term string, unsplash_id string, description string, flickr_id string, title string, property_url "
        "string, coco_id bigint, downloaded_at double"
    ),
    "extension_format_mismatch": "extension string, format string, n_urls bigint, is_mismatch boolean",
    "fetch_errors_by_host": (
        "host string, n_fetches bigint, n_not_found bigint, n_other_errors bigint, n_no_response bigint, error_rate "
        "double"
    ),
    "fetch_search_results": (
        "response_id bigint, source string, term_id bigint, term string, page int, status int, body string, "
        "fetched_at timestamp, landed_at timestamp, error string, is_pending boolean"
    ),
    "filename_collisions": (
        "filename string, source_url string, n_urls bigint, last_record_id bigint, is_survivor boolean"
    ),
    "first_accepted_fetch": (
        "source string, url string, fetch_id bigint, fetched_at timestamp, n_rejected_before bigint, n_after bigint"
    ),
    "folder_stats": "source string, n_images bigint, size_gb double, total_images bigint, total_size_gb double",
    "folder_stats_by_extension": (
        "extension string, n_files bigint, n_empty bigint, total_bytes bigint, is_counted boolean"
    ),
    "gallery_image_candidates": "page_id bigint, pos int, term_id bigint, url string, large_url string",
    "gallery_search_urls": "term_id bigint, url string, prefix string",
    "image_filenames": "source string, url string, path_name string, whole_url_name string",
    "index_catalog_file": (
        "pos bigint, image_id bigint, file_name string, width int, height int, url string, n_annotations bigint, "
        "categories array<string>"
    ),
    "interior_url_filter": "source_url string, matched_words array<string>",
    "keyword_filter": "list_name string, record_id bigint, filename string",
    "keyword_filter_quality": (
        "target string, true_positives bigint, false_positives bigint, false_negatives bigint, true_negatives bigint,"
        " precision double, recall double"
    ),
    "keyword_hit_counts": "list_name string, keyword string, n_records bigint, n_files bigint, n_only_hit bigint",
    "learn_caption_filter": "filename string, is_holdout boolean, p_tv double, p_fireplace double",
    "learn_fetch_acceptance": "url string, is_holdout boolean, accepted boolean, p_accepted double",
    "learn_interior_urls": "filename string, source_url string, is_holdout boolean, p_interior double",
    "listing_coverage": (
        "term_id bigint, location string, n_search_pages bigint, n_links bigint, n_properties bigint, n_captured "
        "bigint, n_with_photos bigint"
    ),
    "listing_link_depth": "property_url string, depth int, is_captured boolean",
    "listing_photo_candidates": "page_id bigint, pos int, property_url string, url string",
    "listing_property_links": "page_id bigint, pos int, term_id bigint, property_url string",
    "listing_search_urls": "term_id bigint, page int, url string, url_without_commas string",
    "listings_sharing_photos": "property_url string, group_url string, group_size bigint",
    "merge_annotations": (
        "filename string, row_id bigint, tv_present boolean, fireplace_present boolean, tv_box array<double>, "
        "fireplace_box array<double>, room_type string, quality_score int"
    ),
    "metadata_file_audit": "filename string, problem string, n_records bigint, size_bytes bigint",
    "offered_urls": "source string, url string, n_offers bigint",
    "pending_api_requests": "term_id bigint, page int, source string, n_attempts bigint, last_status int",
    "prefill_catalog_annotations": (
        "filename string, image_id bigint, tv_present boolean, fireplace_present boolean, tv_box array<double>, "
        "fireplace_box array<double>"
    ),
    "read_metadata_csv": (
        "file_id bigint, filename string, source_url string, source string, category string, has_tv boolean, "
        "search_term string, unsplash_id string, description string, flickr_id string, title string, property_url "
        "string, coco_id bigint, downloaded_at double"
    ),
    "read_metadata_json": (
        "file_id bigint, pos int, filename string, source_url string, source string, category string, has_tv boolean,"
        " search_term string, unsplash_id string, description string, flickr_id string, title string, property_url "
        "string, coco_id bigint, downloaded_at double"
    ),
    "reject_reason_counts": "source string, reason string, n_fetches bigint, n_urls bigint, total_bytes bigint",
    "restore_missing_images": (
        "filename string, problem string, source_url string, outcome string, fetch_id bigint, size_bytes bigint, "
        "content_md5 string"
    ),
    "resume_api_collection": (
        "filename string, source_url string, source string, unsplash_id string, description string, flickr_id string,"
        " title string, downloaded_at double"
    ),
    "retry_with_later_ordinal": "source_url string, ordinal bigint, attempt bigint, fetch_id bigint, filename string",
    "scan_image_folder": "file_name string, size_bytes bigint, format string, width int, height int",
    "search_offers": "source string, url string",
    "search_page_yield": (
        "source string, page int, n_responses bigint, n_offers bigint, n_first_offers bigint, new_per_response double"
    ),
    "search_term_cover": "pick int, term_id bigint, n_new bigint, n_covered bigint",
    "split_train_validation": "filename string, group_name string, stratum string, split string",
    "store_accepted_images": (
        "filename string, source string, source_url string, fetch_id bigint, size_bytes bigint, content_md5 string"
    ),
    "store_decoded_images": (
        "filename string, source string, source_url string, fetch_id bigint, size_bytes bigint, content_md5 string"
    ),
    "stream_dedup_within_horizon": "fetch_id bigint, source string, url string, fetched_at timestamp",
    "stream_first_seen_urls": "source string, url string, fetch_id bigint",
    "stream_folder_stats": "source string, n_images bigint, size_gb double",
    "stream_gallery_queue": "url string, page_id bigint",
    "stream_hourly_fetch_outcomes": (
        "source string, hour_start timestamp, n_fetches bigint, n_downloaded bigint, n_not_found bigint, "
        "n_other_failures bigint, total_bytes bigint"
    ),
    "stream_match_downloads": (
        "response_id bigint, pos int, fetch_id bigint, source string, url string, photo_id string, caption string"
    ),
    "stream_new_images": "source string, source_url string, filename string, fetch_id bigint, downloaded_at double",
    "stream_validate_images": "fetch_id bigint, destination string, message string, filename string",
    "tv_label_audit": "source_url string, image_id bigint, verdict string",
    "union_metadata_files": (
        "file_id bigint, file_format string, filename string, source_url string, source string, category string, "
        "has_tv boolean, search_term string, unsplash_id string, description string, flickr_id string, title string, "
        "property_url string, coco_id bigint, downloaded_at double"
    ),
    "unpack_image_store": (
        "filename string, size_bytes bigint, content_md5 string, source string, is_counted boolean, n_images bigint, "
        "size_gb double, total_images bigint, total_size_gb double"
    ),
    "upsert_metadata": (
        "filename string, source_url string, source string, category string, has_tv boolean, search_term string, "
        "unsplash_id string, description string, flickr_id string, title string, property_url string, coco_id bigint,"
        " downloaded_at double, origin string"
    ),
    "urls_across_sources": "source_url string, sources array<string>, n_files bigint, n_records bigint",
    "validate_images_api": (
        "fetch_id bigint, is_valid boolean, is_webp boolean, size_bytes bigint, width int, height int"
    ),
    "validate_images_simple": (
        "fetch_id bigint, is_valid boolean, message string, size_bytes bigint, width int, height int"
    ),
    "validation_profile_comparison": (
        "source string, n_urls bigint, n_both bigint, n_loose_only bigint, n_neither bigint"
    ),
}


def assert_schema(job_name, df):
    """Assert that ``df`` has the expected column names and types for ``job_name``, then return it."""
    assert (
        df.schema.simpleString()
        == StructType.fromDDL(RESULT_SCHEMAS[job_name]).simpleString()
    )
    return df
