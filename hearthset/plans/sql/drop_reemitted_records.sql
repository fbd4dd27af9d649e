-- One row per group of equal records within a run.
SELECT min(record_id) AS record_id, run_id, filename, source_url, source, count(*) AS n_copies
FROM photo_records
GROUP BY run_id, filename, source_url, source, category, has_tv, search_term, unsplash_id, description,
         flickr_id, title, property_url, coco_id, downloaded_at
