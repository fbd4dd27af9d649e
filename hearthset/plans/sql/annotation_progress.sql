-- Files, labels and what the labels say, per source.
WITH labelled AS (
    SELECT *
    FROM annotation_rows
    WHERE quality_score BETWEEN 1 AND 5 AND filename IN (SELECT filename FROM photo_records)
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY saved_at DESC, row_id DESC) = 1
), files AS (
    SELECT filename, arg_max(coalesce(source, 'unknown'), record_id) AS source FROM photo_records GROUP BY filename
)
SELECT source, count(*) AS n_files, count(row_id) AS n_labelled, count(*) FILTER (tv_present) AS n_tv,
       count(*) FILTER (fireplace_present) AS n_fireplace, avg(quality_score) AS mean_quality
FROM files LEFT JOIN labelled USING (filename)
GROUP BY source
