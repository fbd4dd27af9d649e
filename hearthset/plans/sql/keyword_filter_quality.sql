-- How the files that each target's keywords select agree with the files' latest labels.
WITH labelled AS (
    SELECT *
    FROM annotation_rows
    WHERE quality_score BETWEEN 1 AND 5 AND filename IN (SELECT filename FROM photo_records)
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY saved_at DESC, row_id DESC) = 1
), flags AS (
    SELECT 'tv' AS target, filename, tv_present AS is_shown FROM labelled
    UNION ALL
    SELECT 'fireplace', filename, fireplace_present FROM labelled
), selected AS (
    SELECT DISTINCT list_name AS target, filename, true AS is_selected
    FROM photo_records JOIN filter_keywords ON contains(lower(concat(description, ' ', title)), keyword)
)
SELECT target,
       count(*) FILTER (is_selected AND is_shown) AS true_positives,
       count(*) FILTER (is_selected AND NOT is_shown) AS false_positives,
       count(*) FILTER (is_selected IS NULL AND is_shown) AS false_negatives,
       count(*) FILTER (is_selected IS NULL AND NOT is_shown) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM (VALUES ('tv'), ('fireplace')) AS targets (target)
LEFT JOIN flags USING (target)
LEFT JOIN selected USING (target, filename)
GROUP BY target
