-- Records, likely TV or fireplace pictures, and the image folder's totals.
WITH files AS (
    SELECT substr(path, 8) AS filename, size_bytes
    FROM stored_files
    WHERE regexp_full_match(path, 'images/[^/]*')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, size_bytes DESC) = 1
)
SELECT (SELECT count(*) FROM photo_records) AS n_records,
       (SELECT count(*) FROM photo_records
        WHERE regexp_matches(lower(concat(description, ' ', title)), 'tv|fireplace')) AS n_selected,
       count(*) AS total_images, coalesce(sum(size_bytes), 0) / 2 ** 30 AS size_gb,
       count(DISTINCT split_part(filename, '_', 1)) AS n_sources
FROM files
WHERE right(filename, 4) IN ('.jpg', '.png')
