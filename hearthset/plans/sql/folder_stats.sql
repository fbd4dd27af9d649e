-- Number and size of the JPG and PNG files per source and in all.
WITH files AS (
    SELECT substr(path, 8) AS filename, size_bytes
    FROM stored_files
    WHERE regexp_full_match(path, 'images/[^/]*')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, size_bytes DESC) = 1
)
SELECT split_part(filename, '_', 1) AS source, count(*) AS n_images, sum(size_bytes) / 2 ** 30 AS size_gb,
       (sum(count(*)) OVER ())::BIGINT AS total_images, sum(sum(size_bytes)) OVER () / 2 ** 30 AS total_size_gb
FROM files
WHERE right(filename, 4) IN ('.jpg', '.png')
GROUP BY source
