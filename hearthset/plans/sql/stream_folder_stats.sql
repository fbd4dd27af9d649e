-- Number and size of the JPG and PNG files per source, once all writes have arrived.
WITH files AS (
    SELECT substr(path, 8) AS filename, size_bytes
    FROM stored_files
    WHERE regexp_full_match(path, 'images/[^/]*\.(jpg|png)')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, size_bytes DESC) = 1
)
SELECT split_part(filename, '_', 1) AS source, count(*) AS n_images, sum(size_bytes) / 2 ** 30 AS size_gb
FROM files
GROUP BY source
