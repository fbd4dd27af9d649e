-- The image folder's files per extension.
WITH files AS (
    SELECT substr(path, 8) AS filename, size_bytes
    FROM stored_files
    WHERE regexp_full_match(path, 'images/[^/]*')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, size_bytes DESC) = 1
)
SELECT regexp_extract(filename, '[.]([^.]*)$', 1) AS extension, count(*) AS n_files,
       count(*) FILTER (size_bytes = 0) AS n_empty, sum(size_bytes)::BIGINT AS total_bytes,
       bool_and(right(filename, 4) IN ('.jpg', '.png')) AS is_counted
FROM files
GROUP BY 1
