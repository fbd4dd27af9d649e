-- Missing, empty and unrecorded files.
WITH files AS (
    SELECT substr(path, 8) AS filename, size_bytes
    FROM stored_files
    WHERE regexp_full_match(path, 'images/[^/]*')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, size_bytes DESC) = 1
), recorded AS (
    SELECT filename, count(*) AS n FROM photo_records GROUP BY filename
)
SELECT filename,
       CASE WHEN n IS NULL THEN 'no_record' WHEN size_bytes = 0 THEN 'empty_file' ELSE 'missing_file' END AS problem,
       coalesce(n, 0) AS n_records, size_bytes
FROM recorded FULL JOIN files USING (filename)
WHERE n IS NULL OR coalesce(size_bytes, 0) = 0
