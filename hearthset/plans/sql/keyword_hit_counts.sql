-- What each keyword hits, and what only it hits within its list.
WITH listed AS (
    SELECT DISTINCT list_name, keyword FROM filter_keywords WHERE keyword IS NOT NULL
), hits AS (
    SELECT list_name, keyword, filename, count(*) OVER (PARTITION BY list_name, record_id) AS n_hits
    FROM photo_records JOIN listed ON contains(lower(concat(description, ' ', title)), keyword)
)
SELECT list_name, keyword, count(filename) AS n_records, count(DISTINCT filename) AS n_files,
       count(*) FILTER (n_hits = 1) AS n_only_hit
FROM listed LEFT JOIN hits USING (list_name, keyword)
GROUP BY list_name, keyword
