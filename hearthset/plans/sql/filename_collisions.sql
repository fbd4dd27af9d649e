-- Different URLs that share a file name.
SELECT filename, source_url, count(*) OVER same_name AS n_urls, max(record_id) AS last_record_id,
       max(record_id) = max(max(record_id)) OVER same_name AS is_survivor
FROM photo_records
GROUP BY filename, source_url
WINDOW same_name AS (PARTITION BY filename)
QUALIFY n_urls > 1
