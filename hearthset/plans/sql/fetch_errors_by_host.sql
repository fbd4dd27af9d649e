-- Missing pictures, other errors and silences per host.
SELECT lower(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), ':[0-9]+$', '')) AS host,
       count(*) AS n_fetches,
       count(*) FILTER (status = 404) AS n_not_found,
       count(*) FILTER (status >= 400 AND status <> 404) AS n_other_errors,
       count(*) FILTER (status IS NULL) AS n_no_response,
       count(*) FILTER (status IS NULL OR status >= 400) / count(*) AS error_rate
FROM (SELECT DISTINCT fetch_id, url, status FROM image_fetches)
GROUP BY host
