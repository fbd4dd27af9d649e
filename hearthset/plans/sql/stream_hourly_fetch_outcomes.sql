-- Downloads, errors and bytes per collector and UTC hour, once all downloads have landed.
SELECT source,
       to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_fetches,
       count(*) FILTER (status < 400) AS n_downloaded,
       count(*) FILTER (status = 404) AS n_not_found,
       count(*) FILTER (status IS NULL OR (status >= 400 AND status <> 404)) AS n_other_failures,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM (SELECT DISTINCT fetch_id, source, fetched_at, status, octet_length(content) AS size_bytes FROM image_fetches)
GROUP BY source, hour_start
