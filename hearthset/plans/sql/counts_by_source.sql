-- Records per source, beside the total.
SELECT coalesce(source, 'unknown') AS source, count(*) AS n_records,
       (SELECT count(*) FROM photo_records) AS total_records
FROM photo_records
GROUP BY 1
