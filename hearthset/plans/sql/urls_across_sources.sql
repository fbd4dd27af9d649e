-- URLs that several collectors recorded.
SELECT source_url, list_sort(list(DISTINCT lower(source))) AS sources,
       count(DISTINCT filename) AS n_files, count(*) AS n_records
FROM photo_records
WHERE source <> ''
GROUP BY source_url
HAVING count(DISTINCT lower(source)) > 1
