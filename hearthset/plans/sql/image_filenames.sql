-- Each requested URL's name by the path rule and by the whole-URL rule.
WITH urls AS (
    SELECT DISTINCT source, url, source || '_' || left(md5(url), 8) || '.' AS stem,
           regexp_replace(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1),
                          ';[^/]*$', '') AS path
    FROM image_fetches
)
SELECT source, url,
       stem || coalesce(nullif(regexp_extract(lower(path), '(?:^|\.)(jpeg|png|webp)$', 1), ''), 'jpg') AS path_name,
       stem || coalesce(nullif(regexp_extract(lower(url), '(?:^|\.)(jpeg|png|webp)$', 1), ''), 'jpg') AS whole_url_name
FROM urls
