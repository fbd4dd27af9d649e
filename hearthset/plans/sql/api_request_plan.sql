-- One keyless request per API term and page.
WITH planned AS (
    SELECT term_id, source, per_page, replace(url_encode(term), '%20', '+') AS encoded,
           unnest(generate_series(1, coalesce(page_count, 5)))::INTEGER AS page
    FROM search_terms
    WHERE source IN ('unsplash', 'flickr') AND term <> ''
)
SELECT term_id, page, source,
       CASE source
           WHEN 'unsplash' THEN concat('https://api.stock.example/search/photos?query=', encoded,
                                       '&per_page=', coalesce(per_page, 30), '&page=', page)
           ELSE concat('https://api.albums.example/services/rest/?method=flickr.photos.search&tags=', encoded,
                       '&tag_mode=any&media=photos&per_page=', coalesce(per_page, 100), '&page=', page,
                       '&format=json&nojsoncallback=1&extras=url_c%2Curl_b')
       END AS url
FROM planned
