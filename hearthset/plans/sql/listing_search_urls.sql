-- Each result page of each location, in both spellings.
WITH planned AS (
    SELECT term_id, term, unnest(generate_series(1, coalesce(page_count, 5)))::INTEGER AS page
    FROM search_terms
    WHERE source = 'zillow' AND term <> ''
)
SELECT term_id, page,
       format('https://www.homes.example/homes/{}_rb/{}_p/', replace(term, ' ', '-'), page) AS url,
       replace(url, ',', '') AS url_without_commas
FROM planned
