-- The search page and filename prefix of each gallery term.
SELECT term_id,
       'https://www.gallery.example/search/' || replace(term, ' ', '%20') || '/' AS url,
       'pexels_' || replace(term, ' ', '_') AS prefix
FROM search_terms
WHERE source = 'pexels' AND term <> ''
