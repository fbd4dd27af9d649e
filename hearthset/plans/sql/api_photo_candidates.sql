-- The usable photos in both APIs' answers.
WITH answers AS (
    SELECT DISTINCT response_id, source, term_id, page, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_responses
    WHERE status < 400 AND source IN ('unsplash', 'flickr')
), lists AS (
    SELECT *, if(source = 'unsplash', json_extract(body, '$.results[*]'),
                 json_extract(body, '$.photos.photo[*]')) AS photos
    FROM answers
), elements AS (
    SELECT response_id, source, term_id, page, unnest(photos) AS photo,
           (generate_subscripts(photos, 1) - 1)::INTEGER AS pos
    FROM lists
)
SELECT response_id, pos, source, term_id, page, (photo ->> 'id') AS photo_id,
       if(source = 'unsplash', photo ->> '$.urls.regular',
          coalesce(nullif(photo ->> 'url_b', ''), photo ->> 'url_c')) AS url,
       coalesce(if(source = 'unsplash', photo ->> 'description', photo ->> 'title'), '') AS caption
FROM elements
WHERE photo_id IS NOT NULL AND url <> ''
