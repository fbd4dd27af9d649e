-- CSV gives every value back, except that empty text becomes null.
SELECT record_id, nullif(filename, '') AS filename, nullif(source_url, '') AS source_url,
       nullif(source, '') AS source, nullif(category, '') AS category, has_tv,
       nullif(search_term, '') AS search_term, nullif(unsplash_id, '') AS unsplash_id,
       nullif(description, '') AS description, nullif(flickr_id, '') AS flickr_id, nullif(title, '') AS title,
       nullif(property_url, '') AS property_url, coco_id, downloaded_at
FROM photo_records
