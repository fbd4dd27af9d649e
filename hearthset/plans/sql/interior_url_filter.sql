-- Collected URLs that hold an interior word.
SELECT DISTINCT source_url,
       [word FOR word IN ['living', 'room', 'interior', 'kitchen'] IF contains(lower(source_url), word)]
           AS matched_words
FROM photo_records
WHERE regexp_matches(lower(source_url), 'living|room|interior|kitchen')
