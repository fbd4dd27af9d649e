-- The records whose caption holds a keyword of a list.
SELECT DISTINCT list_name, record_id, filename
FROM photo_records JOIN filter_keywords ON contains(lower(concat(description, ' ', title)), keyword)
