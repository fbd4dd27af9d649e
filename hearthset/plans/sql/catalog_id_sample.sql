-- The first thousand catalog ids in the order of their seeded hash.
WITH listed AS (
    SELECT unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$.images[*].id')) AS id
    FROM catalog_files
), ids AS (
    SELECT DISTINCT id::BIGINT AS image_id FROM listed WHERE json_type(id) IN ('BIGINT', 'UBIGINT')
)
SELECT image_id, row_number() OVER (ORDER BY md5('42:' || image_id), image_id) AS sample_rank
FROM ids
QUALIFY sample_rank <= 1000
