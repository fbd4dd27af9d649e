"""DuckDB reference queries, each defining the expected output of the job with the same name."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""

# Omits the manifest's ``law`` and checksums, for which DuckDB has no equivalent function.
SHARD_ASSIGNMENTS_SQL = """
WITH RECURSIVE jumps(doc_id, state, shard) AS (
    SELECT DISTINCT doc_id, (doc_id::HUGEINT * 2862933555777941757 + 1) & 18446744073709551615, 0::BIGINT
    FROM documents
    UNION ALL
    SELECT doc_id, (state * 2862933555777941757 + 1) & 18446744073709551615,
           floor((shard + 1) * (2147483648::DOUBLE / ((state >> 33) + 1)::DOUBLE))::BIGINT
    FROM jumps
    WHERE shard < 41
), shards AS (
    SELECT doc_id, max(shard) FILTER (shard < 40) AS shard, max(shard) FILTER (shard < 41) AS grown_shard
    FROM jumps
    GROUP BY doc_id
)
SELECT doc_id, strlen(coalesce(text, '')) + 16 AS size, shard::INT AS shard,
       row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, grown_shard::INT AS grown_shard
FROM documents JOIN shards USING (doc_id)
"""

_LOWERCASE_TEXT_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TERMS_EXPR = rf"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

SEARCH_BENCHMARK_ITEMS_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_TERMS_EXPR}) AS term FROM documents)
    GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), lengths AS (
    SELECT doc_id, 100 - 90 + (90 * sum(tf) * n_documents) // n_terms AS m
    FROM postings, corpus
    GROUP BY doc_id, n_documents, n_terms
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus
    GROUP BY term, n_documents
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_TERMS_EXPR}) AS term FROM benchmark)
    JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""

GROUP_SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(2, len(words) - 3))]) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), held AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM held one JOIN held other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""
