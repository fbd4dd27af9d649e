"""Test every job against edge-case and empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from hearthset.cli import discover_jobs
from hearthset.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus
from tests.support import assert_same_rows, collect_rows

DIGEST_SCHEMA = "base_sha256 string, spans string"
SCHEMAS = {
    "encode_documents": "doc_id long, n_tokens long, ids array<int>, round_trip boolean",
    "count_document_tokens": "doc_id long, n_pre_tokens long, n_tokens long, n_unigram_tokens long",
    "scan_for_secrets": f"doc_id long, n_assign long, n_access long, n_hex long, {DIGEST_SCHEMA}",
    "score_fluency": """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double, n_subwords long""",
    "scan_for_personal_data": f"doc_id long, n_email long, n_ip long, n_card long, n_phone long, {DIGEST_SCHEMA}",
    "nearest_embeddings": "query_id long, rank int, vec_id long, score long",
    "group_near_duplicates": "doc_id long, fingerprint string, component_id long",
    "shard_manifest": "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int",
    "score_toxicity": "doc_id long, held_out boolean, score double, predicted int",
    "find_contamination": "doc_id long, contaminated boolean, item_ids array<long>, matched_tokens long",
    "whiten_embeddings": """vec_id long, component int, n long, deviation long, whitened double, explained double,
        identity_error double""",
    "search_benchmark_items": "item_id long, rank int, doc_id long, score long",
    "group_similar_documents": "doc_id long, n_shingles long, component_id long",
}

EDGE_CASE_TABLES = (
    [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        *[(-(2**63), "twice")] * 2,
        (4, "an id again"),
    ],
    [
        (0, 1),
        (0, 1),
        (4, 1),
        (4, 0),
        (5, None),
        (None, 1),
        (99, 1),
        *((doc_id, 0) for doc_id in range(6, 14)),
    ],
    [(None, None), (1, ""), *[(2, "word " * 20)] * 2],
    [
        (0, [0.5, -1.0]),
        (None, [1.0]),
        (1, None),
        (2, [None]),
        (3, [float("inf")]),
        (4, []),
    ],
)


@pytest.mark.parametrize("tables", [EDGE_CASE_TABLES, [[]] * 4], ids=["odd", "empty"])
def test_each_job_returns_expected_schema_and_row_ids(spark, tmp_path, tables):
    def check_job(job_name):
        result_df = discover_jobs(queries)[job_name](spark, str(tmp_path))
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(SCHEMAS[job_name]).simpleString()
        )
        rows = collect_rows(result_df)
        docs, _, items, vectors = tables
        expected = {
            "nearest_embeddings": vectors[:1],
            "whiten_embeddings": 2 * [*vectors[:2], *vectors[5:]],
            "search_benchmark_items": items[2:3],
        }.get(job_name, docs)
        assert_same_rows([row[:1] for row in rows], [row[:1] for row in expected])
        assert not any(None in row for row in rows if row[0] is not None)

    write_corpus(tmp_path, *tables)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_job, discover_jobs(queries)))
