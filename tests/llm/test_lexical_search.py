import math
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from hearthset.llm import lexical_search, postings, queries, sql
from hearthset.llm.lexical_search import BM25Params, Segment, search, search_index
from hearthset.llm.postings import build_index
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_rows, get_test_data_dir


def reference_terms(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def reference_search(items, docs, k, k1_tenths=8, b_percent=90):
    doc_term_freqs = [
        (doc_id, term_freqs)
        for doc_id, text in docs
        if (term_freqs := Counter(reference_terms(text)))
    ]
    n_docs = len(doc_term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(reference_terms(text))

    def compute_bm25(query_terms, term_freqs):
        length_norm = (
            100 - b_percent + b_percent * term_freqs.total() * n_docs // total_terms
        )
        return sum(
            idf[t]
            * (
                10**9
                * term_freqs[t]
                // (1000 * term_freqs[t] + k1_tenths * length_norm)
            )
            for t in query_terms & set(term_freqs)
        )

    for item_id, query_terms in terms_by_item.items():
        hits = [
            (doc_id, score)
            for doc_id, term_freqs in doc_term_freqs
            if (score := compute_bm25(query_terms, term_freqs))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1))


def make_items_df(spark, rows):
    return documents(spark, rows).drop("item_id").withColumnRenamed("doc_id", "item_id")


DOCS = [
    (doc_id, random_text(doc_id, random.Random(doc_id).choice([3, 30, 300])))
    for doc_id in range(300)
]
DOCS += [(-i, DOCS[7][1]) for i in range(1, 80)]
ITEMS = [
    *((item_id, random_text(1000 + item_id, 12)) for item_id in range(20)),
    (20, DOCS[7][1]),
    (21, random_text(5, 700)),
]


def test_search_matches_brute_force(spark):
    assert_same_rows(
        search(make_items_df(spark, ITEMS), documents(spark, DOCS)),
        list(reference_search(ITEMS, DOCS, 10)),
    )


def test_small_segments_and_blocks_without_broadcast_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(postings, "SEGMENT_DOCUMENTS", 7)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 200)
    monkeypatch.setattr(lexical_search, "MAX_VOCABULARY_BYTES", 0)
    result_df = search(
        make_items_df(spark, ITEMS), documents(spark, DOCS), 3, BM25Params(12, 75)
    )
    assert_same_rows(result_df, list(reference_search(ITEMS, DOCS, 3, 12, 75)))


def test_stored_index_supports_append(spark, out):
    for batch in (DOCS[:100], DOCS[100:]):
        build_index(documents(spark, batch)).write.mode("append").parquet(out)
    assert_same_rows(
        search_index(make_items_df(spark, ITEMS), spark.read.parquet(out)),
        list(reference_search(ITEMS, DOCS, 10)),
    )


def test_edge_case_rows(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "same"),
        (4, "one_two-WORDS, école"),
        *[(-(2**63), "same")] * 2,
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "same"),
        (None, "one"),
        (4, "one"),
        (99, "unheard"),
    ]
    assert_same_rows(
        search(make_items_df(spark, items), documents(spark, docs), 5),
        list(reference_search(items, docs, 5)),
    )


@pytest.mark.parametrize(
    "items, docs",
    [([], DOCS[:3]), (ITEMS[:3], []), (ITEMS[:3], [(1, None), (2, "?!")])],
)
def test_no_queries_or_empty_index_returns_no_rows(spark, items, docs):
    assert search(make_items_df(spark, items), documents(spark, docs)).count() == 0


def test_term_in_every_document_scores_zero(spark):
    docs = [(doc_id, "the") for doc_id in range(600)]
    assert (
        search(make_items_df(spark, [(1, "the")]), documents(spark, docs)).count() == 0
    )


def test_term_mask_groups_bound_scores_and_prune_most_documents(spark):
    docs = [(doc_id, random_text(doc_id, 80)) for doc_id in range(1000)]
    row = build_index(documents(spark, docs).coalesce(1)).toArrow().to_struct_array()[0]
    segment = Segment(row, 1000, 80_000, BM25Params())
    vocabulary = row["terms"].as_py()
    term_ids = np.arange(0, 600, 10)
    weights = np.arange(1000, 1060)
    doc_indices = np.arange(1000)
    groups, upper_bounds = segment.groups(term_ids, weights)
    masks = [
        frozenset(vocabulary[:600:10]).intersection(docs[doc_id][1].split())
        for doc_id in row["doc_ids"].as_py()
    ]
    assert len(set(zip(groups, masks))) == len(set(masks)) == len(upper_bounds)
    top_k = segment.improve(
        np.zeros((2, 0), np.int64), term_ids, weights, doc_indices, 5
    )
    assert segment.n_scored < 250
    scores = segment.scores(term_ids, weights, doc_indices)
    assert (scores <= upper_bounds[groups]).all() and top_k[0].tolist() == sorted(
        scores
    )[:-6:-1]


def test_job_matches_reference_sql(spark):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(
                f"{get_test_data_dir('sf0.01')}/{table}.parquet"
            ).create_view(table)
        expected = conn.sql(sql.SEARCH_BENCHMARK_ITEMS_SQL).fetchall()
    assert expected
    assert_same_rows(
        queries.search_benchmark_items(spark, get_test_data_dir("sf0.01")), expected
    )
