import random
from itertools import combinations

import duckdb
import pytest

from hearthset.llm import jaccard, queries, shingles, sql
from hearthset.llm.jaccard import find_similar_groups, find_similar_pairs
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, reference_words, random_text
from tests.support import assert_same_rows, get_test_data_dir, collect_rows


def reference_shingles(text, n_words=5):
    words = reference_words(text)
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def reference_similar_pairs(shingle_sets, percent):
    for left, right in combinations(range(len(shingle_sets)), 2):
        n_common = len(shingle_sets[left] & shingle_sets[right])
        n_union = len(shingle_sets[left]) + len(shingle_sets[right]) - n_common
        if n_common and 100 * n_common >= percent * n_union:
            yield left, right, n_common, n_union


def reference_clusters(rows, n_words=5, percent=80):
    shingle_sets, labels = [
        reference_shingles(text, n_words) for _, text in rows
    ], list(range(len(rows)))
    for left, right, *_ in reference_similar_pairs(shingle_sets, percent):
        labels = [labels[left] if label == labels[right] else label for label in labels]
    for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        yield doc_id, len(shingle_set), min(member_ids, default=None)


def make_near_duplicate_texts(seed, n_clusters, n_variants):
    """Generate near-duplicates by editing earlier texts, so many pairs fall just above or below any threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(n_clusters):
        variants = [
            f"{random_text(cluster_id, rng.choice([8, 40, 120]))} {random_text(-1, 20)}".split()
        ]
        for _ in range(n_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 3)):
                pos = rng.choice([0, len(words), rng.randrange(len(words))])
                words[pos : pos + rng.randint(0, 2)] = rng.choices(
                    "xyz", k=rng.randint(0, 3)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize("n_words, percent", [(5, 80), (2, 93)])
def test_components_match_brute_force(spark, monkeypatch, n_words, percent):
    monkeypatch.setattr(shingles, "HASHES_AT_ONCE", 500)
    rows = make_near_duplicate_texts(percent, 12, 30)
    expected = list(reference_clusters(rows, n_words, percent))
    assert 12 < len({row[2] for row in expected}) < len(rows) - 100
    assert_same_rows(
        find_similar_groups(documents(spark, rows), n_words, percent), expected
    )


def test_each_edge_between_distinct_shingle_sets_appears_once(spark):
    rows = make_near_duplicate_texts(1, 6, 30)
    members_df, edges_df = find_similar_pairs(documents(spark, rows), percent=70)
    shingles_by_digest = {
        digest: reference_shingles(rows[doc_id][1])
        for doc_id, _, digest in collect_rows(members_df)
    }
    digests = list(shingles_by_digest)
    actual = [
        (*sorted(map(digests.index, edge[:2])), *edge[2:])
        for edge in collect_rows(edges_df)
    ]
    assert_same_rows(
        actual, list(reference_similar_pairs(list(shingles_by_digest.values()), 70))
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "SAME"),
        (None, "no id"),
        (None, None),
        *[(50, "a b c d")] * 2,
    ]
    rows += [
        (4, "two words"),
        (51, "a b c d e"),
        (60, " ".join(words)),
        (61, " ".join(words[:84])),
    ]
    rows += [(62, " ".join(words[21:])), (63, "word " * 5)]
    expected = list(reference_clusters(rows))
    assert {(61, 80, 60), (62, 79, 62), (63, 1, 12), (1, 0, 1)} <= set(expected)
    assert_same_rows(find_similar_groups(documents(spark, rows)), expected)


def test_large_cluster_and_shared_passage_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    base_words = random_text(0, 150).split()
    candidate_counts = []
    original_verify = jaccard._verified
    near_duplicates = [
        " ".join([*base_words[: n % 150], f"edit{n % 700}", *base_words[n % 150 + 1 :]])
        for n in range(2100)
    ]
    shared_passage_texts = [
        f"{random_text(1, 85)} {random_text(n, 15)}" for n in range(2, 1202)
    ]

    def verify_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    actual = collect_rows(
        find_similar_groups(
            documents(spark, list(enumerate(near_duplicates + shared_passage_texts)))
        ).drop("n_shingles")
    )
    assert_same_rows(actual, [(n, 0 if n < 2100 else n) for n in range(3300)])
    assert sum(candidate_counts) <= 2 * 3300


def test_prefilter_excludes_dissimilar_documents(spark):
    rows = [
        *((doc_id, random_text(doc_id, 200)) for doc_id in range(50)),
        (50, random_text(0, 200) + " more"),
    ]
    candidates_df = (
        shingles.prefilter_documents(documents(spark, rows), 5, 80)
        .filter("may_link")
        .select("doc_id")
    )
    assert_same_rows(candidates_df, [(0,), (50,)])


def test_job_matches_reference_sql(spark):
    with duckdb.connect() as conn:
        conn.read_parquet(
            f"{get_test_data_dir('sf0.01')}/documents.parquet"
        ).create_view("documents")
        expected = conn.sql(sql.GROUP_SIMILAR_DOCUMENTS_SQL).fetchall()
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_same_rows(
        queries.group_similar_documents(spark, get_test_data_dir("sf0.01")), expected
    )
