import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hearthset.llm import queries, rows, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_on_texts,
    read_test_rows,
    reference_words,
    random_text,
)
from tests.support import assert_same_rows, frame, get_test_data_dir, collect_rows


def reference_fingerprint(text, shingle_size=3):
    words = reference_words(text)
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(1, len(words) - shingle_size + 1))
        ]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(fingerprints, radius=2):
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(set(fingerprints), 2)
            if hamming_distance(*pair) <= radius
        ),
    )


def reference_components(docs):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    groups = reference_groups([fingerprint for _, fingerprint in doc_fingerprints])
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other in doc_fingerprints
            if other in groups[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.fixture(scope="module")
def odd_docs():
    long_text = random_text(1, 4000)
    near_duplicates = [(100 + i, f"{long_text} ending {i}") for i in range(6)]
    duplicate_id_rows = (
        [(200, random_text(2, 50))] * 3
        + [(None, random_text(4, 50))] * 2
        + [(200, random_text(3, 50)), (None, long_text)]
    )
    return [*enumerate(EDGE_CASE_TEXTS), *near_duplicates, *duplicate_id_rows]


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_reference(spark, length):
    texts = EDGE_CASE_TEXTS + [random_text(n_words, n_words) for n_words in range(12)]
    actual = evaluate_on_texts(spark, simhash.fingerprint("text", length), texts)
    assert [fingerprint % 2**64 for fingerprint in actual] == [
        reference_fingerprint(text, length) for text in texts
    ]


@pytest.mark.parametrize(
    ("radius", "pretended"), [(2, 10), (2, 10**6), (2, 10**13), (0, 10**6), (4, 10**8)]
)
def test_links_preserve_connected_components_across_segment_counts(
    spark, monkeypatch, radius, pretended
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 8)
    rng, fingerprints = random.Random(0), set()
    for fingerprint in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        for _ in range(15):
            fingerprints.add(fingerprint - 2**64 * (fingerprint >= 2**63))
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
    edges = collect_rows(
        simhash.links(
            frame(spark, "fingerprint bigint", [*zip(fingerprints)]), pretended, radius
        )
    )
    assert find_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, radius
    )


def test_more_segments_prune_more_tile_pairs(spark):
    fingerprints_df = spark.range(5000).selectExpr("xxhash64(id) AS fingerprint")
    one_segment_comparisons, four_segment_comparisons = (
        simhash.build_tile_pairs(fingerprints_df, widths, 2)
        .selectExpr("sum(size(left) * size(right))")
        .first()[0]
        for widths in ([64], [16] * 4)
    )
    assert (
        four_segment_comparisons < one_segment_comparisons / 10
        and one_segment_comparisons < 5000**2 / 4
    )
    assert [
        len(simhash.choose_segment_widths(10**power, 2)) for power in (3, 7, 11)
    ] == [1, 5, 14]


def test_near_duplicate_groups_match_reference_on_edge_cases(spark, odd_docs):
    actual = collect_rows(
        simhash.find_near_duplicate_groups(documents(spark, odd_docs))
    )
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, min_id)
            for doc_id, fingerprint, min_id in actual
        ],
        reference_components(odd_docs),
    )
    assert len({fingerprint for _, fingerprint, min_id in actual if min_id == 100}) > 1


@pytest.mark.parametrize("n_broadcast", [1, 3, 1000])
def test_deduplication_keeps_one_row_per_group(
    spark, odd_docs, monkeypatch, n_broadcast
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", n_broadcast)
    docs_df = documents(spark, odd_docs + [(201, random_text(2, 50))] * 30)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    groups = reference_groups([reference_fingerprint(text) for _, text in odd_docs])
    assert deduplicated_df.schema == docs_df.schema
    actual = [
        (row.doc_id, groups[reference_fingerprint(row.text)])
        for row in deduplicated_df.collect()
    ]
    assert_same_rows(
        actual,
        {
            (min_id, groups[fingerprint])
            for _, fingerprint, min_id in reference_components(odd_docs)
        },
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_assigns_every_document_to_a_group(spark):
    expected = list(reference_components(read_test_rows("documents", "doc_id", "text")))
    assert any(doc_id != min_id for doc_id, _, min_id in expected)
    actual_df = queries.group_near_duplicates(spark, get_test_data_dir("sf0.01"))
    assert_same_rows(
        actual_df,
        [
            (doc_id, f"{fingerprint:016x}", min_id)
            for doc_id, fingerprint, min_id in expected
        ],
    )
