import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthset.llm import queries, sql
from hearthset.llm.top_k import SortedLists, find_top_k_candidates, quantise, top_k
from tests.support import assert_same_rows, get_test_data_dir, collect_rows


def make_vectors_df(spark, rows):
    conflicting_columns = {
        name: F.lit(name) for name in ("row_id", "query_block", "rank", "score")
    }
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumns(
        conflicting_columns
    )


def reference_top_k(query_rows, candidate_rows, k):
    def filter_valid(rows):
        return [
            (id_, vector)
            for id_, vector in rows
            if id_ is not None and vector is not None and None not in vector
        ]

    for query_id, query in filter_valid(query_rows):
        scores = [
            (-sum(x * y for x, y in zip(query, candidate)), id_)
            for id_, candidate in filter_valid(candidate_rows)
            if id_ != query_id
        ]
        yield from (
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(("largest", "k"), [(2, 5), (10**5, 1), (10**9, 7), (3, 500)])
def test_blockwise_top_k_matches_reference_on_ties_and_edge_cases(spark, largest, k):
    rng = random.Random(k)
    rows = [
        (id_, [rng.randint(-largest, largest) for _ in range(6)])
        for id_ in range(-5, 150)
    ]
    edge_case_rows = [
        (200, []),
        (201, [0] * 6),
        (202, None),
        (203, [1, None]),
        (None, [1] * 6),
        (204, [1] * 9),
        (7, [1, 2]),
    ]
    rows += (
        edge_case_rows + [(300 + i, [largest] * 6) for i in range(60)] + [rows[0]] * 3
    )
    query_rows = rows[::9] + edge_case_rows
    actual_df = top_k(
        make_vectors_df(spark, query_rows), make_vectors_df(spark, rows), k, 10, 40
    )
    assert_same_rows(actual_df, reference_top_k(query_rows, rows, k))


def test_scan_stops_early_when_remaining_vectors_cannot_reach_top_k():
    vectors = np.random.default_rng(0).integers(-1, 2, (1000, 4)).astype(float)
    vectors[[3, 500]] = 100
    sorted_lists = SortedLists(vectors)
    ((_, candidate_indices),) = find_top_k_candidates(
        sorted_lists, np.ones((1, 4)), np.zeros((1, 1000), bool), 2
    )
    assert list(candidate_indices) == [3, 500]
    assert sorted_lists.depth < len(vectors)


def test_bounds_contain_every_score_and_converge():
    vectors, query_vectors = (
        np.random.default_rng(1).integers(-20, 21, (2, 50, 8)).astype(float)
    )
    sorted_lists = SortedLists(vectors)
    scores = query_vectors @ vectors.T
    while sorted_lists.depth < len(vectors):
        sorted_lists.read_on()
        lower, upper = sorted_lists.bounds(query_vectors)
        assert (lower <= scores).all() and (scores <= upper).all()
    assert (lower == upper).all()


def test_quantise_returns_null_for_invalid_embeddings(spark):
    embeddings = [[0.5, -0.01], [], None, [None], [1.0, math.nan], [-math.inf]]
    quantised_df = spark.createDataFrame(
        [(x,) for x in embeddings], "x array<float>"
    ).select(quantise("x", 64))
    assert collect_rows(quantised_df) == [([32, -1],), ([],), *[(None,)] * 4]


def test_overflowing_scores_are_clamped_to_long_range(spark):
    vectors_df = make_vectors_df(spark, [(1, [2**62]), (2, [2**62]), (3, [-(2**63)])])
    assert_same_rows(
        top_k(vectors_df.filter("vec_id = 1"), vectors_df, 2),
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))],
    )


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    assert [
        top_k(*inputs, 3).collect()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [[]] * 3


def test_job_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(
        f"{get_test_data_dir('sf0.1')}/embeddings.parquet"
    ).create_view("embeddings")
    expected = connection.sql(sql.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert len(expected) == 2000
    assert_same_rows(
        queries.nearest_embeddings(spark, get_test_data_dir("sf0.1")), expected
    )
