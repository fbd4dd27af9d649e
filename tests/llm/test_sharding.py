import random
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from hearthset.llm import queries, sharding, sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_test_rows
from tests.support import assert_same_rows, frame, get_test_data_dir, collect_rows


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(0)
    keys = [
        None,
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(2000)),
    ]
    shard_counts = (1, 2, 3, 4, 40, 41, 100_000)
    result_df = frame(spark, "key bigint", [*zip(keys)]).select(
        *(sharding.jump_hash(F.col("key"), n) for n in shard_counts)
    )
    assert collect_rows(result_df) == [
        tuple(reference_jump_hash(key or 0, n) for n in shard_counts) for key in keys
    ]


def test_adding_shards_reports_moved_rows_and_stays_balanced(spark):
    names_df = spark.range(20_000).selectExpr("concat('doc-', id) AS name")
    assignments = collect_rows(
        names_df.select(
            "name", *(sharding.compute_shard(names_df, "name", n) for n in (8, 10))
        )
    )
    moved_rows = [
        (name, new_shard)
        for name, old_shard, new_shard in assignments
        if old_shard != new_shard
    ]
    assert_same_rows(sharding.find_moved_rows(names_df, "name", 8, 10), moved_rows)
    assert all(
        1800 < size < 2200
        for size in Counter(new_shard for _, _, new_shard in assignments).values()
    )


def test_slots_are_contiguous_with_null_and_hot_keys(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(5, "hot")] * 500,
        *[(None, "x")] * 9,
        *((id_, "y") for id_ in range(-300, 0)),
    ]
    docs_df = documents(spark, input_rows).withColumns(
        {"shard": F.lit("old"), "SLOT": F.lit("old"), "a.b": F.lit(1)}
    )
    sharded_df = sharding.assign_shard_slots(docs_df, "doc_id", 5)
    assert sharded_df.columns == [
        *docs_df.drop("shard", "slot").columns,
        "shard",
        "slot",
    ]
    result_rows = sharded_df.orderBy("slot").collect()
    keys_by_shard = defaultdict(list)
    for row in result_rows:
        assert (row.shard, row.slot, row.n) == (
            reference_jump_hash(row.doc_id or 0, 5),
            len(keys_by_shard[row.shard]),
            "n",
        )
        keys_by_shard[row.shard].append(-1000 if row.doc_id is None else row.doc_id)
    assert all(keys == sorted(keys) for keys in keys_by_shard.values())
    assert_same_rows([row[:2] for row in result_rows], input_rows)


def test_write_shards_partitions_output_by_shard(spark, out):
    sharding.write_shards(
        documents(spark, list(enumerate(EDGE_CASE_TEXTS))), "doc_id", 3, out
    )
    expected = [
        (doc_id, text, reference_jump_hash(doc_id, 3))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(
        spark.read.parquet(out).select("doc_id", "text", "shard"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        sharding.assign_shard_slots(documents(spark, []), "doc_id", 4).collect() == []
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_matches_reference_sql(spark, scale):
    conn = duckdb.connect()
    conn.read_parquet(f"{get_test_data_dir(scale)}/documents.parquet").create_view(
        "documents"
    )
    manifest_df = queries.shard_manifest(spark, get_test_data_dir(scale))
    assert_same_rows(
        manifest_df.drop("text_crc32", "law"),
        conn.sql(sql.SHARD_ASSIGNMENTS_SQL).fetchall(),
    )
    docs = read_test_rows("documents", "doc_id", "text", scale=scale)
    checksums = [(doc_id, zlib.crc32(text.encode()), "key") for doc_id, text in docs]
    assert_same_rows(manifest_df.select("doc_id", "text_crc32", "law"), checksums)
