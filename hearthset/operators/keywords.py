"""Matching captions against named keyword lists."""

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from hearthset.functions.sql import exprs, quoted
from hearthset.functions.text import CAPTION
from hearthset.workspace import ship_package

# Limits on the keywords inlined as SQL literals, and on the keyword bytes in one broadcastable automaton.
MAX_INLINE_KEYWORDS = 500
BYTES_PER_AUTOMATON = 2**23

# Above those limits, each task gets one automaton's keywords and about this many bytes of captions.
BYTES_PER_SHARD = 2**26

_HIT_SCHEMA = "record_id bigint, filename string, list_name string, hits array<string>"
_RECORDS_PER_BATCH = 10_000


def find_keyword_hits(records: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return record_id, filename, list_name and the matched keywords (``hits``) per matching record and list.

    Keywords match as literal substrings of the lowercased description and title. They are not
    normalized, so 'TV' matches nothing and '' matches everything.
    """
    valid_keywords = _drop_null_keywords(keywords)
    texts = records.selectExpr("record_id", "filename", f"lower({CAPTION}) AS text")
    first_keywords = valid_keywords.take(MAX_INLINE_KEYWORDS + 1)
    if 0 < len(first_keywords) <= MAX_INLINE_KEYWORDS:
        return _match_by_scan(texts, first_keywords)
    return _match_by_automata(texts, valid_keywords.distinct())


def count_keyword_hits(records: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count the records and files each keyword matches, and the records where it is its list's only match."""
    hits = find_keyword_hits(records, keywords).selectExpr(
        "list_name",
        "explode(hits) AS keyword",
        "filename",
        "size(hits) = 1 AS is_only_hit",
    )
    aggs = exprs(
        "count(filename) AS n_records",
        "count(DISTINCT filename) AS n_files",
        "count_if(is_only_hit) AS n_only_hit",
    )
    with_unmatched = hits.unionByName(
        _drop_null_keywords(keywords), allowMissingColumns=True
    )
    return with_unmatched.groupBy("list_name", "keyword").agg(*aggs)


def _drop_null_keywords(keywords: DataFrame) -> DataFrame:
    return keywords.filter("keyword IS NOT NULL").select("list_name", "keyword")


def _match_by_scan(texts: DataFrame, keywords: list[Row]) -> DataFrame:
    """Test every keyword against every text using inline SQL, without a shuffle."""
    match_exprs = defaultdict(list)
    for list_name, keyword in sorted(set(keywords)):
        match_exprs[list_name].append(
            f"IF(contains(text, {quoted(keyword)}), {quoted(keyword)}, NULL)"
        )
    stack_args = ", ".join(
        f"{quoted(name)}, array({', '.join(checks)})"
        for name, checks in match_exprs.items()
    )
    return (
        texts.selectExpr(
            "record_id",
            "filename",
            f"stack({len(match_exprs)}, {stack_args}) AS (list_name, found)",
        )
        .filter("array_max(found) IS NOT NULL")
        .selectExpr(
            "record_id", "filename", "list_name", "array_compact(found) AS hits"
        )
    )


def _match_by_automata(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Scan each text once per keyword block. If there is only one block, broadcast it to avoid a shuffle."""
    ship_package(texts.sparkSession)
    n_blocks = (
        _estimate_bytes(keywords, "list_name", "keyword") // BYTES_PER_AUTOMATON + 1
    )
    if n_blocks > 1:
        return _match_by_blocks(texts, keywords, n_blocks)
    broadcast_matcher = texts.sparkSession.sparkContext.broadcast(
        _Matcher(keywords.toArrow())
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(broadcast_matcher.value.hits, batches)

    return texts.mapInArrow(match_batches, _HIT_SCHEMA)


def _match_by_blocks(texts: DataFrame, keywords: DataFrame, n_blocks: int) -> DataFrame:
    """Cogroup every keyword block with every text shard, building the block's automaton inside the task."""
    n_tasks = texts.sparkSession.sparkContext.defaultParallelism
    n_shards = (
        max(
            _estimate_bytes(texts, "filename", "text") // BYTES_PER_SHARD,
            n_tasks // n_blocks,
        )
        + 1
    )
    blocks = keywords.selectExpr(
        "*",
        f"pmod(hash(list_name, keyword), {n_blocks}) AS block",
        f"explode(sequence(0, {n_shards - 1})) AS shard",
    )
    shards = texts.selectExpr(
        "*",
        f"explode(sequence(0, {n_blocks - 1})) AS block",
        f"pmod(hash(record_id), {n_shards}) AS shard",
    )

    def match(block: pa.Table, shard: pa.Table) -> pa.Table:
        batches = shard.to_batches(_RECORDS_PER_BATCH) or [
            pa.RecordBatch.from_pylist([], shard.schema)
        ]
        return pa.Table.from_batches(map(_Matcher(block).hits, batches))

    hits = (
        blocks.groupBy("block", "shard")
        .cogroup(shards.groupBy("block", "shard"))
        .applyInArrow(match, _HIT_SCHEMA)
    )
    aggs = exprs("sort_array(flatten(collect_list(hits))) AS hits")
    return hits.groupBy("record_id", "filename", "list_name").agg(*aggs)


def _estimate_bytes(df: DataFrame, *columns: str) -> int:
    return (
        df.selectExpr(
            f"sum(octet_length(concat_ws('', {', '.join(columns)})) + 16)"
        ).first()[0]
        or 0
    )


class _Matcher:
    """Aho-Corasick matcher for one keyword block. The automaton is built lazily in the process that uses it."""

    def __init__(self, keywords: pa.Table):
        self._lists_of = defaultdict(list)
        for list_name, keyword in zip(
            keywords["list_name"].to_pylist(),
            keywords["keyword"].to_pylist(),
            strict=True,
        ):
            self._lists_of[keyword].append(list_name)

    def hits(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the keyword matches for a batch of records, following ``_HIT_SCHEMA``."""
        row_indices, list_names, hits = [], [], []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            hits_by_list = defaultdict(list)
            for keyword in sorted(self._occurring(text)):
                for list_name in self._lists_of[keyword]:
                    hits_by_list[list_name].append(keyword)
            row_indices += [row_index] * len(hits_by_list)
            list_names += hits_by_list.keys()
            hits += hits_by_list.values()
        matched = batch.select(["record_id", "filename"]).take(
            pa.array(row_indices, pa.int64())
        )
        matched = matched.append_column("list_name", pa.array(list_names, pa.string()))
        return matched.append_column("hits", pa.array(hits, pa.list_(pa.string())))

    def _occurring(self, text: str) -> set[str]:
        matches = (
            {keyword for _, keyword in self._automaton.iter(text)}
            if len(self._automaton)
            else set()
        )
        return matches | {""} if "" in self._lists_of else matches

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for keyword in self._lists_of.keys() - {""}:
            automaton.add_word(keyword, keyword)
        automaton.make_automaton()
        return automaton
