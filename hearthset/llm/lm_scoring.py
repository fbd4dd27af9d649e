"""Train a causal self-attention language model on a full corpus, and score texts with it.

The model is first warmed up on a bounded sample. Each partition then trains a replica on all of its
texts, and Spark averages the replicas' weights and sums their counts. Exact word counts are collected
in the same pass, for a unigram baseline to compare the attention model against.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthset.llm.attention import AttentionModel, Scorer, ModelConfig
from hearthset.llm.rows import assign_row_ids, sample_distinct
from hearthset.llm.texts import (
    LARGE_CHUNK_BYTES,
    map_texts,
    shared,
    build_struct_array,
    map_text_partitions,
)
from hearthset.llm.word_table import WordIndexCache
from hearthset.llm.words import Subwords, dictionary_encode_words
from hearthset.operators.joins import salted_join
from hearthset.workspace import materialize

# Limits on the number and length of frequent words whose counts are broadcast; all other counts are joined.
MAX_BROADCAST_WORDS = 1_000_000
_MAX_BROADCAST_WORD_LENGTH = 32
_SLOTS_PER_WORD = 6

_WARM_UP_EPOCHS = 8

# A task buffers word counts up to this many bytes, then aggregates and flushes them.
_MAX_TALLY_BYTES = 2**24

# Each update from a partition is either a word with its count n, or a model row with its mean update over
# n tokens.
_TRAINING_UPDATE_SCHEMA = "word string, row int, means array<float>, n bigint"


@dataclass(frozen=True)
class LanguageModel:
    """The attention model and the ``word_counts`` (``word``, ``n``) of its training corpus."""

    subwords: Subwords
    attention: AttentionModel
    word_counts: DataFrame


class _FrequentWords(NamedTuple):
    """A lookup table of frequent words, with log10(2n + 1) for each word's count n."""

    table: WordIndexCache
    logs: np.ndarray


def train_language_model(
    docs: DataFrame,
    subwords: Subwords,
    config: ModelConfig = ModelConfig(),
    epochs: int = 1,
    warm_up_windows: int = 16_384,
) -> LanguageModel:
    """Train on every token of every ``text`` for ``epochs`` epochs; rows are not deduplicated.

    Only the ``warm_up_windows`` and the model itself are collected to the driver. Scores vary by up to
    about 4% with the partitioning of ``docs``. Empty input gives a uniform distribution over subwords.
    """
    if epochs < 1:
        raise ValueError("training takes at least one epoch")
    model = _warm_up_model(docs, subwords, config, warm_up_windows)
    for _ in range(epochs):
        # Tasks have already pre-aggregated their counts, so shuffle before Spark aggregates them.
        updates = (
            _train_partition_replicas(docs, subwords, model)
            .repartition("word", "row")
            .groupBy("word", "row", "means")
        )
        updates = materialize(updates.agg(F.sum("n").alias("n")))
        model = _merged(model, updates.filter("word IS NULL"))
    return LanguageModel(
        subwords, model, updates.filter("word IS NOT NULL").select("word", "n")
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per row of ``docs``, with its ``doc_id`` and metrics for its full ``text``.

    - ``score``: the attention model's log10 probability of the text's ``n_subwords`` ids.
    - ``base_score``: unigram log10 probability (add-0.5 smoothing) of its ``n_tokens`` words; ``n_known`` have a count.
    - ``train_tokens``: the number of words in the training corpus.

    The end-of-text token counts as a word and as a subword, and is the only token in a null or empty text. Rows
    with null or duplicate ids are scored normally, extra columns are ignored, and empty input gives empty output.
    """
    frequent, train_tokens, n_distinct = _collect_frequent_words(model.word_counts)
    broadcast_state = shared((model.subwords, Scorer(model.attention), frequent))
    metrics = map_texts(
        lambda texts: _compute_text_metrics(*broadcast_state.value, texts),
        "text",
        "struct<n_tokens: bigint, logs: double, others: array<string>, n_subwords: bigint, score: double>",
        LARGE_CHUNK_BYTES,
    )
    scored, _ = assign_row_ids(
        docs.select("doc_id", metrics.alias("figures")).select("doc_id", "figures.*")
    )
    unmatched_words = scored.select("row_id", F.explode("others").alias("word"))
    rare_stats = salted_join(
        unmatched_words, model.word_counts.hint("shuffle_hash"), ["word"]
    ).groupBy("row_id")
    rare_stats = rare_stats.agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(2 * F.col("n") + 1)).alias("rare_logs"),
    )
    log_total = math.log10(2 * train_tokens + n_distinct + 1)
    return (
        scored.withColumn("others", F.size("others"))
        .join(rare_stats, "row_id", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.col("others") + F.zeroifnull("n_rare")).alias(
                "n_known"
            ),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (
                F.col("logs")
                + F.zeroifnull("rare_logs")
                - F.col("n_tokens") * log_total
            ).alias("base_score"),
            "score",
            "n_subwords",
        )
    )


def _warm_up_model(
    docs: DataFrame, subwords: Subwords, config: ModelConfig, n_windows: int
) -> AttentionModel:
    """Pretrain a shared initial model on a sample, so that classes mean the same in every partition's replica."""

    def generate_windows(chunks: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        untrained = AttentionModel(subwords.n_ids, config)
        for texts in chunks:
            for batch in untrained.training_batches(
                *subwords.ids(dictionary_encode_words(texts))
            ):
                yield pa.record_batch({"ids": list(batch)})

    sample = sample_distinct(docs.select("text"), max(1, n_windows // 16))
    sampled_windows = (
        map_text_partitions(generate_windows, sample, "ids array<int>")
        .orderBy(F.xxhash64("ids"))
        .limit(n_windows)
    )
    windows = (
        sampled_windows.toArrow()["ids"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, config.window + 1)
    )
    return AttentionModel(subwords.n_ids, config).warmed_up(windows, _WARM_UP_EPOCHS)


def _train_partition_replicas(
    docs: DataFrame, subwords: Subwords, start: AttentionModel
) -> DataFrame:
    """Train a replica per partition and return its word counts and model deltas as ``_TRAINING_UPDATE_SCHEMA`` rows."""
    broadcast_state = shared((subwords, start))

    def train_replica(chunks: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        vocabulary, initial_model = broadcast_state.value
        model, count_batches = None, []
        for texts in chunks:
            model = model or initial_model.for_next_epoch()
            words = dictionary_encode_words(texts)
            model.learn(model.training_batches(*vocabulary.ids(words)))
            if sum(batch.nbytes for batch in count_batches) > _MAX_TALLY_BYTES:
                yield _merge_word_counts(count_batches)
                count_batches = []
            count_batches.append(
                pa.record_batch(
                    {"word": words.distinct, "n": np.bincount(words.numbers)}
                )
            )
        if model:
            yield _merge_word_counts(count_batches)
            yield _compute_model_deltas(initial_model, model)

    return map_text_partitions(
        train_replica, docs, _TRAINING_UPDATE_SCHEMA, LARGE_CHUNK_BYTES
    )


def _merge_word_counts(count_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(count_batches)
    words = combined["word"].dictionary_encode()
    return _build_update_batch(
        word=words.dictionary,
        n=np.bincount(words.indices, combined["n"]).astype(np.int64),
    )


def _compute_model_deltas(
    before: AttentionModel, after: AttentionModel
) -> pa.RecordBatch:
    """Return a row per observed id with its embedding delta and class distribution, then the other weights' deltas."""
    token_counts = after.counts.sum(axis=1).round().astype(np.int64)
    deltas = after.weights - before.weights
    seen_ids = np.flatnonzero(token_counts)
    embedding_deltas = after.parts(deltas)["embeddings"]
    token_updates = np.hstack(
        [
            embedding_deltas[seen_ids],
            after.counts[seen_ids] / token_counts[seen_ids, None],
        ],
        dtype=np.float32,
    )
    other_deltas = deltas[embedding_deltas.size :]
    width = token_updates.shape[1]
    other_deltas = np.pad(other_deltas, (0, -len(other_deltas) % width)).reshape(
        -1, width
    )
    rows = np.append(seen_ids, len(token_counts) + np.arange(len(other_deltas))).astype(
        np.int32
    )
    means = pa.ListArray.from_arrays(
        width * np.arange(len(rows) + 1), np.append(token_updates, other_deltas)
    )
    return _build_update_batch(
        row=rows,
        means=means,
        n=np.append(token_counts[seen_ids], [token_counts.sum()] * len(other_deltas)),
    )


def _build_update_batch(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    types = {
        "word": pa.string(),
        "row": pa.int32(),
        "means": pa.list_(pa.float32()),
        "n": pa.int64(),
    }
    return pa.record_batch(
        {name: pa.nulls(len(columns["n"]), dtype) for name, dtype in types.items()}
        | columns
    )


def _merged(start: AttentionModel, deltas: DataFrame) -> AttentionModel:
    """Return a copy of ``start`` with the replicas' token-weighted mean delta applied and their counts summed."""
    n_ids = len(start.counts)
    width = start.shape.width
    totals = [
        F.sum(F.col("means")[i].cast("double") * F.col("n"))
        for i in range(width + start.shape.n_classes)
    ]
    sums = (
        deltas.groupBy("row")
        .agg(F.sum("n").alias("n"), F.array(totals).alias("totals"))
        .toArrow()
        .sort_by("row")
    )
    rows = sums["row"].to_numpy()
    totals = pc.list_flatten(sums["totals"]).to_numpy().reshape(-1, len(totals))
    means = totals / sums["n"].to_numpy()[:, None]
    ids = rows[rows < n_ids]
    model = copy.deepcopy(start)
    model.counts[:] = 0
    if len(ids):
        model.counts[ids] = totals[: len(ids), width:]
        model.parts(model.weights)["embeddings"][ids] += means[: len(ids), :width]
        other_weights = model.weights[n_ids * width :]
        other_weights += means[len(ids) :].ravel()[: len(other_weights)]
    return model


def _collect_frequent_words(word_counts: DataFrame) -> tuple[_FrequentWords, int, int]:
    """Return the frequent words to broadcast, the total word count and the distinct word count."""
    log_count = F.floor(F.log2("n"))
    histogram = (
        word_counts.groupBy(log_count.alias("level"))
        .agg(F.count("*"), F.sum("n"))
        .collect()
    )
    min_bucket, n_words, n_distinct = math.inf, 0, 0
    for bucket, n_bucket_distinct, n_bucket_words in sorted(histogram, reverse=True):
        n_words = n_words + n_bucket_words
        n_distinct = n_distinct + n_bucket_distinct
        if n_distinct <= MAX_BROADCAST_WORDS:
            min_bucket = bucket
    frequent = word_counts.filter(
        (log_count >= min_bucket)
        & (F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    )
    frequent = frequent.toArrow().sort_by([("n", "descending")])
    table = WordIndexCache(
        _SLOTS_PER_WORD * len(frequent),
        frequent["word"].cast(pa.string()).combine_chunks(),
    )
    return (
        _FrequentWords(table, np.log10(2 * frequent["n"].to_numpy() + 1)),
        n_words,
        n_distinct,
    )


def _compute_text_metrics(
    subwords: Subwords, scorer: Scorer, frequent: _FrequentWords, texts: pa.Array
) -> pa.Array:
    """Compute per-text metrics. ``logs`` sums log10(2n + 1) over table hits; ``others`` lists misses to join later."""
    words = dictionary_encode_words(texts)
    table_indices = frequent.table.find(words.distinct)
    log_counts = np.zeros(len(words.distinct))
    log_counts[table_indices >= 0] = frequent.logs[table_indices[table_indices >= 0]]
    miss_positions = np.flatnonzero((table_indices < 0).take(words.numbers))
    ids, offsets = subwords.ids(words)
    return build_struct_array(
        n_tokens=np.diff(words.bounds).astype(np.int64),
        logs=words.sums(log_counts),
        others=pa.ListArray.from_arrays(
            miss_positions.searchsorted(words.bounds),
            words.distinct.take(words.numbers[miss_positions]),
        ),
        n_subwords=np.diff(offsets).astype(np.int64),
        score=scorer.log10_probabilities(ids, offsets),
    )
