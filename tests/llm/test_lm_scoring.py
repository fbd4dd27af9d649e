import math
import pickle
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hearthset.llm import attention, lm_scoring, queries, words
from hearthset.llm.attention import PADDING_ID, AttentionModel, Batch, ModelConfig
from hearthset.llm.word_table import WordIndexCache
from hearthset.llm.words import Subwords, dictionary_encode_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_test_rows,
    reference_words,
    random_text,
)
from tests.support import get_test_data_dir

VOCAB_SIZE = 7

CORRECT_ANSWERS = {
    "ice": "cold",
    "fire": "hot",
    "night": "dark",
    "water": "wet",
    "stone": "hard",
    "sugar": "sweet",
}
WRONG_ANSWERS = dict(zip(CORRECT_ANSWERS, reversed(CORRECT_ANSWERS.values())))


@pytest.fixture(scope="module")
def subwords(spark):
    return Subwords.load(spark)


@pytest.fixture
def model():
    small_model = AttentionModel(
        VOCAB_SIZE, ModelConfig(width=4, n_classes=2, window=6, overlap=2)
    )
    small_model.weights = 2 * small_model.weights.astype(float)
    small_model.counts = np.random.default_rng(0).random(small_model.counts.shape)
    return small_model


def power(logits):
    """Approximate 2**logits by linear interpolation between integer exponents."""
    exponents = np.arange(-30, 31)
    return np.interp(logits, exponents, 2.0**exponents)


def next_id_probabilities(model, context):
    """Compute reference next-token probabilities for one position, directly from the model definition."""
    weights = model.parts(model.weights)
    pos = len(context) - 1
    embeddings = weights["embeddings"][context]
    attention_weights = power(
        embeddings @ (embeddings[pos] @ weights["query"])
        + weights["positions"][pos, : pos + 1]
    )
    mixture = power(
        embeddings[pos] @ weights["direct"]
        + attention_weights @ embeddings / attention_weights.sum() @ weights["value"]
    )
    return model.emissions() @ mixture / mixture.sum()


def reference_base_scores(training_texts, rows):
    """Yield (doc_id, n_tokens, n_known, train_tokens, base_score) for each row."""
    counts = Counter(
        token for text in training_texts for token in [*reference_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*reference_words(text), None]]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), round(
            smoothed_total - 0.5 * (len(counts) + 1)
        ), score


def assert_base_scores(rows, expected):
    actual = [
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        for row in rows
    ]
    assert sorted(actual, key=str) == [
        (*row, pytest.approx(score, 1e-9)) for *row, score in sorted(expected, key=str)
    ]


def test_windows_score_each_token_once_from_preceding_context(model):
    rng = random.Random(0)
    sequences = [
        [*rng.choices(range(VOCAB_SIZE - 1), k=length), model.end]
        for length in range(25)
    ]
    expected = []
    for sequence in sequences:
        inputs, log_prob = [model.end, *sequence], 0
        for pos, target in enumerate(sequence):
            probabilities = next_id_probabilities(
                model, inputs[max(0, (pos - 2) // 4 * 4) : pos + 1]
            )
            assert probabilities.sum() == pytest.approx(1)
            log_prob += math.log10(probabilities[target])
        expected.append(log_prob)
    offsets = np.cumsum([0, *map(len, sequences)])
    assert model.log10_probabilities(
        np.concatenate(sequences), offsets
    ) == pytest.approx(expected)


def test_bpe_encodes_whole_words_on_cache_hit_and_miss(spark, monkeypatch):
    monkeypatch.setattr(words, "_MAX_REMEMBERED_BYTES", 5000)
    subwords = Subwords.load(spark)
    encode = subwords._encoder[0]._encode_single_piece
    for text in [
        random_text(0, 100),
        random_text(0, 100),
        random_text(1, 900),
        random_text(2, 40).replace(" ", ""),
        "é" * 500,
        "",
    ]:
        expected = [id_ for word in text.split() for id_ in encode(f" {word}")]
        assert subwords.ids(dictionary_encode_words(pa.array([text])))[0].tolist() == [
            *expected,
            subwords.n_ids - 1,
        ]


@pytest.mark.parametrize(("n_slots", "least_found"), [(1, 1), (50, 45), (20_000, 940)])
def test_word_index_cache_never_returns_wrong_index(n_slots, least_found):
    vocabulary = [
        "",
        "a",
        "a\0",
        "é",
        *(f"w{n}" for n in range(1000)),
        *(f"same ends {n} same ends" for n in range(5)),
    ]
    cache = pickle.loads(
        pickle.dumps(
            WordIndexCache(n_slots, pa.array(["cut off", *vocabulary[:500]])[1:])
        )
    )
    cache.append(pa.array(vocabulary[500:]))
    lookup_words = ["b", "w1000", "same ends 7 same ends", *reversed(vocabulary)]
    index_by_word = dict(
        zip(lookup_words, cache.find(pa.array(lookup_words)).tolist(), strict=True)
    )
    hits = [word for word, index in index_by_word.items() if index != -1]
    assert [vocabulary[index_by_word[word]] for word in hits] == hits
    assert index_by_word[""] == 0 and len(hits) >= least_found


def test_each_token_is_a_training_target_once(model):
    ids = np.arange(40) % VOCAB_SIZE
    offsets = np.array([0, 7, 14, 40])
    targets = np.concatenate(
        [batch[:, 1:].ravel() for batch in model.training_batches(ids, offsets)]
    )
    assert sorted(targets[targets != PADDING_ID]) == sorted(ids)


def test_training_counts_each_token_once_and_ignores_padding():
    model = AttentionModel(VOCAB_SIZE)
    ids = np.array([1, 2, 1, model.end, model.end, 3, model.end])
    offsets = np.array([0, 4, 5, 7])
    model.learn(model.training_batches(ids, offsets))
    assert model.counts.sum(axis=1) == pytest.approx(np.bincount(ids), abs=1e-5)


def test_gradients_match_finite_differences_with_exact_exp2(model, monkeypatch):
    ids = np.array([1, 2, 1, 3, model.end])
    offsets = np.array([0, 5])
    (windows,) = model.training_batches(ids, offsets)
    batch = Batch.of(windows, VOCAB_SIZE)
    approx_gradients, _ = model.gradients(batch, model.emissions()[batch.ids])
    monkeypatch.setattr(
        attention,
        "_exp2",
        lambda bit_patterns, **_: np.exp2(bit_patterns / 2**52 - 1023),
    )
    gradients, _ = model.gradients(batch, model.emissions()[batch.ids])
    for name, gradient in gradients.items():
        assert np.linalg.norm(approx_gradients[name] - gradient) < 0.1 * np.linalg.norm(
            gradient
        )
    embedding_gradients = np.zeros((VOCAB_SIZE, 4))
    embedding_gradients[batch.ids] = gradients.pop("embeddings")
    baseline = model.log10_probabilities(ids, offsets)[0]
    finite_differences = []
    for i in range(len(model.weights)):
        model.weights[i] += 1e-6
        finite_differences.append(
            (baseline - model.log10_probabilities(ids, offsets)[0])
            / math.log10(2)
            / 1e-6
        )
        model.weights[i] -= 1e-6
    assert np.concatenate(
        [embedding_gradients, *gradients.values()], axis=None
    ) == pytest.approx(finite_differences, abs=1e-4)


@pytest.mark.parametrize("n_broadcast", [0, 50, 10**6])
def test_edge_case_base_scores_are_exact_for_any_broadcast_limit(
    spark, subwords, monkeypatch, n_broadcast
):
    monkeypatch.setattr(lm_scoring, "MAX_BROADCAST_WORDS", n_broadcast)
    train_rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(1, 500)]))
    rows = [
        *train_rows,
        (None, "same one unseen"),
        (3, random_text(2, 300)),
        (3, random_text(2, 300)),
    ]
    trained_model = lm_scoring.train_language_model(
        documents(spark, train_rows), subwords, warm_up_windows=64
    )
    scored_rows = lm_scoring.score_texts(
        documents(spark, rows), trained_model
    ).collect()
    assert_base_scores(
        scored_rows, reference_base_scores([text for _, text in train_rows], rows)
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    n_train_subwords = len(
        subwords.ids(
            dictionary_encode_words(pa.array([text or "" for _, text in train_rows]))
        )[0]
    )
    assert trained_model.attention.counts.sum() == pytest.approx(
        n_train_subwords, rel=1e-4
    )


def test_replica_merge_uses_token_weighted_average_and_sums_counts(spark):
    base_model = AttentionModel(
        VOCAB_SIZE, ModelConfig(width=4, n_classes=6, window=5, overlap=2)
    )
    rng = np.random.default_rng(0)
    replicas = [base_model.for_next_epoch() for _ in range(2)]
    for replica, (n_tokens, n_distinct_ids) in zip(
        replicas, [(40, 3), (200, 5)], strict=True
    ):
        ids = np.append(rng.integers(n_distinct_ids, size=n_tokens), base_model.end)
        replica.learn(replica.training_batches(ids, np.array([0, len(ids)])))
    deltas_table = pa.Table.from_batches(
        [lm_scoring._compute_model_deltas(base_model, replica) for replica in replicas]
    )
    merged_model = lm_scoring._merged(base_model, spark.createDataFrame(deltas_table))
    token_counts = np.array(
        [
            np.full(len(base_model.weights), replica.counts.sum().round())
            for replica in replicas
        ]
    )
    for replica_counts, replica in zip(token_counts, replicas, strict=True):
        base_model.parts(replica_counts)["embeddings"][:] = replica.counts.sum(
            axis=1, keepdims=True
        ).round()
    weight_deltas = np.array(
        [replica.weights - base_model.weights for replica in replicas]
    )
    assert merged_model.weights == pytest.approx(
        base_model.weights
        + (token_counts * weight_deltas).sum(0) / token_counts.sum(0).clip(1),
        abs=1e-5,
    )
    assert merged_model.counts == pytest.approx(
        replicas[0].counts + replicas[1].counts, abs=1e-4
    )


def test_word_counts_are_exact_with_frequent_flushes(spark, subwords, monkeypatch):
    monkeypatch.setattr(lm_scoring, "LARGE_CHUNK_BYTES", 500)
    monkeypatch.setattr(lm_scoring, "_MAX_TALLY_BYTES", 2000)
    texts = [random_text(seed % 7, 60) for seed in range(30)]
    docs_df = documents(spark, list(enumerate(texts))).coalesce(2)
    trained_model = lm_scoring.train_language_model(
        docs_df, subwords, warm_up_windows=64
    )
    assert dict(trained_model.word_counts.collect()) == Counter(
        word for text in texts for word in [*reference_words(text), ""]
    )


def make_statements(seed, answers):
    subjects = random.Random(seed).choices(list(answers), k=100)
    return " ".join(f"{subject} is very {answers[subject]}" for subject in subjects)


@pytest.mark.parametrize("seed", range(4))
def test_warm_up_learns_long_range_dependency_for_any_seed(subwords, seed):
    def encode(texts):
        return subwords.ids(dictionary_encode_words(pa.array(texts)))

    untrained_model = AttentionModel(subwords.n_ids, seed=seed)
    batches = untrained_model.training_batches(
        *encode([make_statements(i, CORRECT_ANSWERS) for i in range(400)])
    )
    trained_model = untrained_model.warmed_up(np.concatenate(list(batches)), epochs=8)
    correct_score, wrong_score = trained_model.log10_probabilities(
        *encode(
            [make_statements(-1, CORRECT_ANSWERS), make_statements(-1, WRONG_ANSWERS)]
        )
    )
    assert correct_score > wrong_score + 50


def test_attention_uses_context_beyond_previous_word(spark, subwords):
    train_df = documents(
        spark, [(seed, make_statements(seed, CORRECT_ANSWERS)) for seed in range(400)]
    )
    trained_model = lm_scoring.train_language_model(train_df, subwords, epochs=2)
    test_df = documents(
        spark,
        [
            (0, make_statements(-1, CORRECT_ANSWERS)),
            (1, make_statements(-1, WRONG_ANSWERS)),
        ],
    )
    correct_row, wrong_row = (
        lm_scoring.score_texts(test_df, trained_model).orderBy("doc_id").collect()
    )
    assert correct_row.score > wrong_row.score + 50


def test_empty_tables(spark, subwords):
    untrained_model = lm_scoring.train_language_model(documents(spark, []), subwords)
    assert lm_scoring.score_texts(documents(spark, []), untrained_model).collect() == []
    (row,) = lm_scoring.score_texts(
        documents(spark, [(1, "a b")]), untrained_model
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(subwords.n_ids))


def test_job_outperforms_subword_unigram_baseline_on_held_out_documents(
    spark, subwords
):
    rows = read_test_rows("documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_texts, test_texts = (
        [text for doc_id, text in rows if (doc_id in held_out_ids) == is_held_out]
        for is_held_out in (False, True)
    )
    scored_rows = queries.score_fluency(spark, get_test_data_dir("sf0.01")).collect()
    assert_base_scores(scored_rows, reference_base_scores(train_texts, rows))
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    train_token_ids, test_token_ids = (
        subwords.ids(dictionary_encode_words(pa.array(texts)))[0]
        for texts in (train_texts, test_texts)
    )
    counts = np.bincount(train_token_ids, minlength=subwords.n_ids) + 0.1
    assert (
        sum(row.score for row in scored_rows if row.held_out)
        > 0.85 * np.log10(counts / counts.sum())[test_token_ids].sum()
    )
