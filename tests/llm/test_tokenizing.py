import random
import struct
from itertools import cycle, islice

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from hearthset.llm import pieces, queries
from hearthset.llm.encoding import (
    decode,
    encode,
    encode_with_round_trip_check,
    stream_ids,
)
from hearthset.llm.pieces import PieceModel, PreTokenCache
from hearthset.llm.token_counts import CountingTrie, count_tokens
from hearthset.llm.vocabularies import BYTE, NORMAL, UNIGRAM
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_on_texts,
    read_test_rows,
    random_text,
)
from tests.support import assert_same_rows, get_test_data_dir, collect_rows


def load_sentencepiece_processor(model):
    return SentencePieceProcessor(model_proto=model.content)


def build_model_proto(entries, model_type, has_bytes):
    """Serialise a SentencePiece model protobuf: pieces, trainer spec and a whitespace-preserving normaliser."""

    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    encoded_pieces = [
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in entries
    ]
    encoded_specs = encode_field(
        2, bytes([0x18, model_type, 0x98, 0x02, has_bytes])
    ) + encode_field(3, b"\x20\x00")
    return b"".join(encode_field(1, piece) for piece in encoded_pieces) + encoded_specs


def make_adversarial_texts():
    rng = random.Random(1)
    alphabets = ["ab ", "the rnis", " =-*\n", "aé漢😀 \r.;)", "0123456789abcdef"]
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 120)))
        for _ in range(400)
    ]


@pytest.fixture(scope="module")
def bpe(spark):
    return PieceModel.load(spark)


@pytest.fixture(scope="module", params=["bpe", "unigram", "unigram without bytes"])
def model(request, bpe):
    """Return the BPE model, or a unigram model of its vocabulary with small integer scores to force many ties."""
    if request.param == "bpe":
        return bpe
    has_bytes = request.param == "unigram"
    rescored_pieces = [
        piece._replace(score=-rank.bit_length())
        for rank, piece in enumerate(bpe.file.pieces)
    ]
    return PieceModel(
        build_model_proto(
            [piece for piece in rescored_pieces if has_bytes or piece.type != BYTE],
            UNIGRAM,
            has_bytes,
        )
    )


def test_token_ids_and_counts_match_sentencepiece(spark, model):
    texts = EDGE_CASE_TEXTS + make_adversarial_texts()
    expected = load_sentencepiece_processor(model).encode(
        [text or "" for text in texts]
    )
    assert evaluate_on_texts(spark, encode(model), texts) == expected
    assert [
        result["n_tokens"]
        for result in evaluate_on_texts(spark, count_tokens(model), texts)
    ] == list(map(len, expected))


def test_round_trip_preserves_text(spark, bpe):
    texts = EDGE_CASE_TEXTS + make_adversarial_texts()
    assert evaluate_on_texts(spark, decode(bpe, encode(bpe)), texts) == [
        text or "" for text in texts
    ]


def test_literal_whitespace_marker_fails_round_trip_check(spark, bpe):
    results = evaluate_on_texts(
        spark, encode_with_round_trip_check(bpe), ["a b", "a▁b", None]
    )
    assert [result["round_trip"] for result in results] == [True, False, True]


def test_decode_handles_null_special_and_invalid_ids(spark, bpe):
    hello_ids = load_sentencepiece_processor(bpe).encode("hello")
    invalid_byte_id = load_sentencepiece_processor(bpe).piece_to_id("<0xFF>")
    id_sequences = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, -5, 10**6],
        [invalid_byte_id],
    ]
    decoded_df = spark.createDataFrame(
        [(ids,) for ids in id_sequences], "ids array<int>"
    ).select(decode(bpe, "ids"))
    assert collect_rows(decoded_df) == [(None,), ("",), ("hello",), ("hello",), ("�",)]


def test_stream_ids_yields_before_input_is_exhausted(model):
    word = "internationalisation"
    prefix_ids = [
        id_ for chunk in islice(stream_ids(model, cycle(word)), 50) for id_ in chunk
    ]
    all_ids = [id_ for chunk in stream_ids(model, word * 200) for id_ in chunk]
    assert len(prefix_ids) > 50
    assert prefix_ids == all_ids[: len(prefix_ids)]


def test_shared_prefix_is_scored_once(bpe):
    trie = CountingTrie(bpe)
    words = [" inter", " internal", " internet", " inter"]
    counts = [trie.counts[node] for node in list(map(trie.insert, words))]
    assert counts == [
        len(load_sentencepiece_processor(bpe).encode(word[1:])) for word in words
    ]
    assert len(trie.steps) == 1 + len(" internal") + len("et")


def test_forward_pass_selects_highest_scoring_segmentation(bpe):
    scores = {
        piece.text.replace("▁", " "): piece.score
        for piece in bpe.file.pieces
        if piece.type == NORMAL
    }

    def enumerate_segmentations(word):
        last_pieces = [
            word[start:] for start in range(len(word)) if word[start:] in scores
        ]
        return (
            [
                [*prefix, last]
                for last in last_pieces
                for prefix in enumerate_segmentations(word[: -len(last)])
            ]
            if word
            else [[]]
        )

    trie, n_count_mismatches = CountingTrie(bpe), 0
    for word in random_text(0, 300).split():
        best_path = max(
            enumerate_segmentations(f" {word}"),
            key=lambda path: sum(map(scores.get, path)),
        )
        node = trie.insert(f" {word}")
        assert trie.forward[node] == (
            sum(map(scores.get, best_path)),
            best_path[-1],
            len(best_path),
        )
        n_count_mismatches += trie.counts[node] != len(best_path)
    assert n_count_mismatches > 0


def test_long_word_adds_few_trie_nodes(bpe):
    trie = CountingTrie(bpe)
    word = random_text(0, 3000).replace(" ", "")
    assert trie.counts[trie.insert(f" {word}")] == len(
        load_sentencepiece_processor(bpe).encode(word)
    )
    assert len(trie.steps) < 100


def test_cache_eviction_does_not_change_token_counts(bpe, monkeypatch):
    monkeypatch.setattr(pieces, "_MAX_REMEMBERED_LINKS", 500)
    monkeypatch.setattr(pieces, "_MAX_REMEMBERED_BYTES", 4000)
    small_cache_model = PieceModel(bpe.content)

    def count_tokens_per_word(model, words):
        return pa.array(
            [sum(map(len, stream_ids(model, word))) for word in words.to_pylist()],
            pa.int32(),
        )

    cache = PreTokenCache(small_cache_model, count_tokens_per_word)
    for text in (random_text(seed, 200) for seed in range(6)):
        assert sum(cache(pa.array([text]))[0].to_pylist()) == len(
            load_sentencepiece_processor(bpe).encode(text)
        )


def test_load_from_path_rejects_unsupported_model_type(spark, bpe, tmp_path):
    (tmp_path / "words.model").write_bytes(
        build_model_proto(bpe.file.pieces, model_type=3, has_bytes=True)
    )
    with pytest.raises(ValueError, match="only unigram and BPE"):
        PieceModel.load(spark, str(tmp_path / "words.model"))


def test_empty_input_returns_no_rows(spark, bpe):
    assert documents(spark, []).select(encode(bpe), count_tokens(bpe)).collect() == []


def test_jobs_match_sentencepiece_for_every_document(spark, bpe):
    processor = load_sentencepiece_processor(bpe)
    expected = [
        (doc_id, processor.encode(text))
        for doc_id, text in read_test_rows("documents", "doc_id", "text")
    ]
    encoded_df = queries.encode_documents(spark, get_test_data_dir("sf0.01"))
    assert_same_rows(
        encoded_df, [(doc_id, len(ids), ids, True) for doc_id, ids in expected]
    )
    counts_df = queries.count_document_tokens(
        spark, get_test_data_dir("sf0.01")
    ).select("doc_id", "n_tokens")
    assert_same_rows(counts_df, [(doc_id, len(ids)) for doc_id, ids in expected])
