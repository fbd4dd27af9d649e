import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from hearthset.llm import decontamination, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_test_rows, random_text
from tests.support import assert_same_rows, frame, get_test_data_dir


def make_benchmark_df(spark, rows):
    return frame(spark, "item_id bigint, text string", rows).selectExpr(
        "*", "0 AS doc_id", "0 AS item", "0 AS seed"
    )


def min_required_matches(length):
    return min(13, length - length // 5)


def reference_overlaps(docs, items):
    """Find overlaps by brute force, checking every alignment where a document and a benchmark item share a token."""

    def tokenize(text):
        return list(re.finditer(r"[぀-ヿ㐀-鿿]|[^\W_぀-ヿ㐀-鿿]+", text or ""))

    inverted_index = defaultdict(list)
    item_lengths = [len(tokenize(text)) for _, text in items]
    for item_idx, (_, text) in enumerate(items):
        for pos, token in enumerate(tokenize(text)):
            inverted_index[token[0].lower()].append((item_idx, pos))
    for doc_id, text in docs:
        doc_tokens = tokenize(text)
        alignments = defaultdict(list)
        matches = defaultdict(set)
        for pos, token in enumerate(doc_tokens):
            for item_idx, item_pos in inverted_index.get(token[0].lower(), ()):
                alignments[item_idx, item_pos - pos].append(pos)
        for (item_idx, offset), positions in alignments.items():
            min_matches = min_required_matches(item_lengths[item_idx])
            for window in (
                positions[i : i + min_matches]
                for i in range(len(positions) - min_matches + 1)
            ):
                if window[-1] - window[0] < 17:
                    matches[item_idx].update((pos, pos + offset) for pos in window)
        for item_idx, pairs in matches.items():
            start = doc_tokens[min(pairs)[0]].start()
            end = doc_tokens[max(pairs)[0]].end()
            yield doc_id, items[item_idx][0], item_lengths[item_idx], len(
                {item_pos for _, item_pos in pairs}
            ), start, end


@pytest.mark.parametrize("length", range(1, 18))
def test_seed_masks_cover_every_overlap(length):
    mask_pattern = re.compile(
        "|".join(
            mask.replace("0", ".") for mask in decontamination.select_seed_masks(length)
        )
    )
    for mismatches in combinations(
        range(length), length - min_required_matches(length)
    ):
        assert mask_pattern.search(
            "".join("0" if pos in mismatches else "1" for pos in range(length))
        )


@pytest.mark.parametrize(
    "filter_bits",
    [64, 2**29],
    ids=["saturated filter, all seeds common", "roomy filter"],
)
def test_overlaps_match_brute_force(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    monkeypatch.setattr(
        decontamination, "MAX_PLAIN_HOLDERS", 0 if filter_bits == 64 else 100
    )
    rng = random.Random(0)
    items = [
        (length, random_text(length, length))
        for length in (4, 5, 9, 10, 14, 15, 17, 30, 200)
    ]
    docs = list(enumerate(text for text in EDGE_CASE_TEXTS if len(text or "") < 10**5))
    filler = random_text(-1, 150).split()
    for doc_id in range(100, 400):
        words = rng.choice(items)[1].split()
        substitution_rate, start = rng.choice([0, 0.1, 0.2, 0.4]), rng.choice(
            [0, 0, 2, 16]
        )
        leaked_words = [
            (
                rng.choice([word, word.upper() + "!"])
                if rng.random() >= substitution_rate
                else "x"
            )
            for word in words[start:]
        ]
        docs.append(
            (
                doc_id,
                " ".join(
                    filler[: rng.randint(0, 140)]
                    + leaked_words
                    + filler[: rng.randint(0, 3)]
                ),
            )
        )
    items += [
        (None, items[7][1]),
        (9, "日本語のテキスト"),
        (1, None),
        (2, ""),
        (3, "la " * 20),
    ]
    docs += [
        (None, items[6][1]),
        *[(7, f"😀 {items[7][1]}, “{items[7][1]}”")] * 2,
        (8, "la " * 150),
    ]
    expected = list(reference_overlaps(docs, items))
    assert 100 < len(expected) < 250
    assert_same_rows(
        decontamination.find_overlaps(
            documents(spark, docs), make_benchmark_df(spark, items)
        ),
        expected,
    )


def test_shared_question_prefix_avoids_all_pairs_comparison(spark, monkeypatch):
    words = random_text(0, 30_000).split()
    candidate_counts = []
    original_verify = decontamination._verify
    rows = [
        (n, f"which of the following is {' '.join(words[20 * n : 20 * n + 20])}")
        for n in range(1500)
    ]

    def verify_spy(alignments, excerpts):
        candidate_counts.append(alignments.count())
        return original_verify(alignments, excerpts)

    monkeypatch.setattr(decontamination, "_verify", verify_spy)
    overlaps_df = decontamination.find_overlaps(
        documents(spark, rows[499:]), make_benchmark_df(spark, rows[:500])
    )
    assert_same_rows(overlaps_df.select("doc_id", "item_id"), [(499, 499)])
    assert candidate_counts[0] < 2000


def test_drop_contaminated_filters_by_text_not_doc_id(spark):
    item_text = random_text(1, 30)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (50, " ".join(item_text.split()[:12])),
        *[(51, "twice")] * 2,
    ]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (1, item_text),
            (None, item_text),
            (60, "word " * 200_000 + item_text),
        ],
    )
    decontaminated_df = decontamination.drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, item_text)])
    )
    assert decontaminated_df.schema == docs_df.schema
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    rows = [(1, random_text(1, 30))]
    assert (
        decontamination.flag_contaminated(
            documents(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    result_df = decontamination.flag_contaminated(
        documents(spark, rows), make_benchmark_df(spark, [])
    )
    assert_same_rows(result_df, [(1, False, [], 0)])


def test_job_reports_contamination_for_every_document(spark):
    docs = read_test_rows("documents", "doc_id", "text")
    overlaps = defaultdict(dict)
    for doc_id, item_id, _, n_matched, _, _ in reference_overlaps(
        docs, read_test_rows("benchmark", "item_id", "text")
    ):
        overlaps[doc_id][item_id] = n_matched
    assert overlaps
    expected = [
        (
            id_,
            bool(overlaps[id_]),
            sorted(overlaps[id_]),
            max([0, *overlaps[id_].values()]),
        )
        for id_, _ in docs
    ]
    assert_same_rows(
        queries.find_contamination(spark, get_test_data_dir("sf0.01")), expected
    )
