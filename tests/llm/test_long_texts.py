"""Test that processing very long texts in chunks does not change the results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from hearthset.llm import decontamination, tokens, toxicity
from hearthset.llm.tokens import Tokens
from tests.llm.corpus import random_text

TEXTS = pa.array(
    [
        random_text(1, 900),
        "short one",
        f"{random_text(2, 300)} {'x' * 3000}{' ' * 3000}日本語 {random_text(3, 300)}",
        "",
    ]
)
CUES = toxicity.FeatureVocabulary(np.unique(Tokens([random_text(4, 50)]).hashes))


def cues_and_counts(texts):
    return (
        CUES(texts).to_pylist(),
        next(toxicity._count_document_frequencies(iter([texts]))).to_pylist(),
    )


def windows_of_excerpts(texts, filter_byte=255):
    excerpts_by_text = decontamination._extract_excerpts(
        decontamination.SEED_MASKS, np.full(8, filter_byte, np.uint8), texts
    ).to_pylist()
    indexed_excerpts = [
        (text_idx, tuple(zip(*excerpt.values())))
        for text_idx, excerpts in enumerate(excerpts_by_text)
        for excerpt in excerpts
    ]
    return {
        (text_idx, excerpt_tokens[start : start + 17])
        for text_idx, excerpt_tokens in indexed_excerpts
        for start in range(len(excerpt_tokens) - 16)
    }


@pytest.mark.parametrize("work", [cues_and_counts, windows_of_excerpts])
def test_chunked_results_match_unchunked(monkeypatch, work):
    expected = work(TEXTS)
    monkeypatch.setattr(tokens, "PIECE_LENGTH", 500)
    assert work(TEXTS) == expected


@pytest.mark.parametrize("work", [CUES, lambda texts: windows_of_excerpts(texts, 0)])
def test_peak_memory_is_under_50_mb_for_10_mb_text(work):
    text = pa.array([f"{random_text(1, 17_500)} " * 100])
    work(TEXTS)
    tracemalloc.start()
    work(text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert text.nbytes > 10**7 and peak_bytes < 5 * 10**7
