"""Tests for secret scanning. All keys and passwords in this file are synthetic."""

import math
import random
import re
from hashlib import sha256
from itertools import groupby, pairwise
from statistics import NormalDist, mean

import numpy as np
import pytest

from hearthset.llm import queries
from hearthset.llm.randomness import (
    ALPHABETS,
    run_randomness_tests,
    infer_encoding,
    compute_randomness_p_values,
)
from hearthset.llm.secret_scan import (
    P_VALUE_THRESHOLDS,
    Stratum,
    find_secrets,
    fit_thresholds,
    mask_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_on_texts,
    read_test_rows,
    format_spans,
)
from tests.support import assert_same_rows, get_test_data_dir

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def random_strings(encoding, length, n, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(ALPHABETS[encoding], k=length)) for _ in range(n)]


def test_pattern_spans_match_reference_regexes(spark):
    fragments = [
        "PassWord",
        "api_key",
        "toKen",
        "token",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "😀",
        "AKIA",
        "ABCD1234",
        "0a1b2c3d",
    ]
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=40)) for _ in range(500)
    ]
    texts += [
        "token=short token=long_enough_1",
        "AKIA" + "X" * 13,
        "AKIA" + "X" * 14,
        "f" * 15,
        "é" + "f" * 16,
    ]
    for text, spans in zip(texts, evaluate_on_texts(spark, find_secrets({}), texts)):
        pattern_spans = ",".join(
            "{kind}:{start}:{end}".format(**span)
            for span in spans
            if span["score"] is None
        )
        assert pattern_spans == format_spans(reference_spans(text))


@pytest.mark.parametrize("encoding", ALPHABETS)
@pytest.mark.parametrize("length", [20, 64])
def test_p_values_of_random_strings_are_approximately_uniform(encoding, length):
    p_values = compute_randomness_p_values(
        random_strings(encoding, length, 4000), encoding
    )
    assert np.mean(p_values < 0.001) < 0.006
    assert 0.06 < np.mean(p_values < 0.1) < 0.14
    assert 0.4 < np.mean(p_values < 0.5) < 0.52


@pytest.mark.parametrize(
    ("test", "string"),
    [
        ("uniformity", "0f00ff0f0ff00f0fff000f0f00fff0f0"),
        ("pooled_uniformity", "aebdcfeabfcdeadbcfaebfdcaefbdcea"),
        ("runs", "0819293a4b5c6d7e0f18293a4b5c6d7f"),
        ("serial_correlation", "00112233445566778899aabbccddeeff"),
    ],
)
def test_each_randomness_test_rejects_its_target_pattern(test, string):
    assert run_randomness_tests([string], "hex")[test] < 0.001


def test_p_values_match_textbook_formulas():
    def two_sided_p_value(deviation, variance):
        return 2 * NormalDist().cdf(-abs(deviation) / math.sqrt(variance))

    strings = [
        string
        for length in (20, 33, 90)
        for string in random_strings("hex", length, 10, seed=length)
    ]
    p_values = run_randomness_tests(strings, "hex")
    for i, string in enumerate(strings):
        values, n = [int(symbol, 16) for symbol in string], len(string)
        half_chi2 = (
            sum((values.count(value) - n / 16) ** 2 / (n / 16) for value in range(16))
            / 2
        )
        series = sum(half_chi2 ** (k + 0.5) / math.gamma(k + 1.5) for k in range(7))
        uniformity_p_value = (
            math.erfc(math.sqrt(half_chi2)) + math.exp(-half_chi2) * series
        )
        assert p_values["uniformity"][i] == pytest.approx(uniformity_p_value, abs=0.001)
        n_runs = len(list(groupby(value > 7 for value in values)))
        n_high = sum(value > 7 for value in values)
        n_mixed_pairs = 2 * n_high * (n - n_high)
        runs_p_value = two_sided_p_value(
            n_runs - 1 - n_mixed_pairs / n,
            n_mixed_pairs * (n_mixed_pairs - n) / n**2 / (n - 1),
        )
        assert p_values["runs"][i] == pytest.approx(runs_p_value)
        centred = [value - mean(values) for value in values]
        correlation = sum(left * right for left, right in pairwise(centred)) / sum(
            value**2 for value in centred
        )
        correlation_p_value = two_sided_p_value(
            correlation + 1 / n, (n - 2) ** 2 / n**2 / (n - 1)
        )
        assert p_values["serial_correlation"][i] == pytest.approx(correlation_p_value)


def test_detects_short_and_single_case_keys_but_not_long_words(spark):
    keys = [
        *random_strings("base62", 16, 500),
        *random_strings("letters", 24, 500),
        *random_strings("letters", 40, 9),
    ]
    texts = [*keys, keys[-1].upper()]
    words = {
        word
        for (text,) in read_test_rows("documents", "text")
        for word in re.findall(r" [A-Z]?[a-z]{12,} ", text)
    }
    texts += sorted(words)
    detected = [
        *map(
            bool,
            evaluate_on_texts(
                spark,
                find_secrets(fit_thresholds(documents(spark, list(enumerate(texts))))),
                texts,
            ),
        )
    ]
    assert (
        sum(detected[:500]) > 480
        and sum(detected[500:1000]) > 480
        and all(detected[1000:1010])
    )
    assert len(words) > 1000 and not any(detected[1010:])


def test_infers_encoding_with_smallest_matching_alphabet():
    strings = [
        "0123",
        "0abc",
        "0ABC",
        "Z234",
        "z019",
        "word",
        "aZ0",
        "a+Z/",
        "a-Z_",
        "a+_",
    ]
    expected = [
        "decimal",
        "hex",
        "upper_hex",
        "base32",
        "base36",
        "letters",
        "base62",
        "base64",
        "base64url",
        None,
    ]
    assert list(map(infer_encoding, strings)) == expected


def test_detects_random_keys_but_not_identifiers(spark):
    keys = [
        key
        for encoding in ("base62", "base64", "base32", "upper_hex")
        for key in random_strings(encoding, 40, 50)
    ]
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "usr/local/share/applications",
        "internationalization",
        "=" * 50,
    ]
    texts = [
        f"é see https://host.example/some/long/path?k={key} now" for key in keys
    ] + non_secrets
    spans_by_text = evaluate_on_texts(
        spark,
        find_secrets(fit_thresholds(documents(spark, list(enumerate(texts))))),
        texts,
    )
    matches_by_text = [
        [text[span["start"] : span["end"]] for span in spans]
        for text, spans in zip(texts, spans_by_text)
    ]
    assert sum(
        [key] == matches for key, matches in zip(keys, matches_by_text)
    ) >= 0.97 * len(keys)
    assert not any(matches_by_text[len(keys) :])


def test_many_short_identifiers_raise_threshold_only_for_their_stratum(spark):
    rng = random.Random(0)
    fragments = "Get Set XML Http Id By Url Db Cfg Max Min Tmp Buf Ptr Idx Key Val 2 32 Fn Ctx Msg Req JS".split()
    identifiers = ["".join(rng.choices(fragments, k=12))[:21] for _ in range(3000)]
    short_keys = random_strings("base62", 21, 1000)
    long_keys = random_strings("base62", 64, 300)
    texts = identifiers + short_keys + long_keys
    fitted_thresholds = fit_thresholds(documents(spark, list(enumerate(texts))))
    assert (
        fitted_thresholds[Stratum("base62", 8)]
        > fitted_thresholds[Stratum("base62", 12)]
        == P_VALUE_THRESHOLDS[0]
    )
    fitted_flags, default_flags = (
        [*map(bool, evaluate_on_texts(spark, find_secrets(thresholds), texts))]
        for thresholds in (fitted_thresholds, {})
    )
    assert sum(fitted_flags[:3000]) < sum(default_flags[:3000]) / 3
    assert sum(fitted_flags[4000:]) >= 297


def test_masking_covers_overlapping_spans_and_preserves_other_text(spark):
    texts = [None, "", "plain", 'é token = "0123456789abcdef0123" end']
    assert evaluate_on_texts(spark, mask_secrets({}), texts) == [
        None,
        "",
        "plain",
        'é <ASSIGN>" end',
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert empty_df.select(find_secrets(fit_thresholds(empty_df))).collect() == []


def test_job_returns_span_counts_and_digest_for_every_document(spark):
    expected = []
    for doc_id, text in read_test_rows("documents", "doc_id", "text"):
        spans = reference_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        expected.append(
            (doc_id, *counts, sha256(format_spans(spans).encode()).hexdigest())
        )
    result_df = queries.scan_for_secrets(spark, get_test_data_dir("sf0.01"))
    assert_same_rows(result_df.drop("spans"), expected)
    assert result_df.filter("spans LIKE '%random:%'").count() > 5
