"""Statistical tests for whether strings were drawn uniformly at random from their encoding's alphabet."""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from hearthset.llm.texts import sizes_to_parent_indices

# Alphabets of the encodings used for keys, smallest first.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "letters": ascii_lowercase,
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# Vowels, then consonants grouped by frequency in European languages: common, less common and rare.
_LETTER_POOLS = ("aeiou", "cdhlmnrst", "bfgpwy", "jkqvxz")

_erfc = np.vectorize(math.erfc, otypes=[float])


def infer_encoding(string: str) -> str | None:
    """Return the name of the smallest alphabet containing every character of ``string``, or None.

    ASCII alphabetic strings that are lowercase, uppercase or capitalised are classified as ``letters``.
    """
    if (
        string.isascii()
        and string.isalpha()
        and (string.isupper() or string[1:].islower())
    ):
        return "letters"
    return next(
        (name for name, alphabet in ALPHABETS.items() if not string.strip(alphabet)),
        None,
    )


def compute_randomness_p_values(strings: Sequence[str], encoding: str) -> np.ndarray:
    """Combine the tests into one p-value per string using the Simes method.

    P-values are approximately uniform for random strings and near 0 otherwise.
    """
    p_values = np.sort(list(run_randomness_tests(strings, encoding).values()), axis=0)
    return (p_values * len(p_values) / np.arange(1, len(p_values) + 1)[:, None]).min(
        axis=0
    )


def run_randomness_tests(
    strings: Sequence[str], encoding: str
) -> dict[str, np.ndarray]:
    """Return p-values keyed by test name. Each string must consist of at least three symbols of the encoding."""
    alphabet = ALPHABETS[encoding]
    translation_table = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    symbols = "".join(strings).lower() if encoding == "letters" else "".join(strings)
    values = np.frombuffer(
        symbols.encode().translate(translation_table), np.uint8
    ).astype(np.int64)
    lengths = np.array([len(string) for string in strings])
    string_indices = sizes_to_parent_indices(lengths)
    n = lengths.astype(float)
    return {
        "uniformity": _chi_squared_test(
            values, string_indices, n, np.arange(len(alphabet))
        ),
        "pooled_uniformity": _chi_squared_test(
            values, string_indices, n, _bin_symbols(alphabet)
        ),
        "runs": _runs_test(values >= len(alphabet) / 2, string_indices, n),
        "serial_correlation": _serial_correlation_test(values, string_indices, n),
    }


def _bin_symbols(alphabet: str) -> np.ndarray:
    """Group symbols into bins large enough to test short strings.

    The bins are punctuation, low and high digits, and the vowels and consonants of each case.
    """
    if alphabet == ascii_lowercase:
        return np.array(
            [
                [letter in pool for pool in _LETTER_POOLS].index(True)
                for letter in alphabet
            ]
        )
    char_features = [
        (c.isdigit(), c in "01234", c.isupper(), c.islower(), c.lower() in "aeiou")
        for c in alphabet
    ]
    return np.unique(char_features, axis=0, return_inverse=True)[1].ravel()


def _chi_squared_test(
    values: np.ndarray, string_indices: np.ndarray, n: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Run Pearson's chi-squared test of symbol uniformity over ``bins``, using the Wilson-Hilferty approximation."""
    bin_probs = np.bincount(bins) / len(bins)
    observed = np.bincount(
        string_indices * len(bin_probs) + bins[values],
        minlength=len(n) * len(bin_probs),
    ).reshape(len(n), -1)
    statistic = (observed**2 / bin_probs).sum(axis=1) / n - n
    variance = 2 / (9 * (len(bin_probs) - 1))
    return (
        _erfc(
            (np.cbrt(statistic / (len(bin_probs) - 1)) - 1 + variance)
            / math.sqrt(2 * variance)
        )
        / 2
    )


def _runs_test(
    is_high: np.ndarray, string_indices: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Apply the Wald-Wolfowitz runs test to transitions between the lower and upper halves of the alphabet."""
    transitions = np.bincount(
        string_indices[1:],
        (is_high[1:] != is_high[:-1]) & (string_indices[1:] == string_indices[:-1]),
    )
    n_high = np.bincount(string_indices, is_high)
    expected = 2 * n_high * (n - n_high) / n
    return _two_sided_p_value(
        transitions - expected, expected * (expected - 1) / (n - 1)
    )


def _serial_correlation_test(
    values: np.ndarray, string_indices: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Test each string's symbol values for lag-1 autocorrelation."""
    centred = values - (np.bincount(string_indices, values) / n)[string_indices]
    lag_products = np.bincount(
        string_indices[1:],
        centred[1:] * centred[:-1] * (string_indices[1:] == string_indices[:-1]),
    )
    sum_squares = np.bincount(string_indices, centred**2)
    return _two_sided_p_value(
        lag_products + sum_squares / n, (sum_squares * (n - 2) / n) ** 2 / (n - 1)
    )


def _two_sided_p_value(deviation: np.ndarray, variance: np.ndarray) -> np.ndarray:
    """Return two-sided p-values under a normal distribution. Zero variance is treated as non-random (p = 0)."""
    return np.where(
        variance > 0,
        _erfc(np.abs(deviation) / np.sqrt(2 * np.maximum(variance, 1e-12))),
        0,
    )
