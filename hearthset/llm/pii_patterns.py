"""Regex detection of structured PII: email and IP addresses, card numbers and international phone numbers."""

import re

import pyarrow as pa

from hearthset.llm.spans import Span
from hearthset.llm.texts import iter_matching_texts


def _is_email(match: re.Match) -> bool:
    return match["rest"] is not None


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    return match["rest"] is not None and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = re.sub("[^0-9]", "", match[0])[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 10 <= len(re.sub("[^0-9]", "", match[0])) <= 15


# Maps each kind to (prefilter, pattern, validator). The "rest" group is optional so that a bare prefix is
# consumed and then rejected by the validator; retrying from each of its suffixes would take quadratic time.
_DETECTION_RULES = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]+(?P<rest>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?",
        _is_email,
    ),
    "ip": (
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        r"[0-9]+(?P<rest>\.[0-9]+\.[0-9]+\.[0-9]+)?",
        _is_ip,
    ),
    "card": ("([0-9][ -]?){14}", "[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}

PII_KINDS = tuple(_DETECTION_RULES)


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return the regex-matched PII spans of each text, grouped by kind.

    Within a kind, matches are leftmost and non-overlapping. Matches that fail validation are not retried.
    """
    spans = [[] for _ in range(len(texts))]
    for kind, (prefilter, pattern, is_valid) in _DETECTION_RULES.items():
        for text_index, text in iter_matching_texts(texts, prefilter):
            spans[text_index] += [
                Span(kind, *match.span())
                for match in re.finditer(pattern, text)
                if is_valid(match)
            ]
    return spans
