"""Caption expressions, keyword matching and tokenization for the model-based filters."""

from collections.abc import Sequence

from hearthset.functions.sql import let, quoted_list

# URL keywords that suggest an interior photo.
INTERIOR_KEYWORDS = ("living", "room", "interior", "kitchen")

CAPTION = "concat(coalesce(description, ''), ' ', coalesce(title, ''))"


def find_keywords(text: str, keywords: Sequence[str]) -> str:
    """Return the ``keywords`` that are substrings of the lowercased text, in the order given."""
    candidates = f"CAST(array({quoted_list(keywords)}) AS array<string>)"
    return let(
        "lowered",
        f"lower({text})",
        f"filter({candidates}, word -> contains(lowered, word))",
    )


def contains_any_keyword(text: str, keywords: Sequence[str]) -> str:
    """Check whether the lowercased text contains any of ``keywords`` as a literal substring."""
    return f"size({find_keywords(text, keywords)}) > 0"


def is_blank(text: str) -> str:
    """Check whether ``text`` is null, empty or only spaces."""
    return f"(coalesce(trim({text}), '') = '')"


def tokenize_caption(caption: str) -> str:
    """Tokenize a caption into unigrams and bigrams, so that "no tv" differs from "tv"."""
    unigrams = rf"regexp_extract_all(lower({caption}), r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)"
    bigrams = "transform(words, (word, i) -> concat(word, ' ', get(words, i + 1)))"
    return let(
        "words", unigrams, f"concat(words, filter({bigrams}, pair -> pair IS NOT NULL))"
    )


def tokenize_url(url: str) -> str:
    """Tokenize a URL into words and short ``key=value`` parameters, excluding ids and hashes as they never recur."""
    pattern = r"(?<![\p{L}\p{N}])\p{L}++(?:=[\p{L}\p{N}]{1,5})?(?![\p{L}\p{N}])"
    return f"regexp_extract_all(lower({url}), r'{pattern}', 0)"
