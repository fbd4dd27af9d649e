"""Generate labelled training examples by injecting synthetic PII into passages of an unlabelled corpus.

Synthetic names are drawn from the corpus vocabulary, so only context or a common given name identifies
them. Place names and other hard negatives are injected and repeated in the same way, but left unlabelled.
"""

import random
import re
from collections.abc import Iterator, Sequence
from string import Formatter

from hearthset.llm.spans import Span

# Phrases that introduce a person, in English, German, French and Spanish.
_NAME_TEMPLATES = (
    "Dear {first} {last},",
    "Dear {first},",
    "Hi {first},",
    "Hello {first},",
    "Regards,\n{first} {last}",
    "Sincerely,\n{first} {last}",
    "Mr. {last}",
    "Mr {last}",
    "Mrs. {last}",
    "Ms. {last}",
    "Dr. {last}",
    "Prof. {last}",
    "Mr. {first} {last}",
    "Mrs. {first} {last}",
    "Ms. {first} {last}",
    "Dr. {first} {last}",
    "My name is {first} {last}",
    "my name is {first}",
    "Name: {first} {last}",
    "signed by {first} {last}",
    "written by {first} {last}",
    "contact {first} {last}",
    "{first} {last} <{address}>",
    "Herr {last}",
    "Frau {last}",
    "ich heiße {first} {last}",
    "Monsieur {last}",
    "Madame {last}",
    "je m'appelle {first} {last}",
    "Señor {last}",
    "Señora {last}",
    "me llamo {first} {last}",
)

# Common given names in these and other languages. One followed by a capitalised word signals a name without more context.
GIVEN_NAMES = """
    Ahmed Alan Alejandro Alexander Ali Alice Amanda Amy Ana Andrea Andreas Andrew Angela Anna Anne Anthony Antonio
    Barbara Benjamin Betty Bob Brian Camille Carlos Carmen Carol Catherine Charles Charlotte Chris Christian Christine
    Christopher Claire Claudia Daniel David Deborah Diego Donald Edward Elena Elizabeth Emily Emma Eric Fatima Fernando
    Francisco François Frank Gary George Grace Hannah Hans Helen Henry Isabel Isabelle Ivan Jack Jacob Jacques James
    Jane Jason Javier Jean Jeffrey Jennifer Jessica John Jonathan Jorge José Joseph Joshua Juan Julia Julie Jürgen
    Karen Karl Katharina Kenneth Kevin Klaus Laura Linda Lisa Louis Lucas Lucía Luis Manuel Margaret Maria María Marie
    Mark Martin Mary Matthew Michael Michel Michelle Miguel Mohammed Monika Nancy Nathalie Nicolas Nicole Olga Oliver
    Olivia Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Priya Rachel Rebecca Richard Robert Ronald Ruth
    Ryan Sabine Samuel Sandra Sarah Scott Sofia Sophie Stefan Stephanie Stephen Steven Susan Thomas Timothy Tom Ursula
    Wei William Wolfgang Yuki
""".split()

# Contact details in formats that the regex patterns miss.
_PII_TEMPLATES = (
    "call {phone}",
    "call me at {phone}",
    "Phone: {phone}",
    "phone number {phone}",
    "Tel. {phone}",
    "Fax: {phone}",
    "Telefon: {phone}",
    "card number {card}",
    "credit card {card}",
    "Visa: {card}",
    "write to {email}",
    "{email}",
    "+1 {phone}",
)

# Capitalised words and numbers that are not PII.
_HARD_NEGATIVE_TEMPLATES = (
    "in {place}",
    "from {place} {thing}",
    "it is {place}",
    "made by {place}",
    "the {place} {thing}",
    "{place}",
    "Subject: {place} {thing}",
    "St. {place}",
    "at {place},",
    "Dear customer,",
    "the name is short",
    "contact us",
    "order {number}",
    "number {number}",
    "call {year}",
    "at {number}",
    "ISBN {number}",
    "on {year}-03-17",
    "from {year}-{year}",
    "version 3.{year}.1",
    "page {year}",
    "order {serial}",
    "at {word} at {word}",
    "{place} {place} {place} {place}",
    "{place}, {thing}, {place}",
    "{shout}",
    "SEE {shout}",
)

# Formats for synthetic values; each # is replaced with a random digit.
_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #######",
    "###-####",
    "0# ## ## ## ##",
)
_CARD_FORMATS = ("#### #### #### ####", "####-####-####-####", "################")
_NUMBER_FORMATS = (
    "#####",
    "#######",
    "###-#-##-######-#",
    "#,###,###",
    "###",
    "##-###",
)
_OBFUSCATED_EMAIL_FORMATS = (
    "{0} at {1} dot com",
    "{0} [at] {1} [dot] org",
    "{0}(at){1}.net",
    "{0} dot {2} at {1} dot org",
)

_PII_KIND_BY_PLACEHOLDER = dict.fromkeys(
    ["given", "first", "last"], "name"
) | dict.fromkeys(["email", "address"], "email")
_PII_KIND_BY_PLACEHOLDER |= {"phone": "phone", "card": "card"}
_REPEATABLE_PLACEHOLDERS = (
    "given",
    "first",
    "last",
    "place",
    "thing",
    "shout",
    "phone",
    "number",
)
_WORDS_PER_PASSAGE = 50

_LabeledFragment = tuple[str, str | None]


def generate_synthetic_examples(
    texts: Sequence[str], n_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield passages from ``texts`` with synthetic phrases injected, along with the spans of the injected PII."""
    rng = random.Random(seed)
    passages = [re.findall(r"\S+\s*", text + " ") for text in texts] or [[]]
    vocabulary = sorted(
        {
            word
            for text in texts
            for word in re.findall(r"\b[^\W\d_]{4,10}\b", text.lower())
        }
    )
    vocabulary += [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 11)))
        for _ in range(1000)
    ]
    for _ in range(n_examples):
        words = rng.choice(passages)
        start = rng.randrange(max(1, len(words) - _WORDS_PER_PASSAGE))
        parts = [[(word, None)] for word in words[start : start + _WORDS_PER_PASSAGE]]
        for templates in (
            _NAME_TEMPLATES,
            ("{given} {last}", "{word}"),
            _PII_TEMPLATES,
            _HARD_NEGATIVE_TEMPLATES,
            _HARD_NEGATIVE_TEMPLATES,
            _HARD_NEGATIVE_TEMPLATES,
        ):
            for phrase in _generate_phrases(rng, rng.choice(templates), vocabulary):
                parts.insert(
                    rng.randint(0, len(parts)),
                    [*phrase, (rng.choice([" ", " ", ". ", ", "]), None)],
                )
        yield _join_fragments([fragment for part in parts for fragment in part])


def _generate_phrases(
    rng: random.Random, template: str, vocabulary: Sequence[str]
) -> Iterator[list[_LabeledFragment]]:
    """Yield the rendered template, followed by a random number of standalone mentions of its values."""

    def generate_number(formats: Sequence[str]) -> str:
        return re.sub("#", lambda _: rng.choice("0123456789"), rng.choice(formats))

    words = rng.choices(vocabulary, k=3)
    values = {
        "given": rng.choice(GIVEN_NAMES),
        "first": words[0].capitalize(),
        "last": words[1].capitalize(),
        "place": words[0].capitalize(),
        "thing": words[1].capitalize(),
        "shout": words[0].upper(),
        "word": words[2],
        "address": f"user{generate_number(['##'])}@mail.example",
        "email": rng.choice(_OBFUSCATED_EMAIL_FORMATS).format(*words),
        "phone": generate_number(_PHONE_FORMATS),
        "card": generate_number(_CARD_FORMATS),
        "serial": generate_number(_CARD_FORMATS),
        "number": generate_number(_NUMBER_FORMATS),
        "year": generate_number(["19##", "20##"]),
    }
    parsed = [(literal, field) for literal, field, _, _ in Formatter().parse(template)]
    yield [
        fragment
        for text, field in parsed
        for fragment in (
            (text, None),
            (values.get(field, ""), _PII_KIND_BY_PLACEHOLDER.get(field)),
        )
    ]
    repeatable_fields = [
        field for _, field in parsed if field in _REPEATABLE_PLACEHOLDERS
    ]
    for field in (
        rng.choices(repeatable_fields, k=rng.choice([0, 1, 1, 2, 3, 6]))
        if repeatable_fields
        else ()
    ):
        prefix = rng.choice(["", "", f"{words[2]}. ", f"{words[2]}.\n"])
        yield [
            (prefix, None),
            (
                values[field].upper() if rng.random() < 0.1 else values[field],
                _PII_KIND_BY_PLACEHOLDER.get(field),
            ),
        ]


def _join_fragments(fragments: Sequence[_LabeledFragment]) -> tuple[str, list[Span]]:
    spans, offset = [], 0
    for text, kind in fragments:
        if kind:
            spans.append(Span(kind, offset, offset + len(text)))
        offset += len(text)
    return "".join(text for text, _ in fragments), spans
