"""Generate annotated examples from an unlabelled corpus by injecting synthetic PII into its texts.

Names are random letters, so a tagger must learn from context, word shape and repetition instead of
memorizing names. All text outside the injected spans is treated as non-PII.
"""

import itertools
import random
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.llm.common.documents import bounded_sample
from cardhouse.llm.pii.mentions import (
    CANDIDATE_PREFILTER_PATTERN,
    KEY_PREFIXES,
    NAME_CUES,
    SECRET_CUES,
    TITLES,
)
from cardhouse.llm.pii.patterns import Span, luhn_remainder

# Each template's snippets are injected at random positions in one text. PLACEHOLDER_KINDS lists the PII placeholders.
EXAMPLE_TEMPLATES = (
    ("{title}. {surname}", "{surname}", ". {surname}"),
    ("{title} {given} {surname}", "{given}", "{surname}"),
    ("{greeting} {given} {surname},", ". {given} {surname}"),
    ("{greeting}: {given}",),
    ("my name is {given} {surname}", "{given}"),
    ("{mailbox}@example.com", "{given} {surname}", "{surname}"),
    ("{cue}={password}", "{password}"),
    ('{cue} = "{key}"', "{key}"),
    ("{cue}={key}",),
    ("{cue}: {phrase}",),
    ("the {cue} is {password}",),
    ("{vendor_key}",),
    ("+1 (202) 555-{extension}", "{local_number}"),
    ("{card}", "ending in {card_ending}"),
    ("{checksum}", "{checksum}"),
    ("{greeting} {Common}", "{common}", ". {Common}"),
    ("{common}.{extension}@example.com", ". {Common}", "{common}"),
    ("{rare}.{extension}@example.com", ". {Rare}"),
    ("{greeting}. {Rare}",),
    ("{cue}. {Rare}", "{cue}, {common}", "{cue} {extension}"),
)
PLACEHOLDER_KINDS = {
    **dict.fromkeys(("given", "surname"), "name"),
    **dict.fromkeys(("password", "phrase", "key", "vendor_key"), "secret"),
    **dict.fromkeys(("local_number", "card_ending"), "number"),
}
BASE_TEXT_CHARS = 1000


def planted_examples(
    docs: DataFrame, sample_size: int = 600, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate `sample_size` annotated texts from a sample of up to that many short documents with no PII candidates."""
    text = F.col("text")
    clean_docs = docs.select("text").where(
        (F.octet_length(text) <= BASE_TEXT_CHARS)
        & ~text.rlike(f"(?i){CANDIDATE_PREFILTER_PATTERN}")
    )
    base_texts = [
        row.text for row in bounded_sample(clean_docs, sample_size, "text").collect()
    ] or [""]
    rng = random.Random(seed)
    pairings = zip(
        range(sample_size),
        itertools.cycle(base_texts),
        itertools.cycle(EXAMPLE_TEMPLATES),
    )
    return [
        _inject_pii(base_text, template, rng) for _, base_text, template in pairings
    ]


def _inject_pii(
    base_text: str, template: tuple[str, ...], rng: random.Random
) -> tuple[str, list[Span]]:
    words = base_text.split(" ")
    values = _generate_fake_values(
        rng,
        [word for word in words if word.isascii() and word.isalpha() and len(word) > 2],
    )
    insert_positions = sorted(rng.choices(range(len(words) + 1), k=len(template)))
    text = " ".join(words[: insert_positions[0]])
    spans = []
    for snippet, start, end in zip(
        template, insert_positions, [*insert_positions[1:], len(words)]
    ):
        text += " "
        for literal, field, _, _ in string.Formatter().parse(snippet):
            text += literal + values.get(field, "")
            if field in PLACEHOLDER_KINDS:
                spans.append(
                    Span(
                        PLACEHOLDER_KINDS[field],
                        len(text) - len(values[field]),
                        len(text),
                    )
                )
        text += " " + " ".join(words[start:end])
    return text, spans


def _generate_fake_values(rng: random.Random, base_words: list[str]) -> dict[str, str]:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    given_name, surname, rare_word, passphrase = (
        random_string(string.ascii_lowercase, 4, 9) for _ in range(4)
    )
    common_word = rng.choice(base_words or [passphrase]).lower()
    extension = random_string(string.digits, 4, 4)
    account_number = random_string(string.digits, 15, 15)
    card_number = account_number + str(-luhn_remainder(account_number + "0") % 10)
    return {
        "title": rng.choice(sorted(TITLES)).title(),
        "greeting": rng.choice(sorted(NAME_CUES - TITLES)).title(),
        "given": given_name.title(),
        "surname": surname.title(),
        "mailbox": f"{given_name}.{surname}",
        "cue": rng.choice(sorted(SECRET_CUES)),
        "phrase": passphrase,
        "password": random_string(string.ascii_letters, 4, 9)
        + random_string(string.digits, 1, 4),
        "key": random_string(string.hexdigits, 14, 40) + extension,
        "vendor_key": rng.choice(KEY_PREFIXES)
        + extension
        + random_string(string.ascii_uppercase, 12, 30),
        "extension": extension,
        "local_number": f"555-{extension}",
        "card": card_number,
        "card_ending": card_number[-4:],
        "checksum": random_string(string.hexdigits.lower(), 32, 64),
        "common": common_word,
        "Common": common_word.title(),
        "rare": rare_word,
        "Rare": rare_word.title(),
    }
