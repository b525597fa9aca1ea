"""The clause grammar: insult ∘ threat ∘ target ∘ negation ∘ reported speech.

The first two transducers may rewrite a word as ABUSE, and a clause is accepted if exactly one word is
rewritten. The other three pass their input through unchanged and tag the abuse based on its context.
"""

from collections.abc import Iterator
from functools import cache, reduce

from cardhouse.llm.toxicity.transducer import Arc, Transducer

SYMBOLS = (
    "word",
    "insult",
    "violence",
    "intent",
    "target",
    "negation",
    "report",
    "quote",
    "abuse",
)
WORD, INSULT, VIOLENCE, INTENT, TARGET, NEGATION, REPORT, QUOTE, ABUSE = SYMBOLS

# Each tag's contribution to a clause's toxicity log odds, before training on labelled data.
PRIOR_WEIGHTS = {
    "insult": 0.0,
    "piled on": 1.0,
    "threat": -0.5,
    "violence": -4.0,
    "targeted": 3.0,
    "negated": -5.0,
    "reported": -4.0,
}
MAX_INSULTS = 4

# Maximum distance in words from the abuse to an intent, a preceding target, a following target and a negation.
INTENT_REACH = 3
TARGET_REACH = 5
OBJECT_REACH = 2
NEGATION_REACH = 3

# Closed-class words in English, German, French and Spanish.
FUNCTION_WORDS = {
    INTENT: "will i'll we'll shall gonna going should deserve deserves hope go werde werden vais allons voy vamos",
    TARGET: "you your you're yourself u du dich dir euch tu toi vous tú usted eres",
    NEGATION: "not never no isn't aren't wasn't don't doesn't won't wouldn't nicht nie kein keine pas jamais nunca",
    REPORT: "said says told wrote claimed called shouted quoted sagte schrieb nannte dit écrit dijo escribió llamó",
    QUOTE: '" “ ” „ « »',
}
WORD_CLASSES = {
    word: symbol for symbol, words in FUNCTION_WORDS.items() for word in words.split()
}


@cache
def clause_grammar() -> Transducer:
    stages = (
        Transducer.explore(SYMBOLS, 0, _insult_transitions),
        Transducer.explore(
            SYMBOLS, 0, _threat_transitions, lambda state: state == "matched"
        ),
        Transducer.explore(SYMBOLS, ("before", 0), _target),
        Transducer.explore(SYMBOLS, 0, _negation_transitions),
        Transducer.explore(SYMBOLS, "direct", _reported_speech_transitions),
    )
    return reduce(Transducer.compose, stages)


def _insult_transitions(insults: int, symbol: str) -> Iterator[Arc]:
    """Count insults from the matched one onward. Each additional insult, up to `MAX_INSULTS` total, adds severity."""
    if symbol == INSULT and 0 < insults < MAX_INSULTS:
        yield Arc(insults + 1, symbol, ("piled on",))
    else:
        yield Arc(insults, symbol)
    if symbol == INSULT and not insults:
        yield Arc(1, ABUSE, ("insult",))


def _threat_transitions(state: int | str, symbol: str) -> Iterator[Arc]:
    """Track how many words remain in an intent cue's scope. Violent words outside it are usually not threats."""
    if state == "matched":
        if symbol != ABUSE:
            yield Arc(state, symbol)
    elif symbol == ABUSE:
        yield Arc("matched", symbol)
    else:
        yield Arc(INTENT_REACH if symbol == INTENT else max(state - 1, 0), symbol)
        if symbol == VIOLENCE:
            yield Arc("matched", ABUSE, ("threat" if state else "violence",))


def _target(state: tuple[str, int], symbol: str) -> Iterator[Arc]:
    side, reach = state
    if reach and symbol == (ABUSE if side == "before" else TARGET):
        yield Arc(("after", 0), symbol, ("targeted",))
    elif symbol == ABUSE:
        yield Arc(("after", OBJECT_REACH), symbol)
    elif symbol == TARGET and side == "before":
        yield Arc((side, TARGET_REACH), symbol)
    else:
        yield Arc((side, max(reach - 1, 0)), symbol)


def _negation_transitions(reach: int, symbol: str) -> Iterator[Arc]:
    tags = ("negated",) if reach and symbol == ABUSE else ()
    yield Arc(NEGATION_REACH if symbol == NEGATION else max(reach - 1, 0), symbol, tags)


def _reported_speech_transitions(voice: str, symbol: str) -> Iterator[Arc]:
    if symbol == QUOTE:
        yield Arc("direct" if voice == "quoted" else "quoted", symbol)
    elif symbol == REPORT and voice == "direct":
        yield Arc("indirect", symbol)
    else:
        yield Arc(
            voice,
            symbol,
            ("reported",) if symbol == ABUSE and voice != "direct" else (),
        )
