"""Document toxicity scoring based on the clauses that the grammar matches."""

import bisect
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from cardhouse.llm.common.documents import text_or_empty, with_struct_fields
from cardhouse.llm.common.tasks import make_text_udf
from cardhouse.llm.toxicity import grammar
from cardhouse.llm.toxicity.lexicon import (
    STEM_LENGTHS,
    WORD_PATTERN,
    Lexicon,
    seed_lexicon,
)

CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]")
TOKEN_PATTERN = regex.compile(rf'{WORD_PATTERN}|["“”„«»]')
# The grammar's tag weights, plus a multiplier for term weights and the log odds of a text with no matching clause.
PRIOR_WEIGHTS = {**grammar.PRIOR_WEIGHTS, "lexicon": 1.0, "background": -4.0}
TYPICAL_DOC_CHARS = 1000
CLAUSE_SCHEMA = "struct<start: long, end: long, term: string, tags: array<string>, log_odds: double>"


class Clause(NamedTuple):
    start: int
    end: int
    term: str
    tags: tuple[str, ...]
    log_odds: float


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model over a text's clauses, each scored by the log odds of its best path through the grammar.

    `calibration` holds the coefficients for `document_features`. The default leaves the combined odds unchanged.
    """

    lexicon: Lexicon = field(default_factory=seed_lexicon)
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    calibration: Sequence[float] = (0.0, 1.0, 0.0, 0.0)

    def score(self, text: str) -> tuple[float, list[Clause]]:
        clauses = list(self.clauses(text))
        hazard = np.logaddexp(
            0, [self.weights["background"], *(clause.log_odds for clause in clauses)]
        ).sum()
        features = document_features(
            hazard,
            sum(count_abusive_words(clause.tags) for clause in clauses),
            len(text),
        )
        return float(logistic(features @ self.calibration)), clauses

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield the clauses the grammar accepts. Clauses without a lexicon term cannot match and are not parsed."""
        # Replace the dotted capital I first: it is the only letter that expands when lowercased, shifting offsets.
        normalized = text.replace("İ", "i").replace("’", "'").lower()
        match_ends = [
            pos
            for pos, term in self._automaton.iter(normalized)
            if _has_word_boundaries(normalized, pos + 1, term)
        ]
        if not match_ends:
            return
        boundaries = [
            -1,
            *(match.start() for match in CLAUSE_END_PATTERN.finditer(normalized)),
            len(normalized),
        ]
        for clause_index in sorted(
            {bisect.bisect(boundaries, pos) for pos in match_ends}
        ):
            start, end = boundaries[clause_index - 1] + 1, boundaries[clause_index]
            terms = [
                self._term(word)
                for word in TOKEN_PATTERN.findall(normalized, start, end)
            ]
            if path := grammar.clause_grammar().best_path(
                [self._symbol(term) for term in terms], self.weights
            ):
                yield Clause(start, end, terms[path.marked], path.tags, path.weight)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        # A stem sorts after the identical word and overwrites it. The automaton needs an entry even for an empty lexicon.
        for term in sorted(self.lexicon) or ["\0"]:
            automaton.add_word(term.rstrip("*"), term)
        automaton.make_automaton()
        return automaton

    def _term(self, word: str) -> str:
        stems = (
            f"{word[:length]}*"
            for length in reversed(STEM_LENGTHS)
            if length <= len(word)
        )
        return (
            word
            if word in self.lexicon
            else next((stem for stem in stems if stem in self.lexicon), word)
        )

    def _symbol(self, term: str) -> tuple[str, float]:
        symbol, weight = self.lexicon.get(term) or (
            grammar.WORD_CLASSES.get(term, grammar.WORD),
            0.0,
        )
        return symbol, weight * self.weights["lexicon"]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, which depends only on the full text, and the matched `clauses`.

    Null or empty text has no clauses and gets the background score. Ties between paths of equal weight
    are broken deterministically. See the package docstring for how duplicate rows, empty tables and
    other columns are handled.
    """
    score_udf = make_text_udf(
        docs.sparkSession,
        f"score double, clauses array<{CLAUSE_SCHEMA}>",
        partial(map, model.score),
    )
    return with_struct_fields(docs, score_udf(text_or_empty()))


def document_features(
    hazard: ArrayLike, abuse_count: ArrayLike, char_count: ArrayLike
) -> np.ndarray:
    """Build the features: intercept, log odds of any toxic clause, repeated-abuse flag and log length if abusive."""
    log_odds = hazard + np.log(-np.expm1(-hazard))
    log_length_ratio = (abuse_count > 0) * np.log((char_count + 1) / TYPICAL_DOC_CHARS)
    return np.array(
        [np.ones_like(log_odds), log_odds, abuse_count > 1, log_length_ratio]
    ).T


def count_abusive_words(tags: Sequence[str]) -> int:
    return 1 + tags.count("piled on")


def logistic(log_odds: ArrayLike) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _has_word_boundaries(text: str, end: int, term: str) -> bool:
    start = end - len(term.rstrip("*"))
    return not text[max(start - 1, 0) : start].isalnum() and (
        term.endswith("*") or not text[end : end + 1].isalnum()
    )
