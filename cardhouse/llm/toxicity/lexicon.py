"""The grammar's open word classes: common English abusive words, plus words and stems learned from labels.

A term is a lowercase word, or a stem followed by `*`. Its weight is the log odds that it makes a text toxic.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.llm.toxicity.grammar import INSULT, VIOLENCE, WORD_CLASSES
from cardhouse.runtime.scratch import materialize

Lexicon = dict[str, tuple[str, float]]

# Common English insults and verbs of violence.
SEED_WORDS = {
    INSULT: "asshole bastard bitch clown coward creep cretin disgusting dumb fool freak idiot idiots imbecile jerk "
    "liar loser losers moron morons pathetic scum scumbag stupid trash ugly useless vermin worthless",
    VIOLENCE: "beat burn choke destroy die hang hurt kill murder punch shoot stab strangle",
}
SEED_WORD_CLASSES = {
    word: symbol for symbol, words in SEED_WORDS.items() for word in words.split()
}
# Smoothing pseudocounts for a term's occurrences in toxic and clean texts.
PRIOR_TOXIC, PRIOR_CLEAN = 0.4, 0.8
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:'[\p{L}\p{M}]+)?"
STEM_LENGTHS = range(4, 11)
MIN_PRECISION = 0.6
MIN_STRENGTH = 0.05
# Cap on distinct words per text that support a stem, and the discount factor once a selected term covers the text.
MAX_WORDS_PER_TEXT, EXPLAINED_DISCOUNT = 3, 0.3


def seed_lexicon() -> Lexicon:
    return {
        word: (symbol, math.log(PRIOR_TOXIC / PRIOR_CLEAN))
        for word, symbol in SEED_WORD_CLASSES.items()
    }


def learn_lexicon(sample: DataFrame, max_terms: int) -> Lexicon:
    """Reweight the seed words and add predictive terms as insults, given distinct `text` rows labelled `toxic`."""
    distinct_words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    )
    examples = sample.select("text", "toxic", F.xxhash64("text").alias("example"))
    occurrences = examples.select(
        "example", "toxic", F.explode(distinct_words).alias("word")
    )
    occurrences = occurrences.where(~F.col("word").isin(list(WORD_CLASSES)))
    word_counts = materialize(
        occurrences.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.count("*").alias("uses")
        )
    )
    vocab_size, toxic_count, total_count = word_counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("uses")
    ).first()
    if not toxic_count or toxic_count == total_count:
        return seed_lexicon()
    base_rate = toxic_count / total_count
    candidates = materialize(_candidate_terms(word_counts, base_rate).limit(max_terms))
    stats = candidates.toArrow().to_pandas().set_index("term")
    toxic_text_terms = occurrences.where("toxic = 1").select(
        "example", _explode_terms()
    )
    support = (
        toxic_text_terms.join(F.broadcast(candidates), "term", "semi")
        .groupBy("example", "term")
        .count()
    )
    selected = _select_predictive_terms(
        stats, support.toArrow().to_pandas(), base_rate, vocab_size
    )
    unseen_seeds = {
        word: entry for word, entry in seed_lexicon().items() if word not in stats.index
    }
    return unseen_seeds | _compute_term_weights(
        stats[stats.index.isin([*SEED_WORD_CLASSES, *selected])], base_rate
    )


def _explode_terms() -> Column:
    """Explode `word` into one row for the word itself and one for each of its stems."""
    stems = (
        F.expr(f"IF(length(word) >= {length}, left(word, {length}) || '*', NULL)")
        for length in STEM_LENGTHS
    )
    return F.explode(F.array_compact(F.array("word", *stems))).alias("term")


def _candidate_terms(word_counts: DataFrame, base_rate: float) -> DataFrame:
    """Return seed words, then mostly toxic terms by descending toxic count, with `toxic` and total `uses` counts."""
    terms = (
        word_counts.select("toxic", "uses", _explode_terms())
        .groupBy("term")
        .sum("toxic", "uses")
        .toDF("term", "toxic", "uses")
    )
    is_seed = F.col("term").isin(list(SEED_WORD_CLASSES))
    candidates = terms.where(
        is_seed | (F.col("toxic") > max(MIN_PRECISION, base_rate) * F.col("uses"))
    )
    return candidates.orderBy(is_seed.desc(), F.desc("toxic"), "term")


def _compute_term_weights(stats: pd.DataFrame, base_rate: float) -> Lexicon:
    """Compute each term's log odds, counting only toxic occurrences in excess of the base rate."""
    excess = (stats["toxic"] - base_rate * stats["uses"]) / (1 - base_rate)
    strengths = _smoothed_toxic_rate(excess, stats["uses"])
    return {
        term: (SEED_WORD_CLASSES.get(term, INSULT), math.log(strength / (1 - strength)))
        for term, strength in strengths[strengths >= MIN_STRENGTH].items()
    }


def _smoothed_toxic_rate(toxic_counts: pd.Series, total_counts: pd.Series) -> pd.Series:
    return (toxic_counts + PRIOR_TOXIC) / (total_counts + PRIOR_TOXIC + PRIOR_CLEAN)


def _select_predictive_terms(
    stats: pd.DataFrame, support: pd.DataFrame, base_rate: float, vocab_size: int
) -> list[str]:
    """Greedily select terms by log-likelihood ratio, discounting toxic texts that are already covered.

    A term's gain must exceed log(`vocab_size`) to correct for multiple comparisons. The discount
    excludes harmless words from a frequently duplicated toxic text. Ties go to the longer term.
    """
    stats = stats.loc[
        sorted(stats.index, key=lambda term: (-len(term.rstrip("*")), term))
    ]
    term_ids = stats.index.get_indexer(support["term"])
    example_ids = pd.factorize(support["example"])[0]
    precision = _smoothed_toxic_rate(stats["toxic"], stats["uses"]).to_numpy()
    toxic_llr = (
        np.minimum(support["count"].to_numpy(), MAX_WORDS_PER_TEXT)
        * np.log(precision / base_rate)[term_ids]
    )
    clean_llr = (stats["uses"] - stats["toxic"]).to_numpy() * np.log(
        (1 - precision) / (1 - base_rate)
    )
    clean_llr[
        (np.bincount(term_ids, minlength=len(stats)) < 2) | (precision <= base_rate)
    ] = -np.inf
    selected = []
    while len(stats) and (
        gains := np.bincount(term_ids, toxic_llr, len(stats)) + clean_llr
    ).max() > math.log(vocab_size):
        best = gains.round(6).argmax()
        selected.append(stats.index[best])
        clean_llr[best] = -np.inf
        toxic_llr[
            np.isin(example_ids, example_ids[term_ids == best])
        ] *= EXPLAINED_DISCOUNT
    return selected
