"""Language identification by word-first backoff (the HeLI method of Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. Out-of-vocabulary
words back off to character n-grams, using the longest length with at least one known n-gram.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.llm.common.documents import text_or_empty, with_struct_fields
from cardhouse.llm.common.hashing import (
    Words,
    encode,
    hash_spans,
    concat_ranges,
    unicode_alphabet,
)
from cardhouse.llm.common.hot_groups import salted_join
from cardhouse.llm.common.tasks import make_text_udf
from cardhouse.runtime.scratch import materialize, tidied_up

UNDETERMINED = "und"
WORD_CATEGORIES = "LM"
WHOLE_WORD = 0
GRAM_LENGTHS = (4, 3, 2, 1)
# Pseudocount for unseen features, relative to the sample size of the largest language.
SMOOTHING_COUNT = 0.1
MAX_MODEL_CELLS = 50_000_000


@dataclass(frozen=True)
class FrequencyTable:
    """Log frequencies of words, or of n-grams of one length: one row per hash, plus a final row of zeros."""

    hashes: pd.Index
    log_frequencies: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    tables: dict[int, FrequencyTable]

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the most likely language and its confidence for each text, breaking ties in code point order."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        words = Words.of(texts, unicode_alphabet(WORD_CATEGORIES))
        word_counts = np.diff(words.bounds)
        total_scores = _sum_rows(
            self._word_scores(words),
            np.repeat(np.arange(len(texts)), word_counts),
            len(texts),
        )
        # Words are not independent, so normalize the scores by the square root of the word count.
        logits = total_scores / np.sqrt(np.maximum(word_counts, 1))[:, None]
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        return [
            (
                (self.languages[best_idx], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, best_idx, score in zip(
                texts, logits.argmax(axis=1), confidence.tolist()
            )
        ]

    def _word_scores(self, words: Words) -> np.ndarray:
        table = self.tables[WHOLE_WORD]
        row_idx = table.hashes.get_indexer(words.hashes)
        scores = table.log_frequencies.take(row_idx, axis=0)
        oov_idx = np.flatnonzero(row_idx < 0)
        for length in GRAM_LENGTHS:
            table = self.tables[length]
            # A word's n-grams include its leading and trailing separators.
            ngrams_per_word = np.maximum(words.lengths[oov_idx] + 3 - length, 0)
            starts = concat_ranges(words.starts[oov_idx] - 1, ngrams_per_word)
            row_idx = table.hashes.get_indexer(
                hash_spans(words.codes, starts, np.full(len(starts), length))
            )
            word_idx = np.repeat(np.arange(len(oov_idx)), ngrams_per_word)[row_idx >= 0]
            match_counts = np.bincount(word_idx, minlength=len(oov_idx))
            score_sums = _sum_rows(
                table.log_frequencies.take(row_idx[row_idx >= 0], axis=0),
                word_idx,
                len(oov_idx),
            )
            scores[oov_idx] = score_sums / np.maximum(match_counts, 1)[:, None]
            oov_idx = oov_idx[match_counts == 0]
        return scores


def train_language_model(
    docs: DataFrame, sample_bytes: int = 8 << 20, table_size: int = 50_000
) -> LanguageModel:
    """Train a model on the `text` of documents with a non-null `lang`.

    Each language is trained on about `sample_bytes` of whole texts, sampled by hash, and keeps at most
    `table_size` words and as many n-grams of each length. Only these tables are collected to the driver.
    Raises ValueError if the model is too large to broadcast. Without labelled words, the model is empty.
    """
    with tidied_up(docs.sparkSession):
        top_features = materialize(
            _select_top_features(
                materialize(_feature_counts(_sample_by_language(docs, sample_bytes))),
                table_size,
            )
        )
        num_features, num_languages = top_features.agg(
            F.count("*"), F.count_distinct("lang")
        ).first()
        if num_features * num_languages > MAX_MODEL_CELLS:
            raise ValueError(
                f"{num_features} features of {num_languages} languages are too many; lower table_size"
            )
        return _build_model(top_features.toArrow().to_pandas())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 to 1, both computed solely from each document's full text.

    Null texts and texts without letters get `und` with a score of 0, as do all texts if the model has
    no languages. See the package docs for handling of duplicate rows, empty tables and other columns.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to documents in `languages` (default: all model languages) with a score of at least `min_score`.

    A model with no languages cannot classify, so it only filters out texts that contain no letters.
    """
    if not model.languages:
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    prediction = _predict_language(docs, model)
    is_target_language = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return docs.where(is_target_language & (prediction["score"] >= min_score))


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        spark,
        "lang_pred string, score double",
        lambda texts: broadcast_model.value.predict(texts),
    )
    return predict_udf(text_or_empty())


def _sum_rows(values: np.ndarray, group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T], axis=1
    )


def _sample_by_language(docs: DataFrame, sample_bytes: int) -> DataFrame:
    sampling_hash = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    labelled = docs.select("lang", "text", sampling_hash.alias("draw")).dropna()
    # Always include each language's lowest-hash document, even if it alone exceeds `sample_bytes`.
    fraction = F.greatest(
        F.try_divide(F.lit(sample_bytes), F.sum(F.octet_length("text"))), F.min("draw")
    )
    fractions = materialize(
        labelled.groupBy("lang").agg(
            fraction.alias("share"), F.count("*").alias("documents")
        )
    )
    return salted_join(
        labelled, fractions, "lang", spread=F.col("draw"), size="documents"
    ).where("draw <= share")


def _feature_counts(sample: DataFrame) -> DataFrame:
    """Count occurrences by `lang`, `length` and `feature`, extracting n-grams from distinct words only."""
    letter_classes = "".join(rf"\p{{{category}}}" for category in WORD_CATEGORIES)
    word = F.explode(
        F.regexp_extract_all(F.lower("text"), F.lit(f"[{letter_classes}]+"), 0)
    ).alias("feature")
    word_counts = materialize(
        sample.select("lang", word).groupBy("lang", "feature").count()
    )
    padded = F.concat(F.lit(" "), "feature", F.lit(" "))
    word_chars = word_counts.select(
        "lang", "count", F.split(padded, "").alias("letters")
    )
    word_chars = word_chars.withColumn(
        "length", F.explode(F.lit(list(GRAM_LENGTHS)))
    ).where("size(letters) >= length")
    ngram_positions = word_chars.withColumn(
        "start", F.explode(F.expr("sequence(1, size(letters) - length + 1)"))
    )
    ngram = F.array_join(F.slice("letters", "start", "length"), "").alias("feature")
    ngram_counts = (
        ngram_positions.groupBy("lang", "length", ngram)
        .agg(F.sum("count").alias("count"))
        .where("feature != ' '")
    )
    return word_counts.withColumn("length", F.lit(WHOLE_WORD)).unionByName(ngram_counts)


def _select_top_features(counts: DataFrame, table_size: int) -> DataFrame:
    """Keep up to `table_size` of each table's most frequent features, using a histogram to find the count cutoff."""
    counts = counts.withColumn("table", F.struct("lang", "length"))
    histogram = counts.groupBy("table", "count").agg(F.count("*").alias("features"))
    cumulative_features = F.sum("features").over(
        Window.partitionBy("table").orderBy(F.desc("count"))
    )
    cutoffs = (
        histogram.withColumn("as_frequent", cumulative_features)
        .groupBy("table")
        .agg(
            F.min(F.when(F.col("as_frequent") <= table_size, F.col("count"))).alias(
                "least"
            ),
            F.sum(F.col("count") * F.col("features")).alias("total"),
        )
    )
    top_features = salted_join(
        counts, materialize(cutoffs), "table", spread=F.col("feature")
    ).where("count >= least")
    return top_features.select("lang", "length", "feature", "count", "total")


def _build_model(features: pd.DataFrame) -> LanguageModel:
    languages = pd.Index(sorted(features["lang"].unique()))
    tables = {}
    for length in (WHOLE_WORD, *GRAM_LENGTHS):
        table = features[features["length"] == length]
        codes, offsets = encode(
            table["feature"].tolist(), unicode_alphabet(WORD_CATEGORIES)
        )
        hashes, row_idx = np.unique(
            hash_spans(codes, offsets[:-1], np.diff(offsets) - 1), return_inverse=True
        )
        frequencies = np.full(
            (len(hashes) + 1, len(languages)), SMOOTHING_COUNT / table["total"].max()
        )
        cell_idx = row_idx, languages.get_indexer(table["lang"])
        np.add.at(frequencies, cell_idx, (table["count"] / table["total"]).to_numpy())
        frequencies[-1] = 1
        tables[length] = FrequencyTable(
            pd.Index(hashes), np.log(frequencies).astype(np.float32)
        )
    return LanguageModel(languages.tolist(), tables)
