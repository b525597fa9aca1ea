"""Fit the lexicon, grammar weights and calibration to a bounded sample of labelled documents."""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.llm.common.documents import bounded_sample, text_or_empty
from cardhouse.llm.common.fitting import maximize_with_adam
from cardhouse.llm.common.tasks import make_text_udf
from cardhouse.llm.toxicity.lexicon import learn_lexicon
from cardhouse.llm.toxicity.scoring import (
    ToxicityModel,
    count_abusive_words,
    document_features,
    logistic,
)
from cardhouse.runtime.scratch import materialize, tidied_up

PRIOR_VARIANCE = 4.0
STEPS, RATE = 300, 0.1
PATTERN_COUNTS_SCHEMA = "array<struct<term: string, tags: array<string>, times: long>>"


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000, max_terms: int = 2000
) -> ToxicityModel:
    """Train a model on the documents of at most `sample_size` ids that have `labels` (`doc_id`, `toxic`).

    The lexicon is selected from `max_terms` candidates. Labels with a null id or value are ignored, an id
    with conflicting labels counts as toxic, and texts are deduplicated. With no labels, the model is the
    grammar with its prior weights.
    """
    with tidied_up(docs.sparkSession):
        is_toxic = F.max("toxic").cast("int").alias("toxic")
        doc_labels = (
            labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(is_toxic)
        )
        sampled_labels = F.broadcast(bounded_sample(doc_labels, sample_size, "doc_id"))
        labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
            sampled_labels, "doc_id"
        )
        sample = materialize(labelled_docs.groupBy("text").agg(is_toxic))
        base_model = ToxicityModel(learn_lexicon(sample, max_terms))
        parsed = _ParsedSample.of(sample, base_model)
    weights = parsed.fit_weights(np.array(list(base_model.weights.values())))
    calibration = parsed.fit_calibration(weights, np.array(base_model.calibration))
    return ToxicityModel(
        base_model.lexicon,
        dict(zip(base_model.weights, weights.tolist())),
        calibration.tolist(),
    )


@dataclass(frozen=True)
class _ParsedSample:
    """The training sample as NumPy arrays.

    Per text: the label (`is_toxic`), length (`chars`) and abusive word count (`abuses`).
    Per clause pattern in a text: its `features`, text index (`owners`) and occurrence count (`times`).
    """

    is_toxic: np.ndarray
    chars: np.ndarray
    abuses: np.ndarray
    features: np.ndarray
    owners: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, sample: DataFrame, model: ToxicityModel) -> "_ParsedSample":
        def count_patterns(text: str) -> list[tuple]:
            counts = Counter(
                (clause.term, clause.tags) for clause in model.clauses(text)
            )
            return [(term, tags, count) for (term, tags), count in counts.items()]

        parse_udf = make_text_udf(
            sample.sparkSession, PATTERN_COUNTS_SCHEMA, partial(map, count_patterns)
        )
        rows = sorted(
            sample.select(
                "toxic",
                F.length("text").alias("chars"),
                parse_udf("text").alias("found"),
            ).collect()
        )
        clauses = [
            (Counter(background=1), text_index, 1) for text_index in range(len(rows))
        ] + [
            (Counter(tags, lexicon=model.lexicon[term][1]), text_index, count)
            for text_index, row in enumerate(rows)
            for term, tags, count in row.found
        ]
        features = [
            [values[name] for name in model.weights] for values, _, _ in clauses
        ]
        return cls(
            np.array([row.toxic for row in rows], bool),
            np.array([row.chars for row in rows]),
            np.array(
                [
                    sum(
                        count * count_abusive_words(tags)
                        for _, tags, count in row.found
                    )
                    for row in rows
                ]
            ),
            np.array(features, float).reshape(-1, len(model.weights)),
            np.array([text_index for _, text_index, _ in clauses], int),
            np.array([count for _, _, count in clauses]),
        )

    def fit_weights(self, prior: np.ndarray) -> np.ndarray:
        """Fit MAP weights under a noisy-OR likelihood and a Gaussian prior with mean `prior`."""

        def gradient(weights: np.ndarray) -> np.ndarray:
            hazard_grad = (
                np.where(self.is_toxic, -1 / np.expm1(-self._hazards(weights)), 0) - 1
            )
            clause_grad = (
                hazard_grad[self.owners]
                * self.times
                * logistic(self.features @ weights)
            )
            return self.features.T @ clause_grad - (weights - prior) / PRIOR_VARIANCE

        return maximize_with_adam(gradient, prior, STEPS, RATE)

    def fit_calibration(self, weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
        features = document_features(self._hazards(weights), self.abuses, self.chars)

        def gradient(coefs: np.ndarray) -> np.ndarray:
            return (
                features.T @ (self.is_toxic - logistic(features @ coefs))
                - (coefs - prior) / PRIOR_VARIANCE
            )

        return maximize_with_adam(gradient, prior, STEPS, RATE)

    def _hazards(self, weights: np.ndarray) -> np.ndarray:
        """Return, for each text, the negative log probability that none of its clauses is toxic."""
        return np.bincount(
            self.owners,
            self.times * np.logaddexp(0, self.features @ weights),
            len(self.is_toxic),
        )
