"""PII tagging and redaction. Each document is an independent graph, so no shuffle is needed."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardhouse.llm.common.documents import text_or_empty
from cardhouse.llm.common.tasks import make_text_udf
from cardhouse.llm.pii.crf import Graph, SkipChainField
from cardhouse.llm.pii.mentions import (
    CANDIDATE_PREFILTER_PATTERN,
    Mentions,
    find_mentions,
)
from cardhouse.llm.pii.patterns import BASE_KINDS, Span

# A `number` matches the trailing digits of a phone or card number elsewhere in the same text.
ADDED_KINDS = ("name", "secret", "number")
NON_PII_LABEL = "ordinary"
LABELS = (*BASE_KINDS, *ADDED_KINDS, NON_PII_LABEL)


@dataclass(frozen=True)
class Tagger:
    """CRF tagger for names, secrets and partial numbers. Pattern matches are clamped and always retained.

    Skip edges propagate labels to mentions that have no cue of their own: from "Dr. Okafor" to a bare
    "Okafor" pages later, or from an email address to a name that appears in its local part.
    """

    features: dict[str, int]
    field: SkipChainField

    @classmethod
    def train(cls, examples: Sequence[tuple[str, Sequence[Span]]]) -> "Tagger":
        """Train on texts annotated with `ADDED_KINDS` spans, such as the output of `planted_examples`."""
        doc_mentions = [find_mentions(text) for text, _ in examples]
        feature_names = sorted(
            {
                name
                for mentions in doc_mentions
                for node in mentions.features
                for name in node
            }
        )
        features = {name: index for index, name in enumerate(feature_names)}
        labels = [
            _gold_label_index(node, gold)
            for mentions, (_, gold) in zip(doc_mentions, examples)
            for node in mentions.spans
        ]
        graph = Graph.union(
            [_build_graph(mentions, features) for mentions in doc_mentions]
        )
        return cls(
            features, SkipChainField.fit(graph, np.array(labels, int), len(features))
        )

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the PII spans of each text, sorted by kind (in `LABELS` order) and then by start offset."""
        spans: list[list[Span]] = [[] for _ in texts]
        is_candidate = pc.match_substring_regex(
            pa.array(texts, pa.large_string()),
            CANDIDATE_PREFILTER_PATTERN,
            ignore_case=True,
        )
        candidate_indices = np.flatnonzero(is_candidate)
        if doc_mentions := [find_mentions(texts[index]) for index in candidate_indices]:
            graph = Graph.union(
                [_build_graph(mentions, self.features) for mentions in doc_mentions]
            )
            labels = iter(self.field.beliefs(graph).argmax(axis=1))
            for index, mentions in zip(candidate_indices, doc_mentions):
                labelled_nodes = [
                    node._replace(kind=LABELS[next(labels)]) for node in mentions.spans
                ]
                spans[index] = _merge_name_spans(texts[index], labelled_nodes)
        return spans


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a `spans` column of detected PII, each with `kind`, `start` and exclusive `end` in code points.

    Spans of different base kinds may overlap. Null or empty texts have no spans. Ties between labels
    are broken by `LABELS` order. See the package documentation for the handling of duplicate rows,
    long texts, empty tables and extra columns.
    """
    tag_udf = make_text_udf(
        docs.sparkSession,
        "array<struct<kind: string, start: long, end: long>>",
        tagger.tag,
    )
    return docs.withColumn("spans", tag_udf(text_or_empty()))


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder such as `<email>`."""
    redact_udf = make_text_udf(
        docs.sparkSession,
        "string",
        lambda texts: map(_redact_spans, texts, tagger.tag(texts)),
    )
    return docs.withColumn("text", redact_udf(text_or_empty()))


def _gold_label_index(node: Span, gold_spans: Sequence[Span]) -> int:
    overlapping_kinds = (
        span.kind
        for span in gold_spans
        if span.start < node.end and node.start < span.end
    )
    return LABELS.index(node.kind or next(overlapping_kinds, NON_PII_LABEL))


def _build_graph(mentions: Mentions, feature_index: dict[str, int]) -> Graph:
    candidate_labels = (
        [span.kind] if span.kind else [*ADDED_KINDS, NON_PII_LABEL]
        for span in mentions.spans
    )
    label_mask = [
        [label in node_labels for label in LABELS] for node_labels in candidate_labels
    ]
    node_features = (
        (node, name) for node, names in enumerate(mentions.features) for name in names
    )
    observations = [
        (node, feature_index[name])
        for node, name in node_features
        if name in feature_index
    ]
    return Graph(
        np.array(label_mask, bool).reshape(-1, len(LABELS)),
        np.array(observations, int).reshape(-1, 2),
        np.array(mentions.edges, int).reshape(-1, 3),
    )


def _merge_name_spans(text: str, nodes: list[Span]) -> list[Span]:
    """Convert labelled nodes to sorted PII spans, merging adjacent name tokens into one span."""
    spans: list[Span] = []
    for node in nodes:
        if (
            spans
            and node.kind == spans[-1].kind == "name"
            and text[spans[-1].end : node.start] == " "
        ):
            spans[-1] = spans[-1]._replace(end=node.end)
        elif node.kind != NON_PII_LABEL:
            spans.append(node)
    return sorted(spans, key=lambda span: (LABELS.index(span.kind), span.start))


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= position:
            parts += text[position : span.start], f"<{span.kind}>"
        position = max(position, span.end)
    return "".join([*parts, text[position:]])
