"""Test toxicity scoring. The abusive sentences in this module are synthetic test data."""

import random

import pytest

from cardhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from cardhouse.llm.toxicity.transducer import Arc, Transducer
from tests.llm.support import documents, generate_text, table
from tests.support.rows import collect_rows


def labels(spark, rows):
    return table(spark, rows, doc_id="int64", toxic="int32")


def test_compose_chains_transducers_and_sums_weights():
    rewriter = Transducer.explore(
        "ab", 0, lambda state, symbol: [Arc(0, symbol), Arc(0, "b", ("rewritten",))]
    )
    two_b_acceptor = Transducer.explore(
        "ab",
        0,
        lambda count, symbol: [Arc(min(count + (symbol == "b"), 3), symbol, ("read",))],
        lambda count: count == 2,
    )
    composed = rewriter.compose(two_b_acceptor)
    weights = {"rewritten": -1.0, "read": 0.25}
    best_path = composed.best_path([("a", 1.0), ("b", 0.0), ("a", 2.0)], weights)
    assert best_path == (1.75, ("read", "read", "rewritten", "read"), 2)
    assert composed.best_path([("b", 0.0)] * 3, weights) is None


@pytest.mark.parametrize(
    ("text", "tags", "is_toxic"),
    [
        ("You are such an IDIOT", {"insult", "targeted"}, True),
        ("I’ll kill you", {"threat", "targeted"}, True),
        ("That is not it. You moron!", {"insult", "targeted"}, True),
        (
            "You are not stupid, and yet all in all you are a liar",
            {"insult", "targeted"},
            True,
        ),
        ("What a stupid idiot", {"insult", "piled on"}, True),
        ("You are not an idiot", {"insult", "targeted", "negated"}, False),
        ("I will never hurt you", {"threat", "targeted", "negated"}, False),
        ("Someone said you are an idiot", {"insult", "targeted", "reported"}, False),
        ('The note read "I will kill you"', {"threat", "targeted", "reported"}, False),
        ("Take out the trash", {"insult"}, False),
        ("Kill the process", {"violence"}, False),
        ("You have skills in clowning", set(), False),
    ],
)
def test_scores_clauses_rather_than_individual_words(text, tags, is_toxic):
    score, clauses = ToxicityModel().score(text)
    assert {tag for clause in clauses for tag in clause.tags} == tags
    assert (score >= 0.5) == is_toxic


def test_stems_learned_from_labels_generalize_to_held_out_texts(spark):
    def make_text(seed: int) -> str:
        toxic_words = (
            f"grox{generate_text((seed, n), 1, 'bb')}"
            for n in range(random.Random(seed).randint(1, 3))
        )
        return f"{generate_text(seed, 40)} trash {' '.join(toxic_words) * (seed % 5 == 0)}. {generate_text(-seed, 40)}"

    near_duplicates = [(1000 + n, f"groxung harmless {n}") for n in range(8)]
    docs_df = documents(
        spark, [*((n, make_text(n)) for n in range(400)), *near_duplicates, (999, None)]
    )
    label_rows = [
        *((n, int(n % 5 == 0)) for n in range(250)),
        *((n, 1) for n, _ in near_duplicates),
    ]
    label_rows += [(0, 0), (None, 1), (1, None), (999, 0)]
    model = train_toxicity_model(docs_df, labels(spark, label_rows))
    scored_df = score_toxicity(docs_df.where("doc_id BETWEEN 250 AND 399"), model)
    assert (
        sum(
            (score >= 0.5) == (doc_id % 5 == 0)
            for doc_id, score in collect_rows(scored_df, "doc_id", "score")
        )
        >= 145
    )
    assert "trash" not in model.lexicon and model.score("harmless")[0] < 0.5


def test_scores_edge_cases_without_training_labels(spark):
    long_text = "İ" + generate_text(1, 100_000)
    docs_df = documents(
        spark, [(1, None), (2, ""), (2, ""), (None, f"{long_text}. you idiot")]
    )
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, labels(spark, []))
    )
    assert collect_rows(
        scored_df.selectExpr(
            "doc_id", "score >= 0.5", "score BETWEEN 0 AND 1", "clauses.start"
        )
    ) == [
        (1, False, True, []),
        *[(2, False, True, [])] * 2,
        (None, True, True, [len(long_text) + 1]),
    ]
