from dataclasses import replace

import pytest

from cardhouse.llm.mixing import (
    MixConfig,
    mix_sources,
    nested_mixes,
    with_copies,
    word_count,
)
from tests.llm.support import documents, generate_text
from tests.support.plans import get_executed_plan
from tests.support.rows import collect_rows


def test_redistributes_excess_budget_from_capped_sources_by_weight(spark):
    sizes = {"B": 10, "a": 100, "b": 90, None: 200}
    rows = [
        (n, generate_text(n, size), source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    mixed_df = with_copies(
        documents(spark, rows, source="string"),
        MixConfig((3, 1, 2), budget=1.5, max_epochs=2),
    )
    # The budget is 600 words. B is capped at 20 and b at 180; a and null split the remaining 400 in a 1:3 ratio.
    assert collect_rows(mixed_df, "source", "source_size", "target") == [
        ("B", 10, 20.0),
        ("a", 100, 100.0),
        ("b", 90, 180.0),
        (None, 200, 300.0),
    ]
    plan = get_executed_plan(mixed_df)
    assert "Sort" not in plan and "hashpartitioning" not in plan


def test_threshold_samples_match_hash_sort_and_are_nested(spark, as_if_large):
    rows = [(n, "w " * (1 + n % 9), "hot" if n % 10 else "cold") for n in range(20_000)]
    docs_df = documents(spark, rows, source="string")
    copies_per_budget = []
    for budget in (0.1, 0.7):
        config = MixConfig({"hot": 4, "cold": 1}, budget, max_epochs=3)
        mixed_df = with_copies(docs_df, config).withColumns(
            {"draw": config.draw(), "size": word_count()}
        )
        mixed_df = mixed_df.toArrow().to_pandas()
        for _, source_df in mixed_df.sort_values("draw").groupby("source"):
            epochs, remainder = divmod(
                source_df["target"].iloc[0], source_df["size"].sum()
            )
            assert (
                source_df["copies"]
                == epochs
                + (source_df["size"].cumsum() - source_df["size"] / 2 <= remainder)
            ).all()
        copies_per_budget.append(mixed_df.set_index("doc_id")["copies"].sort_index())
    assert (copies_per_budget[0] <= copies_per_budget[1]).all()


def test_nested_mix_filtered_by_budget_matches_standalone_mix(spark, monkeypatch):
    # Use coarse buckets to force several refinement levels, as a large corpus would.
    monkeypatch.setattr("cardhouse.llm.mixing.BITS_PER_LEVEL", 5)
    rows = [
        (n, "w " * (n % 9), "hot" if n % 10 else None, "clash") for n in range(6000)
    ]
    docs_df = documents(
        spark,
        [*rows, rows[1], (None, None, None, None)],
        source="string",
        budget="string",
    )
    config = MixConfig((1, 3), budget=1.5, max_epochs=2)
    nested_df = nested_mixes(docs_df, config, [0.7, 0, 0.699, 0.7])
    assert sorted(collect_rows(nested_df.select("budget").distinct())) == [
        (0.699,),
        (0.7,),
        (1.5,),
    ]
    for budget in (0.699, 0.7, 1.5):
        standalone_df = mix_sources(docs_df, replace(config, budget=budget))
        assert collect_rows(
            nested_df.where(nested_df.budget <= budget), "doc_id", "epoch"
        ) == collect_rows(standalone_df, "doc_id", "epoch")


def test_nested_budgets_must_not_exceed_configured_budget(spark):
    empty_df = documents(spark, [], source="string")
    assert nested_mixes(empty_df, MixConfig((1,)), [0.5]).isEmpty()
    with pytest.raises(ValueError):
        nested_mixes(empty_df, MixConfig((1,)), [1.5])


def test_mix_sources_handles_edge_cases(spark):
    rows = [
        (1, None, "a"),
        (2, " \n", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "z " * 100_000, None),
    ]
    rows += [(4, "unnamed", "b"), (5, "", "wordless")]
    mixed_df = mix_sources(
        documents(spark, rows, source="string"),
        MixConfig({"a": 1, None: 1, "wordless": 1}, 5, 2),
    )
    assert collect_rows(mixed_df, "doc_id", "epoch") == [
        (3, 1),
        (3, 1),
        (3, 2),
        (3, 2),
        (None, 1),
        (None, 2),
    ]


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_mix_config_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)
