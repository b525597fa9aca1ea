"""Tests for loading a large full snapshot of terminals in which most rows are unchanged."""

from datetime import date

import pytest

from cardhouse import tables as T
from cardhouse.operators.scd import OPEN_END_DATE
from cardhouse.plans.loading import dimension_loads
from cardhouse.plans.loading.dimensions import TERMINALS
from tests.support.rows import frame, collect_rows, collect_values


@pytest.mark.usefixtures("as_if_large")
def test_merges_only_changed_terminals(spark, warehouse, monkeypatch):
    existing = [
        ("blank", None),
        ("changed", "POS"),
        ("same", "POS"),
        ("twice", "ATM"),
        ("twice", "POS"),
    ]
    incoming = [
        ("blank", None),
        ("changed", None),
        ("new", None),
        ("same", "POS"),
        ("twice", "POS"),
    ]
    history = [(*row, None, None, None, OPEN_END_DATE, True) for row in existing]
    staged = [(*row, None, None, "list", "2024-03-01") for row in incoming]
    merged_ids = []

    def spy_on(merge):
        def wrapper(*args):
            merged_ids.append(collect_values(args[-3], "terminal_id"))
            return merge(*args)

        return wrapper

    for name in ("overwrite_changed", "version_changes"):
        monkeypatch.setattr(
            dimension_loads, name, spy_on(getattr(dimension_loads, name))
        )
    with warehouse.draft() as draft:
        for table, rows in {
            T.DIM_TERMINALS: existing,
            T.DIM_TERMINALS_HIST: history,
            T.STG_TERMINALS: staged,
        }.items():
            draft.replace(table, frame(spark, table, rows))
        dimension_loads.DimensionLoad(draft, TERMINALS).write()

    current_df, closed_df = (
        warehouse.read(T.DIM_TERMINALS_HIST, [state]) for state in (T.CURRENT, T.CLOSED)
    )
    assert merged_ids == [["changed", "new", "twice"]] * 2
    assert collect_rows(
        warehouse.read(T.DIM_TERMINALS), "terminal_id", "terminal_type"
    ) == [*incoming, ("twice", "POS")]
    assert collect_values(current_df, "terminal_id") == [
        "blank",
        "new",
        "same",
        "twice",
    ]
    assert collect_values(closed_df, "terminal_id") == ["changed", "twice", "twice"]
    assert set(collect_values(closed_df, "effective_to")) == {date(2024, 2, 29)}
