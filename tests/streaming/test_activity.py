"""Tests comparing sessions and reject bursts from out-of-order streams with a plain Python batch reference."""

from functools import partial

import pytest

from cardhouse.functions.times import MINUTE
from cardhouse.runtime import scratch
from cardhouse.streaming.activity import (
    CARD_SESSIONS,
    REJECT_BURSTS,
    keep_sessions,
    watch_reject_bursts,
)
from cardhouse.tables import FACT_TRANSACTIONS
from tests.support.rows import in_order, collect_rows
from tests.support.rules_by_hand import group_rows, get_enriched_transactions
from tests.support.streams import split_into_thirds


def compute_totals(rows, result_to_sum):
    reject_count = sum(row["oper_result"] == "REJECT" for row in rows)
    return (
        len(rows),
        reject_count,
        sum(row["amt"] or 0 for row in rows if row["oper_result"] == result_to_sum),
    )


def test_sessions_match_reference(inputs, replay, sink):
    replay(
        {FACT_TRANSACTIONS: split_into_thirds(inputs[FACT_TRANSACTIONS])},
        partial(keep_sessions, sink=sink),
    )

    sessions = []
    for card_rows in group_rows(
        (row for row in get_enriched_transactions(inputs) if row["card_num"]),
        "card_num",
    ).values():
        card_rows.sort(key=lambda row: row["trans_date"])
        for previous, row in zip([None, *card_rows], card_rows):
            if not previous or row["trans_date"] - previous["trans_date"] > 20 * MINUTE:
                sessions.append([])
            sessions[-1].append(row)
    assert collect_rows(sink.warehouse.read(CARD_SESSIONS)) == in_order(
        (
            rows[0]["card_num"],
            rows[0]["trans_date"],
            rows[-1]["trans_date"],
            *compute_totals(rows, "SUCCESS"),
        )
        for rows in sessions
    )


def test_reject_bursts_match_reference(inputs, replay, sink):
    replay(
        {FACT_TRANSACTIONS: split_into_thirds(inputs[FACT_TRANSACTIONS])},
        partial(watch_reject_bursts, sink=sink),
    )

    def get_window_starts(timestamp):
        latest_start = timestamp.replace(
            minute=timestamp.minute // 15 * 15, second=0, microsecond=0
        )
        return [latest_start - 15 * MINUTE * lag for lag in range(4)]

    windowed_rows = (
        row | {"start": start}
        for row in get_enriched_transactions(inputs)
        for start in get_window_starts(row["trans_date"])
    )
    window_totals = {
        key: compute_totals(rows, "REJECT")
        for key, rows in group_rows(windowed_rows, "terminal", "start").items()
        if key[0]
    }
    bursts = (
        key
        for key, (count, reject_count, _) in window_totals.items()
        if reject_count >= max(3, count / 2)
    )
    assert collect_rows(sink.warehouse.read(REJECT_BURSTS)) == in_order(
        (*key, *window_totals[key]) for key in bursts
    )


def test_session_merge_writes_only_affected_sessions(spark, steps, sink):
    def make_row(card, time):
        return f"{card} {time}", f"2024-01-01 {time}", card

    batches = [
        [
            make_row("a", "10:00"),
            make_row("a", "10:30"),
            make_row("a", "18:00"),
            make_row("b", "10:15"),
        ],
        [make_row("a", "10:15")],
    ]
    files_before, files_after = (
        set(sink.warehouse.read(CARD_SESSIONS).inputFiles())
        for _ in steps({FACT_TRANSACTIONS: batches}, partial(keep_sessions, sink=sink))
    )

    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 3
    )
    assert collect_rows(
        sink.warehouse.read(CARD_SESSIONS), "card_num", "trans_count"
    ) == [("a", 1), ("a", 3), ("b", 1)]


@pytest.mark.usefixtures("as_if_large")
def test_large_batch_writes_only_changed_sessions_without_scratch_files(
    spark, steps, sink, monkeypatch
):
    def make_row(card, time):
        return f"{card} {time}", f"2024-01-01 {time}", card

    original_store, scratch_dirs = scratch._store, []
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, folder: scratch_dirs.append(folder) or original_store(df, folder),
    )
    batches = [
        [make_row("a", "10:00"), make_row("a", "10:40"), make_row("b", "10:15")],
        [make_row("a", "10:20"), make_row("b", "10:36")],
    ]
    files_before, files_after = (
        set(sink.warehouse.read(CARD_SESSIONS).inputFiles())
        for _ in steps({FACT_TRANSACTIONS: batches}, partial(keep_sessions, sink=sink))
    )

    written_rows = collect_rows(
        spark.read.parquet(*files_after - files_before),
        "card_num",
        "trans_count",
        "_count",
    )
    assert (written_rows, scratch_dirs) == (
        [("a", 1, -1), ("a", 1, -1), ("a", 3, 1), ("b", 1, 1)],
        [],
    )
