"""Tests for load behavior beyond populating the target table: staging, quarantine and idempotency."""

from datetime import date, datetime
from functools import partial
from threading import Barrier

import pytest

from cardhouse import tables as T
from cardhouse.operators.screening import known_keys
from cardhouse.plans.loading import single_loads, transactions
from cardhouse.plans.loading.blacklist import load_blacklist
from cardhouse.plans.loading.dimension_loads import DimensionLoad
from cardhouse.plans.loading.dimensions import (
    ALL_DIMENSIONS,
    CARDS,
    extract,
    stage_extract,
    watermark,
)
from cardhouse.plans.loading.startup import import_existing_tables
from cardhouse.sources.dataset import Dataset
from tests.support.plans import get_executed_plan
from tests.support.rows import frame, collect_rows, collect_values, write_tables

DAY = date(2024, 2, 27)


def test_extract_selects_only_changes_strictly_after_watermark(spark, tmp_path):
    watermark_ts = "2024-02-26 00:00:00"
    later_ts = "2024-02-26 00:00:00.000001"
    source_rows = [
        ("at the mark", None, None, watermark_ts),
        ("created after it", None, later_ts, None),
        ("created after it but updated before", None, later_ts, watermark_ts),
        ("updated after it", None, watermark_ts, later_ts),
        ("without times", None, None, None),
    ]
    tables = Dataset(
        spark,
        write_tables(
            tmp_path,
            {
                T.SRC_CARDS: source_rows,
                T.DIM_CARDS: [("1", None, later_ts, watermark_ts)],
            },
        ),
    )
    staged_df = extract(tables, CARDS, watermark(tables, CARDS), DAY)

    assert collect_values(staged_df, "card_num") == [
        "created after it",
        "updated after it",
    ]
    assert "PushedFilters: [Or(GreaterThan(update_dt" in get_executed_plan(staged_df)


def test_watermark_defaults_to_year_1000_without_updates(spark, tmp_path):
    tables = Dataset(
        spark, write_tables(tmp_path, {T.DIM_CARDS: [("1", None, "2024-01-01", None)]})
    )
    assert watermark(tables, CARDS) == datetime(1000, 1, 1)


def test_dimension_load_is_idempotent(spark, awkward, warehouse):
    source = Dataset(spark, awkward)
    tables = (CARDS.table, CARDS.history, CARDS.quarantine)
    import_existing_tables(warehouse, source, tables)
    with warehouse.draft() as draft:
        stage_extract(draft, source, CARDS, DAY)
    states = [[collect_rows(warehouse.read(table)) for table in tables]]
    for _ in range(2):
        with warehouse.draft() as draft:
            DimensionLoad(draft, CARDS).write()
        states.append([collect_rows(warehouse.read(table)) for table in tables])

    assert all(
        initial != after_first == after_second
        for initial, after_first, after_second in zip(*states)
    )
    assert set(collect_values(warehouse.read(CARDS.quarantine), "reason")) == {
        "null_id",
        "conflict",
    }


def test_reloading_transactions_appends_no_facts(spark, awkward, warehouse):
    appended_rows = collect_rows(
        single_loads.transactions_load(spark, awkward, warehouse.root)
    )
    assert (
        collect_rows(single_loads.transactions_load(spark, awkward, warehouse.root))
        == appended_rows
    )

    landed_count = warehouse.read(T.LANDED_LINES).count()
    assert (
        sum(collect_values(warehouse.read(T.REJ_TRANSACTIONS), "copies"))
        == landed_count
    )
    assert (
        warehouse.read(T.FACT_TRANSACTIONS)
        .where("file_date IS NOT NULL AND fraud_label IS NOT NULL")
        .isEmpty()
    )


def test_initial_load_publishes_all_tables_atomically(spark, awkward, warehouse):
    single_loads.warehouse_first_load(spark, awkward, warehouse.root)

    assert warehouse.latest_version() == 1
    assert all(map(warehouse.snapshot().has, T.WAREHOUSE_TABLES))
    for dimension in ALL_DIMENSIONS:
        history_df = warehouse.read(dimension.history)
        columns = dimension.key, *dimension.tracked, "create_dt"
        assert collect_rows(history_df, *columns) == collect_rows(
            warehouse.read(dimension.table), *columns
        )
        assert set(collect_rows(history_df, "effective_to", "is_current")) == {
            (date(9999, 12, 31), True)
        }
    assert "unknown_account" in collect_values(warehouse.read(T.REJ_CARDS), "reason")
    with pytest.raises(ValueError, match="started already"):
        single_loads.warehouse_first_load(spark, awkward, warehouse.root)


class TestBlacklist:
    STORED = [
        ("january", date(2024, 1, 9)),
        ("kept", date(2024, 2, 5)),
        ("left out", date(2024, 2, 6)),
        ("z", None),
    ]

    def load(self, spark, warehouse, entries):
        with warehouse.draft() as draft:
            draft.replace(T.FACT_BLACKLIST, frame(spark, T.FACT_BLACKLIST, self.STORED))
        with warehouse.draft() as draft:
            draft.replace(
                T.STG_BLACKLIST,
                frame(
                    spark, T.STG_BLACKLIST, [(*entry, "file", DAY) for entry in entries]
                ),
            )
            load_blacklist(draft)
        rejected = collect_rows(
            warehouse.read(T.REJ_BLACKLIST), "passport_num", "reason"
        )
        return collect_rows(warehouse.read(T.FACT_BLACKLIST)), rejected

    def test_file_starting_on_first_of_month_overwrites_only_that_partition(
        self, spark, warehouse
    ):
        entries = [
            ("kept", "2024-02-01"),
            ("january", "2024-02-02"),
            (None, "2024-01-01"),
        ]
        stored, rejected = self.load(spark, warehouse, entries)

        assert stored == [
            ("january", date(2024, 1, 9)),
            ("kept", date(2024, 2, 1)),
            ("z", None),
        ]
        assert rejected == [("january", "already_listed"), (None, "null_id")]
        before, after = (
            set(warehouse.snapshot(version).folders(T.FACT_BLACKLIST))
            for version in (1, 2)
        )
        assert {folder.partition for folder in before ^ after} == {"2024-02-01"}

    def test_file_starting_mid_month_preserves_existing_rows(self, spark, warehouse):
        stored, rejected = self.load(
            spark, warehouse, [("added", "2024-02-02"), ("kept", "2024-02-07")]
        )
        assert (stored, rejected) == (
            [("added", date(2024, 2, 2)), *self.STORED],
            [("kept", "already_listed")],
        )

    def test_empty_file_is_noop(self, spark, warehouse):
        assert self.load(spark, warehouse, []) == (self.STORED, [])


@pytest.mark.usefixtures("as_if_large")
def test_transaction_checks_run_concurrently_and_preserve_precedence(
    spark, warehouse, monkeypatch
):
    start_barrier = Barrier(4, timeout=60)

    def run_after_barrier(check, *args):
        start_barrier.wait()
        return check(*args)

    for name in ("screen_keys", "already_stored", "unknown_flagger"):
        monkeypatch.setattr(
            transactions, name, partial(run_after_barrier, getattr(transactions, name))
        )
    landed_rows = [
        {
            "transaction_id": key,
            "card_num": card,
            "terminal": terminal,
            "batch_date": "2024-03-01",
        }
        | {"transaction_date": "2024-03-01 12:00:00", "amount": "1"}
        for key, card, terminal in ["1??", "2k?", "3kk", "4kk", (None, "?", "?")]
    ]
    dimension_keys = known_keys(frame(spark, T.DIM_CARDS, [("k",)]))
    with warehouse.draft() as draft:
        draft.append(
            T.FACT_TRANSACTIONS, frame(spark, T.FACT_TRANSACTIONS, [("2",), ("3",)])
        )
        draft.replace(T.LANDED_LINES, frame(spark, T.LANDED_LINES, landed_rows))
        reasons = dict(
            collect_rows(
                transactions.validate_transactions(
                    draft, dimension_keys, dimension_keys
                ),
                "transaction_id",
                "reason",
            )
        )

    assert reasons == {
        "1": "unknown_card",
        "2": "unknown_terminal",
        "3": "already_loaded",
        "4": None,
        None: "null_id",
    }
