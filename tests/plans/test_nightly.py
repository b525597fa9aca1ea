from dataclasses import replace
from datetime import date
from threading import Event

import pytest

from cardhouse import tables as T
from cardhouse.plans.fraud.rules import FraudLabels
from cardhouse.plans.loading import nightly
from cardhouse.plans.loading.audit import INVALID_ROWS
from cardhouse.plans.loading.dimensions import ACCOUNTS, CARDS, CLIENTS
from cardhouse.plans.loading.late_files import get_delivery_changes
from cardhouse.plans.loading.load_log import get_published_dates
from cardhouse.plans.loading.nightly import run_nightly, get_table_counts
from cardhouse.plans.loading.rollback import roll_back
from cardhouse.plans.loading.startup import import_existing_tables
from cardhouse.plans.loading.strict import run_strict
from cardhouse.plans.quality.deliveries import transactions_batch_gate
from cardhouse.plans.quality.preflight import preflight
from cardhouse.sources.dataset import Dataset
from cardhouse.sources.drop_folder import DropFolder
from cardhouse.sources.warehouse import Warehouse
from tests.support.awkward_bank import PENDING_DAYS
from tests.support.files import (
    HEADERS,
    write_feed_files,
    write_transaction_file,
    list_file_names,
    write_delimited,
)
from tests.support.nightly_by_hand import ReferenceNightlyLoad
from tests.support.rows import read_tables, collect_rows, collect_values, write_tables


def test_restart_and_redelivery_match_uninterrupted_run(
    spark, warehouse, awkward, tmp_path
):
    inputs = read_tables(awkward)
    source = Dataset(spark, awkward)
    drop_dir = write_feed_files(tmp_path / "drop", inputs)
    import_existing_tables(warehouse, source)

    def interrupt_on_third_date(draft, day):
        if day == PENDING_DAYS[2]:
            assert draft.folders(T.DIM_TERMINALS) != warehouse.snapshot().folders(
                T.DIM_TERMINALS
            )
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        run_nightly(
            spark, drop_dir, warehouse.root, source, audit=interrupt_on_third_date
        )
    assert get_published_dates(warehouse.snapshot()) == PENDING_DAYS[:2]
    assert set(collect_values(warehouse.read(T.FACT_TRANSACTIONS), "file_date")) == {
        None,
        *PENDING_DAYS[:2],
    }
    assert "transactions_01032024_c0.txt" in list_file_names(drop_dir)
    assert "transactions_28022024_c0.backup" in list_file_names(tmp_path / "archive")

    assert (
        run_nightly(spark, drop_dir, warehouse.root, source).published
        == PENDING_DAYS[2:]
    )
    expected = ReferenceNightlyLoad(inputs)
    version = warehouse.latest_version()
    expected.assert_equals(warehouse.snapshot())
    assert (
        "rep_fraud",
        len(expected.report),
        len(expected.report),
        None,
    ) in collect_rows(get_table_counts(warehouse))
    assert set(collect_values(warehouse.read(T.STG_TRANSACTIONS), "batch_date")) == {
        PENDING_DAYS[-1]
    }

    write_feed_files(tmp_path / "drop", inputs)
    result = run_nightly(spark, drop_dir, warehouse.root, source)
    assert (result.published, result.left_behind, warehouse.latest_version()) == (
        [],
        result.undated,
        version,
    )
    assert "terminals_31022024.xlsx" in result.undated
    assert all(
        name in result.undated or name.endswith((".tmp", ".backup"))
        for name in list_file_names(drop_dir)
    )


def test_next_batch_loads_concurrently_and_defers_failure_until_current_is_published(
    spark, warehouse, tmp_path, monkeypatch
):
    source = Dataset(spark, write_tables(tmp_path / "source", {}))
    drop_dir = tmp_path / "drop"
    write_transaction_file(drop_dir, "transactions_01032024.txt", "1")
    write_transaction_file(drop_dir, "transactions_02032024.txt", "2")
    original_load_date = nightly.load_date
    second_load_started = Event()

    def fail_on_second_date(draft, source, files, day, *args):
        if day == date(2024, 3, 2):
            second_load_started.set()
            raise ConnectionError
        original_load_date(draft, source, files, day, *args)

    def audit(*_):
        assert second_load_started.wait(60)

    monkeypatch.setattr(nightly, "load_date", fail_on_second_date)
    with pytest.raises(ConnectionError):
        run_nightly(spark, str(drop_dir), warehouse.root, source, audit=audit)

    assert get_published_dates(warehouse.snapshot()) == [date(2024, 3, 1)]
    assert collect_values(warehouse.read(T.LANDED_LINES), "transaction_id") == ["1"]
    assert list_file_names(drop_dir) == {"transactions_02032024.txt"}


def test_preflight_flags_batch_that_strict_run_rejects_until_replaced(
    spark, warehouse, tmp_path
):
    source = Dataset(spark, write_tables(tmp_path / "source", {}))
    drop_dir = tmp_path / "drop"
    write_transaction_file(drop_dir, "transactions_29022024.txt", "1")
    write_transaction_file(
        drop_dir, "_transactions_01032024.txt", "1", "2", "3", "3", None
    )
    write_transaction_file(drop_dir, "transactions_02032024.txt", "4")
    preflight_dir = str(tmp_path / "checked")
    reports = Warehouse(spark, str(tmp_path / "reports"))
    delivered_files = list_file_names(drop_dir)

    preflight_df = preflight(
        spark, str(drop_dir), warehouse.root, source, preflight_dir
    ).where("staged_rows > 0")
    validation_df = transactions_batch_gate(spark, f"{preflight_dir}/input")
    assert (warehouse.latest_version(), list_file_names(drop_dir)) == (
        0,
        delivered_files,
    )
    first_run_df = run_strict(
        spark, str(drop_dir), warehouse.root, source, reports.root
    )

    days = date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 2)
    assert collect_rows(preflight_df, "batch_date", "clean") == list(
        zip(days, [True, False, True])
    )
    assert collect_rows(validation_df, "file_date", "publishable") == list(
        zip(days, [True, False, False])
    )
    assert collect_rows(
        first_run_df, "batch_date", "status", "failed_load", "faulty_rows", "fact_rows"
    ) == [
        (days[0], "published", None, None, 1),
        (days[1], "refused", "transactions", 4, 1),
        (days[2], "waiting", None, None, 1),
    ]
    expected_invalid_rows = [
        ("1", "already_loaded"),
        ("3", "repeated"),
        ("3", "repeated"),
        (None, "null_id"),
    ]
    assert (
        collect_rows(reports.read(INVALID_ROWS), "business_key", "reason")
        == expected_invalid_rows
    )
    assert list_file_names(drop_dir) == {
        "_transactions_01032024.txt",
        "transactions_02032024.txt",
    }

    write_transaction_file(drop_dir, "_transactions_01032024.txt", "2", "3")
    second_run_df = run_strict(spark, str(drop_dir), warehouse.root, source)
    assert collect_rows(
        second_run_df.where("status = 'published'"), "batch_date", "fact_rows"
    ) == [(days[1], 3), (days[2], 4)]


def test_preflight_reports_row_counts_per_load(spark, warehouse, tmp_path):
    old_date = "2024-01-01"
    new_date = "2024-02-28"
    archived_file = "passport_blacklist_26022024.backup"
    tables = {
        T.DIM_ACCOUNTS: [("a",), ("b",)],
        T.DIM_CARDS: [
            (card, "a", None, old_date)
            for card in ("moved", "touched", "disputed", "left alone")
        ],
        T.SRC_CARDS: [
            *(
                (card, "a", None, new_date)
                for card in ("touched", "new", "new", "disputed", None)
            ),
            *((card, "b", None, new_date) for card in ("moved", "disputed")),
            ("orphan", "nowhere", None, new_date),
        ],
        T.BLACKLIST_FEED: [
            (key, "2024-02-01", archived_file) for key in ("stays", "goes", "redated")
        ],
    }
    source = Dataset(spark, write_tables(tmp_path / "source", tables))
    drop_dir = tmp_path / "drop"
    import_existing_tables(warehouse, source)
    blacklist_rows = [
        HEADERS[T.BLACKLIST_FEED],
        ["stays", "2024-02-01"],
        ["redated", "2024-02-02"],
    ]
    write_delimited(drop_dir / "passport_blacklist_29022024.xlsx", blacklist_rows)

    preflight_df = preflight(
        spark, str(drop_dir), warehouse.root, source, str(tmp_path / "checked")
    )

    no_changes = 0, 0, 0, 0, 0, 0, 0, 0, True
    assert collect_rows(preflight_df.drop("batch_date")) == [
        ("accounts", *no_changes),
        ("blacklist", 2, 0, 0, 0, 0, 1, 1, 1, True),
        ("cards", 8, 1, 2, 2, 1, 1, 1, 0, False),
        *((load, *no_changes) for load in ("clients", "terminals", "transactions")),
    ]
    rejected_df = Warehouse(spark, str(tmp_path / "checked" / "rehearsal")).read(
        T.REJ_CARDS
    )
    assert collect_values(rejected_df, "reason") == [
        "conflict",
        "conflict",
        "null_id",
        "unknown_account",
    ]


def test_late_file_loads_once_under_its_date_and_flags_previously_loaded_rows(
    spark, warehouse, tmp_path
):
    tables = {
        T.DIM_CLIENTS: [("client",)],
        T.DIM_ACCOUNTS: [("account", None, "client")],
        T.DIM_CARDS: [("card", "account")],
        T.DIM_TERMINALS: [("A", "POS", "Омск"), ("B", "ATM", "Тверь")],
    }
    source = Dataset(spark, write_tables(tmp_path / "source", tables))
    drop_dir = tmp_path / "drop"
    import_existing_tables(warehouse, source)

    def deliver_and_load(file_name, *records):
        rows = (
            [key, f"2024-03-{time}:00", "1", "card", "PAYMENT", "SUCCESS", terminal]
            for key, time, terminal in records
        )
        write_delimited(drop_dir / file_name, [HEADERS[T.TXN_FEED], *rows])
        return run_nightly(spark, str(drop_dir), warehouse.root, source)

    deliver_and_load("transactions_01032024_a.txt", (None, "01 10:00", "A"))
    deliver_and_load("transactions_02032024_a.txt", ("1", "02 00:10", "A"))
    before = warehouse.snapshot()
    late_rows = [("2", "01 23:50", "B"), ("3", "01 09:00", "unknown")]

    assert deliver_and_load("transactions_01032024_b.txt", *late_rows).loaded_late == [
        "transactions_01032024_b.txt"
    ]
    after = warehouse.snapshot()
    assert collect_rows(
        get_delivery_changes(before, after),
        "trans_id",
        "file_date",
        "event_type",
        "report_dt",
    ) == [
        ("1", None, FraudLabels.several_cities, date(2024, 3, 2)),
        ("2", date(2024, 3, 1), FraudLabels.several_cities, date(2024, 3, 2)),
    ]
    assert collect_values(after.read(T.REJ_TRANSACTIONS), "reason") == [
        "null_id",
        "unknown_terminal",
    ]
    assert all(
        before.folders(table) == after.folders(table)
        for table in (*T.DIMENSION_TABLES, *T.HISTORY_TABLES)
    )

    assert not deliver_and_load(
        "transactions_01032024_b.txt", *late_rows
    ).left_behind and not list_file_names(drop_dir)
    write_delimited(drop_dir / "terminals_01032024.xlsx", [HEADERS[T.TERMINAL_FEED]])
    result = deliver_and_load(
        "transactions_01032024_b.txt", ("9", *late_rows[0][1:]), late_rows[1]
    )
    assert (result.changed, result.too_late) == (
        ["transactions_01032024_b.txt"],
        ["terminals_01032024.xlsx"],
    )
    assert (list_file_names(drop_dir), warehouse.latest_version()) == (
        set(result.left_behind),
        after.version,
    )


def test_rollback_restores_archived_files_for_reprocessing(spark, warehouse, tmp_path):
    source = Dataset(spark, write_tables(tmp_path / "source", {}))
    drop_dir = tmp_path / "drop"
    drop_folder = DropFolder(spark, str(drop_dir))
    for day, city in (("01", "Омск"), ("02", "Тверь")):
        write_transaction_file(drop_dir, f"transactions_{day}032024.txt", day)
        write_delimited(
            drop_dir / f"terminals_{day}032024.xlsx",
            [HEADERS[T.TERMINAL_FEED], ["T", "POS", city, None]],
        )
    write_transaction_file(tmp_path / "archive", "transactions_02032024.backup", "99")
    run_nightly(spark, drop_folder.folder, warehouse.root, source)

    assert collect_rows(roll_back(warehouse, drop_folder, date(2024, 3, 2))) == [
        ("dim_terminals", "T", 1, 1),
        ("dim_terminals_hist", "T", 2, 1),
        ("fact_transactions", "02", 1, 0),
    ]
    assert list_file_names(drop_dir) == {
        "transactions_02032024.txt",
        "terminals_02032024.xlsx",
    }
    assert run_nightly(spark, drop_folder.folder, warehouse.root, source).published == [
        date(2024, 3, 2)
    ]
    assert collect_values(warehouse.read(T.FACT_TRANSACTIONS), "trans_id") == [
        "01",
        "02",
    ]

    (tmp_path / "archive" / "transactions_01032024.backup").write_text("overwritten")
    with pytest.raises(FileNotFoundError, match="transactions_01032024.txt"):
        roll_back(warehouse, drop_folder, date.min)
    assert (
        not list_file_names(drop_dir)
        and len(get_published_dates(warehouse.snapshot())) == 2
    )


@pytest.mark.parametrize(
    ("watermark_of", "valid_to"),
    [(T.DIM_CARDS, None), (T.DIM_ACCOUNTS, date(2030, 1, 1))],
)
def test_accounts_watermark_table_is_configurable(
    spark, warehouse, tmp_path, watermark_of, valid_to
):
    tables = {
        T.DIM_CARDS: [("card", "account", None, "2024-02-20")],
        T.DIM_ACCOUNTS: [("account", None, None, None, "2024-02-10")],
        T.SRC_ACCOUNTS: [("account", "2030-01-01", None, None, "2024-02-15")],
    }
    source = Dataset(spark, write_tables(tmp_path / "source", tables))
    import_existing_tables(warehouse, source, T.DIMENSION_TABLES)
    write_transaction_file(tmp_path / "drop", "transactions_01032024.txt")

    dimensions = CLIENTS, replace(ACCOUNTS, watermark_of=watermark_of), CARDS
    run_nightly(
        spark, str(tmp_path / "drop"), warehouse.root, source, extracted=dimensions
    )

    assert collect_values(warehouse.read(T.DIM_ACCOUNTS), "valid_to") == [valid_to]
