"""Test data quality checks, diffs and summaries against hand-computed results on a small synthetic dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cardhouse import tables as T
from cardhouse.jobs import discover_jobs
from tests.support.rows import in_order, collect_rows, write_tables

MON = date(2024, 2, 26)
TUE = date(2024, 2, 27)
WED = date(2024, 2, 28)
JAN_1, JAN_2, FEB_1, FEB_2, FEB_3 = (
    date(2024, 1, 1),
    date(2024, 1, 2),
    *(date(2024, 2, day) for day in (1, 2, 3)),
)
MARK = "2024-02-26"
BEHIND = "2024-02-20"
PAST = "2024-02-27"


def client(client_id, last_name, passport_num, update_dt=MARK):
    return {
        "client_id": client_id,
        "last_name": last_name,
        "passport_num": passport_num,
        "update_dt": update_dt,
    }


def line(transaction_id, timestamp, amount, card_num, file_day):
    return (
        transaction_id,
        timestamp,
        amount,
        card_num,
        "PAYMENT",
        "SUCCESS",
        "A",
        f"transactions_{file_day}022024.txt",
    )


BANK_TABLES = {
    T.DIM_CLIENTS: [
        client("1", "Ли", "p"),
        client("2", "Ким", "p"),
        client("3", "Цой", "q"),
    ],
    T.DIM_ACCOUNTS: [("a", "2024-01-02", "1"), ("b", None, "2")],
    T.DIM_CARDS: [("x", "a", None, MARK), ("y", "b"), ("z", "b")],
    T.DIM_CARDS_HIST: [
        ("x", "a", None, None, "9999-12-31", True),
        ("x", "b", None, None, "9999-12-31", True),
        ("y", "b", None, None, "9999-12-31", False),
        ("z", "b", None, None, "9999-12-31", True),
        *[("gone", "a", None, None, "2024-01-01", False)] * 2,
    ],
    T.DIM_TERMINALS: [("A", "POS", "Омск"), ("B", "POS", "Тверь")],
    T.FACT_TRANSACTIONS: [
        ("1", "2024-01-01 10:00", "x", "PAYMENT", "10", "SUCCESS", "A"),
        ("2", "2024-01-01 10:00", "x", "PAYMENT", "10", "SUCCESS", "A"),
        ("3", "2024-01-01 12:00", "y", "PAYMENT", "20", "SUCCESS", "A"),
        ("4", "2024-01-01 12:30", "y", "PAYMENT", "30", "REJECT", "B", True),
        ("5", "2024-01-02 09:00", "x", "PAYMENT", "40", "SUCCESS", "B", True),
        ("6", "2024-01-02 15:00", "z", "PAYMENT", "50", "SUCCESS", "B", False),
    ],
    T.SRC_CLIENTS: [client("1", "Пак", "p", PAST), client("2", "Ким", "r", BEHIND)],
    T.SRC_ACCOUNTS: [
        ("a", "2024-01-02", "1"),
        ("b", None, "2"),
        ("c", None, "nobody", PAST),
    ],
    T.SRC_CARDS: [("x", "a", PAST), ("x", "b", PAST), ("y", "b"), ("z", "b")],
    T.TXN_FEED: [
        line("7", "2024-02-26 23:00:00", "1,5", "x", 27),
        *[line("8", "2024-02-28 08:00:00", "2", "x", 28)] * 2,
        line("6", "2024-02-28 09:00:00", "many", "stranger", 28),
        line(None, "2024-02-28 10:00:00", "3", " ", 28),
    ],
    T.TERMINAL_FEED: [
        ("A", "POS", "Томск", None, "terminals_27022024.xlsx"),
        ("C", "ATM", "Омск", None, "terminals_27022024.xlsx"),
    ],
    T.BLACKLIST_FEED: [
        *(
            (key, f"2024-02-0{day}", "passport_blacklist_27022024.xlsx")
            for key, day in ("k1", "l2", "m2")
        ),
        *(
            (key, f"2024-02-0{day}", "passport_blacklist_28022024.xlsx")
            for key, day in ("k1", "l3", "p3")
        ),
    ],
}

EXPECTED_ROWS = {
    "duplicate_keys_check": [
        ("src_cards", None, "x", 2, 2),
        ("txn_feed", WED, "8", 2, 1),
        ("txn_feed", WED, None, 1, 1),
    ],
    "orphan_references_check": [
        ("src_accounts.client", "nobody", 1, "c"),
        ("txn_feed.card_num", " ", 1, None),
        ("txn_feed.card_num", "stranger", 1, "6"),
    ],
    "cards_history_check": [
        ("gone", "same_end", 2),
        ("gone", "unknown_card", 2),
        ("x", "drift", 1),
        ("x", "several_current", 2),
        ("y", "flag_mismatch", 1),
        ("y", "no_current", 0),
    ],
    "transactions_batch_gate": [
        (TUE, 1, 0, 0, 0, 0, 0, 0, True, True),
        (WED, 4, 1, 2, 1, 1, 2, 0, False, False),
    ],
    "feed_control_totals": [
        (TUE, MON, 1, 1, 1, Decimal("1.5"), 0),
        (WED, WED, 0, 4, 2, 7, 1),
    ],
    "terminal_snapshot_diff": [
        (TUE, "A", "changed", ["terminal_city"], "Омск", "Томск"),
        (TUE, "B", "removed", [], "Тверь", None),
        (TUE, "C", "added", [], None, "Омск"),
    ],
    "blacklist_file_diff": [
        (TUE, "k", "added", None, FEB_1),
        (TUE, "l", "added", None, FEB_2),
        (TUE, "m", "added", None, FEB_2),
        (WED, "l", "redated", FEB_2, FEB_3),
        (WED, "m", "withdrawn", FEB_2, None),
        (WED, "p", "added", None, FEB_3),
    ],
    "source_reconciliation": [
        ("accounts", "c", "pending", True),
        ("cards", "x", "ambiguous", False),
        ("clients", "1", "pending", False),
        ("clients", "2", "missed", False),
        ("clients", "3", "deleted", False),
    ],
    "refused_records": [
        ("accounts", TUE, "c", "unknown_client", 1, 1),
        ("cards", TUE, "x", "conflict", 2, 2),
    ],
    "client_field_changes": [
        ("1", "last_name", "Ли", "Пак"),
        ("2", "passport_num", "p", "r"),
    ],
    "shared_passports": [("p", 2, ["1", "2"], 2, FEB_3)],
    "double_swipes": [
        ("x", datetime(2024, 1, 1, 10), "A", "PAYMENT", 10, 2, "1", "2", 10)
    ],
    "compromised_terminals": [("A", JAN_1, 2, 2, 0, 1.5)],
    "rule_overlap": [
        (False, False, False, 3, 0, 1, 70),
        (False, True, False, 2, 1, 0, 50),
        (True, False, False, 1, 1, 0, 40),
    ],
    "fraud_daily_summary": [
        (JAN_1, "cities", 2, 1, 20, 0.5),
        (JAN_2, "documents", 1, 1, 40, 0.5),
    ],
    "terminal_fraud_ranking": [
        ("A", "Омск", 1, 3, 1, 1, 1 / 3),
        ("B", "Тверь", 1, 3, 2, 2, 2 / 3),
    ],
    "client_fraud_summary": [
        ("1", "p", None, 1, 0, 0, datetime(2024, 1, 2, 9), datetime(2024, 1, 2, 9), 40),
        (
            "2",
            "p",
            None,
            0,
            2,
            0,
            datetime(2024, 1, 1, 12),
            datetime(2024, 1, 1, 12, 30),
            20,
        ),
    ],
    "facts_compaction": [
        (JAN_1, 4, 2, 1, "1", "4", 70),
        (JAN_2, 2, 2, 2, "5", "6", 90),
        (MON, 1, 1, 0, "7", "7", Decimal("1.5")),
        (WED, 1, 1, 0, "8", "8", 2),
    ],
    "client_monthly_activity": [
        ("1", JAN_1, 3, 0, 1, 2, 60, "Омск", None),
        ("2", JAN_1, 3, 1, 2, 2, 70, "Тверь", None),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("bank"), BANK_TABLES)
    jobs = discover_jobs()
    return lambda name: jobs[name](spark, input_dir)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_job_returns_expected_rows(run, name):
    assert collect_rows(run(name)) == in_order(EXPECTED_ROWS[name])


def test_missing_values_check_fails_only_for_missing_keys(run):
    findings_df = run("missing_values_check").where("blank_count > 0 OR NOT passed")
    assert collect_rows(findings_df) == [
        ("txn_feed", "card_num", 5, 0, 1, False, True),
        ("txn_feed", "transaction_id", 5, 1, 0, True, False),
    ]


def test_rollup_counts_distinct_cards_per_subtotal(run):
    rollup_df = run("turnover_rollup")
    measures = ("trans_count", "reject_count", "card_count", "turnover")
    assert collect_rows(rollup_df.where("depth = 0"), *measures) == [(6, 1, 3, 130)]
    city_subtotals = collect_rows(
        rollup_df.where("depth = 2"), "terminal_city", *measures
    )
    assert city_subtotals == [("Омск", 3, 0, 2, 40), ("Тверь", 3, 1, 3, 90)]
