"""Tests for restating the fraud report after backdated corrections. All cardholder data is synthetic."""

from datetime import date, datetime

import pytest

from cardhouse import tables as T
from cardhouse.plans.fraud.report import backfill_report
from cardhouse.plans.fraud.rules import FraudLabels
from cardhouse.plans.history.restatement import (
    RESTATEMENTS,
    backdated_restatement,
    apply_restatement,
)
from cardhouse.plans.loading.dimensions import EXTRACTED_DIMENSIONS
from cardhouse.plans.loading.startup import import_existing_tables
from cardhouse.sources.dataset import Dataset
from tests.support.awkward_bank import WATERMARK
from tests.support.nightly_by_hand import deduplicate_and_drop_conflicts
from tests.support.rows import assert_rows, read_tables, collect_rows, write_tables
from tests.support.rules_by_hand import (
    find_all_hits,
    earliest_entries,
    group_rows,
    index_dimensions,
    enrich_with_cardholder,
)

LABEL_COLUMNS = ("trans_id", "event_type")


def compute_expected_corrections(inputs):
    stored, corrections = index_dimensions(inputs), {}
    for dimension in EXTRACTED_DIMENSIONS:
        corrections[dimension.table] = {}
        source_rows = (
            dict(zip(dimension.table.columns, row.values()))
            for row in inputs[dimension.source]
        )
        parent = dimension.parent and dimension.parent.table
        for row in deduplicate_and_drop_conflicts(source_rows, dimension.key):
            existing, changed_at = (
                stored[dimension.table].get(row[dimension.key]),
                row["update_dt"] or row["create_dt"],
            )
            has_changed = existing is None or any(
                existing[name] != row[name] for name in dimension.tracked
            )
            has_parent = not parent or row[dimension.parent_column] in {
                None,
                *stored[parent],
                *corrections[parent],
            }
            if has_changed and has_parent and changed_at and changed_at <= WATERMARK:
                corrections[dimension.table][row[dimension.key]] = row | {
                    "valid_from": changed_at.date()
                }
    return corrections


def get_dimensions_as_of(day, inputs, corrections):
    def get_precedence(version):
        earliest_end_priority = -version["effective_to"].toordinal()
        return (
            earliest_end_priority,
            version["update_dt"] or datetime.min,
            version["account_num"] or "",
        )

    versions = group_rows(
        (row for row in inputs[T.DIM_CARDS_HIST] if row["effective_to"] >= day),
        "card_num",
    )
    dimensions = index_dimensions(inputs) | {
        T.DIM_CARDS: {
            card: max(history, key=get_precedence) for card, history in versions.items()
        }
    }
    for table, rows in corrections.items():
        effective_rows = {
            key: row for key, row in rows.items() if row["valid_from"] <= day
        }
        dimensions[table] = rows | dimensions[table] | effective_rows
    return dimensions


def compute_expected_labels(inputs, get_dimensions):
    blacklist, rows = earliest_entries(inputs[T.BLACKLIST_FEED]), []
    dated_rows = (
        row | {"day": row["trans_date"].date()}
        for row in inputs[T.FACT_TRANSACTIONS]
        if row["trans_date"]
    )
    for day, transactions in group_rows(dated_rows, "day").items():
        dimensions = get_dimensions(day)
        rows += [
            enrich_with_cardholder(row, dimensions, blacklist) | {"event_type": None}
            for row in transactions
        ]
    return {row["trans_id"]: row for row in rows + find_all_hits(rows)}


def find_affected_cards(inputs, corrections):
    """Return the cards ever linked to a corrected record, plus all other cards of the same clients."""
    accounts = group_rows(
        [*inputs[T.DIM_ACCOUNTS], *corrections[T.DIM_ACCOUNTS].values()], "account_num"
    )
    links = [
        {
            T.DIM_CARDS: card["card_num"],
            T.DIM_ACCOUNTS: card["account_num"],
            T.DIM_CLIENTS: account.get("client"),
        }
        for card in [*inputs[T.DIM_CARDS_HIST], *corrections[T.DIM_CARDS].values()]
        for account in accounts.get(card["account_num"], [{}])
    ]
    affected_links = [
        link
        for link in links
        if any(key in corrections[table] for table, key in link.items())
    ]
    clients = {link[T.DIM_CLIENTS] for link in affected_links} - {None}
    return {
        link[T.DIM_CARDS]
        for link in links
        if link in affected_links or link[T.DIM_CLIENTS] in clients
    }


@pytest.mark.usefixtures("either_size")
def test_restates_labels_changed_or_invalidated_by_corrections(
    spark, awkward, warehouse
):
    backfill_report(warehouse, Dataset(spark, awkward))
    inputs = read_tables(awkward)
    expected = []
    report = dict(collect_rows(warehouse.read(T.REP_FRAUD), *LABEL_COLUMNS))
    corrections = compute_expected_corrections(inputs)
    affected_cards = find_affected_cards(inputs, corrections)
    before = compute_expected_labels(
        inputs, lambda day: get_dimensions_as_of(day, inputs, {})
    )
    after = compute_expected_labels(
        inputs, lambda day: get_dimensions_as_of(day, inputs, corrections)
    )
    corrected_dims = {
        table: rows | corrections.get(table, {})
        for table, rows in index_dimensions(inputs).items()
    }
    current = compute_expected_labels(inputs, lambda _: corrected_dims)
    for key, row in after.items():
        old_label = report.get(key)
        new_label = row["event_type"]
        is_affected = before[key]["event_type"] != new_label or old_label not in (
            None,
            current[key]["event_type"],
        )
        if row["card_num"] in affected_cards and old_label != new_label and is_affected:
            change_type = (
                "added" if not old_label else "relabelled" if new_label else "withdrawn"
            )
            labels = {
                "change_type": change_type,
                "old_event_type": old_label,
                "new_event_type": new_label,
            }
            expected.append(
                row
                | labels
                | {"old_client": before[key]["client"], "new_client": row["client"]}
            )
            report[key] = new_label

    assert {row["change_type"] for row in expected} == {
        "added",
        "relabelled",
        "withdrawn",
    }
    assert_rows(backdated_restatement(spark, awkward, warehouse.root), expected)
    assert collect_rows(warehouse.read(T.REP_FRAUD), *LABEL_COLUMNS) == sorted(
        row for row in report.items() if row[1]
    )


def test_contract_end_correction_withdraws_rows_predating_card_reassignment(
    spark, tmp_path
):
    watermark = "2024-02-26"
    tables = {
        T.DIM_ACCOUNTS: [("old",), ("new", "2024-01-05")],
        T.SRC_ACCOUNTS: [("new", "2034-01-05", None, None, "2024-01-02")],
        T.DIM_CARDS: [("card", "new", None, watermark)],
        T.DIM_CARDS_HIST: [
            ("card", "old", None, None, "2024-01-20", False),
            ("card", "new", None, watermark, "9999-12-31", True),
        ],
        T.FACT_TRANSACTIONS: [
            (day, f"2024-01-{day} 08:00", "card") for day in ("10", "30")
        ],
    }
    restated_df = backdated_restatement(spark, write_tables(tmp_path, tables))
    assert collect_rows(restated_df, "trans_id", "change_type") == [
        ("10", "withdrawn"),
        ("30", "withdrawn"),
    ]


def test_apply_restatement_updates_history_and_report_idempotently(
    spark, warehouse, tmp_path
):
    watermark = "2024-02-26"
    tables = {
        T.DIM_CLIENTS: [
            {
                "client_id": "client",
                "passport_valid_to": "2024-01-05",
                "update_dt": watermark,
            }
        ],
        T.SRC_CLIENTS: [
            {
                "client_id": "client",
                "passport_valid_to": "2034-01-05",
                "update_dt": "2024-01-20 09:00",
            }
        ],
        T.DIM_ACCOUNTS: [("account", "2024-01-25", "client")],
        T.DIM_CARDS: [("card", "account", None, watermark)],
        T.DIM_CARDS_HIST: [("card", "account", None, watermark, "9999-12-31", True)],
        T.FACT_TRANSACTIONS: [
            (day, f"2024-01-{day} 08:00", "card") for day in ("19", "20", "30")
        ],
    }
    source = Dataset(spark, write_tables(tmp_path / "tables", tables))
    import_existing_tables(warehouse, source)
    backfill_report(warehouse, warehouse.snapshot())

    for _ in range(2):
        with warehouse.draft() as draft:
            apply_restatement(draft, warehouse.snapshot(), source)

    assert collect_rows(
        warehouse.read(T.DIM_CLIENTS_HIST),
        "passport_valid_to",
        "effective_to",
        "is_current",
    ) == [
        (date(2024, 1, 5), date(2024, 1, 19), False),
        (date(2034, 1, 5), date(9999, 12, 31), True),
    ]
    changes = collect_rows(warehouse.read(RESTATEMENTS), "trans_id", "change_type")
    assert changes == [("20", "withdrawn"), ("30", "relabelled")]
    report = collect_rows(warehouse.read(T.REP_FRAUD), "trans_id", "event_type")
    assert report == [
        ("19", FraudLabels.expired_passport),
        ("30", FraudLabels.ended_contract),
    ]
