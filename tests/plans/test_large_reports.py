"""Tests for the fraud report's prefiltering on large tables. All cards and transactions are synthetic."""

from datetime import date, datetime

import pytest

from cardhouse import tables as T
from cardhouse.plans.fraud import holders, report
from cardhouse.plans.fraud.verdicts import caught
from tests.support.rows import frame, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

DAYS = [date(2024, 3, 1), date(2024, 3, 2)]


@pytest.fixture
def bank(spark, warehouse):
    transactions = [
        ("1", "hasty", "north"),
        ("2", "hasty", "south"),
        ("3", "calm", "north"),
    ]
    rows_by_table = {
        T.DIM_CARDS: [(card, card) for card in ("hasty", "calm", "idle")],
        T.DIM_ACCOUNTS: [(card, None, card) for card in ("hasty", "calm", "idle")],
        T.DIM_TERMINALS: [(city, "POS", city) for city in ("north", "south")],
        T.FACT_TRANSACTIONS: [
            {
                "trans_id": key,
                "trans_date": datetime(2024, 3, 1, 12),
                "card_num": card,
                "terminal": terminal,
            }
            for key, card, terminal in transactions
        ],
    }
    with warehouse.draft() as draft:
        draft.create(*T.CORE_TABLES)
        for table, rows in rows_by_table.items():
            draft.replace(table, frame(spark, table, rows))
    return warehouse.snapshot()


@pytest.mark.parametrize("days", [DAYS[:1], DAYS])
def test_fraud_rules_evaluate_only_candidate_transactions(bank, days, monkeypatch):
    evaluated_rows = []

    def rules_spy(candidates_df, *args, **kwargs):
        evaluated_rows.extend(collect_rows(candidates_df, "trans_id"))
        return caught(candidates_df, *args, **kwargs)

    monkeypatch.setattr(report, "caught", rules_spy)

    assert collect_rows(report.report_rows(bank, days), "trans_id", "report_dt") == [
        ("1", DAYS[0]),
        ("2", DAYS[0]),
    ]
    assert evaluated_rows == [("1",), ("2",)]


def test_prefilter_excludes_cards_without_transactions(bank):
    prefiltered = holders.prefilter_cards(bank.read(T.FACT_TRANSACTIONS), bank)

    assert collect_rows(holders.card_documents(prefiltered), "card_num", "client") == [
        ("calm", "calm"),
        ("hasty", "hasty"),
    ]
