"""Boundary tests for the three fraud rules and the resulting report. All cardholder data is synthetic."""

from datetime import date, datetime, timedelta

import pytest

from cardhouse import tables as T
from cardhouse.functions.times import DAY, HOUR, MINUTE
from cardhouse.plans.fraud.holders import card_holders, with_cached_holders
from cardhouse.plans.fraud.report import backfill_report, fraud_report_day, report_rows
from cardhouse.plans.fraud.rules import FraudLabels, FraudRules
from cardhouse.sources.dataset import Dataset
from tests.support.rows import (
    assert_rows,
    frame,
    read_tables,
    collect_rows,
    write_tables,
)
from tests.support.rules_by_hand import (
    coalesce_hits,
    get_enriched_transactions,
    find_hits_for_day,
)

TODAY = date(2021, 3, 2)
MIDNIGHT = datetime(2021, 3, 2)
TICK = timedelta(microseconds=1)
BLOCKED = "Заблокированный паспорт"
EXPIRED = "Просроченный паспорт"
ENDED = "Недействующий договор"
CITIES = "Совершение операций в разных городах за короткое время"
PROBING = "Попытка подбора суммы"


def made(offset=timedelta(0), expect=None, **fields):
    """Build a transaction at `offset` from `MIDNIGHT`, with its expected fraud label."""
    defaults = {"oper_type": "PAYMENT", "oper_result": "SUCCESS", "amt": "100"}
    return defaults | fields | {"trans_date": MIDNIGHT + offset, "expect": expect}


def rejects(*amounts, start=HOUR):
    return [
        made(start + MINUTE * step, oper_result="REJECT", amt=amount)
        for step, amount in enumerate(amounts)
    ]


# Each case defines one client as (document dates, transactions).
CASES = {
    "blocked from the entry day's midnight": (
        {"blocked": TODAY},
        [made(expect=BLOCKED)],
    ),
    "blocked only tomorrow": ({"blocked": TODAY + DAY}, [made(DAY - TICK)]),
    "blocked comes before expired": (
        {"blocked": TODAY, "passport": TODAY - DAY},
        [made(expect=BLOCKED)],
    ),
    "expired comes before ended": (
        {"passport": TODAY - DAY, "contract": TODAY - DAY},
        [made(expect=EXPIRED)],
    ),
    "a passport's last day": ({"passport": TODAY}, [made(), made(TICK, EXPIRED)]),
    "a contract's last day": ({"contract": TODAY}, [made(), made(TICK, ENDED)]),
    "documents of other days": (
        {"contract": TODAY - 9 * DAY},
        [made(-TICK), made(DAY)],
    ),
    "cities an hour apart": (
        {},
        [
            made(HOUR, CITIES, terminal="A"),
            made(2 * HOUR, CITIES, terminal="B", card=2),
        ],
    ),
    "cities just over an hour apart": (
        {},
        [made(HOUR, terminal="A"), made(2 * HOUR + TICK, terminal="B")],
    ),
    "cities across midnight": (
        {},
        [made(-HOUR, CITIES, terminal="A"), made(expect=CITIES, terminal="B")],
    ),
    "cities before the last hour": (
        {},
        [made(-HOUR - TICK, terminal="A"), made(-HOUR, terminal="B")],
    ),
    "cities up to next midnight": (
        {},
        [made(DAY - TICK, CITIES, terminal="A"), made(DAY, CITIES, terminal="B")],
    ),
    "no city is not a city": ({}, [made(terminal="A"), made(terminal="web")]),
    "no city before two cities": (
        {},
        [
            made(expect=CITIES),
            made(MINUTE, CITIES, terminal="A"),
            made(HOUR, CITIES, terminal="B"),
        ],
    ),
    "the two hours are judged apart": (
        {},
        [made(terminal="A"), made(HOUR), made(2 * HOUR, terminal="B")],
    ),
    "documents come before cities": (
        {"contract": TODAY},
        [made(expect=CITIES, terminal="A"), made(MINUTE, ENDED, terminal="B")],
    ),
    "probing in twenty minutes": (
        {},
        [*rejects("400", "300", "200"), made(80 * MINUTE, PROBING)],
    ),
    "probing just too slow": (
        {},
        [*rejects("400", "300", "200"), made(80 * MINUTE + TICK)],
    ),
    "probing with equal amounts": (
        {},
        [*rejects("300", "300", "200"), made(70 * MINUTE)],
    ),
    "probing with a missing amount": (
        {},
        [*rejects("400", None, "200"), made(70 * MINUTE)],
    ),
    "probing with two rejects": ({}, [*rejects("300", "200"), made(70 * MINUTE)]),
    "probing ends on another card": (
        {},
        [*rejects("400", "300", "200"), made(70 * MINUTE, card=2)],
    ),
    "probing around a deposit": (
        {},
        [
            *rejects("400", "300", "200"),
            made(65 * MINUTE, oper_type="DEPOSIT"),
            made(70 * MINUTE, PROBING),
        ],
    ),
    "probing across midnight": (
        {},
        [*rejects("400", "300", "200", start=-20 * MINUTE), made(expect=PROBING)],
    ),
    "probing begun too early": (
        {},
        [*rejects("400", "300", "200", start=-21 * MINUTE), made(-5 * MINUTE)],
    ),
}


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    tables = {
        table: []
        for table in (*T.DIMENSION_TABLES, T.BLACKLIST_FEED, T.FACT_TRANSACTIONS)
    }
    tables[T.DIM_TERMINALS] = [
        ("A", "POS", "Омск"),
        ("B", "POS", "Тверь"),
        ("web", "WEB"),
    ]
    for name, (document_dates, transactions) in CASES.items():
        tables[T.DIM_CLIENTS].append(
            (
                name,
                "Тестов",
                None,
                "Тестович",
                None,
                name,
                document_dates.get("passport"),
                "+0",
            )
        )
        tables[T.DIM_ACCOUNTS].append((name, document_dates.get("contract"), name))
        tables[T.DIM_CARDS] += [(f"{name} {card}", name) for card in (1, 2)]
        tables[T.BLACKLIST_FEED].append(
            (name, document_dates.get("blocked"), "passport_blacklist.xlsx")
        )
        for index, fields in enumerate(transactions):
            keys = {
                "trans_id": f"{name}/{index}",
                "card_num": f"{name} {fields.get('card', 1)}",
            }
            tables[T.FACT_TRANSACTIONS].append(
                {column: fields.get(column) for column in T.TRANSACTION_COLUMNS} | keys
            )
    return write_tables(tmp_path_factory.mktemp("cases"), tables)


@pytest.fixture(scope="module")
def report(spark, cases):
    return {
        row.trans_id: row for row in fraud_report_day(spark, cases, TODAY).collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_assigns_expected_labels(report, name):
    expected = [transaction["expect"] for transaction in CASES[name][1]]
    reported = [report.get(f"{name}/{index}") for index in range(len(expected))]
    assert [row and row.event_type for row in reported] == expected


def test_report_row_includes_cardholder_and_run_date(report):
    name = "cities across midnight"
    assert report[f"{name}/0"][1:] == (
        MIDNIGHT - HOUR,
        name,
        "Тестов Тестович",
        "+0",
        CITIES,
        TODAY,
    )


def test_card_number_does_not_collide_with_client_id(spark, tmp_path):
    tables = {
        T.DIM_ACCOUNTS: [("account", None, "7")],
        T.DIM_CARDS: [("1", "account"), ("7", None)],
        T.DIM_TERMINALS: [("A", "POS", "Омск"), ("B", "POS", "Тверь")],
        T.FACT_TRANSACTIONS: [
            {
                "trans_id": card + terminal,
                "trans_date": MIDNIGHT,
                "card_num": card,
                "terminal": terminal,
            }
            for card in "17"
            for terminal in "AB"
        ],
    }
    report_df = report_rows(Dataset(spark, write_tables(tmp_path, tables)), [TODAY])
    assert collect_rows(report_df, "trans_id", "fio") == [("1A", ""), ("1B", "")]


def test_rerun_is_idempotent_and_next_day_preserves_labels(
    spark, cases, report, warehouse
):
    fraud_report_day(spark, cases, TODAY, warehouse.root)
    assert len(fraud_report_day(spark, cases, TODAY, warehouse.root).collect()) == len(
        report
    )

    next_report = fraud_report_day(spark, cases, TODAY + DAY, warehouse.root).collect()
    assert [row.trans_id for row in next_report if row != report.get(row.trans_id)] == [
        "documents of other days/1"
    ]


@pytest.mark.usefixtures("as_if_large")
def test_chunked_backfill_with_custom_rules_matches_daily_runs(
    spark, awkward, warehouse
):
    rules = FraudRules(
        30 * MINUTE,
        3,
        2 * HOUR,
        2,
        FraudLabels("blocked", "expired", "ended", "cities", "probing"),
    )
    rows = get_enriched_transactions(read_tables(awkward))
    days = sorted({row["trans_date"].date() for row in rows})
    expected = coalesce_hits(*(find_hits_for_day(rows, day, rules) for day in days))
    assert {"cities", "probing"} < {hit["event_type"] for hit in expected}

    backfill_report(warehouse, Dataset(spark, awkward), rules, days_per_step=8)
    assert_rows(warehouse.read(T.REP_FRAUD), expected)
    backfill_report(warehouse, Dataset(spark, awkward), rules)
    assert_rows(warehouse.read(T.REP_FRAUD), expected)


@pytest.mark.parametrize(
    "settings", [{"min_cities": 1}, {"probe_rejects": 0}, {"city_window": 2 * DAY}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        FraudRules(**settings)


@pytest.mark.usefixtures("as_if_large")
def test_large_cardholder_join_is_cached_until_dimensions_change(spark, warehouse):
    def get_holders_after(changes):
        with warehouse.draft() as draft:
            for table, records in changes.items():
                draft.replace(table, frame(spark, table, records))
            return card_holders(with_cached_holders(draft))

    initial_df = get_holders_after(
        {T.DIM_CARDS: [("card", "account")], T.DIM_ACCOUNTS: [("account", None, "old")]}
    )
    cached_df = get_holders_after({})
    updated_df = get_holders_after({T.DIM_ACCOUNTS: [("account", None, "new")]})

    assert set(initial_df.inputFiles()) == set(cached_df.inputFiles())
    assert not any("dim_" in path for path in cached_df.inputFiles())
    assert [
        collect_rows(df, "card_num", "client") for df in (cached_df, updated_df)
    ] == [[("card", "old")], [("card", "new")]]
