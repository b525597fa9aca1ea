"""Tests comparing fraud alerts from out-of-order streams with a plain Python batch reference."""

from datetime import date
from functools import partial

import pytest

from cardhouse import tables as T
from cardhouse.functions.times import HOUR
from cardhouse.plans.fraud.rules import FraudLabels
from cardhouse.plans.fraud.verdicts import (
    caught,
    build_rule_inputs,
    prefilter_candidates,
)
from cardhouse.plans.loading.startup import import_existing_tables
from cardhouse.sources.dataset import Dataset
from cardhouse.sources.warehouse import Warehouse
from cardhouse.streaming import alerts
from cardhouse.streaming.blacklist import (
    BLACKLIST_ALERTS,
    PASSPORT_USES,
    match_blacklist,
)
from cardhouse.streaming.revision import AffectedTimeRanges
from tests.support import rules_by_hand as by_hand
from tests.support.plans import get_executed_plan
from tests.support.rows import (
    assert_rows,
    frame,
    collect_rows,
    collect_values,
    write_tables,
)
from tests.support.streams import split_into_thirds

FACTS = T.FACT_TRANSACTIONS


@pytest.fixture
def one_client(spark, tmp_path):
    """Return a source with one synthetic client, one card, and terminals in two cities."""
    tables = {
        T.DIM_CLIENTS: [{"client_id": "client", "passport_num": "00 00"}],
        T.DIM_ACCOUNTS: [("account", None, "client")],
        T.DIM_CARDS: [("card", "account")],
        T.DIM_TERMINALS: [("A", "POS", "Омск"), ("B", "POS", "Тверь")],
    }
    return Dataset(spark, write_tables(tmp_path / "tables", tables))


def payment(trans_id, day_and_time, amount="1", result="SUCCESS", terminal="A"):
    return (
        trans_id,
        f"2024-01-{day_and_time}",
        "card",
        "PAYMENT",
        amount,
        result,
        terminal,
    )


@pytest.mark.parametrize(
    ("job", "table", "hits"),
    [
        (alerts.watch_documents, alerts.DOCUMENT_ALERTS, by_hand.document_hits),
        (alerts.watch_cities, alerts.CITY_ALERTS, by_hand.city_hits),
        (
            lambda stream, _, sink: alerts.start_probe_alert_stream(stream, sink),
            alerts.PROBE_ALERTS,
            by_hand.probe_hits,
        ),
    ],
    ids=["documents", "cities", "probing"],
)
def test_single_rule_alerts_match_reference(
    spark, awkward, inputs, replay, sink, job, table, hits
):
    replay(
        {FACTS: split_into_thirds(inputs[FACTS])},
        lambda stream: job(stream, Dataset(spark, awkward), sink),
    )
    assert_rows(
        sink.warehouse.read(table), hits(by_hand.get_enriched_transactions(inputs))
    )


@pytest.mark.usefixtures("as_if_large")
def test_live_report_matches_reference(spark, awkward, inputs, replay, sink):
    replay(
        {FACTS: split_into_thirds(inputs[FACTS])},
        partial(alerts.keep_report, tables=Dataset(spark, awkward), sink=sink),
    )
    assert_rows(
        sink.warehouse.read(alerts.LIVE_REPORT).drop("party"),
        by_hand.find_all_hits(by_hand.get_enriched_transactions(inputs)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_batch_context_lookup_avoids_shuffle(spark):
    stored_df = frame(
        spark, FACTS, [payment("near", "03 10:00"), payment("far", "03 09:59")]
    )
    affected_ranges = AffectedTimeRanges(
        frame(spark, FACTS, [payment("new", "03 12:00")]), "card_num", "trans_date"
    )
    context_df = affected_ranges.near(stored_df, 2 * HOUR, "trans_date")
    assert collect_values(context_df, "trans_id") == [
        "near"
    ] and "Exchange" not in get_executed_plan(context_df)


@pytest.mark.usefixtures("as_if_large")
def test_prefilter_drops_irrelevant_rows_and_keeps_rule_context_across_midnight(
    spark, one_client
):
    rows = [
        payment("quiet", "01 12:00"),
        payment("here", "02 23:00"),
        payment("there", "03 00:00", terminal="B"),
    ]
    for day in ("05", "08"):
        rows += [
            payment(f"{day} {step}", f"{day} 23:5{step}", str(9 - step), "REJECT")
            for step in range(3)
        ]
    rows += [
        payment("probe", "06 00:10"),
        payment("break", "09 00:01", "50"),
        payment("broken", "09 00:10"),
    ]

    candidates_df = prefilter_candidates(
        build_rule_inputs(frame(spark, FACTS, rows), one_client)
    )

    assert collect_values(candidates_df, "trans_id") == sorted(
        row[0] for row in rows[1:]
    )
    assert collect_values(caught(candidates_df), "trans_id") == [
        "here",
        "probe",
        "there",
    ]


def test_late_rows_add_retract_and_relabel_alerts(one_client, steps, sink):
    batches = [
        [
            payment("1", "01 23:50", "4", "REJECT"),
            payment("3", "01 23:58", "2", "REJECT"),
            payment("4", "02 00:05"),
        ],
        [payment("2", "01 23:55", "3", "REJECT")],
        [payment("between", "01 23:59", result="TIMEOUT")],
        [payment("elsewhere", "02 01:05", terminal="B")],
    ]
    reports = [
        collect_rows(sink.warehouse.read(alerts.LIVE_REPORT), "trans_id", "event_type")
        for _ in steps(
            {FACTS: batches}, partial(alerts.keep_report, tables=one_client, sink=sink)
        )
    ]
    city_alerts = [
        ("4", FraudLabels.several_cities),
        ("elsewhere", FraudLabels.several_cities),
    ]
    assert reports == [[], [("4", FraudLabels.amount_probing)], [], city_alerts]


def test_unaffected_partitions_are_not_rewritten_or_dropped(one_client, steps, sink):
    time_pairs = [(f"{day:02} 23:59", f"{day + 1:02} 00:01") for day in (2, 3, 4, 10)]
    cross_city_rows = [
        payment(time, time, terminal=terminal)
        for pair in time_pairs
        for time, terminal in zip(pair, "AB")
    ]
    batches = [
        cross_city_rows,
        [payment("before", "01 12:00"), payment("after", "20 12:00")],
    ]
    before, after = (
        set(sink.warehouse.snapshot().folders(alerts.CITY_ALERTS))
        for _ in steps(
            {FACTS: batches}, partial(alerts.watch_cities, tables=one_client, sink=sink)
        )
    )

    assert before == after
    assert collect_values(sink.warehouse.read(alerts.CITY_ALERTS), "trans_id") == [
        row[0] for row in cross_city_rows
    ]


def test_midday_row_scans_only_its_time_range_and_appends_only_new_alerts(
    one_client, steps, sink, scans
):
    daily_rows = [
        payment(f"{day}{terminal}", f"0{day} 11:30", terminal=terminal)
        for day in "12345"
        for terminal in "AB"
    ]
    batches = {FACTS: [daily_rows, [payment("new", "03 12:00")]]}
    batch_steps = steps(
        batches, partial(alerts.watch_cities, tables=one_client, sink=sink)
    )
    next(batch_steps)
    before = set(sink.warehouse.snapshot().folders(alerts.CITY_ALERTS))
    scans.clear()
    next(batch_steps)

    after = set(sink.warehouse.snapshot().folders(alerts.CITY_ALERTS))
    assert scans[alerts.CLIENT_LOCATIONS] == scans[alerts.CITY_ALERTS] == {"2024-01-03"}
    assert before < after
    assert collect_values(
        sink.warehouse.snapshot().scan(alerts.CITY_ALERTS, list(after - before)),
        "trans_id",
    ) == ["new"]
    locations_df = sink.warehouse.read(alerts.CLIENT_LOCATIONS)
    context_df = AffectedTimeRanges(
        locations_df.where("trans_id = 'new'"), "client", "trans_date"
    ).near(locations_df, 2 * HOUR, "trans_date")
    assert "GreaterThanOrEqual(trans_date,2024-01-03T10:00)" in get_executed_plan(
        context_df
    )


def test_stream_picks_up_dimension_updates(spark, one_client, steps, sink, tmp_path):
    dimensions = Warehouse(spark, str(tmp_path / "dimensions"))
    import_existing_tables(dimensions, one_client)
    batches = {FACTS: [[payment(trans_id, "09 12:00")] for trans_id in "12"]}
    for _ in steps(
        batches, partial(alerts.watch_documents, tables=dimensions, sink=sink)
    ):
        with dimensions.draft() as draft:
            draft.replace(
                T.DIM_ACCOUNTS,
                frame(spark, T.DIM_ACCOUNTS, [("account", "2024-01-01", "client")]),
            )

    assert collect_values(sink.warehouse.read(alerts.DOCUMENT_ALERTS), "trans_id") == [
        "2"
    ]


def test_backdated_blacklist_entry_scans_only_its_passport_bucket(
    spark, awkward, inputs, steps, sink, scans
):
    batches = {
        FACTS: [inputs[FACTS]],
        T.BLACKLIST_FEED: [[], [("00 00", "2020-01-01")]],
    }
    bucket_counts = [
        len(scans.pop(PASSPORT_USES))
        for _ in steps(
            batches, partial(match_blacklist, tables=Dataset(spark, awkward), sink=sink)
        )
    ]
    assert bucket_counts[0] > bucket_counts[1] and bucket_counts[1] <= 1


def test_blacklist_alerts_match_reference(spark, awkward, inputs, replay, sink):
    batches = {
        table: split_into_thirds(inputs[table]) for table in (FACTS, T.BLACKLIST_FEED)
    }
    replay(batches, partial(match_blacklist, tables=Dataset(spark, awkward), sink=sink))

    hits = by_hand.document_hits(by_hand.get_enriched_transactions(inputs))
    expected = (
        hit for hit in hits if hit["event_type"] == FraudLabels.blocked_passport
    )
    assert_rows(sink.warehouse.read(BLACKLIST_ALERTS), expected)


def test_earlier_blacklist_entry_updates_entry_dates_and_adds_alerts(
    one_client, steps, sink
):
    batches = {
        FACTS: [[payment("1", "05 00:00"), payment("2", "09 00:00")]],
        T.BLACKLIST_FEED: [
            [],
            *([("00 00", f"2024-01-{day}")] for day in ("09", "05", "07")),
        ],
    }
    states = [
        collect_rows(sink.warehouse.read(BLACKLIST_ALERTS), "trans_id", "entry_dt")
        for _ in steps(batches, partial(match_blacklist, tables=one_client, sink=sink))
    ]
    backdated_alerts = [("1", date(2024, 1, 5)), ("2", date(2024, 1, 5))]
    assert states == [[], [("2", date(2024, 1, 9))], backdated_alerts, backdated_alerts]
