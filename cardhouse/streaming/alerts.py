"""Streaming fraud detection, with the same rule code and results as the batch jobs.

A late transaction can trigger alerts on earlier ones or break a sequence, so alerts can be retracted as
well as added. A stream that reads its dimensions from a `Warehouse` picks up each nightly load.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardhouse.plans.fraud.cities import city_hits
from cardhouse.plans.fraud.documents import document_alerts
from cardhouse.plans.fraud.holders import sightings
from cardhouse.plans.fraud.probing import select_attempts, probe_hits
from cardhouse.plans.fraud.rules import DEFAULT_RULES, FraudRules
from cardhouse.plans.fraud.verdicts import (
    RULE_INPUT_COLUMNS,
    caught,
    build_rule_inputs,
    party,
    prefilter_candidates,
)
from cardhouse.sources.dataset import TableSource
from cardhouse.sources.warehouse import Draft
from cardhouse.streaming.lookups import with_cached_card_documents
from cardhouse.streaming.revision import IncrementalRecompute, changelog_table
from cardhouse.streaming.runner import Sink
from cardhouse.tables import (
    ALERT_COLUMNS,
    AMOUNT,
    TEXT,
    TIME,
    TRANSACTION_COLUMNS,
    Table,
    partition_by_day,
    partition_by_day_sorted,
)

DOCUMENT_ALERTS = Table("document_alerts", ALERT_COLUMNS, partition_by_day("event_dt"))

CLIENT_LOCATIONS = Table(
    "sightings",
    {"trans_id": TEXT, "client": TEXT, "trans_date": TIME, "city": TEXT},
    partition_by_day_sorted("trans_date"),
)
CITY_ALERTS = changelog_table(
    "city_alerts",
    {"trans_id": TEXT, "client": TEXT, "event_dt": TIME, "city": TEXT},
    "event_dt",
)

ATTEMPTS = Table(
    "attempts",
    {
        "trans_id": TEXT,
        "card_num": TEXT,
        "trans_date": TIME,
        "amt": AMOUNT,
        "oper_result": TEXT,
    },
    partition_by_day_sorted("trans_date"),
)
PROBE_ALERTS = changelog_table(
    "probe_alerts",
    {
        "trans_id": TEXT,
        "card_num": TEXT,
        "event_dt": TIME,
        "amt": AMOUNT,
        "first_trans_id": TEXT,
        "first_amt": AMOUNT,
    },
    "event_dt",
)

RULE_INPUTS = Table(
    "evidence",
    {name: TRANSACTION_COLUMNS[name] for name in RULE_INPUT_COLUMNS}
    | {
        "client": TEXT,
        "city": TEXT,
        "document_fault": TEXT,
        "passport": TEXT,
        "party": TEXT,
    },
    partition_by_day_sorted("trans_date"),
)
LIVE_REPORT = changelog_table(
    "rep_fraud_live",
    {
        "trans_id": TEXT,
        "event_dt": TIME,
        "passport": TEXT,
        "event_type": TEXT,
        "party": TEXT,
    },
    "event_dt",
)


def watch_documents(
    transactions: DataFrame,
    tables: TableSource,
    sink: Sink,
    rules: FraudRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append to `DOCUMENT_ALERTS`. Transactions are evaluated independently, so alerts never need recomputing."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(
            DOCUMENT_ALERTS,
            document_alerts(batch_df, with_cached_card_documents(draft, tables), rules),
        )

    return sink.start(
        DOCUMENT_ALERTS,
        transactions.select("trans_id", "trans_date", "card_num"),
        process_batch,
    )


def watch_cities(
    transactions: DataFrame,
    tables: TableSource,
    sink: Sink,
    rules: FraudRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain `CITY_ALERTS`, retroactively flagging earlier transactions when new ones make them match the rule."""
    recompute = IncrementalRecompute(
        CLIENT_LOCATIONS,
        CITY_ALERTS,
        "client",
        rules.city_window,
        lambda df: _to_events(city_hits(df, rules)),
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        recompute.apply(
            draft, sightings(batch_df, with_cached_card_documents(draft, tables))
        )

    return sink.start(
        CITY_ALERTS,
        transactions.select("trans_id", "trans_date", "card_num", "terminal"),
        process_batch,
    )


def start_probe_alert_stream(
    transactions: DataFrame, sink: Sink, rules: FraudRules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain `PROBE_ALERTS`, retracting an alert when a late attempt breaks its sequence."""
    recompute = IncrementalRecompute(
        ATTEMPTS,
        PROBE_ALERTS,
        "card_num",
        rules.probe_window,
        lambda df: _to_events(probe_hits(df, rules)),
    )
    return sink.start(PROBE_ALERTS, select_attempts(transactions), recompute.apply)


def keep_report(
    transactions: DataFrame,
    tables: TableSource,
    sink: Sink,
    rules: FraudRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain `LIVE_REPORT`: one row per flagged transaction, labeled with the first of the three rules it matches."""
    recompute = IncrementalRecompute(
        RULE_INPUTS,
        LIVE_REPORT,
        "party",
        rules.reach,
        lambda df: _to_events(caught(prefilter_candidates(df, rules), rules)),
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        rule_inputs = build_rule_inputs(
            batch_df,
            with_cached_card_documents(draft, tables),
            rules,
            kept=["passport"],
        )
        recompute.apply(draft, rule_inputs.withColumn("party", party()))

    return sink.start(
        LIVE_REPORT, transactions.select(*TRANSACTION_COLUMNS), process_batch
    )


def _to_events(transactions: DataFrame) -> DataFrame:
    return transactions.withColumnRenamed("trans_date", "event_dt")
