"""Document rule: a transaction is made with a blocked passport, an expired passport or an expired contract.

Dates are compared as midnight timestamps, so a document counts as expired after 00:00:00 on its last valid day.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.functions.comparisons import first_matching_label
from cardhouse.functions.feed_text import parse_time
from cardhouse.functions.times import midnight, moment
from cardhouse.operators.joins import join_dimension, join_summary, union_all
from cardhouse.operators.skew import SaltingStrategy
from cardhouse.plans.defaults import BATCH_DATE
from cardhouse.plans.fraud.holders import card_documents, card_holders, join_cards
from cardhouse.plans.fraud.rules import DEFAULT_RULES, FraudRules
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.sizes import is_broadcastable
from cardhouse.sources.dataset import TableSource, open_tables
from cardhouse.sources.feed_tables import read_blacklist_feed, read_transaction_feed


def document_fault(rules: FraudRules = DEFAULT_RULES) -> Column:
    """Return the label of the first violation for a transaction joined to `card_documents`, or null if none."""
    return first_matching_label(
        {
            rules.labels.blocked_passport: F.expr("trans_date >= blocked_from"),
            rules.labels.expired_passport: F.expr("trans_date > passport_valid_to"),
            rules.labels.ended_contract: F.expr("trans_date > valid_to"),
        }
    )


def document_alerts(
    transactions: DataFrame, tables: TableSource, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Return one alert per transaction with a document violation."""
    cards = card_documents(tables).fillna({"fio": ""})
    if not is_broadcastable(cards):
        # Few cards have a violation as of the latest transaction, so filtering may allow a broadcast join.
        max_ts = transactions.agg(F.max("trans_date")).first()[0] or datetime.min
        cards = materialize(
            cards.where(
                F.least("blocked_from", "passport_valid_to", "valid_to")
                <= moment(max_ts)
            )
        )
    enriched = join_cards(transactions, cards, "inner")
    alerts = enriched.withColumns(
        {"event_dt": F.col("trans_date"), "event_type": document_fault(rules)}
    )
    return alerts.where("event_type IS NOT NULL").select(*T.ALERT_COLUMNS)


def rule_documents(
    spark: SparkSession, location: str, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """All stored transactions made with a blocked or expired passport or on an ended contract."""
    tables = open_tables(spark, location)
    return document_alerts(tables.read(T.FACT_TRANSACTIONS), tables, rules)


def late_rows_recheck(spark: SparkSession, location: str) -> DataFrame:
    """Apply the document rule to records that arrived after their transaction date, which the nightly run skips."""
    tables = open_tables(spark, location)
    feed = read_transaction_feed(tables)
    late_records = (
        feed.withColumn("trans_date", parse_time())
        .where("transaction_id IS NOT NULL AND trans_date < batch_date")
        .groupBy("transaction_id", "trans_date", "card_num")
        .agg(F.min("batch_date").alias("file_date"))
    )
    return (
        join_dimension(
            late_records,
            card_documents(tables),
            "card_num",
            "inner",
            SaltingStrategy(feed, "transaction_id", ["card_num"]),
        )
        .withColumn("event_type", document_fault())
        .where("event_type IS NOT NULL")
        .selectExpr(
            "transaction_id AS trans_id",
            "trans_date AS event_dt",
            "card_num",
            "event_type",
            "file_date",
            "datediff(file_date, CAST(trans_date AS DATE)) AS days_late",
        )
    )


def blacklist_lookback(
    spark: SparkSession, location: str, since: date = BATCH_DATE
) -> DataFrame:
    """Return transactions made between a blacklist entry's effective date and its first delivery.

    Only passports first delivered on or after `since` are checked.
    """
    tables = open_tables(spark, location)
    new_entries = (
        read_blacklist_feed(tables)
        .where("entry_dt IS NOT NULL")
        .groupBy(F.col("passport_num").alias("passport"))
        .agg(
            F.min("entry_dt").alias("entry_dt"),
            F.min("batch_date").alias("first_file_date"),
        )
        .where(F.col("first_file_date") >= since)
    )
    cards = join_summary(card_holders(tables), new_entries, "passport", "inner")
    # Materialize the few affected cards to get their actual size, which usually avoids shuffling the fact table.
    cards = materialize(cards.select("card_num", "client", *new_entries.columns))
    return (
        join_cards(tables.read(T.FACT_TRANSACTIONS), cards, "inner")
        .where("trans_date >= entry_dt AND trans_date < first_file_date")
        .select(
            "trans_id",
            "trans_date",
            "amt",
            "client",
            "passport",
            "entry_dt",
            "first_file_date",
        )
    )


def expiring_documents(
    spark: SparkSession, location: str, day: date = BATCH_DATE, days: int = 30
) -> DataFrame:
    """Return passports and contracts that expire within `days` days after `day`.

    Each row includes the card transaction count for the same number of days before `day`.
    """
    tables = open_tables(spark, location)
    period = timedelta(days=days)

    def expires_soon(column: str) -> Column:
        return F.col(column).between(day, day + period)

    clients = tables.read(T.DIM_CLIENTS).withColumnRenamed("client_id", "client")
    passports = clients.where(expires_soon("passport_valid_to")).selectExpr(
        "'passport' AS document",
        "client AS business_key",
        "client",
        "phone",
        "passport_valid_to AS valid_to",
    )
    contracts = (
        tables.read(T.DIM_ACCOUNTS)
        .where(expires_soon("valid_to"))
        .join(clients.select("client", "phone"), "client", "left")
        .selectExpr(
            "'contract' AS document",
            "account_num AS business_key",
            "client",
            "phone",
            "valid_to",
        )
    )
    trans_date = F.col("trans_date")
    usage_by_card = (
        tables.read(T.FACT_TRANSACTIONS)
        .where(
            (trans_date >= moment(midnight(day - period)))
            & (trans_date < moment(midnight(day)))
        )
        .groupBy("card_num")
        .count()
    )
    cards = card_holders(tables).where(
        expires_soon("passport_valid_to") | expires_soon("valid_to")
    )
    usage_by_document = (
        join_dimension(usage_by_card, cards, "card_num", "inner")
        .selectExpr(
            "stack(2, 'passport', client, 'contract', account_num) AS (document, business_key)",
            "count",
        )
        .groupBy("document", "business_key")
        .agg(F.sum("count").alias("recent_count"))
    )
    expiring = union_all([passports, contracts]).withColumn(
        "days_left", F.datediff("valid_to", F.lit(day))
    )
    return expiring.join(
        usage_by_document, ["document", "business_key"], "left"
    ).fillna({"recent_count": 0})
