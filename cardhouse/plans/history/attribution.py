"""Join transactions to the dimension versions in effect on the transaction date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.functions.feed_text import parse_time
from cardhouse.operators.as_of import join_as_of
from cardhouse.operators.joins import join_dimension, union_all
from cardhouse.operators.scd import OPEN_END_DATE, as_current_versions
from cardhouse.plans.fraud.cities import city_hits
from cardhouse.plans.fraud.holders import get_card_owners, with_city
from cardhouse.plans.fraud.rules import DEFAULT_RULES, FraudRules
from cardhouse.plans.history.versions import get_card_periods
from cardhouse.plans.quality.deliveries import get_terminal_snapshots
from cardhouse.sources.dataset import TableSource, open_tables


def transactions_owner_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Return each transaction with its card's account and client, both current and as of the transaction date."""
    tables = open_tables(spark, location)
    # An open-ended placeholder version gives every card a period for every date, so one join returns both owners.
    history = union_all(
        [
            tables.read(T.DIM_CARDS_HIST),
            as_current_versions(tables.read(T.DIM_CARDS).select("card_num")),
        ]
    )
    current_owners = get_card_owners(tables).selectExpr(
        "card_num", "account_num AS account_now", "client AS client_now"
    )
    owner_periods = join_dimension(
        _get_owner_periods(history, tables), current_owners, "card_num"
    )
    transactions = tables.read(T.FACT_TRANSACTIONS).withColumn(
        "made", F.coalesce("trans_date", F.lit(OPEN_END_DATE))
    )
    enriched = join_as_of(
        transactions, owner_periods, ["card_num"], "made", spread_by="trans_id"
    ).selectExpr(
        "trans_id",
        "IF(trans_date IS NULL, NULL, account_num) AS account_then",
        "IF(trans_date IS NULL, NULL, client) AS client_then",
        "account_now",
        "client_now",
    )
    return enriched.withColumn(
        "client_changed", F.expr("coalesce(client_then != client_now, false)")
    )


def rule_multi_city_as_of(
    spark: SparkSession, location: str, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Apply the multi-city rule using cardholders as of the transaction date, so later reassignments raise no alerts."""
    tables = open_tables(spark, location)
    transactions = with_city(tables.read(T.FACT_TRANSACTIONS), tables)
    owner_periods = _get_owner_periods(tables.read(T.DIM_CARDS_HIST), tables).drop(
        "account_num"
    )
    enriched = join_as_of(
        transactions, owner_periods, ["card_num"], "trans_date", spread_by="trans_id"
    )
    rule_inputs = enriched.where("client IS NOT NULL").select(
        "trans_id", "client", "trans_date", "city"
    )
    return city_hits(rule_inputs, rules).withColumnRenamed("trans_date", "event_dt")


def transactions_city_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Return each pending transaction with the city from its terminal's latest snapshot as of the transaction date.

    Before a terminal's first snapshot, `snapshot_date` is null and the city comes from the stored dimension.
    """
    tables = open_tables(spark, location)
    feed = tables.read(T.TXN_FEED).select(
        F.col("transaction_id").alias("trans_id"),
        parse_time().alias("trans_date"),
        "terminal",
    )
    snapshots = get_terminal_snapshots(tables).withColumnRenamed(
        "batch_date", "snapshot_date"
    )
    terminal_versions = snapshots.unionByName(
        tables.read(T.DIM_TERMINALS), allowMissingColumns=True
    )
    next_snapshot_date = F.lead("snapshot_date").over(
        Window.partitionBy("terminal_id").orderBy("snapshot_date")
    )
    periods = terminal_versions.select(
        F.col("terminal_id").alias("terminal"),
        F.col("snapshot_date").alias("effective_from"),
        F.date_sub(next_snapshot_date, 1).alias("effective_to"),
        "snapshot_date",
        "terminal_city",
    )
    transactions = feed.dropna(subset=["trans_id", "trans_date"]).distinct()
    return join_as_of(
        transactions, periods, ["terminal"], "trans_date", spread_by="trans_id"
    )


def _get_owner_periods(card_history: DataFrame, tables: TableSource) -> DataFrame:
    account_clients = tables.read(T.DIM_ACCOUNTS).select("account_num", "client")
    return join_dimension(
        get_card_periods(card_history), account_clients, "account_num"
    )
