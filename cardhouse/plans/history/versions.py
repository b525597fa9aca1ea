"""Query the card history by date. Versions store only their end date, and some are redundant."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.functions.comparisons import is_distinct_from
from cardhouse.operators.periods import (
    by_end,
    compact_periods,
    version_precedence,
    validity_periods,
)
from cardhouse.operators.scd import OPEN_END_DATE
from cardhouse.plans.defaults import RESTORE_DATE
from cardhouse.sources.dataset import open_tables
from cardhouse.sources.warehouse import Warehouse
from cardhouse.tables import COUNT, DATE, DIM_CARDS, DIM_CARDS_HIST, FLAG, TEXT, Table

COMPACT_CARDS_HIST = Table(
    "dim_cards_hist_compact",
    {
        "card_num": TEXT,
        "effective_to": DATE,
        "effective_from": DATE,
        "account_num": TEXT,
        "is_current": FLAG,
        "versions_merged": COUNT,
    },
)


def get_card_periods(history: DataFrame) -> DataFrame:
    return validity_periods(history, "card_num", ["account_num"])


def card_validity_periods(spark: SparkSession, location: str) -> DataFrame:
    """Return each card's versions as numbered validity periods without gaps or overlaps, for date range joins."""
    duration_days = F.when(
        F.col("effective_to") != OPEN_END_DATE,
        F.datediff("effective_to", "effective_from") + 1,
    )
    return get_card_periods(open_tables(spark, location).read(DIM_CARDS_HIST)).select(
        "card_num",
        "effective_to",
        "effective_from",
        F.row_number().over(by_end("card_num")).alias("version_no"),
        "account_num",
        duration_days.alias("days_in_force"),
    )


def cards_as_of_date(
    spark: SparkSession, location: str, as_of_date: date = RESTORE_DATE
) -> DataFrame:
    """Return the card dimension on `as_of_date`, with `moved` flagging cards whose current account differs."""
    tables = open_tables(spark, location)
    history = tables.read(DIM_CARDS_HIST).where(F.col("effective_to") >= as_of_date)
    version_priority = F.struct(
        -F.unix_date("effective_to"), version_precedence(history, ["account_num"])
    )
    return (
        history.groupBy("card_num")
        .agg(
            F.max_by(F.struct("account_num", "effective_to"), version_priority).alias(
                "version"
            )
        )
        .join(
            tables.read(DIM_CARDS).selectExpr("card_num", "account_num AS account_now"),
            "card_num",
            "left",
        )
        .select(
            "card_num",
            "version.*",
            "account_now",
            is_distinct_from("version.account_num", "account_now").alias("moved"),
        )
    )


def cards_history_compaction(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge consecutive card versions with the same account and write the result to a new table in `output`."""
    history = open_tables(spark, location).read(DIM_CARDS_HIST)
    compacted = compact_periods(get_card_periods(history), "card_num", ["account_num"])
    warehouse = Warehouse.at_or_scratch(spark, output)
    with warehouse.draft() as draft:
        draft.replace(
            COMPACT_CARDS_HIST,
            compacted.withColumn("is_current", F.col("effective_to") == OPEN_END_DATE),
        )
    return warehouse.read(COMPACT_CARDS_HIST)
