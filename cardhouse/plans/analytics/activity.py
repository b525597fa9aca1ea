"""Transaction activity metrics by card, location and client."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardhouse.functions.operations import (
    amount_if,
    is_debit,
    is_reject,
    is_success,
    sum_amounts,
)
from cardhouse.functions.times import DAY, HOUR, month_start
from cardhouse.operators.joins import join_dimension
from cardhouse.operators.sliding import TrailingWindow, trailing_measures
from cardhouse.plans.fraud.holders import get_card_clients, build_timeline, with_city
from cardhouse.runtime.scratch import materialize
from cardhouse.sources.dataset import open_tables
from cardhouse.tables import DIM_TERMINALS, FACT_TRANSACTIONS, TOTAL


def card_velocity(spark: SparkSession, location: str) -> DataFrame:
    """Compute trailing 1-hour and 24-hour card activity for each transaction, including the transaction itself."""
    transactions = (
        open_tables(spark, location)
        .read(FACT_TRANSACTIONS)
        .dropna(subset=["card_num", "trans_date"])
    )
    events = transactions.withColumns(
        {"one": F.lit(1), "rejected": is_reject().cast("int"), "spent": _spend_amount()}
    )
    measures = trailing_measures(
        build_timeline(events, "card_num"),
        ["trans_id"],
        sums={
            "count_1h": TrailingWindow("one", HOUR),
            "rejects_1h": TrailingWindow("rejected", HOUR),
            "count_24h": TrailingWindow("one", DAY),
            "spent_24h": TrailingWindow("spent", DAY),
        },
        distinct={"terminals_24h": TrailingWindow("terminal", DAY)},
    )
    counts = (
        F.col(name).cast("bigint")
        for name in ("count_1h", "rejects_1h", "count_24h", "terminals_24h")
    )
    return measures.select(
        "trans_id", "card_num", *counts, F.col("spent_24h").cast(TOTAL)
    )


def turnover_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up totals by month, city, terminal type and operation type. `depth` counts a row's grouping columns."""
    tables = open_tables(spark, location)
    levels = ("month_start", "terminal_city", "terminal_type", "oper_type")
    terminals = tables.read(DIM_TERMINALS).selectExpr(
        "terminal_id AS terminal", "terminal_city", "terminal_type"
    )
    # Pre-aggregate by card, because the rollup expands each input row into five.
    return (
        join_dimension(
            tables.read(FACT_TRANSACTIONS), terminals, "terminal", spread_by="trans_id"
        )
        .withColumn("month_start", month_start("trans_date"))
        .groupBy(*levels, "card_num")
        .agg(*_transaction_counts(), F.sum(amount_if(is_success())).alias("turnover"))
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            *_rollup_card_counts(),
            _sum_amount_column("turnover")
        )
        .select(
            "depth", *levels, "trans_count", "reject_count", "card_count", "turnover"
        )
    )


def client_monthly_activity(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate monthly client activity across cards, with the most used city and month-over-month spend change."""
    tables = open_tables(spark, location)
    # Track the month's active days in a bitmask, which can be re-aggregated, unlike a distinct count.
    day_bitmask = F.expr("bit_or(shiftleft(1L, day(trans_date))) AS days")
    by_card = (
        with_city(
            tables.read(FACT_TRANSACTIONS).where("trans_date IS NOT NULL"), tables
        )
        .groupBy("card_num", month_start("trans_date").alias("month_start"), "city")
        .agg(*_transaction_counts(), day_bitmask, F.sum(_spend_amount()).alias("spent"))
    )
    by_card = materialize(
        join_dimension(by_card, get_card_clients(tables), "card_num").where(
            "client IS NOT NULL"
        )
    )
    group_cols = ["client", "month_start"]
    totals = by_card.groupBy(group_cols).agg(
        *_rollup_card_counts(),
        F.bit_count(F.bit_or("days")).alias("active_days"),
        _sum_amount_column("spent")
    )
    main_cities = (
        by_card.where("city IS NOT NULL")
        .groupBy(*group_cols, "city")
        .agg(F.sum("trans_count").alias("visits"))
        .groupBy(group_cols)
        .agg(F.min(F.struct(-F.col("visits"), "city"))["city"].alias("main_city"))
    )
    by_month = Window.partitionBy("client").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(by_month) == F.add_months(
        "month_start", -1
    )
    spent_change = F.when(
        is_consecutive_month, F.col("spent") - F.lag("spent").over(by_month)
    )
    return totals.join(main_cities, group_cols, "left").withColumn(
        "spent_change", spent_change.cast(TOTAL)
    )


def _spend_amount() -> Column:
    return amount_if(is_success() & is_debit())


def _transaction_counts() -> list[Column]:
    return [
        F.count("*").alias("trans_count"),
        F.count_if(is_reject()).alias("reject_count"),
    ]


def _rollup_card_counts() -> list[Column]:
    """Return aggregates that sum the per-card `_transaction_counts` and count distinct cards."""
    sums = [F.sum(name).alias(name) for name in ("trans_count", "reject_count")]
    return [*sums, F.count_distinct("card_num").alias("card_count")]


def _sum_amount_column(column: str) -> Column:
    return sum_amounts(column).alias(column)
