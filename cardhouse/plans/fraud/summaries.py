"""Aggregate fraud rule results over the full transaction history for rule tuning and investigation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardhouse.functions.comparisons import first_matching_label
from cardhouse.functions.operations import (
    amount_if,
    is_success,
    sum_amounts,
    review_counts,
)
from cardhouse.operators.joins import join_dimension, union_all
from cardhouse.plans.fraud.holders import client_detail_columns
from cardhouse.plans.fraud.rules import DEFAULT_RULES, FraudRules
from cardhouse.plans.fraud.verdicts import RULE_FLAG_COLUMNS, caught, build_rule_inputs
from cardhouse.sources.dataset import TableSource, open_tables
from cardhouse.tables import DIM_CLIENTS, DIM_TERMINALS, FACT_TRANSACTIONS


def rule_overlap(
    spark: SparkSession, location: str, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Count transactions and review outcomes per rule combination, showing overlap that first-match reporting hides."""
    tables = open_tables(spark, location)
    measures = [
        F.count("*").alias("trans_count"),
        *review_counts(),
        sum_amounts("amt").alias("amount_sum"),
    ]
    hit_totals = (
        _get_rule_hits(tables, rules, "fraud_label")
        .groupBy(*RULE_FLAG_COLUMNS)
        .agg(*measures)
    )
    grand_totals = tables.read(FACT_TRANSACTIONS).agg(*measures)
    # Unflagged totals are the grand totals minus the hits, so a negated copy of each hit row goes into that group.
    signed_totals = union_all(
        [
            hit_totals.withColumn("sign", F.explode(F.lit([1, -1]))),
            grand_totals.withColumn("sign", F.lit(1)),
        ]
    )
    return (
        signed_totals.groupBy(
            *(
                F.expr(f"(sign > 0 AND {flag}) IS TRUE").alias(flag)
                for flag in RULE_FLAG_COLUMNS
            )
        )
        .agg(
            *(
                F.sum(F.col("sign") * F.col(name)).cast(dtype).alias(name)
                for name, dtype in grand_totals.dtypes
            )
        )
        .where("trans_count > 0")
    )


def fraud_daily_summary(
    spark: SparkSession, location: str, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize hits, clients, successful amounts and share of daily transactions by day and first matching rule."""
    tables = open_tables(spark, location)
    event_day = F.col("trans_date").cast("date").alias("event_day")
    return (
        _get_rule_hits(tables, rules)
        .groupBy(event_day, _first_matching_rule().alias("rule_name"))
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("client").alias("client_count"),
            _successful_amount_sum(),
        )
        .join(tables.read(FACT_TRANSACTIONS).groupBy(event_day).count(), "event_day")
        .withColumn("day_share", F.col("hits") / F.col("count"))
        .drop("count")
    )


def terminal_fraud_ranking(
    spark: SparkSession,
    location: str,
    rules: FraudRules = DEFAULT_RULES,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` terminals in each city, ranked by the number of distinct flagged cards."""
    tables = open_tables(spark, location)
    terminal_id = F.col("terminal").alias("terminal_id")
    transaction_counts = (
        tables.read(FACT_TRANSACTIONS)
        .groupBy(terminal_id)
        .agg(F.count("*").alias("trans_count"))
    )
    rank_window = Window.partitionBy("terminal_city").orderBy(
        F.desc("hit_cards"), F.desc("hits"), "terminal_id"
    )
    return (
        _get_rule_hits(tables, rules, "terminal")
        .groupBy(terminal_id)
        .agg(
            F.count("*").alias("hits"), F.count_distinct("card_num").alias("hit_cards")
        )
        .join(transaction_counts, "terminal_id")
        .join(tables.read(DIM_TERMINALS), "terminal_id")
        .withColumns(
            {
                "city_rank": F.row_number().over(rank_window),
                "hit_rate": F.expr("hits / trans_count"),
            }
        )
        .where(F.col("city_rank") <= top_n)
        .select(
            "terminal_id",
            "terminal_city",
            "city_rank",
            "trans_count",
            "hits",
            "hit_cards",
            "hit_rate",
        )
    )


def client_fraud_summary(
    spark: SparkSession, location: str, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize each flagged client's hits by first matching rule, first and last event times, and successful amounts."""
    tables = open_tables(spark, location)
    hit_columns = {
        "documents": "document_hits",
        "cities": "city_hits",
        "probe": "probe_hits",
    }
    client_stats = (
        _get_rule_hits(tables, rules)
        .where("client IS NOT NULL")
        .groupBy("client")
        .agg(
            *(
                F.count_if(_first_matching_rule() == rule).alias(name)
                for rule, name in hit_columns.items()
            ),
            F.min("trans_date").alias("first_event_dt"),
            F.max("trans_date").alias("last_event_dt"),
            _successful_amount_sum(),
        )
    )
    contacts = tables.read(DIM_CLIENTS).select(*client_detail_columns())
    return join_dimension(client_stats, contacts, "client").select(
        "client", "passport", "phone", *client_stats.columns[1:]
    )


def _get_rule_hits(
    tables: TableSource, rules: FraudRules, *extra_columns: str
) -> DataFrame:
    return caught(
        build_rule_inputs(tables.read(FACT_TRANSACTIONS), tables, rules, extra_columns),
        rules,
    )


def _first_matching_rule() -> Column:
    return first_matching_label(
        {flag.removeprefix("by_"): F.col(flag) for flag in RULE_FLAG_COLUMNS}
    )


def _successful_amount_sum() -> Column:
    return sum_amounts(amount_if(is_success())).alias("amount_sum")
