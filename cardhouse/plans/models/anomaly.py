"""Unsupervised anomaly scoring of each transaction against its card's profile.

The score sums the negative log-likelihoods of the amount, city, time of day and result.
Per-card statistics are smoothed toward a global prior, which matters for cards with few transactions.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cardhouse.functions.operations import is_reject
from cardhouse.operators.joins import join_dimension
from cardhouse.plans.fraud.holders import with_city
from cardhouse.plans.models.features import (
    FIXED_POINT_SCALE,
    to_fixed_point,
    indicator,
    is_night,
    log_amount,
)
from cardhouse.runtime.scratch import materialize, materialize_if_expensive
from cardhouse.sources.dataset import open_tables
from cardhouse.tables import FACT_TRANSACTIONS

# Weight of the global prior, as an equivalent number of the card's own transactions.
PRIOR_ROWS = 10
MIN_VARIANCE = 0.05


def transaction_anomaly_score(spark: SparkSession, location: str) -> DataFrame:
    """Return a finite `score` for every transaction with a card and timestamp; higher is more anomalous."""
    tables = open_tables(spark, location)
    stat_columns = _row_statistics()
    transactions = tables.read(FACT_TRANSACTIONS).dropna(
        subset=["card_num", "trans_date"]
    )
    # Treat a null city as its own category, with a non-null join key so that it matches itself.
    enriched = with_city(transactions, tables).withColumns(
        {"place": F.expr("coalesce('in ' || city, '')"), **stat_columns}
    )
    row_stats = materialize_if_expensive(
        enriched.select("trans_id", "card_num", "place", *stat_columns)
    )
    card_totals = (
        F.sum(name).over(Window.partitionBy("card_num")).alias(f"card_{name}")
        for name in stat_columns
    )
    card_city_totals = materialize(
        row_stats.groupBy("card_num", "place").agg(
            *(F.sum(name).alias(name) for name in stat_columns)
        )
    )
    card_profiles = card_city_totals.select(
        "card_num", "place", F.col("rows").alias("place_rows"), *card_totals
    )
    global_totals = card_city_totals.selectExpr(
        *(f"sum(CAST({name} AS DECIMAL(20, 0))) AS {name}" for name in stat_columns)
    ).first()
    with_profiles = join_dimension(
        row_stats, card_profiles, ["card_num", "place"], spread_by="trans_id"
    )
    return with_profiles.select(
        "trans_id", "card_num", _anomaly_score(global_totals).alias("score")
    )


def _row_statistics() -> dict[str, Column]:
    return {
        "rows": F.lit(1),
        "priced": indicator(F.isnotnull("amt")),
        "level": to_fixed_point(log_amount()),
        "level_squared": to_fixed_point(log_amount() ** 2),
        "night": indicator(is_night()),
        "rejected": indicator(is_reject()),
    }


def _anomaly_score(global_totals: Row) -> Column:
    """Build the score expression for rows that have the row statistics and their per-card totals."""

    def smoothed_mean(stat_name: str, count_name: str) -> Column:
        prior_mean = (int(global_totals[stat_name] or 0) + 0.5) / (
            int(global_totals[count_name] or 0) + 1
        )
        return (F.col(f"card_{stat_name}") + PRIOR_ROWS * prior_mean) / (
            F.col(f"card_{count_name}") + PRIOR_ROWS
        )

    mean = smoothed_mean("level", "priced") / FIXED_POINT_SCALE
    variance = F.greatest(
        smoothed_mean("level_squared", "priced") / FIXED_POINT_SCALE - mean * mean,
        F.lit(MIN_VARIANCE),
    )
    # Only amounts above the card's mean contribute: small payments are unusual too, but harmless.
    excess = F.greatest(F.col("level") / FIXED_POINT_SCALE - mean, F.lit(0))
    night_score, reject_score = (
        -F.log(smoothed_mean(flag, "rows")) * F.col(flag)
        for flag in ("night", "rejected")
    )
    return (
        excess * excess / variance / 2
        + F.log(F.expr("card_rows / place_rows"))
        + night_score
        + reject_score
    )
