"""Backtest fraud rules against review labels, evaluating a full parameter grid in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.functions.operations import review_counts
from cardhouse.functions.times import MINUTE
from cardhouse.operators.joins import union_all
from cardhouse.operators.sliding import flag_nearby_changes, with_distinct_counts
from cardhouse.plans.fraud.cities import read_client_locations
from cardhouse.plans.fraud.holders import build_timeline
from cardhouse.plans.fraud.probing import (
    select_attempts,
    build_attempt_timeline,
    is_probe,
    with_previous_attempts,
)
from cardhouse.sources.dataset import open_tables
from cardhouse.tables import FACT_TRANSACTIONS, Table


def multi_city_sweep(
    spark: SparkSession,
    location: str,
    window_minutes: Sequence[int] = (5, 15, 30, 60, 120, 240),
    min_cities: Sequence[int] = (2, 3),
) -> DataFrame:
    """Backtest the multi-city rule for each combination of window size and minimum city count."""
    max_window = MINUTE * max(window_minutes)
    timeline = build_timeline(
        read_client_locations(open_tables(spark, location), "fraud_label"),
        "client",
        reach=max_window,
    )
    df = timeline.with_context(timeline.nearby_values("city"))
    # Safe to prefilter: every hit, and every row whose city contributes to one, has a city change within `max_window`.
    df = flag_nearby_changes(timeline, df, "city", "is_suspect", max_window).where(
        "is_suspect"
    )
    windows = {f"before_{minutes}": -MINUTE * minutes for minutes in window_minutes}
    windows |= {f"after_{minutes}": MINUTE * minutes for minutes in window_minutes}
    city_counts = timeline.without_context(
        with_distinct_counts(timeline, df, "city", windows)
    )
    grid = {
        (minutes, threshold): F.expr(
            f"greatest(before_{minutes}, after_{minutes}) >= {threshold}"
        )
        for minutes in window_minutes
        for threshold in min_cities
    }
    return _score_parameter_grid(
        city_counts, ("window_minutes", "min_cities"), grid, "client", "client_count"
    )


def amount_probe_sweep(
    spark: SparkSession,
    location: str,
    reject_counts: Sequence[int] = (2, 3, 4, 5),
    window_minutes: Sequence[int] = (5, 10, 20, 60),
) -> DataFrame:
    """Backtest the amount-probing rule for each combination of reject count and window size."""
    attempts = select_attempts(
        open_tables(spark, location).read(FACT_TRANSACTIONS), "fraud_label"
    )
    max_window = MINUTE * max(window_minutes)
    timeline, df = build_attempt_timeline(attempts, max(reject_counts), max_window)
    df = timeline.without_context(
        with_previous_attempts(df, timeline.in_order(), max(reject_counts))
    )
    # Prefilter with the least restrictive parameters, whose hits are a superset of all the others.
    candidates = df.where(is_probe(min(reject_counts), max_window))
    grid = {
        (reject_count, minutes): is_probe(reject_count, MINUTE * minutes)
        for reject_count in reject_counts
        for minutes in window_minutes
    }
    return _score_parameter_grid(
        candidates, ("reject_count", "window_minutes"), grid, "card_num", "card_count"
    )


def _score_parameter_grid(
    df: DataFrame,
    param_names: Sequence[str],
    grid: Mapping[tuple[int, ...], Column],
    entity_col: str,
    count_alias: str,
) -> DataFrame:
    """Return one row of metrics per parameter combination, including combinations with no hits.

    `grid` maps each combination to its hit condition.
    """
    grid_structs = (
        F.struct(
            *(F.lit(value).alias(name) for name, value in zip(param_names, params)),
            is_hit.alias("is_hit"),
        )
        for params, is_hit in grid.items()
    )
    hits = df.select(entity_col, "fraud_label", F.inline(F.array(*grid_structs))).where(
        "is_hit"
    )
    grid_table = Table("grid", dict.fromkeys(param_names, "int"))
    grid_df = grid_table.frame(
        df.sparkSession, [dict(zip(param_names, params)) for params in grid]
    )
    return (
        union_all([hits, grid_df])
        .groupBy(*param_names)
        .agg(
            F.count("is_hit").alias("hits"),
            F.count_distinct(entity_col).alias(count_alias),
            *review_counts(),
        )
    )
