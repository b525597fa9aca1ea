"""Version histories as validity periods, with both a start date and an end date.

A key has at most one period per calendar day, which bounds the size of every window partition here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardhouse.functions.comparisons import is_distinct_from
from cardhouse.operators.joins import join_dimension, join_summary, allow_skew_split
from cardhouse.operators.scd import as_current_versions


def version_precedence(history: DataFrame, tracked_cols: Sequence[str]) -> Column:
    """Return the tiebreaker for versions with the same end date: latest update, then greatest tracked values."""
    return F.struct(
        "update_dt" if "update_dt" in history.columns else "create_dt", *tracked_cols
    )


def by_end(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("effective_to")


def validity_periods(
    history: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate versions by key and end date, and derive their start dates.

    Each period starts the day after the previous one ends. A key's first period has a null start.
    """
    deduped = history.groupBy(key, "effective_to").agg(
        F.max(version_precedence(history, tracked_cols)).alias("winner")
    )
    return deduped.select(
        key,
        "effective_to",
        _effective_from(key),
        *(f"winner.{name}" for name in tracked_cols),
    )


def compact_periods(
    periods: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive periods with identical tracked values, counting them in `versions_merged`."""
    values = F.struct(*tracked_cols)
    return (
        periods.withColumn(
            "_changes", is_distinct_from(values, F.lag(values).over(by_end(key)))
        )
        .withColumn("_run", F.count_if("_changes").over(by_end(key)))
        .groupBy(key, "_run", *tracked_cols)
        .agg(
            F.max("effective_to").alias("effective_to"),
            F.count("*").alias("versions_merged"),
        )
        .select(
            key, "effective_to", _effective_from(key), *tracked_cols, "versions_merged"
        )
    )


def splice_corrections(
    history: DataFrame, corrections: DataFrame, key: str
) -> DataFrame:
    """Apply retroactive corrections, each effective from its `valid_from`. Expects one correction per key.

    Versions in effect on the day before `valid_from` are closed on that day. Later versions are
    dropped because the correction invalidates them.
    """
    cutoff_dates = corrections.select(key, F.date_sub("valid_from", 1).alias("_eve"))
    superseded = join_dimension(history, cutoff_dates, key, "inner").where(
        "effective_to >= _eve"
    )
    boundaries = (
        allow_skew_split(superseded)
        .groupBy(key, "_eve")
        .agg(F.min("effective_to").alias("_in_force_to"))
    )
    truncated = (
        join_summary(history, boundaries, key)
        .where("_eve IS NULL OR effective_to <= _in_force_to")
        .withColumn("effective_to", F.least("effective_to", "_eve"))
        .withColumn("is_current", F.expr("is_current AND _eve IS NULL"))
    )
    return truncated.select(*history.columns).unionByName(
        as_current_versions(corrections).select(*history.columns)
    )


def _effective_from(key: str) -> Column:
    return F.date_add(F.lag("effective_to").over(by_end(key)), 1).alias(
        "effective_from"
    )
