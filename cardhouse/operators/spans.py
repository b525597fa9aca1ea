"""Sessionization of events and time spans by key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.functions.times import epoch_micros, time_bucket_index

CELL, SESSION_START = "_cell", "_session_start"


def time_bucket(time_col: str, gap: timedelta) -> Column:
    """Return the index of the `gap`-wide time bucket. A key's spans that start in one bucket share a session."""
    return time_bucket_index(epoch_micros(time_col), gap)


def aggregate_session_buckets(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Sequence[Column] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate spans (`start_dt`, `end_dt`) by key, time bucket and `per`, and add each row's session start.

    A session continues while the next span starts at most `gap` after all earlier spans have ended.
    The window runs over buckets, so a key's partition size is bounded by its time range, not its row count.
    """
    buckets = spans.groupBy(*keys, time_bucket("start_dt", gap).alias(CELL), *per).agg(
        F.min("start_dt").alias("start_dt"), F.max("end_dt").alias("end_dt"), *measures
    )
    return _assign_sessions(buckets, keys, gap).drop("_is_alone")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per session with totals for `sum_cols`. Sessions are also spans, so they can be merged again."""
    totals = [F.sum(name).alias(name) for name in sum_cols]
    sessions = aggregate_session_buckets(spans, keys, gap, totals).groupBy(
        *keys, SESSION_START
    )
    return sessions.agg(F.max("end_dt").alias("end_dt"), *totals).withColumnRenamed(
        SESSION_START, "start_dt"
    )


def session_changes(
    sessions: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    sum_cols: Sequence[str],
    is_hot: Column,
) -> DataFrame:
    """Return the changes from merging `spans` into `sessions`: new sessions (`_count` 1) and replaced ones (-1).

    Both inputs share one shuffle by key. Spans with hot keys (`is_hot`) are pre-aggregated before that shuffle.
    """
    spans = spans.select(*keys, "start_dt", "end_dt", *sum_cols)
    spans = spans.where(~is_hot).unionByName(
        merge_spans(spans.where(is_hot), keys, gap, sum_cols)
    )
    combined = sessions.withColumn("_is_stored", F.lit(True)).unionByName(
        spans.withColumn("_is_stored", F.lit(False))
    )
    return (
        _assign_sessions(combined, keys, gap)
        .where("NOT (_is_stored AND _is_alone)")
        .withColumn("_count", F.expr("explode(IF(_is_stored, array(1, -1), array(1)))"))
        .withColumn("start_dt", F.expr(f"IF(_count = 1, {SESSION_START}, start_dt)"))
        .groupBy(*keys, "start_dt", "_count")
        .agg(
            F.max("end_dt").alias("end_dt"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )


def as_spans(events: DataFrame, time_col: str) -> DataFrame:
    return events.withColumns({"start_dt": F.col(time_col), "end_dt": F.col(time_col)})


def _assign_sessions(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add each span's `SESSION_START` and an `_is_alone` flag for single-span sessions."""
    window = Window.partitionBy(*keys).orderBy("start_dt")
    prev_max_end = F.max("end_dt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("_opens")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    session_cols = {
        SESSION_START: F.max(F.when(is_new_session, F.col("start_dt"))).over(
            running_window
        ),
        "_is_alone": is_new_session & F.lead(is_new_session, default=True).over(window),
    }
    spans = spans.withColumn(
        "_opens",
        prev_max_end.isNull() | (F.col("start_dt") - prev_max_end > F.lit(gap)),
    )
    return spans.withColumns(session_cols).drop("_opens")
