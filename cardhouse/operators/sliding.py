"""Linear-time sums and distinct counts over sliding time windows.

Spark re-aggregates a sliding frame for every row, which is quadratic for a hot key. This module
computes each window as the difference of two running sums instead. Distinct counts work the same
way, using per-value *sessions*: a session continues while the value recurs within the window length,
so a window overlaps at most one session per value, and does so if and only if it contains the value.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.functions.times import epoch_micros, to_micros
from cardhouse.operators.cuts import SliceBoundary
from cardhouse.operators.joins import union_all
from cardhouse.operators.spans import as_spans, merge_spans
from cardhouse.operators.timeline import MICROS, Timeline


class TrailingWindow(NamedTuple):
    """A column to aggregate over the inclusive range [row time - `length`, row time]."""

    column: str
    length: timedelta

    @property
    def lifetime(self) -> int:
        """Microseconds until a value expires from the window."""
        return to_micros(self.length) + 1


def flag_nearby_changes(
    timeline: Timeline, df: DataFrame, value_col: str, flag: str, length: timedelta
) -> DataFrame:
    """Add `flag`, true if the `length` window before or after a row has at least two distinct non-null values.

    This is equivalent to the window containing both ends of a value change, which needs one sort, whereas
    a distinct count needs two. If the timeline has hot keys, `df` must include `nearby_values` context.
    """
    event_time = F.col(MICROS)
    preceding = timeline.by_time().rowsBetween(Window.unboundedPreceding, -1)
    prev_value, prev_time = (
        F.last(col, ignorenulls=True).over(preceding)
        for col in (F.col(value_col), F.when(F.isnotnull(value_col), event_time))
    )
    df = df.withColumn(
        "_change_start", F.when(prev_value != F.col(value_col), prev_time)
    )
    lookback, lookahead = (
        F.max("_change_start").over(timeline.up_to(end))
        for end in (0, to_micros(length))
    )
    has_change = F.coalesce(
        (lookback >= event_time - to_micros(length)) | (lookahead >= event_time),
        F.lit(False),
    )
    return df.withColumn(flag, has_change).drop("_change_start")


def with_distinct_counts(
    timeline: Timeline, df: DataFrame, value_col: str, windows: Mapping[str, timedelta]
) -> DataFrame:
    """Add a distinct count of non-null values for each named window, with inclusive bounds.

    A negative length looks back from each row and a positive length looks ahead. If the timeline has
    hot keys, `df` must include `nearby_values` context.
    """
    value_window = timeline.by_time(per=[value_col])
    event_time = F.col(MICROS)
    df = df.withColumns(
        {
            "_since": event_time - F.lag(MICROS).over(value_window),
            "_until": F.lead(MICROS).over(value_window) - event_time,
        }
    )

    def count_distinct(length: timedelta) -> Column:
        lower, upper = sorted((0, to_micros(length)))
        session_starts, session_ends = (
            F.expr(
                f"CAST({value_col} IS NOT NULL AND coalesce({gap_col} > {upper - lower}, true) AS INT)"
            )
            for gap_col in ("_since", "_until")
        )
        return (
            _running(timeline, session_starts, upper)
            - _running(timeline, session_ends, lower - 1)
        ).cast("int")

    return df.withColumns(
        {name: count_distinct(length) for name, length in windows.items()}
    ).drop("_since", "_until")


def trailing_measures(
    timeline: Timeline,
    keep_cols: Sequence[str],
    sums: Mapping[str, TrailingWindow],
    distinct: Mapping[str, TrailingWindow],
) -> DataFrame:
    """Return each event's `keep_cols` and keys, with the named trailing `sums` and `distinct` counts.

    When a hot key's window spans multiple slices, a few context rows cannot summarize them. Those
    keys use a running sum of deltas instead, which needs only one context row per slice.
    """
    timeline = replace(
        timeline,
        reach=max(window.length for window in [*sums.values(), *distinct.values()]),
    )
    if not timeline.needs_context:
        return _measures_from_window_frames(timeline, keep_cols, sums, distinct)
    unskewed = replace(timeline.where(~timeline.is_busy()), cuts=())
    skewed = timeline.where(timeline.is_busy())
    return _measures_from_window_frames(
        unskewed, keep_cols, sums, distinct
    ).unionByName(_measures_from_running_deltas(skewed, keep_cols, sums, distinct))


def _measures_from_window_frames(
    timeline: Timeline,
    keep_cols: Sequence[str],
    sums: Mapping[str, TrailingWindow],
    distinct: Mapping[str, TrailingWindow],
) -> DataFrame:
    df = timeline.with_context()
    for name, window in distinct.items():
        df = with_distinct_counts(timeline, df, window.column, {name: -window.length})
    totals = {
        name: _running(timeline, window.column, 0)
        - _running(timeline, window.column, -window.lifetime)
        for name, window in sums.items()
    }
    return timeline.without_context(df.withColumns(totals)).select(
        *keep_cols, *timeline.keys, *sums, *distinct
    )


def _measures_from_running_deltas(
    timeline: Timeline,
    keep_cols: Sequence[str],
    sums: Mapping[str, TrailingWindow],
    distinct: Mapping[str, TrailingWindow],
) -> DataFrame:
    """Compute running sums of deltas, adding each value as it enters the window and subtracting it on expiry.

    The delta timeline has two ticks per microsecond. Deltas apply on the first and events read the total
    on the second, so an event sees every delta at its timestamp even if they are split across slices.
    """
    windows = {**sums, **distinct}
    deltas = [
        _event_deltas(timeline, keep_cols, sums),
        *(_distinct_count_deltas(timeline, *item) for item in distinct.items()),
    ]
    # Each kind of delta row has a fixed offset from its event, so shifted boundaries keep the slices balanced.
    offsets = _tick_offsets(windows.values())
    bounds = sorted(
        {
            SliceBoundary(2 * bound.micros + offset, bound.event_id)
            for bound in timeline.cuts
            for offset in offsets
        }
    )
    delta_timeline = replace(
        timeline, events=union_all(deltas), reach=None, cuts=tuple(bounds)
    )
    # Delta rows compress so well that Spark's size-based coalescing would put many slices in one task.
    df = delta_timeline.with_context(
        delta_timeline.opening_totals(list(windows)), partitions=len(bounds) + 1
    )
    totals = df.select(
        "_event",
        *delta_timeline.keys,
        *(_running(delta_timeline, name, 0).alias(name) for name in windows),
    )
    return totals.where("_event IS NOT NULL").select(
        "_event.*", *delta_timeline.keys, *windows
    )


def _tick_offsets(windows: Iterable[TrailingWindow]) -> list[int]:
    """Return the tick offsets for adding an event's values, reading its totals and expiring it from each window."""
    return [0, 1, *sorted({2 * window.lifetime for window in windows})]


def _event_deltas(
    timeline: Timeline, keep_cols: Sequence[str], sums: Mapping[str, TrailingWindow]
) -> DataFrame:
    return timeline.events.withColumn(
        "_delay", F.explode(F.lit(_tick_offsets(sums.values())))
    ).selectExpr(
        *timeline.keys,
        timeline.event_id,
        f"2 * {MICROS} + _delay AS {MICROS}",
        f"IF(_delay = 1, struct({', '.join(keep_cols)}), NULL) AS _event",
        *(
            f"CASE _delay WHEN 0 THEN {window.column} WHEN {2 * window.lifetime} THEN -{window.column} END AS {name}"
            for name, window in sums.items()
        ),
    )


def _distinct_count_deltas(
    timeline: Timeline, name: str, window: TrailingWindow
) -> DataFrame:
    """Emit +1 when a value's session starts and -1 when its last occurrence expires from the window."""
    occurrences = as_spans(
        timeline.events.where(F.isnotnull(window.column)), timeline.time
    )
    sessions = merge_spans(occurrences, [*timeline.keys, window.column], window.length)
    start = 2 * epoch_micros("start_dt")
    end = 2 * (epoch_micros("end_dt") + window.lifetime)
    return sessions.select(
        *timeline.keys,
        F.explode(F.create_map(start, F.lit(1), end, F.lit(-1))).alias(MICROS, name),
    )


def _running(timeline: Timeline, value_col: Column | str, offset_micros: int) -> Column:
    return F.coalesce(F.sum(value_col).over(timeline.up_to(offset_micros)), F.lit(0))
