"""Incremental recomputation where each event affects only results with the same key within a time window."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.functions.comparisons import any_of
from cardhouse.functions.times import (
    HOUR,
    date_range,
    epoch_micros,
    moment,
    time_bucket_index,
)
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.sizes import is_broadcastable
from cardhouse.sources.warehouse import Draft
from cardhouse.tables import COUNT, Table, partition_by_day_sorted


def changelog_table(name: str, columns: dict[str, str], time_col: str) -> Table:
    """Define an append-only table for `append_changes`. A row is retracted by appending it with a count of -1."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*columns)
            .agg(F.sum("_count").alias("_count"))
            .where("_count != 0")
        )

    return Table(
        name,
        columns | {"_count": COUNT},
        partition_by_day_sorted(time_col),
        fold=sum_counts,
    )


def append_changes(
    draft: Draft, table: Table, new_df: DataFrame, old_df: DataFrame | None = None
) -> None:
    """Replace the rows of `old_df` with those of `new_df` in a `changelog_table`, appending only the difference."""

    def with_count(df: DataFrame, count: int) -> DataFrame:
        return df.withColumn("_count", F.lit(count)).select(*table.columns)

    draft.append(
        table,
        (
            with_count(new_df, 1)
            if old_df is None
            else table.fold(with_count(new_df, 1).union(with_count(old_df, -1)))
        ),
    )


class AffectedTimeRanges:
    """The time range from the first to the last new event for each key and hour in a micro-batch.

    If the ranges are too large to broadcast, every key in those hours is treated as affected. Filtering by
    key would shuffle all stored rows in those hours just to exclude some of them from the next shuffle.
    """

    def __init__(self, events: DataFrame, key: str, time_col: str):
        self._key, self._stretches = key, None
        hour = time_bucket_index(epoch_micros("_first"), HOUR).alias("_hour")
        bounds = F.min("_first").alias("_first"), F.max("_last").alias("_last")
        ranges_df = events.selectExpr(
            f"{key} AS _touched", f"{time_col} AS _first", f"{time_col} AS _last"
        )
        if is_broadcastable(ranges_df):
            ranges_df = self._stretches = materialize(
                ranges_df.groupBy("_touched", hour).agg(*bounds).drop("_hour")
            )
        self._hours = sorted(
            (first, last)
            for _, first, last in ranges_df.groupBy(hour).agg(*bounds).collect()
        )

    def periods(self, margin: timedelta) -> list[tuple[datetime, datetime]]:
        """Return the sorted, non-overlapping periods within `margin` of any key's affected ranges."""
        periods = []
        for first, last in self._hours:
            start = first - min(margin, first - datetime.min)
            end = last + min(margin, datetime.max - last)
            periods.append(
                (
                    periods.pop()[0] if periods and start <= periods[-1][1] else start,
                    end,
                )
            )
        return periods

    def days(self, margin: timedelta) -> set[date]:
        return {
            day
            for start, end in self.periods(margin)
            for day in date_range(start.date(), end.date())
        }

    def near(
        self,
        df: DataFrame,
        margin: timedelta,
        start_col: str,
        end_col: str | None = None,
    ) -> DataFrame:
        """Return rows whose timestamp, or `start_col` to `end_col` interval, is within `margin` of their key's ranges.

        Period bounds are passed as literals so that Parquet predicate pushdown skips the other hours of a day.
        """
        start_ts = F.col(start_col)
        end_ts = F.col(end_col or start_col)
        in_periods = [
            (end_ts >= moment(first)) & (start_ts <= moment(last))
            for first, last in self.periods(margin)
        ]
        df = df.where(any_of(in_periods))
        if self._stretches is None:
            return df
        overlaps = (end_ts >= F.col("_first") - margin) & (
            start_ts <= F.col("_last") + margin
        )
        return df.join(
            F.broadcast(self._stretches),
            [F.col(self._key) == F.col("_touched"), overlaps],
            "semi",
        )


@dataclass(frozen=True)
class IncrementalRecompute:
    """Maintain a time-partitioned event log (`journal`) and the `results` changelog that `compute` derives from it.

    A result may depend only on events with the same `key` within `reach` of its timestamp.
    """

    journal: Table
    results: Table
    key: str
    reach: timedelta
    compute: Callable[[DataFrame], DataFrame]
    event_time: str = "trans_date"
    result_time: str = "event_dt"

    def apply(self, draft: Draft, events: DataFrame) -> None:
        """Append new events to the journal and recompute affected results, inserting and retracting as needed.

        New events can change results within `reach`, and those results depend on events within `2 * reach`.
        """
        existing_folders = draft.folders(self.journal)
        new_folders = draft.append(
            self.journal,
            events.where(f"{self.key} IS NOT NULL AND {self.event_time} IS NOT NULL"),
        )
        if not new_folders:
            return
        new_events_df = draft.scan(self.journal, new_folders)
        if not existing_folders:
            append_changes(draft, self.results, self.compute(new_events_df))
            return
        affected = AffectedTimeRanges(new_events_df, self.key, self.event_time)
        context_days = set(map(str, affected.days(2 * self.reach)))
        history_df = draft.scan(
            self.journal,
            [folder for folder in existing_folders if folder.partition in context_days],
        )
        context_df = affected.near(history_df, 2 * self.reach, self.event_time)
        recomputed_df = materialize(self.compute(new_events_df.unionByName(context_df)))
        stored_df = draft.read(self.results, affected.days(self.reach))
        new_df, old_df = (
            affected.near(df, self.reach, self.result_time)
            for df in (recomputed_df, stored_df)
        )
        append_changes(draft, self.results, new_df, old_df)
