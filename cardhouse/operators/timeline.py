"""Skew-resistant window functions over each key's time-ordered events.

A regular window sends all rows for a key to a single task. A `Timeline` detects hot keys in a sample
and splits only those into slices of roughly equal size. Each slice gets a few *context* rows that
summarize the data outside it, so the same window expressions return the same results as on the
unsplit key, regardless of the slice boundaries. All rows go through one shuffle:

    timeline = Timeline.of(events, ["card_num"], "trans_date", "trans_id")
    df = timeline.with_context(timeline.preceding_rows(1))
    df = df.withColumn("previous", F.lag("amt").over(timeline.in_order()))
    result = timeline.without_context(df)

Computing context takes an extra pass. It is skipped if rows only depend on each other within a time
range (`reach`) and no slice is shorter than that range. The slices then overlap by `reach` instead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardhouse.functions.times import epoch_micros, to_micros
from cardhouse.operators.cuts import SliceBoundary, min_boundary_gap, with_slice_number
from cardhouse.operators.joins import union_all
from cardhouse.operators.skew import is_among, key_hash, sample_by_id
from cardhouse.runtime.scratch import materialize_if_expensive
from cardhouse.runtime.session import cached
from cardhouse.runtime.sizes import is_broadcastable

ROWS_PER_SLICE_CONF = "spark.cardhouse.timeline.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 50_000
SAMPLES_PER_SLICE = 100
# A key is hot if its rows fill at least this many slices.
HOT_KEY_MIN_SLICES = 4
# Cap on the number of slices and of hot keys. Even at the cap, a window partition holds at most 1/N of all rows.
MAX_SHARE_DIVISOR = 16_384
# Maximum number of sampled candidates for slice boundaries.
MAX_CANDIDATES = 16 * MAX_SHARE_DIVISOR

MICROS = "_micros"
SLICE = "_slice"
IS_CONTEXT = "_is_context"
_GROUP = "_group"


@dataclass(frozen=True)
class Timeline:
    """Events with their timestamp in `MICROS`, plus the hot key hashes and their slice boundaries.

    `event_id` names a unique string column that breaks ties between rows with the same timestamp.
    """

    events: DataFrame
    keys: tuple[str, ...]
    time: str
    event_id: str
    reach: timedelta | None = None
    busy_keys: tuple[int, ...] = ()
    cuts: tuple[SliceBoundary, ...] = ()

    @classmethod
    def of(
        cls,
        events: DataFrame,
        keys: Sequence[str],
        time_col: str,
        event_id: str,
        reach: timedelta | None = None,
    ) -> "Timeline":
        """Build a timeline and detect hot keys, skipping detection if all events fit in one task."""
        timeline = cls(
            events.withColumn(MICROS, epoch_micros(time_col)),
            tuple(keys),
            time_col,
            event_id,
            reach,
        )
        timeline = timeline if is_broadcastable(events) else timeline._measured()
        return (
            replace(timeline, events=materialize_if_expensive(timeline.events))
            if timeline.needs_context
            else timeline
        )

    def where(self, condition: Column) -> "Timeline":
        """Filter the events, keeping the same slice boundaries."""
        return replace(self, events=self.events.where(condition))

    @property
    def groups(self) -> tuple[str, ...]:
        """Window partition columns. Their hash comes first because integers sort faster than strings."""
        return (_GROUP, *self.keys, SLICE) if self.cuts else (_GROUP, *self.keys)

    @property
    def needs_context(self) -> bool:
        """Whether slices need explicit context rows because overlapping them is not enough."""
        return bool(self.cuts) and (
            self.reach is None or min_boundary_gap(self.cuts) < to_micros(self.reach)
        )

    def is_busy(self) -> Column:
        return is_among(key_hash(self.keys), self.busy_keys)

    def with_context(
        self, *context: DataFrame | None, partitions: int | None = None
    ) -> DataFrame:
        """Union the events with the given context rows and repartition for this timeline's windows."""
        dfs = [
            self._sliced(),
            *(
                df.withColumn(IS_CONTEXT, F.lit(True))
                for df in context
                if df is not None
            ),
        ]
        combined = union_all(dfs).withColumn(_GROUP, F.xxhash64(*self.groups[1:]))
        return (
            combined.repartition(partitions, _GROUP)
            if partitions
            else combined.repartition(_GROUP)
        )

    @staticmethod
    def without_context(df: DataFrame) -> DataFrame:
        return df.where(f"NOT {IS_CONTEXT}").drop(IS_CONTEXT)

    def by_time(self, per: Sequence[str] = ()) -> WindowSpec:
        """Return a per-key window ordered by time only, with `per` as additional partition columns."""
        return Window.partitionBy(*self.groups, *per).orderBy(MICROS)

    def in_order(self, per: Sequence[str] = ()) -> WindowSpec:
        """Return the `by_time` window with the event id as a tiebreaker."""
        return self.by_time(per).orderBy(MICROS, self.event_id)

    def up_to(self, offset_micros: int = 0) -> WindowSpec:
        """Return a frame up to the current row's time plus an offset. It only expands, so it runs in linear time."""
        return self.by_time().rangeBetween(Window.unboundedPreceding, offset_micros)

    def preceding_rows(self, max_lag: int, per: Sequence[str] = ()) -> DataFrame | None:
        """Return context for `lag`: the last `max_lag` rows before each slice, regardless of their age."""
        if not self.needs_context:
            return None
        group_cols = [*self.keys, *per]
        latest_first = Window.partitionBy(SLICE, *group_cols).orderBy(
            F.desc(MICROS), F.desc(self.event_id)
        )
        sortable_row = F.struct(
            F.struct(MICROS, self.event_id),
            F.struct(*self.events.columns).alias("event"),
        )
        tails = (
            self._busy_rows()
            .withColumn("_from_end", F.row_number().over(latest_first))
            .where(F.col("_from_end") <= max_lag)
            .groupBy(SLICE, *group_cols)
            .agg(F.sort_array(F.collect_list(sortable_row)).alias("_tail"))
        )
        # Every slice in `tails` is non-empty, so the previous `max_lag` slices contain all required rows.
        preceding = (
            Window.partitionBy(*group_cols).orderBy(SLICE).rowsBetween(-max_lag, -1)
        )
        context_rows = F.slice(
            F.reverse(F.flatten(F.collect_list("_tail").over(preceding))), 1, max_lag
        )
        return tails.select(SLICE, context_rows.alias("_carried")).select(
            SLICE, F.inline("_carried.event")
        )

    def nearby_values(self, value_col: str, with_ids: bool = False) -> DataFrame | None:
        """Return context for determining which values occur within `reach` of a row.

        Each slice gets every value's last occurrence before the slice and first occurrence after it.
        The other columns in these rows are null, except for the event id if `with_ids` is set.
        """
        if not self.needs_context:
            return None
        if with_ids:
            first, last = (
                agg_fn(F.struct(MICROS, self.event_id)) for agg_fn in (F.min, F.max)
            )
        else:
            first, last = (
                F.struct(agg_fn(MICROS).alias(MICROS)) for agg_fn in (F.min, F.max)
            )
        by_value = (
            self._busy_rows()
            .where(F.isnotnull(value_col))
            .groupBy(SLICE, *self.keys, value_col)
        )
        by_value = by_value.agg(first.alias("_first"), last.alias("_last"))
        by_value = with_slice_number(
            by_value,
            self.cuts,
            "_earliest",
            F.col("_first")[MICROS] - to_micros(self.reach),
        )
        by_value = with_slice_number(
            by_value,
            self.cuts,
            "_latest",
            F.col("_last")[MICROS] + to_micros(self.reach) + 1,
        )
        by_slice = Window.partitionBy(*self.keys, value_col).orderBy(SLICE)
        target_slices = F.sequence(
            F.greatest("_earliest", F.lag(SLICE).over(by_slice)),
            F.least("_latest", F.lead(SLICE).over(by_slice)),
        )
        return (
            by_value.withColumn("_told", target_slices)
            .withColumn("_target", F.explode("_told"))
            .where(f"_target != {SLICE}")
            .withColumn("_place", F.expr(f"IF(_target < {SLICE}, _first, _last)"))
            .select(*self.keys, value_col, "_place.*", F.col("_target").alias(SLICE))
        )

    def opening_totals(self, columns: Sequence[str]) -> DataFrame:
        """Return context for running sums: one row at the start of each slice with the totals of earlier slices."""
        totals = self._busy_rows().groupBy(SLICE, *self.keys)
        totals = totals.agg(
            F.min(MICROS).alias(MICROS), *(F.sum(name).alias(name) for name in columns)
        )
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return totals.withColumns(
            {name: F.sum(name).over(preceding) for name in columns}
        )

    def _measured(self) -> "Timeline":
        rows_per_slice = int(
            self.events.sparkSession.conf.get(
                ROWS_PER_SLICE_CONF, str(DEFAULT_ROWS_PER_SLICE)
            )
        )
        stride = max(rows_per_slice // SAMPLES_PER_SLICE, 1)
        samples_per_slice = rows_per_slice / stride
        sampled_events = sample_by_id(stride, self.events, self.event_id).where(
            F.isnotnull(self.time)
        )
        with cached(
            sampled_events.selectExpr(
                f"{key_hash(self.keys)} AS _key", MICROS, self.event_id
            )
        ) as sample:
            counts = (
                sample.groupBy("_key")
                .count()
                .where(F.col("count") >= HOT_KEY_MIN_SLICES * samples_per_slice)
            )
            hot_counts = dict(counts.orderBy(F.desc("count")).head(MAX_SHARE_DIVISOR))
            if not hot_counts:
                return self
            hot_total = sum(hot_counts.values())
            subsample = sample.where(is_among("_key", hot_counts)).sample(
                min(MAX_CANDIDATES / hot_total, 1.0), seed=0
            )
            candidates = sorted(
                SliceBoundary(micros, event_id)
                for _, micros, event_id in subsample.collect()
            )
        num_slices = min(math.ceil(hot_total / samples_per_slice), MAX_SHARE_DIVISOR)
        bounds = (
            candidates[i * len(candidates) // num_slices] for i in range(1, num_slices)
        )
        return replace(self, busy_keys=tuple(hot_counts), cuts=tuple(bounds))

    def _busy_rows(self) -> DataFrame:
        return with_slice_number(
            self.events.where(self.is_busy()),
            self.cuts,
            SLICE,
            F.col(MICROS),
            self.event_id,
        )

    def _sliced(self) -> DataFrame:
        """Assign events to slices. Where slices overlap, replicate events into adjacent slices as context."""
        df = self.events.withColumn(IS_CONTEXT, F.lit(False))
        if not self.cuts:
            return df
        hot_key_micros = F.when(self.is_busy(), F.col(MICROS))
        if self.needs_context:
            return with_slice_number(
                df, self.cuts, SLICE, hot_key_micros, self.event_id
            )
        for name, direction in (("_earliest", -1), ("_own", 0), ("_latest", 1)):
            df = with_slice_number(
                df, self.cuts, name, hot_key_micros + direction * to_micros(self.reach)
            )
        df = df.withColumn(SLICE, F.explode(F.sequence("_earliest", "_latest")))
        return df.withColumn(IS_CONTEXT, F.expr(f"{SLICE} != _own")).drop(
            "_earliest", "_own", "_latest"
        )
