"""Amount-probing rule: rejected debits with decreasing amounts on one card, followed by a successful debit.

Only withdrawals and payments count as attempts; other operations are ignored and do not break a sequence.
Attempts with the same timestamp are ordered by transaction ID.
"""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.functions.operations import amount_if, is_debit, is_reject, is_success
from cardhouse.functions.times import to_micros
from cardhouse.operators.timeline import MICROS, SLICE, Timeline
from cardhouse.plans.fraud.holders import (
    detect_skewed_keys,
    build_timeline,
    with_holder,
)
from cardhouse.plans.fraud.rules import DEFAULT_RULES, FraudRules
from cardhouse.sources.dataset import open_tables


def is_attempt() -> Column:
    return is_debit() & F.expr("card_num IS NOT NULL AND trans_date IS NOT NULL")


def select_attempts(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter transactions to debit attempts, selecting the rule's input columns and any `extra_columns`."""
    return df.where(is_attempt()).select(
        "trans_id", "card_num", "trans_date", "amt", "oper_result", *extra_columns
    )


def build_attempt_timeline(
    attempts: DataFrame, max_lag: int, reach: timedelta | None
) -> tuple[Timeline, DataFrame]:
    """Return the per-card timeline and its rows, with context for `max_lag` preceding attempts within `reach`."""
    timeline = build_timeline(attempts, "card_num", reach=reach)
    return timeline, timeline.with_context(timeline.preceding_rows(max_lag))


def with_previous_attempts(
    df: DataFrame, window_spec: WindowSpec, max_lag: int
) -> DataFrame:
    """Add the IDs, timestamps and rejected amounts of the previous `max_lag` attempts, as required by `is_probe`."""
    lag_columns = {
        f"_{name}_{offset}": F.lag(column, offset).over(window_spec)
        for name, column in (
            ("rejected", "_rejected"),
            ("made", MICROS),
            ("id", "trans_id"),
        )
        for offset in range(1, max_lag + 1)
    }
    return df.withColumn("_rejected", amount_if(is_reject())).withColumns(lag_columns)


def is_probe(reject_count: int, window: timedelta) -> Column:
    """Match a successful attempt that immediately follows `reject_count` rejects.

    Amounts must be strictly decreasing, and the success must occur within `window` of the first reject.
    """
    amount_columns = [
        "amt",
        *(f"_rejected_{offset}" for offset in range(1, reject_count + 1)),
    ]
    is_decreasing = " AND ".join(
        f"{later} < {earlier}" for later, earlier in pairwise(amount_columns)
    )
    return (
        F.expr(
            f"{is_decreasing} AND {MICROS} - _made_{reject_count} <= {to_micros(window)}"
        )
        & is_success()
    )


def probe_hits(attempts: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Return the attempts that match the rule, each with the ID and amount of its first reject."""
    max_lag = rules.probe_rejects
    timeline, df = build_attempt_timeline(attempts, max_lag, rules.probe_window)
    df = timeline.without_context(
        with_previous_attempts(df, timeline.in_order(), max_lag)
    )
    hits = df.where(is_probe(max_lag, rules.probe_window))
    return hits.selectExpr(
        *attempts.columns,
        f"_id_{max_lag} AS first_trans_id",
        f"_rejected_{max_lag} AS first_amt",
    )


def rule_amount_probe(
    spark: SparkSession, location: str, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Return an alert for every stored transaction that matches the amount-probing rule."""
    tables = open_tables(spark, location)
    transactions = tables.read(T.FACT_TRANSACTIONS)
    hits = with_holder(
        probe_hits(select_attempts(transactions), rules),
        tables,
        detect_skewed_keys(transactions),
    )
    alerts = hits.withColumns(
        {
            "event_dt": F.col("trans_date"),
            "event_type": F.lit(rules.labels.amount_probing),
        }
    )
    return alerts.select(*T.ALERT_COLUMNS, "card_num")


def previous_operations(
    spark: SparkSession, location: str, count: int = 3
) -> DataFrame:
    """Return each attempt with the results and amounts of its card's previous `count` attempts, with no time limit."""
    attempts = select_attempts(open_tables(spark, location).read(T.FACT_TRANSACTIONS))
    timeline, df = build_attempt_timeline(attempts, count, reach=None)
    window_spec = timeline.in_order()
    lag_columns = {
        f"{name}_{offset}": F.lag(column, offset).over(window_spec)
        for name, column in (("result", "oper_result"), ("amt", "amt"))
        for offset in range(1, count + 1)
    }
    lag_columns["first_oper_trans_date"] = F.lag("trans_date", count).over(window_spec)
    return timeline.without_context(df.withColumns(lag_columns)).select(
        *attempts.columns, *lag_columns
    )


def amount_probe_runs(
    spark: SparkSession,
    location: str,
    gap: timedelta = DEFAULT_RULES.probe_window,
    min_rejects: int = 3,
) -> DataFrame:
    """Return one row per maximal run of rejects, along with the successful attempt that ends it, if any.

    Each attempt in a run has a lower amount than the previous one and occurs at most `gap` after it.
    """
    attempts = select_attempts(open_tables(spark, location).read(T.FACT_TRANSACTIONS))
    timeline, df = build_attempt_timeline(attempts, 1, gap)
    segments = _merged(
        _assign_run_segments(timeline, df, gap), *timeline.groups, "piece"
    )
    runs = _merge_run_segments(segments) if timeline.cuts else segments
    return runs.where(F.col("reject_count") >= min_rejects).selectExpr(
        "first.trans_id AS first_trans_id",
        "card_num",
        "first.trans_date AS start_dt",
        "last.trans_date AS end_dt",
        "reject_count",
        "first.amt AS first_amt",
        "last.amt AS last_amt",
        "success.trans_id AS success_trans_id",
        "success.amt AS success_amt",
    )


def _assign_run_segments(
    timeline: Timeline, df: DataFrame, gap: timedelta
) -> DataFrame:
    """Convert each reject and run-ending success to a single-row run, with its segment number in `piece`.

    Within a slice, each row that does not continue the previous row's run starts a new segment.
    """
    window_spec = timeline.in_order()
    is_lower = F.col("amt") < F.lag(amount_if(is_reject())).over(window_spec)
    is_within_gap = F.col(MICROS) - F.lag(MICROS).over(window_spec) <= to_micros(gap)
    df = timeline.without_context(
        df.withColumn("continues", F.coalesce(is_lower & is_within_gap, F.lit(False)))
    )
    attempt = F.struct("trans_date", "trans_id", "amt")
    return df.where(is_reject() | (F.col("continues") & is_success())).withColumns(
        {
            "piece": F.count_if(~F.col("continues")).over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "first": attempt,
            "last": F.when(is_reject(), attempt),
            "success": F.when(is_success(), attempt),
            "reject_count": is_reject().cast("bigint"),
        }
    )


def _merged(partial_runs: DataFrame, *keys: str) -> DataFrame:
    """Aggregate partial runs into one row per combination of `keys`."""
    aggregations = {
        "first": F.min,
        "last": F.max,
        "success": F.max,
        "reject_count": F.sum,
    }
    return partial_runs.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )


def _merge_run_segments(segments: DataFrame) -> DataFrame:
    """Merge runs split across slice boundaries, where a slice's segment 0 continues the preceding segment.

    Interior segments stay partitioned by slice via `inside`, so at most two per slice share the card-level partition.
    """
    last_segment = F.max("piece").over(Window.partitionBy("card_num", SLICE))
    interior_slice = F.when(
        (F.col("piece") > 0) & (F.col("piece") < last_segment), F.col(SLICE)
    )
    window_spec = Window.partitionBy("card_num", "inside").orderBy(SLICE, "piece")
    numbered = segments.withColumn("inside", interior_slice).withColumn(
        "run", F.count_if(F.col("piece") > 0).over(window_spec)
    )
    return _merged(numbered, "card_num", "inside", "run")
