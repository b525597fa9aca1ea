"""Card sessionization and terminal reject burst detection on a stream of transactions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardhouse.functions.operations import amount_if, is_reject, is_success, sum_amounts
from cardhouse.functions.times import HOUR, MINUTE
from cardhouse.operators.joins import join_dimension
from cardhouse.operators.skew import SaltingStrategy, is_among, key_hash
from cardhouse.operators.spans import as_spans, session_changes
from cardhouse.runtime.scratch import materialize
from cardhouse.sources.warehouse import Draft
from cardhouse.streaming.revision import (
    IncrementalRecompute,
    AffectedTimeRanges,
    changelog_table,
)
from cardhouse.streaming.runner import Sink
from cardhouse.tables import COUNT, TEXT, TIME, TOTAL, Table, partition_by_day_sorted

_SESSION_METRICS = {"trans_count": COUNT, "reject_count": COUNT, "amount_sum": TOTAL}
CARD_SESSIONS = changelog_table(
    "card_sessions",
    {"card_num": TEXT, "start_dt": TIME, "end_dt": TIME} | _SESSION_METRICS,
    "end_dt",
)

_REJECT_METRICS = {
    "trans_count": COUNT,
    "reject_count": COUNT,
    "rejected_amount": TOTAL,
}
QUARTER_HOURS = Table(
    "terminal_quarter_hours",
    {"terminal": TEXT, "quarter": TIME} | _REJECT_METRICS,
    partition_by_day_sorted("quarter"),
)
REJECT_BURSTS = changelog_table(
    "reject_bursts",
    {"terminal": TEXT, "window_start": TIME} | _REJECT_METRICS,
    "window_start",
)


def keep_sessions(
    transactions: DataFrame, sink: Sink, gap: timedelta = 20 * MINUTE
) -> StreamingQuery:
    """Maintain `CARD_SESSIONS`. A session ends after more than `gap` of inactivity; a late row may merge two."""
    metrics = {
        "trans_count": F.lit(1),
        "reject_count": F.when(is_reject(), 1).otherwise(0),
        "amount_sum": F.coalesce(amount_if(is_success()), F.lit(0)),
    }
    spans = as_spans(
        transactions.where("card_num IS NOT NULL AND trans_date IS NOT NULL"),
        "trans_date",
    )
    spans = spans.withColumns(metrics).select(
        "trans_id", "card_num", "start_dt", "end_dt", *metrics
    )
    return sink.start(CARD_SESSIONS, spans, partial(_merge_into_sessions, gap=gap))


def watch_reject_bursts(
    transactions: DataFrame, sink: Sink, min_rejects: int = 3, min_share: float = 0.5
) -> StreamingQuery:
    """Maintain `REJECT_BURSTS`: windows in which a terminal's rejects reach both `min_rejects` and `min_share`.

    Windows are one hour long and slide every 15 minutes. A burst is retracted if late successful
    transactions bring its reject rate below `min_share`.
    """
    detect_bursts = partial(
        _detect_reject_bursts, min_rejects=min_rejects, min_share=min_share
    )
    recompute = IncrementalRecompute(
        QUARTER_HOURS,
        REJECT_BURSTS,
        "terminal",
        HOUR,
        detect_bursts,
        "quarter",
        "window_start",
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        quarter_hours = batch_df.groupBy(
            "terminal", F.window("trans_date", "15 minutes")["start"].alias("quarter")
        ).agg(
            F.count("*").alias("trans_count"),
            F.count_if(is_reject()).alias("reject_count"),
            sum_amounts(amount_if(is_reject())).alias("rejected_amount"),
        )
        recompute.apply(draft, quarter_hours)

    return sink.start(
        REJECT_BURSTS,
        transactions.select("terminal", "trans_date", "oper_result", "amt"),
        process_batch,
    )


def _merge_into_sessions(draft: Draft, spans: DataFrame, gap: timedelta) -> None:
    """Merge new spans with existing sessions within `gap` of them. Other sessions are not rewritten."""
    affected_ranges = AffectedTimeRanges(spans, "card_num", "start_dt")
    if not (affected_days := affected_ranges.days(gap)):
        return
    # Session length is unbounded, so a session that overlaps the new spans may end on any later day.
    candidate_days = [
        day for day in draft.partitions(CARD_SESSIONS) if day >= str(min(affected_days))
    ]
    affected_sessions = affected_ranges.near(
        draft.read(CARD_SESSIONS, candidate_days), gap, "start_dt", "end_dt"
    )
    keys = ["card_num"]
    hot_keys = SaltingStrategy(spans, "trans_id", keys).hot_keys(keys)
    is_hot_key = is_among(key_hash(keys), hot_keys) if hot_keys else F.lit(False)
    draft.append(
        CARD_SESSIONS,
        session_changes(
            affected_sessions, spans, keys, gap, list(_SESSION_METRICS), is_hot_key
        ),
    )


def _detect_reject_bursts(
    quarters: DataFrame, min_rejects: int, min_share: float
) -> DataFrame:
    """Return reject bursts. Rejects are rare, so use them to prefilter windows before aggregating all transactions."""
    quarter_hour_starts = F.array(
        *(F.col("window_start") + 15 * MINUTE * i for i in range(4))
    )
    candidate_windows = materialize(
        quarters.where("reject_count > 0")
        .groupBy(
            "terminal",
            F.window("quarter", "1 hour", "15 minutes")["start"].alias("window_start"),
        )
        .agg(F.sum("reject_count").alias("rejects"))
        .where(F.col("rejects") >= min_rejects)
        .select(
            "terminal", "window_start", F.explode(quarter_hour_starts).alias("quarter")
        )
    )
    return (
        join_dimension(quarters, candidate_windows, ["terminal", "quarter"], "inner")
        .groupBy("terminal", "window_start")
        .agg(*(F.sum(name).alias(name) for name in _REJECT_METRICS))
        .where(F.col("reject_count") >= F.col("trans_count") * min_share)
    )
