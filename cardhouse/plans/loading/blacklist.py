"""Load the passport blacklist from cumulative month-to-date files."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.functions.times import calendar_day
from cardhouse.operators.joins import union_all
from cardhouse.operators.screening import refused
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.session import run_concurrently
from cardhouse.sources.warehouse import Draft
from cardhouse.tables import FACT_BLACKLIST, REJ_BLACKLIST, STG_BLACKLIST


def get_replaced_months(staged_df: DataFrame) -> dict[date, date]:
    """Map batch dates to the month they overwrite, for batches whose earliest entry is on the first of a month."""
    starts_df = (
        staged_df.where("passport_num IS NOT NULL")
        .groupBy("batch_date")
        .agg(F.min("entry_dt").alias("start"))
    )
    return dict(sorted(starts_df.where("day(start) = 1").collect()))


def validate_blacklist_entries(
    existing_df: DataFrame, staged_df: DataFrame, replaced_months: Mapping[date, date]
) -> DataFrame:
    """Deduplicate staged entries by passport and batch date, keeping the earliest entry date, and flag rejects.

    `until` is the later batch date that overwrites the entry's month, or `date.max`. An entry is
    rejected while an existing or previously accepted entry for its passport is still active. Precomputing
    `until` allows any number of dates to be validated in one pass over each passport's few entries.
    """
    null_passport_key = F.when(F.isnull("passport_num"), F.col("entry_dt")).alias(
        "_nameless"
    )
    entries_df = (
        staged_df.groupBy("passport_num", "batch_date", null_passport_key)
        .agg(
            F.min("entry_dt").alias("entry_dt"),
            F.count("*").alias("copies"),
            F.min("file_name").alias("file_name"),
        )
        .drop("_nameless")
    )
    preceding_window = (
        Window.partitionBy("passport_num")
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    active_until = F.aggregate(
        F.collect_list(F.struct("batch_date", "until")).over(preceding_window),
        calendar_day(date.min),
        lambda until, entry: F.when(
            until <= entry["batch_date"], entry["until"]
        ).otherwise(until),
    )
    with_passport_df = (
        union_all(
            [
                entries_df.where("passport_num IS NOT NULL"),
                existing_df.withColumn("batch_date", calendar_day(date.min)),
            ]
        )
        .withColumn("until", _replacement_date(replaced_months))
        .withColumn(
            "reason", F.when(active_until > F.col("batch_date"), "already_listed")
        )
        .where("copies IS NOT NULL")
    )
    return union_all(
        [
            with_passport_df,
            entries_df.where("passport_num IS NULL").withColumn(
                "reason", F.lit("null_id")
            ),
        ]
    )


def load_blacklist(draft: Draft) -> None:
    """Apply all staged batches in date order, rewriting only the partitions of replaced months."""
    draft.create(FACT_BLACKLIST, REJ_BLACKLIST)
    batch_dates = draft.partitions(STG_BLACKLIST)
    if not batch_dates:
        return
    staged_df = draft.read(STG_BLACKLIST)
    replaced_months = get_replaced_months(staged_df)
    entries_df = materialize(
        validate_blacklist_entries(
            draft.read(FACT_BLACKLIST), staged_df, replaced_months
        )
    )
    active_df = entries_df.where(
        F.isnull("reason") & (F.col("until") == date.max)
    ).select(*FACT_BLACKLIST.columns)
    run_concurrently(
        draft.spark,
        partial(
            draft.replace_partitions,
            REJ_BLACKLIST,
            refused(entries_df).drop("until"),
            batch_dates,
        ),
        partial(
            draft.replace_partitions,
            FACT_BLACKLIST,
            active_df,
            replaced_months.values(),
        ),
    )


def _replacement_date(replaced_months: Mapping[date, date]) -> Column:
    candidate_dates = [
        F.expr(
            f"IF(batch_date < DATE '{day}' AND trunc(entry_dt, 'MM') = DATE '{month}', DATE '{day}', NULL)"
        )
        for day, month in sorted(replaced_months.items())
    ]
    return F.coalesce(*candidate_dates, F.lit(date.max))
