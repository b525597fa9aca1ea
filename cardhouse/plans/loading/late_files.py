"""Load transaction files that arrive after their batch date has been published."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.operators.joins import join_dimension, union_all
from cardhouse.operators.screening import known_keys
from cardhouse.plans.fraud.holders import with_cached_holders
from cardhouse.plans.fraud.report import append_report
from cardhouse.plans.fraud.rules import FraudRules
from cardhouse.plans.loading.intake import stage_files
from cardhouse.plans.loading.load_log import get_last_published_date
from cardhouse.plans.loading.transactions import load_transactions, stage_transactions
from cardhouse.runtime.session import run_concurrently
from cardhouse.sources.drop_folder import DroppedFile
from cardhouse.sources.warehouse import Draft, Snapshot, get_partition_values


def load_late_files(
    draft: Draft, snapshot: Snapshot, files: Sequence[DroppedFile], rules: FraudRules
) -> None:
    """Append late transactions under their original file date and rerun the fraud rules for affected past dates.

    Records are validated against the published facts and dimensions in `snapshot`, and rejects are appended to their
    date's quarantine partition. Dimensions, histories, the blacklist and existing report rows are unchanged.
    """
    draft.clear(T.LANDED_LINES)
    stage_files(draft, T.TRANSACTIONS_FILE, files)
    parent_key_dfs = (
        known_keys(snapshot.read(table)) for table in (T.DIM_CARDS, T.DIM_TERMINALS)
    )
    load_task = partial(
        load_transactions, draft, *parent_key_dfs, add_to_quarantine=True
    )
    run_concurrently(draft.spark, load_task, partial(stage_transactions, draft))
    affected_dates = _get_affected_report_dates(
        draft.apart_from(snapshot, T.FACT_TRANSACTIONS), rules
    )
    if rerun_dates := [
        day for day in affected_dates if day <= get_last_published_date(snapshot)
    ]:
        append_report(draft, with_cached_holders(draft), rerun_dates, rules)


def get_delivery_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return transactions appended (`file_date` set) or reported as fraud (`event_type` set) between two snapshots."""
    appended_df = after.apart_from(before, T.FACT_TRANSACTIONS)
    reported_df = after.apart_from(before, T.REP_FRAUD)
    reported_existing_ids_df = reported_df.select("trans_id").join(
        appended_df, "trans_id", "anti"
    )
    candidate_facts_df = after.read(
        T.FACT_TRANSACTIONS, get_partition_values(T.REP_FRAUD, reported_df)
    ).drop("file_date")
    affected_df = union_all(
        [
            appended_df,
            join_dimension(
                candidate_facts_df, reported_existing_ids_df, "trans_id", "semi"
            ),
        ]
    )
    labelled_df = join_dimension(affected_df, reported_df, "trans_id")
    return labelled_df.select(
        "trans_id", "trans_date", "amt", "file_date", "event_type", "report_dt"
    )


def _get_affected_report_dates(
    transactions_df: DataFrame, rules: FraudRules
) -> list[date]:
    """Return the report dates whose input window includes any of the transactions.

    A date's window runs from `rules.reach` before its midnight up to and including the next midnight.
    """
    offsets = (-timedelta.resolution, timedelta(0), rules.reach)
    day_col = F.explode(
        F.array(*((F.col("trans_date") + offset).cast("date") for offset in offsets))
    ).alias("day")
    valid_dates_df = transactions_df.select(day_col).where(
        f"day BETWEEN DATE '{date.min}' AND DATE '{date.max}'"
    )
    return sorted(day for (day,) in valid_dates_df.distinct().collect())
