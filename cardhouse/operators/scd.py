"""Slowly changing dimensions: overwrite in place (SCD type 1) and keep version history (SCD type 2).

Both take `updates` with at most one row per non-null key and `batch_date`. Any number of batch dates
is applied in one pass, with the same result as applying them in order. The tracked columns are
compared as one struct, which makes the comparison null-safe.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.functions.comparisons import all_null
from cardhouse.operators.joins import join_dimension, union_all
from cardhouse.runtime.sizes import is_broadcastable

# Sentinel end date for a version that is still current.
OPEN_END_DATE = date(9999, 12, 31)


def filter_new_or_changed(
    updates: DataFrame, existing: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the updates of a single batch date that have a new key or differ from any existing row for their key."""
    state = _tracked_struct_expr(tracked_cols)
    joined = join_dimension(
        updates, existing.selectExpr(key, f"{state} AS _stored"), key
    )
    return joined.where(f"{state} IS DISTINCT FROM _stored").drop("_stored").distinct()


def overwrite_changed(
    dimension: DataFrame, updates: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the dimension with `updates` upserted (SCD type 1).

    A new key is inserted with its incoming `create_dt` and `update_dt`. A change to any tracked
    column overwrites them all, keeps `create_dt` and sets `update_dt` to the batch date. Rows with
    no update are unchanged, and are not shuffled if the incoming keys can be broadcast.
    """
    state = _tracked_struct_expr(tracked_cols)
    record = f"struct({state} AS state, create_dt, update_dt)"
    differs_from_previous = f"{state} != lag({state}) OVER {_batch_date_window(key)}"
    update_summary = (
        updates.selectExpr(
            key,
            "batch_date",
            f"{record} AS record",
            f"{differs_from_previous} AS changes_again",
        )
        .groupBy(key)
        .agg(
            F.expr("min(batch_date) AS first_date"),
            F.expr("min_by(record, batch_date) AS first"),
            F.expr("max_by(record.state, batch_date) AS last_state"),
            F.expr("max(batch_date) FILTER (WHERE changes_again) AS last_change"),
        )
    )
    unmatched, matched = (
        join_dimension(dimension, updates.select(key), key, how)
        for how in ("anti", "semi")
    )
    merged = update_summary.join(
        matched.selectExpr(key, f"{record} AS stored"), key, "left"
    )
    resolved = merged.selectExpr(
        key,
        "last_state AS state",
        "coalesce(stored, first) AS origin",
        "CAST(coalesce(last_change, IF(stored.state != first.state, first_date, NULL)) AS TIMESTAMP_NTZ) AS changed",
    )
    upserted = resolved.selectExpr(
        key,
        "state.*",
        "origin.create_dt",
        "coalesce(changed, origin.update_dt) AS update_dt",
    )
    return unmatched.select(*upserted.columns).union(upserted)


def as_current_versions(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", f"DATE '{OPEN_END_DATE}' AS effective_to", "true AS is_current"
    )


def version_changes(
    current: DataFrame,
    closed: DataFrame,
    updates: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the updates that change the version history, as input for `apply_scd2_changes`.

    An update is a change if it differs from any current version of its key, or if there is none. It
    `opens` a version unless all tracked columns are null: such an update soft-deletes an existing
    key, but still opens the first version of a new key.
    """
    state = _tracked_struct_expr(tracked_cols)
    window = _batch_date_window(key)
    existing = union_all(
        [current.selectExpr(key, f"{state} AS state"), closed.select(key)]
    )
    if is_broadcastable(updates):
        existing = existing.join(F.broadcast(updates.select(key)), key, "semi")
    current_state = F.expr("IF(min(state) = max(state), min(state), NULL) AS _in_force")
    existing_keys = existing.groupBy(key).agg(current_state, F.expr("true AS _known"))
    return (
        updates.join(existing_keys, key, "left")
        .selectExpr("*", f"coalesce(lag({state}) OVER {window}, _in_force) AS _before")
        .where(f"{state} IS DISTINCT FROM _before")
        .withColumn("next_change", F.expr(f"lead(batch_date) OVER {window}"))
        .withColumn("is_first", F.expr(f"row_number() OVER {window} = 1"))
        .withColumn(
            "opens", ~all_null(tracked_cols) | F.expr("_known IS NULL AND is_first")
        )
        .drop("_in_force", "_known", "_before")
    )


def apply_scd2_changes(current: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the versions that replace `current`. A change closes all open versions of its key on the previous day."""
    first_changes = changes.where("is_first").selectExpr(
        key, "batch_date AS next_change"
    )
    versions = union_all(
        [
            join_dimension(current, first_changes, key),
            as_current_versions(changes.where("opens")),
        ]
    )
    validity_cols = {
        "effective_to": F.expr("coalesce(date_sub(next_change, 1), effective_to)"),
        "is_current": F.expr("next_change IS NULL"),
    }
    return versions.withColumns(validity_cols).selectExpr(*current.columns)


def _tracked_struct_expr(tracked_cols: Sequence[str]) -> str:
    return f"struct({', '.join(tracked_cols)})"


def _batch_date_window(key: str) -> str:
    return f"(PARTITION BY {key} ORDER BY batch_date)"
