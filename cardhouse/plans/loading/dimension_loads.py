"""Load staged dimension records into the quarantine, current-state (SCD1) and history (SCD2) tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.operators.scd import (
    filter_new_or_changed,
    overwrite_changed,
    apply_scd2_changes,
    version_changes,
)
from cardhouse.operators.screening import (
    get_valid_records,
    known_keys,
    refuse,
    reject_unknown_keys,
    refused,
    screen_keys,
)
from cardhouse.plans.loading.dimensions import TERMINALS, Dimension
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.session import run_concurrently
from cardhouse.runtime.sizes import UNPACKED, is_broadcastable
from cardhouse.sources.warehouse import Draft
from cardhouse.tables import CLOSED, CURRENT, TIME, Table


class DimensionLoad:
    """Validate all staged batches and write them to a dimension and its history, or just to the `only` table.

    Foreign keys must exist in `parents`, the `known_keys` of the parent dimension. Batches older than
    the last loaded date are rejected, as they would overwrite newer data. The load's `keys` are
    available before it is written, so dependent loads do not have to wait for the write.
    """

    def __init__(
        self,
        draft: Draft,
        dimension: Dimension,
        parents: DataFrame | None = None,
        only: Table | None = None,
    ):
        self._draft, self._dimension = draft, dimension
        self._targets = [only] if only else [dimension.table, dimension.history]
        self._dates = draft.partitions(dimension.staging)
        self._stored = draft.read(dimension.table)
        validated_df = validate_records(
            dimension, draft.read(dimension.staging), parents
        )
        if last_date := max(
            draft.progress.get(_last_load_date_key(table), "")
            for table in self._targets
        ):
            validated_df = refuse(
                validated_df,
                {"out_of_order": F.expr(f"batch_date < DATE '{last_date}'")},
            )
        self._last_date = max([last_date, *self._dates])
        self._screened = materialize(validated_df) if self._dates else validated_df

    def keys(self) -> DataFrame:
        """Return the `known_keys` the dimension will have after this load."""
        return known_keys(
            self._stored, get_valid_records(self._screened).select(self._dimension.key)
        )

    def write(self, add_to_quarantine: bool = False) -> None:
        """Apply valid rows. Rejected rows overwrite, or are appended to, the staged dates' quarantine partitions."""
        draft, dimension = self._draft, self._dimension
        writers = {
            dimension.table: self._write_dimension,
            dimension.history: self._write_history,
        }
        draft.create(dimension.quarantine, *self._targets)
        if self._dates:
            overwrite_dates = [] if add_to_quarantine else self._dates
            write_quarantine = partial(
                draft.replace_partitions,
                dimension.quarantine,
                refused(self._screened),
                overwrite_dates,
            )
            run_concurrently(
                draft.spark,
                write_quarantine,
                *(writers[table] for table in self._targets),
            )
            draft.progress.update(
                {_last_load_date_key(table): self._last_date for table in self._targets}
            )

    def _write_dimension(self) -> None:
        dimension = self._dimension
        upserted_df = overwrite_changed(
            self._stored, self._news_to(self._stored), dimension.key, dimension.tracked
        )
        self._draft.replace(dimension.table, upserted_df)

    def _write_history(self) -> None:
        dimension = self._dimension
        current_df, closed_df = (
            self._draft.read(dimension.history, [state]) for state in (CURRENT, CLOSED)
        )
        updates_df = self._news_to(current_df)
        # Few rows change. Materializing gives Spark their size, so it can avoid reshuffling the current versions.
        changes_df = materialize(
            version_changes(
                current_df, closed_df, updates_df, dimension.key, dimension.tracked
            )
        )
        self._draft.replace_partitions(
            dimension.history,
            apply_scd2_changes(current_df, changes_df, dimension.key),
            [CURRENT],
        )

    def _news_to(self, existing_df: DataFrame) -> DataFrame:
        """Return the rows to apply. A single large full snapshot is mostly unchanged rows, so filter those out."""
        dimension = self._dimension
        incoming_df = self._deliveries()
        if (
            dimension.source
            or len(self._dates) > 1
            or is_broadcastable(incoming_df, UNPACKED)
        ):
            return incoming_df
        return materialize(
            filter_new_or_changed(
                incoming_df, existing_df, dimension.key, dimension.tracked
            )
        )

    def _deliveries(self) -> DataFrame:
        """Return the valid rows. File feeds have no timestamps, so their `create_dt` is set to the batch date."""
        valid_df = get_valid_records(self._screened)
        if self._dimension.source:
            return valid_df
        return valid_df.withColumns(
            {
                "create_dt": F.col("batch_date").cast(TIME),
                "update_dt": F.lit(None).cast(TIME),
            }
        )


def prepare_dimension_loads(
    draft: Draft, extracted: Sequence[Dimension]
) -> dict[Table, DimensionLoad]:
    """Build loads for the terminals and `extracted` dimensions, keyed by table. Parents must be listed first."""
    loads = {}

    def prepare_in_order(*dimensions: Dimension) -> None:
        for dimension in dimensions:
            parent_keys_df = (
                loads[dimension.parent.table].keys() if dimension.parent else None
            )
            loads[dimension.table] = DimensionLoad(draft, dimension, parent_keys_df)

    run_concurrently(
        draft.spark,
        partial(prepare_in_order, *extracted),
        partial(prepare_in_order, TERMINALS),
    )
    return loads


def validate_records(
    dimension: Dimension, staged_df: DataFrame, parents: DataFrame | None
) -> DataFrame:
    """Validate the staged business keys, and the foreign keys if the parent's `known_keys` are provided."""
    validated_df = screen_keys(
        staged_df,
        dimension.key,
        [name for name in dimension.table.columns if name in staged_df.columns],
    )
    if parents is None:
        return validated_df
    return reject_unknown_keys(
        validated_df,
        dimension.parent_column,
        parents,
        f"unknown_{dimension.parent.record}",
    )


def _last_load_date_key(table: Table) -> str:
    return f"last date of {table.name}"
