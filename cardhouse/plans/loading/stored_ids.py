"""Find incoming transaction ids that are already loaded, without a full scan of the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.functions.comparisons import is_any_of
from cardhouse.operators import bloom
from cardhouse.operators.joins import join_dimension
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.sizes import is_broadcastable
from cardhouse.sources.dataset import TableSource
from cardhouse.sources.warehouse import Draft, Warehouse
from cardhouse.tables import FACT_TRANSACTIONS, Table

LOADED_ID_FILTER = Table(
    "loaded_id_filter", dict.fromkeys(bloom.COLUMNS, "bigint"), fold=bloom.merge_filters
)
# Maximum number of ids to check with point lookups against the fact table's file statistics.
MAX_LOOKUPS = 500


def write_loaded_id_filter(draft: Draft, facts: DataFrame, room: int = 1) -> None:
    """Write a Bloom filter of the fact ids, sized for `room` times their count at under two bytes per id."""
    draft.replace(
        LOADED_ID_FILTER, bloom.build_filter(facts, "trans_id", room * facts.count())
    )


def refresh_loaded_id_filter(warehouse: Warehouse) -> None:
    """Rebuild the Bloom filter with spare capacity if it is missing or over capacity."""
    facts = warehouse.read(FACT_TRANSACTIONS)
    if (
        not warehouse.has(LOADED_ID_FILTER)
        or bloom.get_filter_capacity(warehouse.read(LOADED_ID_FILTER)) < facts.count()
    ):
        with warehouse.draft() as draft:
            write_loaded_id_filter(draft, draft.read(FACT_TRANSACTIONS), room=2)


def append_facts(draft: Draft, rows: DataFrame) -> None:
    """Append rows to the fact table and add their ids to the Bloom filter, if it exists."""
    new_folders = draft.append(FACT_TRANSACTIONS, rows)
    if draft.has(LOADED_ID_FILTER):
        template_filter = draft.scan(
            LOADED_ID_FILTER, draft.folders(LOADED_ID_FILTER)[:1]
        )
        draft.append(
            LOADED_ID_FILTER,
            bloom.build_compatible_filter(
                draft.scan(FACT_TRANSACTIONS, new_folders), "trans_id", template_filter
            ),
        )


def already_stored(tables: TableSource, lines: DataFrame) -> DataFrame:
    """Return the transaction ids in `lines` that already exist in the fact table.

    The Bloom filter, if present, rules out nearly all new ids; if few candidates remain, point lookups
    check them. Otherwise, since ids tend to increase, only the overlapping id range is joined.
    """
    incoming_ids = lines.select("transaction_id")
    existing_ids = tables.read(FACT_TRANSACTIONS).selectExpr(
        "trans_id AS transaction_id"
    )
    if tables.has(LOADED_ID_FILTER):
        probed_ids = bloom.probe_filter(
            incoming_ids.dropna().distinct(),
            "transaction_id",
            tables.read(LOADED_ID_FILTER),
            "maybe",
        )
        incoming_ids = materialize(probed_ids.where("maybe").drop("maybe"))
        if len(candidates := incoming_ids.head(MAX_LOOKUPS + 1)) <= MAX_LOOKUPS:
            return materialize(
                existing_ids.where(
                    is_any_of("transaction_id", [row[0] for row in candidates])
                )
            )
    min_incoming_id = incoming_ids.agg(F.min("transaction_id")).first()[0]
    existing_ids = existing_ids.where(F.col("transaction_id") >= F.lit(min_incoming_id))
    if not is_broadcastable(incoming_ids):
        max_existing_id = existing_ids.agg(F.max("transaction_id")).first()[0]
        incoming_ids = materialize(
            incoming_ids.where(
                F.col("transaction_id") <= F.lit(max_existing_id)
            ).distinct()
        )
    return materialize(
        join_dimension(existing_ids, incoming_ids, "transaction_id", "semi")
    )
