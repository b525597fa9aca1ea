"""Apply backdated source corrections and restate the fraud report.

The nightly extract misses changes dated at or before its watermark. This job finds those changes,
merges them into the history tables from their effective dates, and re-evaluates the affected
transactions against the corrected point-in-time cardholders. Where the result differs from the
stored report, rows are added, relabelled or withdrawn.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.functions.comparisons import is_distinct_from, first_matching_label
from cardhouse.operators.as_of import join_as_of
from cardhouse.operators.joins import (
    join_dimension,
    join_summary,
    allow_skew_split,
    union_all,
)
from cardhouse.operators.periods import splice_corrections, validity_periods
from cardhouse.operators.scd import overwrite_changed
from cardhouse.operators.screening import flag_unknown_keys, known_keys
from cardhouse.plans.fraud.documents import document_fault
from cardhouse.plans.fraud.holders import (
    CONTACT_COLUMNS,
    get_blacklisted_passports,
    card_documents,
    client_detail_columns,
    join_cards,
    with_city,
)
from cardhouse.plans.fraud.report import backfill_report
from cardhouse.plans.fraud.rules import DEFAULT_RULES, FraudRules
from cardhouse.plans.fraud.verdicts import RULE_INPUT_COLUMNS, caught
from cardhouse.plans.loading.dimensions import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    EXTRACTED_DIMENSIONS,
    Dimension,
    changed_at,
    get_initial_history,
)
from cardhouse.plans.quality.reconciliation import reconcile
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.session import run_concurrently
from cardhouse.sources.dataset import Dataset, OverlaySource, TableSource
from cardhouse.sources.warehouse import Draft, Warehouse, get_partition_values

RESTATEMENTS = T.Table(
    "rep_fraud_restatements",
    {
        "trans_id": T.TEXT,
        "event_dt": T.TIME,
        "change_type": T.TEXT,
        "old_event_type": T.TEXT,
        "new_event_type": T.TEXT,
        "old_client": T.TEXT,
        "new_client": T.TEXT,
        "passport": T.TEXT,
        "fio": T.TEXT,
        "phone": T.TEXT,
    },
)

HOLDER_COLUMNS = ("client", *CONTACT_COLUMNS)
# Join path from a transaction to its cardholder: each dimension and its join key, in join order.
DIMENSION_JOIN_KEYS = {CARDS: "card_num", ACCOUNTS: "account_num", CLIENTS: "client"}

# Cardholder views used for evaluation: as of the transaction date before and after the corrections, and current.
BEFORE, AFTER, TODAY = VIEWS = ("before", "after", "today")

DimensionFrames = Mapping[Dimension, DataFrame]


def find_backdated_corrections(
    stored: TableSource, source: TableSource
) -> DimensionFrames:
    """Find non-conflicting source rows that differ from the dimensions but are dated at or before the watermark.

    `valid_from` is set to the change date. Undated rows and rows with unknown parent keys are excluded.
    """
    corrections = {}
    for dimension in EXTRACTED_DIMENSIONS:
        missed = reconcile(dimension, stored, source).where("status = 'missed'")
        missed = missed.withColumn("batch_date", changed_at().cast("date")).where(
            "batch_date IS NOT NULL"
        )
        if dimension.parent:
            parent_keys = known_keys(
                stored.read(dimension.parent.table), corrections[dimension.parent]
            )
            missed = flag_unknown_keys(
                missed, dimension.parent_column, parent_keys, "is_orphan"
            ).where("NOT is_orphan")
        corrections[dimension] = materialize(
            missed.selectExpr(*dimension.table.columns, "batch_date AS valid_from")
        )
    return corrections


def find_restated_rows(
    corrected_tables: TableSource,
    old_histories: DimensionFrames,
    corrections: DimensionFrames,
    rules: FraudRules,
) -> DataFrame:
    """Find affected transactions whose reported label differs from the label under the corrected histories.

    Differences unrelated to the corrections are ignored: those where the point-in-time label is unchanged
    and the current dimensions still produce the reported label, if there is one.
    """
    affected_keys = _get_affected_ownership_keys(old_histories, corrections)
    transactions = corrected_tables.read(T.FACT_TRANSACTIONS).where(
        "trans_date IS NOT NULL"
    )
    transactions = with_city(
        join_cards(transactions, affected_keys.select("card_num").distinct(), "semi"),
        corrected_tables,
    )
    enriched = _expand_by_view(
        materialize(transactions.select(*RULE_INPUT_COLUMNS, "city")),
        affected_keys,
        old_histories,
        corrected_tables,
    )
    violation = document_fault(rules).alias("document_fault")
    rule_inputs = materialize(
        enriched.select(*RULE_INPUT_COLUMNS, "view", "city", violation, *HOLDER_COLUMNS)
    )
    existing_report = corrected_tables.read(
        T.REP_FRAUD, get_partition_values(T.FACT_TRANSACTIONS, rule_inputs)
    )
    labels = union_all(
        [
            caught(rule_inputs, rules, apart=["view"]),
            existing_report.selectExpr("*", "'old_event_type' AS view"),
        ]
    )
    labels_by_view = (
        labels.groupBy("trans_id")
        .pivot("view", [*VIEWS, "old_event_type"])
        .agg(F.max("event_type"))
    )
    is_stale_label = F.isnotnull("old_event_type") & is_distinct_from(
        "old_event_type", TODAY
    )
    changed_labels = labels_by_view.where(
        is_distinct_from("old_event_type", AFTER)
        & (is_distinct_from(BEFORE, AFTER) | is_stale_label)
    )
    change_types = {
        "added": F.isnull("old_event_type"),
        "withdrawn": F.isnull("new_event_type"),
        "relabelled": F.lit(True),
    }
    return (
        rule_inputs.join(changed_labels, "trans_id")
        .groupBy("trans_id", "trans_date", "old_event_type", AFTER)
        .agg(
            _value_in_view("client", BEFORE).alias("old_client"),
            *(_value_in_view(name, AFTER).alias(name) for name in HOLDER_COLUMNS),
        )
        .withColumnsRenamed(
            {"trans_date": "event_dt", AFTER: "new_event_type", "client": "new_client"}
        )
        .withColumn("change_type", first_matching_label(change_types))
        .fillna({"fio": ""})
        .select(*RESTATEMENTS.columns)
    )


def apply_restatement(
    draft: Draft,
    stored: TableSource,
    source: TableSource,
    rules: FraudRules = DEFAULT_RULES,
) -> None:
    """Write corrected dimensions and histories to the draft, log the restatement and update the report.

    `stored` is the draft's base version or an external table source. The job is idempotent: corrected
    dimensions match the source, so a rerun finds no further corrections.
    """
    corrections = find_backdated_corrections(stored, source)
    old_histories = {
        dimension: get_initial_history(dimension, stored)
        for dimension in EXTRACTED_DIMENSIONS
    }
    write_tasks = []
    for dimension, corrected_rows in corrections.items():
        updates = corrected_rows.withColumnRenamed("valid_from", "batch_date")
        upserted = overwrite_changed(
            stored.read(dimension.table), updates, dimension.key, dimension.tracked
        )
        write_tasks.append(partial(draft.replace, dimension.table, upserted))
        write_tasks.append(
            partial(
                draft.replace,
                dimension.history,
                splice_corrections(
                    old_histories[dimension], corrected_rows, dimension.key
                ),
            )
        )
    run_concurrently(draft.spark, *write_tasks)
    draft_tables = (
        T.REP_FRAUD,
        *(
            table
            for dimension in EXTRACTED_DIMENSIONS
            for table in (dimension.table, dimension.history)
        ),
    )
    corrected_tables = OverlaySource(
        stored, {table: draft.read(table) for table in draft_tables}
    )
    changes = materialize(
        find_restated_rows(corrected_tables, old_histories, corrections, rules)
    )
    draft.append(RESTATEMENTS, changes)
    _amend_report(draft, changes)


def backdated_restatement(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Apply backdated source corrections and return the report rows they add, relabel or withdraw.

    Writes the corrected tables to `output` and updates its report, backfilling the report first if it is missing.
    """
    tables = Dataset(spark, location)
    warehouse = Warehouse.at_or_scratch(spark, output)
    if not warehouse.has(T.REP_FRAUD):
        backfill_report(warehouse, tables)
    with warehouse.draft() as draft:
        draft.clear(RESTATEMENTS)
        apply_restatement(draft, tables, tables)
    return warehouse.read(RESTATEMENTS)


def _value_in_view(column: str, view: str) -> Column:
    return F.expr(f"max({column}) FILTER (WHERE view = '{view}')")


def _expand_by_view(
    transactions: DataFrame,
    affected_keys: DataFrame,
    old_histories: DimensionFrames,
    corrected_tables: TableSource,
) -> DataFrame:
    """Return one row per transaction and view in `VIEWS`, with that view's cardholder and document details."""

    def build_periods(dimension: Dimension, history: DataFrame, view: str) -> DataFrame:
        keys = affected_keys.select(
            F.col(DIMENSION_JOIN_KEYS[dimension]).alias(dimension.key)
        ).distinct()
        versions = join_summary(history, keys, dimension.key, "semi")
        return validity_periods(
            allow_skew_split(versions), dimension.key, dimension.tracked
        ).withColumn("view", F.lit(view))

    enriched = transactions.withColumn("view", F.explode(F.lit([BEFORE, AFTER])))
    for dimension, join_key in DIMENSION_JOIN_KEYS.items():
        corrected_history = corrected_tables.read(dimension.history)
        periods = build_periods(dimension, old_histories[dimension], BEFORE).union(
            build_periods(dimension, corrected_history, AFTER)
        )
        if dimension is CLIENTS:
            clients = periods.select(
                *client_detail_columns(), "view", "effective_from", "effective_to"
            )
            periods = join_summary(
                clients, get_blacklisted_passports(corrected_tables), "passport"
            )
        enriched = join_as_of(
            enriched, periods, [join_key, "view"], "trans_date", spread_by="trans_id"
        )
    return union_all(
        [
            enriched,
            join_cards(transactions, card_documents(corrected_tables)).withColumn(
                "view", F.lit(TODAY)
            ),
        ]
    )


def _get_affected_ownership_keys(
    histories: DimensionFrames, corrections: DimensionFrames
) -> DataFrame:
    """Return all past and present (card, account, client) key combinations for the affected cards.

    A card is affected if it is linked to a corrected record or shares a client with such a card.
    """

    def get_parent_links(dimension: Dimension) -> DataFrame:
        key_columns = dimension.key, dimension.parent_column
        return union_all(
            frames[dimension].select(*key_columns)
            for frames in (histories, corrections)
        ).distinct()

    ownership_keys = materialize(
        join_summary(get_parent_links(CARDS), get_parent_links(ACCOUNTS), "account_num")
    )
    directly_affected = materialize(
        union_all(
            join_dimension(
                ownership_keys,
                corrections[dimension].select(F.col(dimension.key).alias(join_key)),
                join_key,
                "semi",
            )
            for dimension, join_key in DIMENSION_JOIN_KEYS.items()
        )
    )
    same_client_keys = join_summary(
        ownership_keys, directly_affected.select("client").distinct(), "client", "semi"
    )
    affected_cards = (
        union_all([directly_affected, same_client_keys]).select("card_num").distinct()
    )
    return materialize(join_summary(ownership_keys, affected_cards, "card_num", "semi"))


def _amend_report(draft: Draft, changes: DataFrame) -> None:
    """Overwrite the affected report partitions. Added rows get the date of the run that should have flagged them."""
    partition_dates = get_partition_values(T.REP_FRAUD, changes)
    existing_report = draft.read(T.REP_FRAUD, partition_dates)
    upserts = (
        changes.where("new_event_type IS NOT NULL")
        .join(existing_report.select("trans_id", "report_dt"), "trans_id", "left")
        .withColumn("report_dt", F.expr("coalesce(report_dt, date(event_dt))"))
        .withColumnRenamed("new_event_type", "event_type")
    )
    updated_report = union_all(
        [
            existing_report.join(changes, "trans_id", "anti"),
            upserts.select(*T.REP_FRAUD.columns),
        ]
    )
    draft.replace_partitions(T.REP_FRAUD, updated_report, partition_dates)
