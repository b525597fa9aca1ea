"""Load the transaction fact table: parse and validate raw lines, then append each id once."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.functions.comparisons import first_matching_label
from cardhouse.functions.feed_text import (
    is_invalid_amount,
    is_invalid_time,
    parse_amount,
    parse_time,
)
from cardhouse.operators.joins import join_dimension
from cardhouse.operators.screening import (
    get_valid_records,
    refuse,
    refused,
    screen_keys,
    unknown_flagger,
)
from cardhouse.plans.loading.stored_ids import already_stored, append_facts
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.session import run_concurrently
from cardhouse.sources.warehouse import Draft
from cardhouse.tables import (
    CORRUPT_RECORD_COLUMN,
    FACT_TRANSACTIONS,
    LANDED_LINES,
    REJ_TRANSACTIONS,
    STG_TRANSACTIONS,
    TRANSACTIONS_FILE,
)


def unreadable() -> dict[str, Column]:
    """Return the conditions that identify a malformed staged line, keyed by rejection reason."""
    return {
        "damaged": F.isnotnull(CORRUPT_RECORD_COLUMN),
        "bad_time": is_invalid_time(),
        "bad_amount": is_invalid_amount(),
    }


def parse_transactions(lines: DataFrame, *kept: str) -> DataFrame:
    """Parse staged lines into typed transactions with their file date, passing through the `kept` columns."""
    return lines.select(
        F.col("transaction_id").alias("trans_id"),
        parse_time().alias("trans_date"),
        "card_num",
        "oper_type",
        parse_amount().alias("amt"),
        "oper_result",
        "terminal",
        *kept,
        F.col("batch_date").alias("file_date"),
    )


def stage_transactions(draft: Draft) -> None:
    """Overwrite the landed dates' staging partitions with parsed, well-formed lines; keep duplicates and null ids."""
    parsed = parse_transactions(
        draft.read(LANDED_LINES).where(first_matching_label(unreadable()).isNull()),
        "file_name",
    )
    staged = parsed.withColumnRenamed("file_date", "batch_date")
    draft.replace_partitions(STG_TRANSACTIONS, staged, draft.partitions(LANDED_LINES))


def quarantine_malformed_lines(draft: Draft) -> None:
    """Quarantine only the malformed staged lines, so they can be returned to the sender before the load."""
    malformed_lines = refused(
        draft.read(LANDED_LINES).withColumn(
            "reason", first_matching_label(unreadable())
        )
    )
    line_counts = malformed_lines.groupBy(*malformed_lines.columns).agg(
        F.count("*").alias("copies")
    )
    draft.replace_partitions(
        REJ_TRANSACTIONS, line_counts, draft.partitions(LANDED_LINES)
    )


def validate_transactions(
    draft: Draft, cards: DataFrame | None = None, terminals: DataFrame | None = None
) -> DataFrame:
    """Validate each staged date's distinct lines. `cards` and `terminals` are optional `known_keys` lookups.

    Rejection reasons, in priority order: null_id, conflict, damaged, bad_time, bad_amount, unknown_card,
    unknown_terminal and already_loaded, which covers both the fact table and earlier staged dates.
    The key checks are independent, so they run concurrently.
    """
    staged = draft.read(LANDED_LINES)
    foreign_key_checks = {
        reason: partial(unknown_flagger, staged, column, known_keys, "_unknown")
        for reason, column, known_keys in (
            ("unknown_card", "card_num", cards),
            ("unknown_terminal", "terminal", terminals),
        )
        if known_keys is not None
    }
    lines, existing_ids, *flaggers = run_concurrently(
        draft.spark,
        partial(screen_keys, staged, "transaction_id", list(TRANSACTIONS_FILE.columns)),
        partial(already_stored, draft, staged),
        *foreign_key_checks.values(),
    )
    lines = refuse(lines, unreadable())
    for reason, flag_unknown_keys in zip(foreign_key_checks, flaggers):
        lines = refuse(flag_unknown_keys(lines), {reason: F.col("_unknown")}).drop(
            "_unknown"
        )
    if len(draft.partitions(LANDED_LINES)) > 1:
        # An id has at most one valid line per date but any number of rejected ones, so salt those to avoid skew.
        salt = F.when(F.isnotnull("reason"), F.xxhash64(*TRANSACTIONS_FILE.columns))
        first_date = F.min("batch_date").over(
            Window.partitionBy("transaction_id", salt)
        )
        lines = refuse(lines, {"already_loaded": F.col("batch_date") > first_date})
    existing_ids = existing_ids.withColumn("_stored", F.lit(True))
    return refuse(
        join_dimension(lines, existing_ids, "transaction_id"),
        {"already_loaded": F.col("_stored")},
    ).drop("_stored")


def load_transactions(
    draft: Draft,
    cards: DataFrame | None = None,
    terminals: DataFrame | None = None,
    add_to_quarantine: bool = False,
) -> None:
    """Append all valid staged lines; rejected lines overwrite, or are appended to, the dates' quarantine partitions."""
    draft.create(FACT_TRANSACTIONS, REJ_TRANSACTIONS)
    batch_dates = draft.partitions(LANDED_LINES)
    if not batch_dates:
        return
    lines = materialize(validate_transactions(draft, cards, terminals))
    run_concurrently(
        draft.spark,
        partial(
            draft.replace_partitions,
            REJ_TRANSACTIONS,
            refused(lines),
            [] if add_to_quarantine else batch_dates,
        ),
        partial(append_facts, draft, parse_transactions(get_valid_records(lines))),
    )


def get_file_loaded_facts(facts: DataFrame) -> DataFrame:
    """Return the facts loaded from feed files, excluding imported rows, which have no `file_date`."""
    return facts.where("file_date IS NOT NULL").drop("fraud_label")
