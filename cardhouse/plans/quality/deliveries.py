"""Checks on the daily feed files: control totals, diffs against earlier deliveries and batch validation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.functions.comparisons import is_distinct_from, first_matching_label
from cardhouse.functions.feed_text import (
    is_invalid_amount,
    is_invalid_time,
    parse_amount,
    parse_time,
)
from cardhouse.functions.operations import sum_amounts
from cardhouse.functions.times import calendar_day
from cardhouse.operators.joins import join_dimension
from cardhouse.operators.screening import (
    deduplicate_with_conflict_flag,
    flag_unknown_keys,
)
from cardhouse.plans.loading.dimensions import CARDS, TERMINALS, get_expected_keys
from cardhouse.plans.loading.stored_ids import already_stored
from cardhouse.sources.dataset import TableSource, open_tables
from cardhouse.sources.feed_tables import (
    read_blacklist_feed,
    read_terminal_feed,
    read_transaction_feed,
)

# One row per `file_date`, with the date of the baseline delivery it is compared against.
_COMPARISONS = T.Table("comparisons", {"file_date": T.DATE, "batch_date": T.DATE})


def transactions_batch_gate(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows violating each constraint per pending date, and report whether an all-or-nothing load would pass.

    A date is `publishable` if it and all earlier dates are clean, because the first failure stops the run.
    """
    tables = open_tables(spark, location)
    transactions = read_transaction_feed(tables)
    flagged = flag_unknown_keys(
        transactions, "card_num", get_expected_keys(CARDS, tables), "unknown_cards"
    )
    flagged = flag_unknown_keys(
        flagged, "terminal", get_expected_keys(TERMINALS, tables), "unknown_terminals"
    )
    violation_flags = ("unreadable", "unknown_cards", "unknown_terminals")
    existing_ids = already_stored(tables, transactions).withColumn(
        "is_stored", F.lit(True)
    )
    counts_by_id = (
        flagged.withColumn("unreadable", is_invalid_time() | is_invalid_amount())
        .groupBy("batch_date", "transaction_id")
        .agg(
            F.count("*").alias("lines"),
            *(F.count_if(flag).alias(flag) for flag in violation_flags),
        )
        .withColumn(
            "first_date", F.min("batch_date").over(Window.partitionBy("transaction_id"))
        )
    )
    violation_exprs = {
        "null_ids": "IF(transaction_id IS NULL, lines, 0)",
        "repeated_ids": "IF(transaction_id IS NOT NULL AND lines > 1, lines, 0)",
        "earlier_ids": "IF(transaction_id IS NOT NULL AND (is_stored OR first_date < batch_date), lines, 0)",
        **{flag: flag for flag in violation_flags},
    }
    return (
        join_dimension(counts_by_id, existing_ids, "transaction_id")
        .groupBy(F.col("batch_date").alias("file_date"))
        .agg(
            F.sum("lines").alias("row_count"),
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in violation_exprs.items()
            ),
        )
        .withColumn("clean", F.greatest(*violation_exprs) == 0)
        # The unpartitioned window is safe because only one row per date remains.
        .withColumn(
            "publishable", F.bool_and("clean").over(Window.orderBy("file_date"))
        )
    )


def feed_control_totals(spark: SparkSession, location: str) -> DataFrame:
    """Compute row, ID and amount totals per file date and transaction day, for reconciliation with the sender."""
    return (
        read_transaction_feed(open_tables(spark, location))
        .withColumns({"trans_day": parse_time().cast("date"), "amt": parse_amount()})
        .groupBy(F.col("batch_date").alias("file_date"), "trans_day")
        .agg(
            F.datediff(F.min("batch_date"), "trans_day").alias("lag_days"),
            F.count("*").alias("row_count"),
            F.count_distinct("transaction_id").alias("id_count"),
            sum_amounts("amt").alias("amount_sum"),
            (F.count("amount") - F.count("amt")).alias("unreadable_amounts"),
        )
    )


def get_terminal_snapshots(tables: TableSource) -> DataFrame:
    """Return one row per terminal and batch date, excluding terminals with conflicting rows on that date."""
    deduplicated = deduplicate_with_conflict_flag(
        read_terminal_feed(tables), ["terminal_id", "batch_date"], TERMINALS.tracked
    )
    return deduplicated.where("NOT is_disputed").drop("is_disputed")


def terminal_snapshot_diff(spark: SparkSession, location: str) -> DataFrame:
    """Find terminals added, removed or changed between consecutive daily snapshots.

    The first snapshot is compared against the dimension.
    """
    tables = open_tables(spark, location)
    dates = sorted(
        row[0]
        for row in read_terminal_feed(tables).select("batch_date").distinct().collect()
    )
    values = F.struct(*TERMINALS.tracked).alias("value")
    snapshots = get_terminal_snapshots(tables).select(
        "batch_date", "terminal_id", values
    )
    existing = tables.read(T.DIM_TERMINALS).select(
        calendar_day(date.min).alias("batch_date"), "terminal_id", values
    )
    diff = _diff_snapshots(
        snapshots.union(existing),
        snapshots,
        "terminal_id",
        dict(zip(dates, [date.min, *dates])),
    )
    change_type = first_matching_label(
        {"added": F.isnull("old"), "removed": F.isnull("new"), "changed": F.lit(True)}
    )
    changed_columns = (
        F.when(
            (F.col("change_type") == "changed")
            & is_distinct_from(f"old.{name}", f"new.{name}"),
            name,
        )
        for name in TERMINALS.tracked
    )
    return diff.withColumn("change_type", change_type).select(
        "file_date",
        "terminal_id",
        "change_type",
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        F.col("old.terminal_city").alias("old_city"),
        F.col("new.terminal_city").alias("new_city"),
    )


def blacklist_file_diff(spark: SparkSession, location: str) -> DataFrame:
    """Find passports that each delivery adds, redates or withdraws, relative to the month's previous full snapshot.

    A delivery is a full snapshot if its earliest entry date is the first of a month. Only a full
    snapshot can withdraw a passport.
    """
    entries = read_blacklist_feed(open_tables(spark, location)).dropna(
        subset=["passport_num", "entry_dt"]
    )
    start_dates = dict(entries.groupBy("batch_date").agg(F.min("entry_dt")).collect())
    full_snapshot_dates = [day for day, start in start_dates.items() if start.day == 1]
    baselines = {
        day: max(
            (
                other
                for other in full_snapshot_dates
                if day.replace(day=1) <= other < day
            ),
            default=None,
        )
        for day in start_dates
    }
    snapshots = entries.groupBy("batch_date", "passport_num").agg(
        F.min("entry_dt").alias("value")
    )
    change_type = first_matching_label(
        {"added": F.isnull("old"), "withdrawn": F.isnull("new"), "redated": F.lit(True)}
    )
    return (
        _diff_snapshots(snapshots, snapshots, "passport_num", baselines)
        .where(F.isnotnull("new") | F.col("file_date").isin(full_snapshot_dates))
        .withColumn("change_type", change_type)
        .selectExpr(
            "file_date",
            "passport_num",
            "change_type",
            "old AS old_entry_dt",
            "new AS new_entry_dt",
        )
    )


def _diff_snapshots(
    earlier: DataFrame, later: DataFrame, key: str, baselines: dict[date, date | None]
) -> DataFrame:
    """Return keys whose `value` on a file date (`new`) differs from the value on its baseline date (`old`)."""
    records = [
        {"file_date": day, "batch_date": baseline}
        for day, baseline in baselines.items()
    ]
    old = earlier.join(
        F.broadcast(_COMPARISONS.frame(earlier.sparkSession, records)), "batch_date"
    )
    new = later.selectExpr("batch_date AS file_date", key, "value AS new")
    joined = old.selectExpr("file_date", key, "value AS old").join(
        new, ["file_date", key], "full"
    )
    return joined.where(is_distinct_from("old", "new"))
