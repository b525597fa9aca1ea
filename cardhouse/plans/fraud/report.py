"""Build the fraud report. Each flagged transaction appears once, under the first run and rule that matched it.

A daily run applies the document rule to that day's transactions. The other two rules also look back
one window length before the day and include the following midnight, so a pattern that spans
midnight is completed by the next run.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardhouse.functions.times import (
    DAY,
    expand_dates,
    epoch_micros,
    to_micros,
    midnight,
    moment,
    time_bucket_index,
)
from cardhouse.plans.defaults import REPORT_DATE
from cardhouse.plans.fraud.holders import (
    CONTACT_COLUMNS,
    detect_skewed_keys,
    prefilter_cards,
    with_holder,
)
from cardhouse.plans.fraud.rules import DEFAULT_RULES, FraudRules
from cardhouse.plans.fraud.verdicts import (
    caught,
    build_rule_inputs,
    label_rule_hits,
    prefilter_candidates,
)
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.sizes import is_broadcastable
from cardhouse.sources.dataset import TableSource, open_tables
from cardhouse.sources.warehouse import Draft, Snapshot, Warehouse, get_partition_values
from cardhouse.tables import FACT_TRANSACTIONS, NULL_PARTITION_VALUE, REP_FRAUD


def report_rows(
    tables: TableSource, days: Sequence[date], rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the report rows for all `days` in a single pass."""
    start = moment(midnight(min(days))) - rules.reach
    end = moment(midnight(max(days))) + DAY
    transactions = tables.read(FACT_TRANSACTIONS, expand_dates(days, 1)).where(
        F.col("trans_date").between(start, end)
    )
    if len(days) == 1:
        # A single day has fewer transactions than there are cards, so keeping the contact columns avoids a larger join.
        rule_inputs = materialize(
            build_rule_inputs(
                transactions,
                prefilter_cards(transactions, tables),
                rules,
                kept=CONTACT_COLUMNS,
            )
        )
        hits = _get_hits_by_report_date(
            prefilter_candidates(rule_inputs, rules), days, rules
        ).fillna({"fio": ""})
    else:
        run_number = F.row_number().over(
            Window.partitionBy("trans_id").orderBy("report_dt")
        )
        salting = detect_skewed_keys(transactions)
        rule_inputs = build_rule_inputs(transactions, tables, rules, spread=salting)
        if not is_broadcastable(transactions):
            rule_inputs = prefilter_candidates(materialize(rule_inputs), rules)
        hits = _get_hits_by_report_date(rule_inputs, days, rules)
        hits = with_holder(
            hits.withColumn("run_number", run_number).where("run_number = 1"),
            tables,
            salting,
        )
    return hits.withColumnRenamed("trans_date", "event_dt").select(*REP_FRAUD.columns)


def append_report(
    draft: Draft,
    tables: TableSource,
    days: Sequence[date],
    rules: FraudRules = DEFAULT_RULES,
) -> None:
    """Append the report rows for `days`, deduplicating against existing rows for those and adjacent dates only."""
    reported_ids = draft.read(REP_FRAUD, expand_dates(days, 1)).select("trans_id")
    draft.append(
        REP_FRAUD,
        report_rows(tables, days, rules).join(reported_ids, "trans_id", "anti"),
    )


def backfill_report(
    warehouse: Warehouse,
    tables: TableSource,
    rules: FraudRules = DEFAULT_RULES,
    days_per_step: int = 92,
) -> None:
    """Idempotently backfill the report for all transaction dates, committing in batches of `days_per_step`."""
    warehouse.create(REP_FRAUD)
    days = _get_transaction_dates(tables)
    for start in range(0, len(days), days_per_step):
        with warehouse.draft() as draft:
            append_report(draft, tables, days[start : start + days_per_step], rules)


def fraud_report_day(
    spark: SparkSession,
    location: str,
    day: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Append the rows for `day` to the warehouse at `output` (a new one by default) and return the full report."""
    tables = open_tables(spark, location)
    warehouse = Warehouse.at_or_scratch(spark, output)
    with warehouse.draft() as draft:
        append_report(draft, tables, [day])
    return warehouse.read(REP_FRAUD)


def fraud_report_backfill(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Backfill and return the report, reproducing the daily runs with current rather than historical dimensions."""
    warehouse = Warehouse.at_or_scratch(spark, output)
    backfill_report(warehouse, open_tables(spark, location))
    return warehouse.read(REP_FRAUD)


def _get_transaction_dates(tables: TableSource) -> list[date]:
    """Return the transaction dates, using warehouse metadata to avoid a scan if the fact table is fully partitioned."""
    if isinstance(tables, Snapshot) and all(
        folder.partition for folder in tables.folders(FACT_TRANSACTIONS)
    ):
        partition_values = tables.partitions(FACT_TRANSACTIONS)
    else:
        partition_values = get_partition_values(
            FACT_TRANSACTIONS, tables.read(FACT_TRANSACTIONS)
        )
    return [
        date.fromisoformat(value)
        for value in partition_values
        if value != NULL_PARTITION_VALUE
    ]


def _get_hits_by_report_date(
    rule_inputs: DataFrame, days: Sequence[date], rules: FraudRules
) -> DataFrame:
    """Return the hits for each report date, nulling out each rule's input column outside that rule's time range."""
    micros_into_day = F.col("_micros_into_day")
    in_city_window = micros_into_day >= -to_micros(rules.city_window)
    masked_inputs = _assign_report_dates(rule_inputs, days, rules).withColumns(
        {
            "document_fault": F.when(
                micros_into_day.between(0, to_micros(DAY) - 1), F.col("document_fault")
            ),
            "city": F.when(in_city_window, F.col("city")),
            "oper_type": F.when(
                micros_into_day >= -to_micros(rules.probe_window), F.col("oper_type")
            ),
        }
    )
    hits = caught(masked_inputs, rules, apart=["report_dt"])
    return label_rule_hits(
        hits.withColumn("by_cities", F.col("by_cities") & in_city_window), rules
    )


def _assign_report_dates(
    rule_inputs: DataFrame, days: Sequence[date], rules: FraudRules
) -> DataFrame:
    """Explode each transaction into one row per `report_dt` whose run covers it; rows near midnight belong to two."""
    micros = F.col("_made")
    day_numbers = F.sequence(
        time_bucket_index(micros - 1, DAY),
        time_bucket_index(micros + to_micros(rules.reach), DAY),
    )
    run_columns = {
        "report_dt": F.expr("date_from_unix_date(int(_day_number))"),
        "_micros_into_day": micros - F.col("_day_number") * to_micros(DAY),
    }
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return (
        rule_inputs.withColumn("_made", epoch_micros("trans_date"))
        .withColumn("_day_number", F.explode(day_numbers))
        .withColumns(run_columns)
        .where(f"report_dt IN ({date_literals})")
        .drop("_made", "_day_number")
    )
