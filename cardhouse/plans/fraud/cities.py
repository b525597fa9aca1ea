"""Multi-city rule: a client transacts in different cities within a short window, across any of their cards."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.functions.operations import amount_if, is_success, sum_amounts
from cardhouse.functions.times import HOUR, to_micros
from cardhouse.operators.joins import join_dimension
from cardhouse.operators.sliding import flag_nearby_changes, with_distinct_counts
from cardhouse.operators.spans import (
    CELL,
    SESSION_START,
    as_spans,
    time_bucket,
    aggregate_session_buckets,
)
from cardhouse.operators.timeline import MICROS, Timeline
from cardhouse.plans.fraud import holders
from cardhouse.plans.fraud.rules import DEFAULT_RULES, FraudRules
from cardhouse.runtime.scratch import materialize, materialize_if_expensive
from cardhouse.runtime.sizes import is_broadcastable
from cardhouse.sources.dataset import TableSource, open_tables


def read_client_locations(tables: TableSource, *extra_columns: str) -> DataFrame:
    return holders.sightings(tables.read(T.FACT_TRANSACTIONS), tables, *extra_columns)


def with_multi_city_flag(
    timeline: Timeline, df: DataFrame, rules: FraudRules
) -> DataFrame:
    """Add `by_cities`, true when the preceding or following window has at least `rules.min_cities` distinct cities."""
    if rules.min_cities == 2:
        return flag_nearby_changes(timeline, df, "city", "by_cities", rules.city_window)
    windows = {"_before": -rules.city_window, "_after": rules.city_window}
    city_counts = with_distinct_counts(timeline, df, "city", windows)
    return city_counts.withColumn(
        "by_cities", F.greatest(*windows) >= rules.min_cities
    ).drop(*windows)


def city_hits(
    client_locations: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Return the `sightings` rows that match the rule. A row with a null city can match based on neighbouring rows."""
    timeline = holders.build_timeline(
        client_locations, "client", reach=rules.city_window
    )
    df = timeline.with_context(timeline.nearby_values("city"))
    flagged = timeline.without_context(with_multi_city_flag(timeline, df, rules))
    return flagged.where("by_cities").select(*client_locations.columns)


def rule_multi_city(
    spark: SparkSession, location: str, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Return an alert for every stored transaction that matches the multi-city rule."""
    tables = open_tables(spark, location)
    clients = tables.read(T.DIM_CLIENTS).select(*holders.client_detail_columns())
    hits = city_hits(read_client_locations(tables), rules)
    # Materialize the small set of hits so that sampling for skewed client keys does not recompute the rule.
    hits = hits if is_broadcastable(clients) else materialize(hits)
    hits = join_dimension(hits, clients, "client", spread_by="trans_id").fillna(
        {"fio": ""}
    )
    alerts = hits.withColumns(
        {
            "event_dt": F.col("trans_date"),
            "event_type": F.lit(rules.labels.several_cities),
        }
    )
    return alerts.select(*T.ALERT_COLUMNS, "client")


def city_counts_around(
    spark: SparkSession, location: str, window: timedelta = HOUR
) -> DataFrame:
    """Count the client's distinct cities in the `window` before and after each transaction."""
    tables = open_tables(spark, location)
    enriched = holders.with_cards_and_city(
        tables.read(T.FACT_TRANSACTIONS), holders.get_card_clients(tables), tables
    )
    # A row with a null client or timestamp gets its own window partition and a null city, so its counts are 0.
    is_eligible = "client IS NOT NULL AND trans_date IS NOT NULL"
    events = enriched.selectExpr(
        "trans_id",
        "client",
        "trans_date",
        f"IF({is_eligible}, city, NULL) AS city",
        f"IF({is_eligible}, NULL, trans_id) AS _alone",
    )
    timeline = holders.build_timeline(events, "client", "_alone", reach=window)
    df = timeline.with_context(timeline.nearby_values("city"))
    windows = {"cities_before": -window, "cities_after": window}
    city_counts = with_distinct_counts(timeline, df, "city", windows)
    return timeline.without_context(city_counts).select("trans_id", "client", *windows)


def multi_city_precheck(
    spark: SparkSession, location: str, window: timedelta = HOUR
) -> DataFrame:
    """Return transactions preceded by one in another city within `window`, which an authorization check would decline.

    Each row references the latest such transaction, which is the one before the client's most recent city change.
    """
    client_locations = _read_known_city_locations(spark, location)
    timeline = holders.build_timeline(client_locations, "client", reach=window)
    previous_if_changed = F.when(F.expr("previous.city != city"), F.col("previous"))
    running_window = timeline.in_order().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = (
        timeline.with_context(timeline.nearby_values("city", with_ids=True))
        .withColumn(
            "previous",
            F.lag(F.struct(MICROS, "trans_id", "city")).over(timeline.in_order()),
        )
        .withColumn(
            "other", F.last(previous_if_changed, ignorenulls=True).over(running_window)
        )
    )
    return (
        timeline.without_context(df)
        .where(_micros_since("other") <= to_micros(window))
        .select(
            *client_locations.columns,
            F.col("other.trans_id").alias("other_trans_id"),
            F.col("other.city").alias("other_city"),
            _micros_to_seconds(_micros_since("other")).alias("gap_seconds"),
        )
    )


def city_hop_pairs(
    spark: SparkSession, location: str, window: timedelta = HOUR
) -> DataFrame:
    """Aggregate city changes within `window` by city pair.

    Frequent pairs indicate neighbouring cities or misspellings rather than fraud.
    """
    timeline = holders.build_timeline(
        _read_known_city_locations(spark, location, "amt"), "client", reach=window
    )
    df = timeline.with_context(timeline.preceding_rows(1))
    df = df.withColumn(
        "previous", F.lag(F.struct(MICROS, "city")).over(timeline.in_order())
    )
    return (
        timeline.without_context(df)
        .where(
            F.expr("previous.city != city")
            & (_micros_since("previous") <= to_micros(window))
        )
        .groupBy(
            F.col("previous.city").alias("from_city"), F.col("city").alias("to_city")
        )
        .agg(
            F.count("*").alias("hops"),
            F.count_distinct("client").alias("client_count"),
            _micros_to_seconds(F.min(_micros_since("previous"))).alias(
                "min_gap_seconds"
            ),
            sum_amounts("amt").alias("amount_sum"),
        )
    )


def multi_city_episodes(
    spark: SparkSession, location: str, gap: timedelta = HOUR
) -> DataFrame:
    """Sessionize each client's transactions and return one row per session that spans multiple cities."""
    events = materialize_if_expensive(
        _read_known_city_locations(
            spark, location, "card_num", "amt", "oper_result"
        ).drop("trans_id")
    )
    session_window = Window.partitionBy("client", SESSION_START)
    session_buckets = materialize(
        aggregate_session_buckets(
            as_spans(events, "trans_date"), ["client"], gap, per=["city"]
        )
        .withColumn(
            "travels",
            F.min("city").over(session_window) != F.max("city").over(session_window),
        )
        .where("travels")
        .select("client", CELL, F.col(SESSION_START).alias("start_dt"))
        .distinct()
    )
    bucketed_events = events.withColumn(CELL, time_bucket("trans_date", gap))
    return (
        join_dimension(bucketed_events, session_buckets, ["client", CELL], "inner")
        .groupBy("client", "start_dt")
        .agg(
            F.max("trans_date").alias("end_dt"),
            F.count("*").alias("trans_count"),
            F.count_distinct("card_num").alias("card_count"),
            F.sort_array(F.collect_set("city")).alias("cities"),
            sum_amounts(amount_if(is_success())).alias("amount_sum"),
        )
    )


def _read_known_city_locations(
    spark: SparkSession, location: str, *extra_columns: str
) -> DataFrame:
    return read_client_locations(open_tables(spark, location), *extra_columns).where(
        "city IS NOT NULL"
    )


def _micros_since(struct_col: str) -> Column:
    return F.expr(f"{MICROS} - {struct_col}.{MICROS}")


def _micros_to_seconds(micros: Column) -> Column:
    return F.call_function("div", micros, F.lit(1_000_000))
