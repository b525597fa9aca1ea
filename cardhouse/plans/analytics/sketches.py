"""Approximate queries using bounded-size sketches, where exact results would shuffle every transaction."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.functions.operations import is_success
from cardhouse.operators import bloom
from cardhouse.plans.fraud.holders import with_city
from cardhouse.plans.loading.stored_ids import LOADED_ID_FILTER, write_loaded_id_filter
from cardhouse.sources.dataset import TableSource, open_tables
from cardhouse.sources.warehouse import Draft, Warehouse

CARD_SKETCHES = T.Table(
    "card_sketches",
    {
        "terminal_city": T.TEXT,
        "trans_day": T.DATE,
        "trans_count": T.COUNT,
        "cards": "binary",
    },
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
CARD_SKETCH_BITS = 14
# KLL accuracy parameter: keeps the normalized rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
# Frequent-items sketch counters per potential heavy hitter, and Spark's limit on the number of counters.
COUNTERS_PER_HEAVY_KEY = 15
MAX_COUNTERS = 1_000_000
# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def add_to_card_sketches(
    draft: Draft, transactions: DataFrame, tables: TableSource
) -> None:
    """Merge new and late-arriving transactions into the daily city sketches without reading existing facts."""
    group_cols = [
        F.col("city").alias("terminal_city"),
        F.col("trans_date").cast("date").alias("trans_day"),
    ]
    # Hash card numbers first, because the sketch ignores empty strings.
    card_sketch = F.hll_sketch_agg(F.xxhash64("card_num"), CARD_SKETCH_BITS)
    enriched = with_city(transactions.dropna(subset=["card_num", "trans_date"]), tables)
    new_sketches = enriched.groupBy(group_cols).agg(
        F.count("*").alias("trans_count"), card_sketch.alias("cards")
    )
    grouped = (
        draft.read(CARD_SKETCHES)
        .unionByName(new_sketches)
        .groupBy("terminal_city", "trans_day")
    )
    draft.replace(
        CARD_SKETCHES,
        grouped.agg(
            F.sum("trans_count").alias("trans_count"),
            F.hll_union_agg("cards").alias("cards"),
        ),
    )


def estimate_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct card counts per city, using only the daily sketches."""
    window_7d = (
        Window.partitionBy("terminal_city")
        .orderBy(F.unix_date("trans_day"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        *("terminal_city", "trans_day", "trans_count"),
        F.hll_sketch_estimate("cards").alias("cards_day"),
        F.hll_sketch_estimate(F.hll_union_agg("cards").over(window_7d)).alias(
            "cards_7d"
        ),
    )


def approx_active_cards(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Rebuild the card sketches in `output` from all stored transactions and estimate active card counts."""
    tables = open_tables(spark, location)
    warehouse = Warehouse.at_or_scratch(spark, output)
    with warehouse.draft() as draft:
        draft.clear(CARD_SKETCHES)
        add_to_card_sketches(draft, tables.read(T.FACT_TRANSACTIONS), tables)
    return estimate_active_cards(warehouse.read(CARD_SKETCHES))


def approx_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of successful transaction amounts per city and operation type.

    Amounts are sketched as integer minor units, so every estimate is an amount present in the data.
    """
    tables = open_tables(spark, location)
    successful = tables.read(T.FACT_TRANSACTIONS).where(
        is_success() & F.isnotnull("amt")
    )
    grouped = with_city(successful, tables).groupBy(
        F.col("city").alias("terminal_city"), "oper_type"
    )
    sketches = grouped.agg(
        F.count("*").alias("trans_count"),
        F.min("amt").alias("min_amt"),
        F.max("amt").alias("max_amt"),
        F.expr(
            f"kll_sketch_agg_bigint(bigint(amt * 100), {QUANTILE_SKETCH_SIZE}) AS amounts"
        ),
    )
    quantiles = {
        f"p{percentile}": F.expr(
            f"kll_sketch_get_quantile_bigint(amounts, {percentile / 100}D) * 0.01"
        ).cast(T.AMOUNT)
        for percentile in (50, 90, 99)
    }
    return sketches.withColumns(quantiles).drop("amounts")


def approx_heavy_hitters(
    spark: SparkSession, location: str, share: float = 0.0015
) -> DataFrame:
    """Return cards and terminals whose estimated count is at least `share` of the rows with a non-null key.

    The sketch is sized to keep the count error below one fifth of that threshold. Raises `ValueError`
    if `share` is too small for that error bound or greater than 1.
    """
    if not COUNTERS_PER_HEAVY_KEY / MAX_COUNTERS <= share <= 1:
        raise ValueError(
            f"share must lie between {COUNTERS_PER_HEAVY_KEY / MAX_COUNTERS:f} and 1"
        )
    num_counters = int(COUNTERS_PER_HEAVY_KEY / share)
    transactions = open_tables(spark, location).read(T.FACT_TRANSACTIONS)
    return (
        transactions.selectExpr(
            "stack(2, 'card', card_num, 'terminal', terminal) AS (entity, business_key)"
        )
        .where("business_key IS NOT NULL")
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("entity", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(business_key, {num_counters}) AS keys"),
        )
        .groupBy("entity")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(keys, {num_counters}) AS keys"),
        )
        .selectExpr(
            "entity",
            f"inline(approx_top_k_estimate(keys, {num_counters}))",
            "total_rows",
        )
        .toDF("entity", "business_key", "estimated_count", "total_rows")
        .where(F.col("estimated_count") >= F.col("total_rows") * share)
    )


def flag_maybe_loaded_ids(incoming: DataFrame, summaries: TableSource) -> DataFrame:
    """Return each incoming id with its `line_count`. Only ids flagged `maybe_loaded` need a fact table lookup."""
    by_id = incoming.where("transaction_id IS NOT NULL").groupBy(
        F.col("transaction_id").alias("trans_id")
    )
    id_counts = by_id.agg(F.count("*").alias("line_count"))
    return bloom.probe_filter(
        id_counts, "trans_id", summaries.read(LOADED_ID_FILTER), "maybe_loaded"
    )


def approx_loaded_id_screen(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the Bloom filter of loaded ids to `output`, then check incoming rows against the filter only."""
    tables = open_tables(spark, location)
    warehouse = Warehouse.at_or_scratch(spark, output)
    with warehouse.draft() as draft:
        write_loaded_id_filter(draft, tables.read(T.FACT_TRANSACTIONS))
    return flag_maybe_loaded_ids(tables.read(T.TXN_FEED), warehouse.snapshot())
