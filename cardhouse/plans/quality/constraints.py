"""Database-style constraint checks: uniqueness, referential integrity, nullability and SCD history consistency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.functions.comparisons import all_null, is_distinct_from
from cardhouse.operators.joins import join_dimension, union_all
from cardhouse.operators.scd import OPEN_END_DATE
from cardhouse.plans.loading.dimensions import CARDS, Dimension
from cardhouse.sources.dataset import open_tables
from cardhouse.sources.feed_tables import with_batch_date

FEEDS = (T.TXN_FEED, T.TERMINAL_FEED, T.BLACKLIST_FEED)
SOURCES = (T.SRC_CLIENTS, T.SRC_ACCOUNTS, T.SRC_CARDS)
# (child table, foreign key column, parent tables that may contain the key)
FOREIGN_KEYS = (
    (T.SRC_ACCOUNTS, "client", (T.DIM_CLIENTS, T.SRC_CLIENTS)),
    (T.SRC_CARDS, "account", (T.DIM_ACCOUNTS, T.SRC_ACCOUNTS)),
    (T.TXN_FEED, "card_num", (T.DIM_CARDS, T.SRC_CARDS)),
    (T.TXN_FEED, "terminal", (T.DIM_TERMINALS, T.TERMINAL_FEED)),
)
REQUIRED_NON_KEY_COLUMNS = ("effective_to", "is_current")


def duplicate_keys_check(spark: SparkSession, location: str) -> DataFrame:
    """Find null or duplicate keys in each source table and within each batch date of a feed.

    `distinct_rows` is 1 for exact duplicates, which a load deduplicates, and higher for conflicts, which it rejects.
    """
    tables = open_tables(spark, location)

    def find_key_violations(table: T.Table) -> DataFrame:
        df = tables.read(table)
        df = (
            with_batch_date(df).drop("file_name")
            if table in FEEDS
            else df.selectExpr("*", "date(NULL) AS batch_date")
        )
        return (
            df.groupBy(*df.columns)
            .count()
            .groupBy(
                F.col("batch_date").alias("file_date"),
                F.col(table.key).alias("business_key"),
            )
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
            .where("row_count > 1 OR business_key IS NULL")
            .select(F.lit(table.name).alias("source"), "*")
        )

    return union_all(map(find_key_violations, FEEDS + SOURCES))


def orphan_references_check(spark: SparkSession, location: str) -> DataFrame:
    """Find clients, accounts, cards and terminals that pending rows reference but that are neither loaded nor pending."""
    tables = open_tables(spark, location)

    def find_orphans(
        child: T.Table, column: str, parents: tuple[T.Table, ...]
    ) -> DataFrame:
        parent_keys = union_all(
            tables.read(parent).selectExpr(f"{parent.key} AS missing_key")
            for parent in parents
        )
        return (
            tables.read(child)
            .where(F.isnotnull(column))
            .groupBy(F.col(column).alias("missing_key"))
            .agg(F.count("*").alias("row_count"), F.min(child.key).alias("first_child"))
            .join(parent_keys, "missing_key", "anti")
            .select(F.lit(f"{child.name}.{column}").alias("reference"), "*")
        )

    return union_all(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


def missing_values_check(spark: SparkSession, location: str) -> DataFrame:
    """Count nulls and blanks per column of the inputs and the card history; a null in a required column fails."""
    tables = open_tables(spark, location)

    def build_column_profile_sql(table: T.Table, name: str) -> str:
        blank_count_sql = (
            f"count_if(trim({name}) = '')" if table.columns[name] == T.TEXT else "0L"
        )
        return (
            f"struct('{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({name}) AS null_count, {blank_count_sql} AS blank_count, "
            f"{name in (table.key, *REQUIRED_NON_KEY_COLUMNS)} AS required)"
        )

    def profile_table(table: T.Table) -> DataFrame:
        columns = F.array(
            *(F.expr(build_column_profile_sql(table, name)) for name in table.columns)
        )
        return (
            tables.read(table).agg(columns.alias("columns")).select(F.inline("columns"))
        )

    profiles = union_all(map(profile_table, (*FEEDS, *SOURCES, T.DIM_CARDS_HIST)))
    return profiles.withColumn("passed", F.expr("NOT required OR null_count = 0"))


def find_history_violations(
    dimension: Dimension, history: DataFrame, current: DataFrame
) -> DataFrame:
    """Return one row per key and violation in an SCD Type 2 history, with the number of affected `versions`.

    several_current: more than one current version.
    flag_mismatch: a current version without the open end date, or a closed version with it.
    same_end: closed versions that share an end date.
    drift: a current version that differs from the dimension.
    no_current: no current version although the dimension has non-null tracked values.
    unknown_*: the key is missing from the dimension.
    """
    key = dimension.key
    values = F.struct(*dimension.tracked)
    counts_by_end_date = history.groupBy(key, "effective_to").agg(
        F.count_if("is_current").alias("current"),
        F.count_if(~F.col("is_current")).alias("closed"),
    )
    joined = join_dimension(
        history.where("is_current"),
        current.select(key, values.alias("now")),
        key,
        "inner",
    )
    drifted = joined.where(is_distinct_from(values, "now")).selectExpr(
        key, "1L AS drifted"
    )
    dimension_keys = current.select(
        key, F.expr("0L AS current"), (~all_null(dimension.tracked)).alias("is_in_use")
    )
    violation_exprs = {
        "several_current": "IF(sum(current) > 1, sum(current), NULL)",
        "flag_mismatch": f"nullif(sum(IF(effective_to = DATE '{OPEN_END_DATE}', closed, current)), 0)",
        "same_end": "sum(closed) FILTER (WHERE closed > 1)",
        "drift": "sum(drifted)",
        "no_current": "IF(bool_or(is_in_use) AND sum(current) = 0, 0L, NULL)",
        f"unknown_{dimension.record}": "IF(count(is_in_use) = 0, sum(current + closed), NULL)",
    }
    return (
        union_all([counts_by_end_date, drifted, dimension_keys])
        .groupBy(key)
        .agg(*(F.expr(expr).alias(name) for name, expr in violation_exprs.items()))
        .unpivot(key, list(violation_exprs), "problem", "versions")
        .where("versions IS NOT NULL")
    )


def cards_history_check(spark: SparkSession, location: str) -> DataFrame:
    """Run `find_history_violations` on the card history; valid cards produce no rows."""
    tables = open_tables(spark, location)
    return find_history_violations(
        CARDS, tables.read(CARDS.history), tables.read(CARDS.table)
    )
