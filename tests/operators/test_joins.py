from datetime import date

import pytest
from pyspark.sql import functions as F

from cardhouse.functions.times import DAY
from cardhouse.operators.as_of import join_as_of
from cardhouse.operators.joins import join_dimension, join_summary
from cardhouse.runtime import sizes
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.sizes import (
    is_broadcastable,
    choose_join_strategy,
    estimate_size_bytes,
)
from cardhouse.tables import DATE, TEXT, TIME, Table
from tests.support.plans import get_executed_plan
from tests.support.rows import frame, collect_rows, collect_values
from tests.support.settings import changed_settings

# Simulate adaptive query execution (AQE) on large partitions without relying on the recommended settings.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def test_join_strategy_depends_on_estimated_size(spark, monkeypatch):
    df = materialize(spark.range(50_000))
    size_bytes = estimate_size_bytes(df)

    assert choose_join_strategy(df.join(df, "id").join(df, "id")) == "broadcast"
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(size_bytes)}
    ):
        assert (choose_join_strategy(df), choose_join_strategy(df, copies=2)) == (
            "broadcast",
            "shuffle_hash",
        )
        monkeypatch.setattr(sizes, "HASHED_BYTES_PER_PARTITION", size_bytes // 8)
        assert choose_join_strategy(df, copies=2) is None


def test_dataframe_of_unknown_size_is_not_broadcastable(spark):
    assert not is_broadcastable(
        spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id int")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("join", [join_dimension, join_summary])
def test_skewed_join_key_is_split_across_tasks(spark, join):
    left_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    right_df = (
        left_df.groupBy("key").count()
        if join is join_summary
        else spark.range(60_000).toDF("key")
    )
    with changed_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert "skew=true" in get_executed_plan(join(left_df, right_df, "key", "inner"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "semi", "anti"])
def test_salting_balances_partitions_without_changing_results(spark, how):
    fact_df = spark.range(9000).selectExpr(
        "id", "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id % 2 * id END AS key"
    )
    dimension_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_dimension(fact_df, dimension_df, "key", how, spread_by="id")
        partition_sizes = collect_values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )

    assert max(partition_sizes) < 0.2 * sum(partition_sizes)
    assert collect_rows(joined_df) == collect_rows(
        fact_df.join(dimension_df, "key", how)
    )


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("daily_periods", [31, 100])
def test_as_of_join_matches_period_effective_on_event_date(spark, daily_periods):
    periods_table = Table(
        "periods",
        {"key": TEXT, "effective_from": DATE, "effective_to": DATE, "name": TEXT},
    )
    period_rows = [
        ("a", None, "2024-01-30", "first"),
        ("a", "2024-01-31", "2024-03-01", "second"),
        ("b", None, None, "b"),
    ]
    period_rows += [
        ("c", day, day, str(day))
        for day in (date(2024, 1, 20) + DAY * n for n in range(daily_periods))
    ]
    expected_by_event = {
        ("a", "1999-01-01"): "first",
        ("a", "2024-01-30 23:59:59.999999"): "first",
        ("a", "2024-01-31"): "second",
        ("a", "2024-03-01 12:00"): "second",
        ("a", "2024-03-02"): None,
        ("b", "2024-03-02"): "b",
        ("b", None): None,
        ("c", "2024-01-19"): None,
        ("c", "2024-02-01 08:00"): "2024-02-01",
        (None, "2024-03-02"): None,
    }
    joined_df = join_as_of(
        frame(spark, Table("events", {"key": TEXT, "at": TIME}), expected_by_event),
        frame(spark, periods_table, period_rows),
        ["key"],
        "at",
    )
    assert [name for _, _, name in collect_rows(joined_df)] == list(
        expected_by_event.values()
    )
