from datetime import date
from pathlib import Path

import pytest

from cardhouse import tables as T
from cardhouse.sources.dataset import JdbcSource, Dataset, open_tables
from cardhouse.sources.warehouse import ConcurrentPublishError
from tests.support.rows import frame, collect_rows, collect_values, write_tables

FACTS = T.FACT_TRANSACTIONS


@pytest.fixture
def append(spark, warehouse):
    def publish(*records):
        with warehouse.draft() as draft:
            draft.append(FACTS, frame(spark, FACTS, records))

    return publish


def read_transaction_ids(source, partitions=None):
    return collect_values(source.read(FACTS, partitions), "trans_id")


def test_draft_changes_are_isolated_until_published(spark, warehouse, append):
    append(("1", "2024-01-01"))
    with warehouse.draft() as draft:
        draft.append(FACTS, frame(spark, FACTS, [("2", "2024-01-01")]))
        assert (read_transaction_ids(draft), read_transaction_ids(warehouse)) == (
            ["1", "2"],
            ["1"],
        )

    assert (
        read_transaction_ids(warehouse),
        read_transaction_ids(warehouse.snapshot(1)),
    ) == (["1", "2"], ["1"])


def test_failed_draft_rolls_back_all_tables(spark, warehouse, append):
    append(("1", "2024-01-01"))
    with pytest.raises(ZeroDivisionError), warehouse.draft() as draft:
        draft.clear(FACTS)
        draft.replace(T.DIM_CARDS, frame(spark, T.DIM_CARDS, [("card",)]))
        raise ZeroDivisionError

    assert read_transaction_ids(warehouse) == ["1"]
    with pytest.raises(LookupError, match="no table dim_cards"):
        warehouse.read(T.DIM_CARDS)


def test_second_concurrent_publish_fails(warehouse, append):
    with pytest.raises(ConcurrentPublishError), warehouse.draft() as draft:
        draft.create(FACTS)
        append(("1", "2024-01-01"))

    assert read_transaction_ids(warehouse) == ["1"]


def test_conform_matches_columns_by_name(spark):
    assert collect_rows(
        T.DIM_CARDS.conform(spark.sql("SELECT 'a' AS account_num, 'c' AS card_num"))
    ) == [("c", "a", None, None)]
    with pytest.raises(ValueError, match="dim_cards has no column colour"):
        T.DIM_CARDS.conform(spark.sql("SELECT 'red' AS colour"))


def test_reads_and_overwrites_only_selected_partitions(spark, warehouse, append):
    append(("1", "2024-01-01 23:59:59"), ("2", "2024-01-02"), ("3", None))
    assert len(warehouse.read(FACTS, [date(2024, 1, 1)]).inputFiles()) == 1

    with warehouse.draft() as draft:
        draft.replace_partitions(
            FACTS, frame(spark, FACTS, [("4", "2024-01-02")]), [date(2024, 1, 1)]
        )
    assert (
        read_transaction_ids(warehouse),
        read_transaction_ids(warehouse, [T.NULL_PARTITION_VALUE]),
    ) == (["2", "3", "4"], ["3"])


def test_compaction_imports_attached_rows_and_retires_merged_folders(
    warehouse, append, tmp_path
):
    folder = write_tables(
        tmp_path / "elsewhere", {FACTS: [("1", "2024-01-01"), ("2", None)]}
    )
    with warehouse.draft() as draft:
        draft.attach(FACTS, f"{folder}/fact_transactions.parquet")
    append(("3", "2024-01-02"), ("4", "2024-01-03"))
    append(("5", "2024-01-02"))
    assert read_transaction_ids(
        warehouse, [date(2024, 1, 3), T.NULL_PARTITION_VALUE]
    ) == ["2", "4"]

    with warehouse.draft() as draft:
        draft.move_in(FACTS)
        draft.compact(FACTS)

    assert read_transaction_ids(warehouse) == ["1", "2", "3", "4", "5"]
    assert (
        len(warehouse.snapshot().folders(FACTS))
        == len(warehouse.snapshot().partitions(FACTS))
        == 4
    )
    assert [Path(path).name for path in warehouse.retired_folders(keep=1)] == [
        "part=2024-01-02"
    ] * 2
    assert warehouse.retired_folders(keep=2) == []


def test_partition_pruning_applies_to_attached_files(warehouse, append, tmp_path):
    folder = write_tables(
        tmp_path / "elsewhere", {FACTS: [("1", "2024-01-01"), ("2", None)]}
    )
    with warehouse.draft() as draft:
        draft.attach(FACTS, f"{folder}/fact_transactions.parquet")
    append(("3", "2024-01-01"), ("4", "2024-01-02"))

    assert not any(
        "elsewhere" in path
        for path in warehouse.read(FACTS, ["2024-01-02"]).inputFiles()
    )
    assert [
        read_transaction_ids(warehouse, [day])
        for day in ("2024-01-01", "2024-01-02", T.NULL_PARTITION_VALUE)
    ] == [["1", "3"], ["4"], ["2"]]


def test_open_tables_detects_warehouse_or_parquet_source(
    spark, warehouse, append, awkward
):
    append(("1", "2024-01-01"))
    assert read_transaction_ids(open_tables(spark, warehouse.root)) == ["1"]
    assert open_tables(spark, awkward) == Dataset(spark, awkward)


def test_jdbc_options_are_merged_per_table_and_hidden_from_repr(spark):
    # The URL and password are dummy values.
    options = {"url": "jdbc:postgresql://example.invalid/bank", "password": "made-up"}
    source = JdbcSource(
        spark, options, table_options={"src_cards": {"numPartitions": "4"}}
    )

    card_options = source.options_for(T.SRC_CARDS)
    client_options = source.options_for(T.SRC_CLIENTS)
    assert (
        card_options.items()
        >= (options | {"dbtable": "info.cards", "numPartitions": "4"}).items()
    )
    assert (client_options["dbtable"], client_options["preferTimestampNTZ"]) == (
        "info.clients",
        "true",
    )
    assert "numPartitions" not in client_options
    assert "made-up" not in repr(source)
