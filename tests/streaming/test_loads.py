from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from cardhouse import tables as T
from cardhouse.plans.loading.dimensions import TERMINALS
from cardhouse.plans.loading.startup import import_existing_tables
from cardhouse.sources.dataset import Dataset
from cardhouse.streaming import loads
from cardhouse.streaming.runner import Sink, read_transaction_file_stream
from tests.support.files import (
    HEADERS,
    write_feed_files,
    write_transaction_file,
    write_delimited,
)
from tests.support.nightly_by_hand import (
    upsert_scd2_row,
    group_by_file_date,
    build_terminal_snapshot,
    parse_valid_transactions,
)
from tests.support.rows import assert_rows, collect_rows, collect_values
from tests.support.rules_by_hand import group_rows
from tests.support.streams import split_into_thirds


def test_loads_transactions_exactly_once_across_restarts_and_redeliveries(
    spark, awkward, inputs, sink, tmp_path
):
    import_existing_tables(
        sink.warehouse, Dataset(spark, awkward), [T.FACT_TRANSACTIONS]
    )
    facts = {row["trans_id"]: row for row in inputs[T.FACT_TRANSACTIONS]}
    first, second, *_ = group_by_file_date(inputs[T.TXN_FEED], "*.txt").items()

    for index, (day, lines) in enumerate([first, second, first]):
        names = (
            f"transactions_{day:%d%m%Y}_{index}.txt",
            f"transactions_{day:%d%m%Y}.txt.tmp",
            "undated.txt",
        )
        ignored_lines = [
            lines[0] | {"transaction_id": "not to be loaded", "file_name": name}
            for name in names[1:]
        ]
        write_feed_files(
            tmp_path / "inbox",
            {
                T.TXN_FEED: [line | {"file_name": names[0]} for line in lines]
                + ignored_lines
            },
        )
        loads.load_transaction_files(
            read_transaction_file_stream(spark, tmp_path / "inbox"), sink
        ).awaitTermination()
        facts = {
            row["trans_id"]: row for row in parse_valid_transactions(lines, day)
        } | facts

    assert_rows(sink.warehouse.read(T.FACT_TRANSACTIONS), facts.values())
    reasons = set(collect_values(sink.warehouse.read(T.REJ_TRANSACTIONS), "reason"))
    assert reasons == {
        "null_id",
        "conflict",
        "bad_time",
        "bad_amount",
        "already_loaded",
    }


def test_stream_fails_on_reordered_columns(spark, sink, tmp_path):
    write_delimited(
        tmp_path / "inbox" / "transactions_01032024.txt",
        [HEADERS[T.TXN_FEED][::-1], [None] * 6 + ["1"]],
    )
    with pytest.raises(StreamingQueryException, match="transactions_01032024.txt"):
        loads.load_transaction_files(
            read_transaction_file_stream(spark, tmp_path / "inbox"), sink
        ).awaitTermination()


def test_terminal_history_is_independent_of_batching_and_redeliveries(
    inputs, replay, sink
):
    snapshots, history = [], []
    for day, rows in group_by_file_date(inputs[T.TERMINAL_FEED]).items():
        snapshots.append(
            [row | {"file_name": f"terminals_{day:%d%m%Y}.xlsx"} for row in rows]
        )
        for row in build_terminal_snapshot(rows, day):
            upsert_scd2_row(history, row, TERMINALS, day)

    batches = [
        snapshots[0],
        snapshots[1] + snapshots[2],
        snapshots[3],
        snapshots[0] + snapshots[3],
    ]
    replay({T.TERMINAL_FEED: batches}, partial(loads.version_terminals, sink=sink))

    assert_rows(sink.warehouse.read(T.DIM_TERMINALS_HIST), history)
    assert set(collect_values(sink.warehouse.read(T.REJ_TERMINALS), "reason")) == {
        "null_id",
        "conflict",
        "out_of_order",
    }


def test_card_upsert_keeps_latest_change_regardless_of_arrival_order(
    spark, awkward, inputs, replay, sink
):
    loads.seed_live_cards(sink.warehouse, Dataset(spark, awkward).read(T.DIM_CARDS))
    batches = split_into_thirds(inputs[T.SRC_CARDS])
    replay(
        {T.SRC_CARDS: [*batches, batches[0]]}, partial(loads.upsert_cards, sink=sink)
    )

    def precedence_key(record):
        return (
            record["changed_at"] or datetime.min,
            not record["from_stream"],
            record["account_num"] or "",
        )

    records = [row | {"from_stream": False} for row in inputs[T.DIM_CARDS]]
    records += [
        row | {"from_stream": True, "account_num": row["account"]}
        for row in inputs[T.SRC_CARDS]
    ]
    records = [
        record | {"changed_at": record["update_dt"] or record["create_dt"]}
        for record in records
    ]
    valid_records = (
        record
        for record in records
        if record["card_num"] and (record["changed_at"] or not record["from_stream"])
    )
    latest_records = (
        max(versions, key=precedence_key)
        for versions in group_rows(valid_records, "card_num").values()
    )
    assert_rows(sink.warehouse.read(loads.LIVE_CARDS), latest_records)


def test_loads_hidden_files_and_keeps_their_names_in_rejects(spark, sink, tmp_path):
    for trans_id, name in enumerate(
        ["_transactions_01032024.txt", ".transactions_02032024.txt"]
    ):
        write_transaction_file(tmp_path / "inbox", name, str(trans_id), None)
        loads.load_transaction_files(
            read_transaction_file_stream(spark, tmp_path / "inbox"), sink
        ).awaitTermination()

    assert collect_values(sink.warehouse.read(T.FACT_TRANSACTIONS), "trans_id") == [
        "0",
        "1",
    ]
    reject_file_names = collect_values(
        sink.warehouse.read(T.REJ_TRANSACTIONS), "file_name"
    )
    assert reject_file_names == [
        ".transactions_02032024.txt",
        "_transactions_01032024.txt",
    ]


def test_small_card_upserts_do_not_rewrite_seeded_dimension(spark, replay, warehouse):
    cards_df = spark.range(20_000).selectExpr(
        "string(id) AS card_num", "'old' AS account_num"
    )
    loads.seed_live_cards(warehouse, T.DIM_CARDS.conform(cards_df))
    (seed_folder,) = warehouse.snapshot().folders(loads.LIVE_CARDS)

    account_by_day = {1: "first", 3: "last", 2: "between"}
    changes = [
        [("7", account, None, f"2024-03-0{day}")]
        for day, account in account_by_day.items()
    ]
    replay(
        {T.SRC_CARDS: changes},
        partial(loads.upsert_cards, sink=Sink(warehouse, max_pieces=3)),
    )

    assert warehouse.snapshot().folders(loads.LIVE_CARDS)[:-1] == [seed_folder]
    assert collect_rows(
        warehouse.read(loads.LIVE_CARDS).groupBy("account_num").count()
    ) == [("last", 1), ("old", 19_999)]
