import shutil
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from cardhouse.sources.warehouse import Warehouse
from cardhouse.streaming.runner import CheckpointMismatchError, Sink, read_table_stream
from cardhouse.tables import DIM_CARDS
from tests.support.rows import frame, collect_values


class CrashBeforeCommit(Warehouse):
    @contextmanager
    def draft(self):
        with super().draft() as draft:
            yield draft
            raise ConnectionError


class CrashAfterCommit(Warehouse):
    @contextmanager
    def draft(self):
        with super().draft() as draft:
            yield draft
        raise ConnectionError


@pytest.fixture
def stream_card(spark, tmp_path):
    """Return a function that writes one card to the inbox and runs a stream to append unprocessed rows."""

    def append_batch(draft, batch_df):
        assert (
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ), "hot keys would not be split"
        draft.append(DIM_CARDS, batch_df)

    def write_and_run(card_num, sink):
        frame(spark, DIM_CARDS, [(card_num,)]).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
        sink.start(
            DIM_CARDS,
            read_table_stream(spark, tmp_path / "inbox", DIM_CARDS),
            append_batch,
        ).awaitTermination()

    return write_and_run


@pytest.mark.parametrize("failing", [CrashBeforeCommit, CrashAfterCommit])
def test_retried_batch_is_committed_exactly_once(
    spark, warehouse, stream_card, failing
):
    warehouse.create(DIM_CARDS)
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        stream_card("first", Sink(failing(spark, warehouse.root)))
    stream_card("second", Sink(warehouse))

    assert collect_values(warehouse.read(DIM_CARDS), "card_num") == ["first", "second"]


def test_stream_fails_on_warehouse_restored_without_checkpoint(
    spark, warehouse, stream_card, tmp_path
):
    stream_card("first", Sink(warehouse))
    shutil.copytree(
        warehouse.root, tmp_path / "restored", ignore=shutil.ignore_patterns("_streams")
    )

    with pytest.raises(CheckpointMismatchError):
        stream_card("second", Sink(Warehouse(spark, str(tmp_path / "restored"))))


def test_compacts_micro_batch_folders(warehouse, stream_card):
    folder_counts = []
    for card_num in "abcd":
        stream_card(card_num, Sink(warehouse, max_pieces=2))
        folder_counts.append(len(warehouse.snapshot().folders(DIM_CARDS)))

    assert folder_counts == [1, 2, 1, 2]
    assert collect_values(warehouse.read(DIM_CARDS), "card_num") == list("abcd")
