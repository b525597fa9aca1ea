import pytest

from cardhouse import tables as T
from cardhouse.plans.loading import stored_ids
from cardhouse.plans.loading.compaction import RewriteMismatchError, compact_tables
from cardhouse.sources.warehouse import Draft
from tests.support.rows import frame, collect_values

FACTS = T.FACT_TRANSACTIONS


def append(warehouse, *rows):
    with warehouse.draft() as draft:
        stored_ids.append_facts(draft, frame(warehouse.spark, FACTS, rows))


def test_compaction_rewrites_only_partitions_with_appended_rows(warehouse):
    append(warehouse, ("1", "2024-01-01"), ("2", "2024-01-02"), ("3", None))
    append(warehouse, ("4", "2024-01-02"), ("5", None))
    folders_before = set(warehouse.snapshot().folders(FACTS))

    compact_tables(warehouse, FACTS)

    folders_after = warehouse.snapshot().folders(FACTS)
    assert sorted(
        (folder.partition, folder in folders_before) for folder in folders_after
    ) == [
        ("2024-01-01", True),
        ("2024-01-02", False),
        (T.NULL_PARTITION_VALUE, False),
    ]
    assert collect_values(warehouse.read(FACTS), "trans_id") == list("12345")


def test_compaction_is_not_published_if_rewrite_changes_data(warehouse, monkeypatch):
    append(warehouse, ("1", "2024-01-01", "card"))
    append(warehouse, ("2", "2024-01-01"))
    original_write = Draft._write
    monkeypatch.setattr(
        Draft,
        "_write",
        lambda draft, table, df: original_write(draft, table, df.drop("card_num")),
    )

    with pytest.raises(RewriteMismatchError):
        compact_tables(warehouse, FACTS)
    assert warehouse.latest_version() == 2


@pytest.mark.parametrize(
    "repeated", [3, stored_ids.MAX_LOOKUPS + 50], ids=["looked up singly", "joined"]
)
def test_loaded_id_filter_detects_ids_appended_after_refresh(
    spark, warehouse, repeated
):
    append(warehouse, *((f"old {i}",) for i in range(1000)))
    stored_ids.refresh_loaded_id_filter(warehouse)
    append(warehouse, ("appended",))

    loaded_ids = ["appended", *(f"old {i}" for i in range(repeated))]
    feed_df = frame(
        spark, T.TXN_FEED, [(key,) for key in (*loaded_ids, "appended", "new", None)]
    )
    assert collect_values(
        stored_ids.already_stored(warehouse, feed_df), "transaction_id"
    ) == sorted(loaded_ids)
