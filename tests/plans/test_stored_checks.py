from cardhouse import tables as T
from cardhouse.plans.quality.sql import WAREHOUSE_INTEGRITY_CHECK
from cardhouse.plans.quality.stored import warehouse_integrity_check
from tests.support.rows import assert_matches_sql, collect_rows, write_tables


def test_counts_primary_and_foreign_key_violations(spark, tmp_path):
    tables = {
        T.DIM_CARDS: [("1", None), ("1", None), ("2", "nowhere"), (None, None)],
        T.FACT_TRANSACTIONS: [
            ("a", None, "1"),
            ("b", None, "3"),
            ("c", None, "3"),
            ("d", None, None),
        ],
    }
    folder = write_tables(tmp_path, tables)
    result = warehouse_integrity_check(spark, folder)

    assert_matches_sql(result, folder, WAREHOUSE_INTEGRITY_CHECK)
    assert collect_rows(result.where("broken_rows > 0")) == [
        ("dim_cards", "account_num", "foreign_key", 4, 1, 1, "nowhere"),
        ("dim_cards", "card_num", "primary_key", 4, 2, 3, "1"),
        ("fact_transactions", "card_num", "foreign_key", 4, 1, 2, "3"),
    ]
