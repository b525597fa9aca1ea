import pytest

from cardhouse.operators import screening
from cardhouse.operators.screening import fold_copies, screen_keys
from cardhouse.tables import DATE, TEXT, Table
from tests.support.rows import in_order, collect_rows

STAGED = Table(
    "staged", {"key": TEXT, "value": TEXT, "file_name": TEXT, "batch_date": DATE}
)


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_only_rows_with_duplicate_keys(spark, monkeypatch):
    first_batch = [
        ("alone", "a"),
        ("copied", "b"),
        ("copied", "b"),
        ("torn", "c"),
        ("torn", None),
        (None, "d"),
        (None, "d"),
    ]
    second_batch = [("alone", "e"), (None, "f")]
    records = [
        dict(zip(STAGED.columns, (*row, f"file {i}", batch_date)))
        for batch_date, rows in (
            ("2024-03-01", first_batch),
            ("2024-03-02", second_batch),
        )
        for i, row in enumerate(rows)
    ]
    dedup_input_rows = []

    def spy_fold_copies(df, fields):
        dedup_input_rows.extend(collect_rows(df, *fields))
        return fold_copies(df, fields)

    monkeypatch.setattr(screening, "fold_copies", spy_fold_copies)
    validated_df = screen_keys(STAGED.frame(spark, records), "key", ["key", "value"])

    assert collect_rows(
        validated_df, "key", "value", "file_name", "copies", "reason"
    ) == in_order(
        [
            ("alone", "a", "file 0", 1, None),
            ("alone", "e", "file 0", 1, None),
            ("copied", "b", "file 1", 2, None),
            ("torn", "c", "file 3", 1, "conflict"),
            ("torn", None, "file 4", 1, "conflict"),
            (None, "d", "file 5", 2, "null_id"),
            (None, "f", "file 1", 1, "null_id"),
        ]
    )
    assert dedup_input_rows == in_order(first_batch[1:])
