"""Tests that a strict run fails fast once a date fails validation. The input rows are synthetic."""

from datetime import date
from unittest.mock import Mock

import pytest

from cardhouse.plans.loading import nightly
from cardhouse.plans.loading.audit import INVALID_ROWS
from cardhouse.plans.loading.strict import run_strict
from cardhouse.sources.dataset import Dataset
from cardhouse.sources.warehouse import Warehouse
from cardhouse.tables import RAW_TRANSACTION_COLUMNS
from tests.support.rows import collect_rows, write_tables


@pytest.mark.usefixtures("as_if_large")
def test_invalid_batch_is_rejected_before_report_and_next_load(
    spark, warehouse, tmp_path, monkeypatch
):
    source = Dataset(spark, write_tables(tmp_path / "source", {}))
    drop_dir = tmp_path / "drop"
    reports = Warehouse(spark, str(tmp_path / "reports"))
    drop_dir.mkdir()
    for name, ids in {
        "transactions_01032024.txt": "112",
        "transactions_02032024.txt": "3",
    }.items():
        (drop_dir / name).write_text(
            "\n".join(
                [";".join(RAW_TRANSACTION_COLUMNS), *(f"{key};;;;;;" for key in ids)]
            )
        )
    for step in ("load_date", "append_report"):
        monkeypatch.setattr(nightly, step, Mock(wraps=getattr(nightly, step)))

    outcomes = run_strict(spark, str(drop_dir), warehouse.root, source, reports.root)

    assert collect_rows(outcomes, "status", "faulty_rows") == [
        ("refused", 2),
        ("waiting", None),
    ]
    assert (
        collect_rows(reports.read(INVALID_ROWS), "business_key", "reason")
        == [("1", "repeated")] * 2
    )
    assert [call.args[3] for call in nightly.load_date.call_args_list] == [
        date(2024, 3, 1)
    ]
    nightly.append_report.assert_not_called()
