"""Tests that an aborted run cancels its in-flight work for the next date."""

from concurrent.futures import CancelledError
from datetime import date
from functools import partial
from time import sleep

import pytest

from cardhouse.plans.loading import nightly
from cardhouse.runtime.session import run_concurrently
from cardhouse.sources.dataset import Dataset
from cardhouse.tables import RAW_TRANSACTION_COLUMNS
from tests.support.rows import write_tables


def test_aborted_run_cancels_next_date_load(spark, warehouse, tmp_path, monkeypatch):
    source = Dataset(spark, write_tables(tmp_path / "source", {}))
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    for name in ("transactions_01032024.txt", "transactions_02032024.txt"):
        (drop_dir / name).write_text(";".join(RAW_TRANSACTION_COLUMNS) + "\n")
    cancelled_dates = []

    def fake_load_date(draft, source, files, day, *args):
        try:
            for _ in range(1200 if day == date(2024, 3, 2) else 0):
                run_concurrently(spark, partial(sleep, 0.1))
        except CancelledError:
            cancelled_dates.append(day)

    def reject_batch(*_):
        raise nightly.BatchRefused

    monkeypatch.setattr(nightly, "_stage_feeds", lambda draft, files: draft)
    monkeypatch.setattr(nightly, "load_date", fake_load_date)
    with pytest.raises(nightly.BatchRefused):
        nightly.run_nightly(
            spark, str(drop_dir), warehouse.root, source, audit=reject_batch
        )

    assert cancelled_dates == [date(2024, 3, 2)]
    assert warehouse.latest_version() == 0
    assert run_concurrently(spark, lambda: "unaffected") == ["unaffected"]
