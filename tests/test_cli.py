"""Tests for the CLI commands, using a warehouse with one synthetic client."""

import pytest

from cardhouse import tables as T
from cardhouse.cli import main
from cardhouse.plans.fraud.rules import FraudLabels
from cardhouse.sources.warehouse import Warehouse
from cardhouse.streaming.alerts import DOCUMENT_ALERTS
from cardhouse.streaming.jobs import STREAMS
from tests.support.files import HEADERS, write_delimited, write_workbook
from tests.support.rows import collect_rows, collect_values, write_tables


def test_end_to_end_from_empty_warehouse_to_saved_report(
    spark, warehouse, tmp_path, capsys
):
    source = {
        T.SRC_CLIENTS: [
            {"client_id": "client", "passport_num": "00 00", "create_dt": "2024-01-01"}
        ],
        T.SRC_ACCOUNTS: [("account", None, "client", "2024-01-01")],
        T.SRC_CARDS: [("card", "account", "2024-01-01")],
    }
    line = ["007", "2024-03-01 10:00:00", "12,5", "card", "PAYMENT", "SUCCESS", "T1"]
    drop_folder = tmp_path / "drop"
    report_path = str(tmp_path / "saved")
    write_workbook(
        drop_folder / "terminals_01032024.xlsx",
        [HEADERS[T.TERMINAL_FEED], ["T1", "POS", "Омск", "ул. Мира, 1"]],
    )
    write_workbook(
        drop_folder / "passport_blacklist_01032024.xlsx",
        [["date", "passport"], [45352, "00 00"]],
    )
    write_delimited(
        drop_folder / "transactions_01032024.txt", [HEADERS[T.TXN_FEED], line]
    )
    nightly_args = [
        "nightly",
        str(drop_folder),
        warehouse.root,
        "--source",
        write_tables(tmp_path / "source", source),
        "--strict",
    ]

    assert main(nightly_args) == 0
    assert collect_rows(warehouse.read(T.REP_FRAUD), "trans_id", "event_type") == [
        ("007", FraudLabels.blocked_passport)
    ]

    write_delimited(
        drop_folder / "transactions_02032024.txt", [HEADERS[T.TXN_FEED], line]
    )
    assert main(nightly_args) == 1
    assert main(["compact", warehouse.root]) == main(["status", warehouse.root]) == 0
    assert "last batch date 2024-03-01" in capsys.readouterr().out

    assert (
        main(
            [
                "run",
                "fraud_report_day",
                warehouse.root,
                "--set",
                "day=2024-03-01",
                "--save",
                report_path,
            ]
        )
        == 0
    )
    assert collect_values(spark.read.parquet(report_path), "trans_id") == ["007"]

    live_warehouse = Warehouse(spark, str(tmp_path / "live"))
    warehouse.read(T.FACT_TRANSACTIONS).write.parquet(
        str(tmp_path / "inbox" / "fact_transactions")
    )
    assert (
        main(
            [
                "stream",
                "documents",
                str(tmp_path / "inbox"),
                warehouse.root,
                live_warehouse.root,
            ]
        )
        == 0
    )
    assert collect_values(live_warehouse.read(DOCUMENT_ALERTS), "trans_id") == ["007"]


@pytest.mark.parametrize("job", STREAMS)
def test_stream_with_empty_inbox_creates_table_and_stops(
    spark, warehouse, tmp_path, job
):
    warehouse.create(T.DIM_CARDS)
    for table in (
        T.FACT_TRANSACTIONS,
        T.TRANSACTIONS_FILE,
        T.TERMINAL_FEED,
        T.BLACKLIST_FEED,
        T.SRC_CARDS,
    ):
        (tmp_path / table.name).mkdir()

    assert (
        main(["stream", job, str(tmp_path), warehouse.root, str(tmp_path / "live")])
        == 0
    )
    assert Warehouse(spark, str(tmp_path / "live")).latest_version() == 1


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert (
        "rule_documents             All stored transactions made with a blocked"
        in capsys.readouterr().out
    )


def test_unknown_setting_error_lists_valid_settings():
    with pytest.raises(SystemExit, match="takes only these settings: day, output"):
        main(["run", "fraud_report_day", "anywhere", "--set", "colour=red"])
