"""Round-trip tests for feed files in the drop folder. The addresses and corrupt files are synthetic."""

from datetime import date

import pytest

from cardhouse import tables as T
from cardhouse.sources.drop_folder import DropFolder, DroppedFile
from tests.support.awkward_bank import ADDRESSES
from tests.support.files import write_delimited, write_workbook
from tests.support.rows import in_order

TERMINALS = [
    (f"00{index}", None, " Майск ", address)
    for index, address in enumerate([*ADDRESSES, "null"])
]
WRITERS = {
    "semicolons": write_delimited,
    "commas after a byte order mark": lambda path, rows: write_delimited(
        path, rows, ",", "utf-8-sig"
    ),
    "workbook": write_workbook,
    "workbook with inline text": lambda path, rows: write_workbook(
        path, rows, inline=True
    ),
}


@pytest.mark.parametrize(
    ("name", "feed", "archive_name"),
    [
        ("terminals_01032024.xlsx", T.TERMINALS_FILE, "terminals_01032024.backup"),
        (
            "passport_blacklist_terminals01032024.xlsx",
            T.TERMINALS_FILE,
            "passport_blacklist_terminals01032024.backup",
        ),
        (
            "01032024.txt.passport_blacklist.xlsx",
            T.BLACKLIST_FILE,
            "01032024.txt.passport_blacklist.backup",
        ),
        (
            "terminals_transactions_01032024.txt",
            T.TRANSACTIONS_FILE,
            "terminals_transactions_01032024.backup",
        ),
        ("Terminals_01032024.xlsx", None, "Terminals_01032024.backup"),
        ("transactions_01032024.txt.tmp", None, None),
        ("transactions_latest.txt", None, None),
    ],
)
def test_filename_determines_feed_and_archive_name(name, feed, archive_name):
    file = DroppedFile("drop", name, 0)
    assert (file.feed, file.archive_name) == (feed, archive_name)


def test_redelivery_does_not_overwrite_archived_file(spark, tmp_path):
    drop_folder = DropFolder(spark, str(tmp_path / "drop"))
    for content in ("first", "second"):
        write_delimited(tmp_path / "drop" / "notes_01032024.txt", [[content]])
        drop_folder.archive(drop_folder.files())

    archived = {
        path.name: path.read_text().strip() for path in (tmp_path / "archive").iterdir()
    }
    assert archived == {
        "notes_01032024.backup": "first",
        "notes_01032024.backup.1": "second",
    }
