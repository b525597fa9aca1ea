"""Helpers for writing the input files that upstream systems deliver."""

import csv
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

from cardhouse import tables as T
from tests.support.rules_by_hand import group_rows

HEADERS = {
    T.TXN_FEED: list(T.RAW_TRANSACTION_COLUMNS),
    T.TERMINAL_FEED: list(T.TERMINALS_FILE.columns),
    T.BLACKLIST_FEED: ["passport", "date"],
}
SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def write_delimited(
    path: Path, rows: Iterable[Sequence], separator: str = ";", encoding: str = "utf-8"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, delimiter=separator).writerows(rows)


def list_file_names(folder: Path | str) -> set[str]:
    return {path.name for path in Path(folder).iterdir()}


def write_transaction_file(
    folder: Path, file_name: str, *trans_ids: str | None
) -> None:
    """Write a file of well-formed transactions that differ only by ID."""
    lines = (
        [trans_id, "2024-03-01 12:00:00", "1,5", None, "PAYMENT", "SUCCESS", None]
        for trans_id in trans_ids
    )
    write_delimited(folder / file_name, [HEADERS[T.TXN_FEED], *lines])


def write_feed_files(folder: Path, feeds: Mapping[T.Table, list[dict]]) -> str:
    """Write feed rows to delimited files, one per `file_name` value."""
    for feed, header in HEADERS.items():
        for file_name, rows in group_rows(feeds.get(feed, []), "file_name").items():
            write_delimited(
                folder / file_name,
                [header, *(list(row.values())[: len(header)] for row in rows)],
            )
    return str(folder)


def write_workbook(
    path: Path, rows: Iterable[Sequence], inline: bool = False, from_1904: bool = False
) -> None:
    """Write a single-sheet .xlsx file, omitting None cells. Text uses shared strings unless `inline` is set."""
    shared_strings = []

    def render_cell(cell_ref: str, value: str | int) -> str:
        if isinstance(value, int):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "_x000D_"})}</t>'
        if inline:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_num: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{letter}{row_num}", value)
            for letter, value in zip("ABCDEFG", values)
            if value is not None
        )
        return f"<row>{''.join(cells)}</row>"

    rows_xml = "".join(
        render_row(row_num, values) for row_num, values in enumerate(rows, start=1)
    )
    workbook = f'<workbookPr date1904="{int(from_1904)}"/><sheets><sheet name="a" sheetId="1" r:id="one"/></sheets>'
    relationship = '<Relationship Id="one" Target="worksheets/sheet1.xml"/>'
    path.parent.mkdir(parents=True, exist_ok=True)
    with ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{SPREADSHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">{workbook}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationship}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{SPREADSHEET_NAMESPACE}">{"".join(shared_strings)}</sst>',
        )
        archive.writestr(
            "xl/worksheets/sheet1.xml",
            f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>',
        )
