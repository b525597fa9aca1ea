"""Pure-Python reference implementation of the nightly job, processing dates in order, row by row."""

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from fnmatch import fnmatchcase

from cardhouse import tables as T
from cardhouse.functions.times import DAY, midnight
from cardhouse.plans.loading.dimensions import (
    ALL_DIMENSIONS,
    EXTRACTED_DIMENSIONS,
    TERMINALS,
    Dimension,
)
from cardhouse.sources.dataset import TableSource
from tests.support.rows import assert_rows
from tests.support.rules_by_hand import (
    earliest_entries,
    coalesce_hits,
    group_rows,
    find_hits_for_day,
    index_dimensions,
    enrich_with_cardholder,
)

CURRENT_VERSION_FIELDS = {"effective_to": date(9999, 12, 31), "is_current": True}
PENDING_FILE_PATTERNS = {
    T.TXN_FEED: "*transactions*.txt",
    T.TERMINAL_FEED: "*terminals*.xlsx",
    T.BLACKLIST_FEED: "*passport_blacklist*.xlsx",
}


def group_by_file_date(
    feed: Iterable[dict], pattern: str = "*"
) -> dict[date, list[dict]]:
    """Group rows from dated files matching `pattern` by ascending file date, setting `file_name` to None."""
    rows_by_date = {}
    for file_name, rows in group_rows(feed, "file_name").items():
        try:
            day = datetime.strptime(
                "".join(re.findall("[0-9]{8}", file_name)[:1]), "%d%m%Y"
            ).date()
        except ValueError:
            continue
        if fnmatchcase(file_name, pattern):
            rows_by_date.setdefault(day, []).extend(
                row | {"file_name": None} for row in rows
            )
    return dict(sorted(rows_by_date.items()))


def deduplicate_and_drop_conflicts(rows: Iterable[dict], key: str) -> list[dict]:
    groups = group_rows((row for row in rows if row[key] is not None), key).values()
    return [
        first for first, *others in groups if all(other == first for other in others)
    ]


def upsert_scd1_row(
    target: dict[str, dict], row: dict, dimension: Dimension, day: date
) -> None:
    existing = target.setdefault(row[dimension.key], dict(row))
    if any(existing[column] != row[column] for column in dimension.tracked):
        existing.update(
            {column: row[column] for column in dimension.tracked},
            update_dt=midnight(day),
        )


def upsert_scd2_row(
    history: list[dict], row: dict, dimension: Dimension, day: date
) -> None:
    versions = [
        version for version in history if version[dimension.key] == row[dimension.key]
    ]
    current = [version for version in versions if version["is_current"]]
    if any(
        version[column] != row[column]
        for version in current
        for column in dimension.tracked
    ):
        while current:
            current.pop().update(effective_to=day - DAY, is_current=False)
    if not versions or (
        not current and any(row[column] is not None for column in dimension.tracked)
    ):
        history.append(row | CURRENT_VERSION_FIELDS)


def build_terminal_snapshot(rows: Iterable[dict], day: date) -> list[dict]:
    return [
        row | {"create_dt": midnight(day), "update_dt": None}
        for row in deduplicate_and_drop_conflicts(rows, "terminal_id")
    ]


def parse_valid_transactions(lines: Iterable[dict], day: date) -> list[dict]:
    rows = []
    for line in deduplicate_and_drop_conflicts(lines, "transaction_id"):
        raw_timestamp = line["transaction_date"]
        raw_amount = line["amount"]
        try:
            timestamp = (
                None
                if raw_timestamp is None
                else datetime.strptime(raw_timestamp, "%Y-%m-%d %H:%M:%S")
            )
        except ValueError:
            continue
        if raw_timestamp in (None, str(timestamp)) and re.fullmatch(
            r"-?[0-9]{1,16}([,.][0-9]{1,2})?", raw_amount or "0"
        ):
            parsed_fields = {
                "trans_date": timestamp,
                "amt": raw_amount and Decimal(raw_amount.replace(",", ".")),
            }
            rows.append(
                line
                | parsed_fields
                | {
                    "trans_id": line["transaction_id"],
                    "fraud_label": None,
                    "file_date": day,
                }
            )
    return rows


class ReferenceNightlyLoad:
    """Expected warehouse state after loading pending files, optionally only those dated earlier than `before`."""

    def __init__(self, inputs: Mapping[T.Table, list[dict]], before: date = date.max):
        self.inputs = inputs
        self.dimensions = index_dimensions(inputs)
        self.histories = {
            dim.history: [
                CURRENT_VERSION_FIELDS | row
                for row in inputs.get(dim.history, inputs[dim.table])
            ]
            for dim in ALL_DIMENSIONS
        }
        self.facts = {
            row["trans_id"]: row | {"file_date": None}
            for row in inputs[T.FACT_TRANSACTIONS]
        }
        self.blacklist, self.report = {}, []
        for rows in group_by_file_date(inputs[T.BLACKLIST_FEED], "*.backup").values():
            self.load_blacklist(rows)
        pending = {
            feed: group_by_file_date(inputs[feed], pattern)
            for feed, pattern in PENDING_FILE_PATTERNS.items()
        }
        for day in sorted(
            {
                day
                for rows_by_date in pending.values()
                for day in rows_by_date
                if day < before
            }
        ):
            self.load_dimensions(pending[T.TERMINAL_FEED].get(day, []), day)
            self.load_blacklist(pending[T.BLACKLIST_FEED].get(day, []))
            self.load_transactions(pending[T.TXN_FEED].get(day, []), day)
            self.add_to_report(day)

    def tables(self) -> dict[T.Table, Iterable[dict]]:
        expected = {
            table: rows.values() for table, rows in self.dimensions.items()
        } | self.histories
        expected[T.FACT_BLACKLIST] = [
            dict(zip(T.FACT_BLACKLIST.columns, entry))
            for entry in self.blacklist.items()
        ]
        return expected | {
            T.FACT_TRANSACTIONS: self.facts.values(),
            T.REP_FRAUD: self.report,
        }

    def assert_equals(self, actual: TableSource) -> None:
        for table, rows in self.tables().items():
            assert_rows(actual.read(table), rows)

    def load_dimensions(self, terminals: list[dict], day: date) -> None:
        staged = {
            dim: deduplicate_and_drop_conflicts(self.extract(dim), dim.key)
            for dim in EXTRACTED_DIMENSIONS
        }
        for dimension, rows in (
            staged | {TERMINALS: build_terminal_snapshot(terminals, day)}
        ).items():
            for row in rows:
                if not dimension.parent or self.knows(
                    dimension.parent.table, row[dimension.parent_column]
                ):
                    upsert_scd1_row(
                        self.dimensions[dimension.table], row, dimension, day
                    )
                    upsert_scd2_row(
                        self.histories[dimension.history], row, dimension, day
                    )

    def extract(self, dimension: Dimension) -> list[dict]:
        update_times = (
            row["update_dt"] for row in self.dimensions[dimension.watermark_of].values()
        )
        watermark = max(filter(None, update_times), default=datetime(1000, 1, 1))
        rows = (
            dict(zip(dimension.table.columns, row.values()))
            for row in self.inputs[dimension.source]
        )
        return [
            row
            for row in rows
            if (row["update_dt"] or row["create_dt"] or watermark) > watermark
        ]

    def load_blacklist(self, rows: list[dict]) -> None:
        staged = earliest_entries(rows)
        earliest_date = min(filter(None, staged.values()), default=None)
        retained = {
            passport: day
            for passport, day in self.blacklist.items()
            if not day or day.replace(day=1) != earliest_date
        }
        self.blacklist = staged | retained

    def load_transactions(self, lines: list[dict], day: date) -> None:
        for row in parse_valid_transactions(lines, day):
            if self.knows(T.DIM_CARDS, row["card_num"]) and self.knows(
                T.DIM_TERMINALS, row["terminal"]
            ):
                self.facts.setdefault(row["trans_id"], row)

    def add_to_report(self, day: date) -> None:
        enriched = [
            enrich_with_cardholder(row, self.dimensions, self.blacklist)
            for row in self.facts.values()
            if row["trans_date"]
        ]
        self.report = coalesce_hits(self.report, find_hits_for_day(enriched, day))

    def knows(self, table: T.Table, key: str | None) -> bool:
        return key is None or key in self.dimensions[table]
