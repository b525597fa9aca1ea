"""Brute-force, row-by-row reference implementation of the fraud rules."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import date, datetime

from cardhouse import tables as T
from cardhouse.functions.times import DAY, midnight
from cardhouse.plans.fraud.rules import DEFAULT_RULES, FraudRules

DimensionIndex = Mapping[T.Table, Mapping[str, dict]]


def index_dimensions(
    tables: Mapping[T.Table, list[dict]],
) -> dict[T.Table, dict[str, dict]]:
    """Index each dimension's rows by primary key."""
    return {
        table: {row[table.key]: dict(row) for row in tables[table]}
        for table in T.DIMENSION_TABLES
    }


def group_rows(rows: Iterable[dict], *columns: str) -> dict[object, list[dict]]:
    """Group rows by the value of one column, or by a tuple of values for multiple columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                tuple(row[name] for name in columns)
                if len(columns) > 1
                else row[columns[0]]
            )
        ].append(row)
    return groups


def earliest_entries(blacklist_rows: Iterable[dict]) -> dict[str, date | None]:
    return {
        passport: min(
            (row["entry_date"] for row in rows if row["entry_date"]), default=None
        )
        for passport, rows in group_rows(blacklist_rows, "passport").items()
        if passport is not None
    }


def enrich_with_cardholder(
    transaction: dict, dimensions: DimensionIndex, blacklist: Mapping[str, date | None]
) -> dict:
    card = dimensions[T.DIM_CARDS].get(transaction["card_num"], {})
    account = dimensions[T.DIM_ACCOUNTS].get(card.get("account_num"), {})
    client = dimensions[T.DIM_CLIENTS].get(account.get("client"), {})
    names = (client.get(part) for part in ("last_name", "first_name", "patrinymic"))
    return transaction | {
        "event_dt": transaction["trans_date"],
        "client": account.get("client"),
        "valid_to": account.get("valid_to"),
        "passport": client.get("passport_num"),
        "passport_valid_to": client.get("passport_valid_to"),
        "entry_dt": blacklist.get(client.get("passport_num")),
        "fio": " ".join(name for name in names if name is not None),
        "phone": client.get("phone"),
        "city": dimensions[T.DIM_TERMINALS]
        .get(transaction["terminal"], {})
        .get("terminal_city"),
    }


def get_enriched_transactions(tables: Mapping[T.Table, list[dict]]) -> list[dict]:
    """Return stored transactions with a non-null timestamp, enriched with cardholder details and terminal city."""
    dimensions = index_dimensions(tables)
    blacklist = earliest_entries(tables[T.BLACKLIST_FEED])
    return [
        enrich_with_cardholder(row, dimensions, blacklist)
        for row in tables[T.FACT_TRANSACTIONS]
        if row["trans_date"]
    ]


def document_hits(
    rows: Iterable[dict], rules: FraudRules = DEFAULT_RULES
) -> list[dict]:
    hits = []
    for row in rows:
        blocked_at, passport_expiry, contract_end = (
            midnight(row[name]) if row[name] else datetime.max
            for name in ("entry_dt", "passport_valid_to", "valid_to")
        )
        if row["trans_date"] >= blocked_at:
            hits.append(row | {"event_type": rules.labels.blocked_passport})
        elif row["trans_date"] > passport_expiry:
            hits.append(row | {"event_type": rules.labels.expired_passport})
        elif row["trans_date"] > contract_end:
            hits.append(row | {"event_type": rules.labels.ended_contract})
    return hits


def city_hits(rows: Iterable[dict], rules: FraudRules = DEFAULT_RULES) -> list[dict]:
    hits = []
    for client_rows in group_rows(
        (row for row in rows if row["client"] is not None), "client"
    ).values():
        for row in client_rows:
            window_starts = row["trans_date"] - rules.city_window, row["trans_date"]
            city_sets = (
                {
                    txn["city"]
                    for txn in client_rows
                    if start <= txn["trans_date"] <= start + rules.city_window
                }
                for start in window_starts
            )
            if any(len(cities - {None}) >= rules.min_cities for cities in city_sets):
                hits.append(row | {"event_type": rules.labels.several_cities})
    return hits


def probe_hits(rows: Iterable[dict], rules: FraudRules = DEFAULT_RULES) -> list[dict]:
    hits = []
    attempts = (
        row
        for row in rows
        if row["oper_type"] in ("WITHDRAW", "PAYMENT") and row["card_num"] is not None
    )
    for card_rows in group_rows(attempts, "card_num").values():
        card_rows.sort(key=lambda row: (row["trans_date"], row["trans_id"]))
        for start, first in enumerate(card_rows):
            series = card_rows[start : start + rules.probe_rejects + 1]
            amounts = [row["amt"] for row in series]
            if (
                [row["oper_result"] for row in series]
                == ["REJECT"] * rules.probe_rejects + ["SUCCESS"]
                and amounts == sorted(set(amounts) - {None}, reverse=True)
                and series[-1]["trans_date"] - first["trans_date"] <= rules.probe_window
            ):
                first_attempt_fields = {
                    "first_trans_id": first["trans_id"],
                    "first_amt": first["amt"],
                }
                hits.append(
                    series[-1]
                    | first_attempt_fields
                    | {"event_type": rules.labels.amount_probing}
                )
    return hits


def coalesce_hits(*hit_lists: Iterable[dict]) -> list[dict]:
    """Deduplicate hits by transaction ID, keeping the first in argument order."""
    return [
        group[0]
        for group in group_rows(
            (hit for hits in hit_lists for hit in hits), "trans_id"
        ).values()
    ]


def find_all_hits(rows: list[dict]) -> list[dict]:
    return coalesce_hits(document_hits(rows), city_hits(rows), probe_hits(rows))


def find_hits_for_day(
    rows: list[dict], day: date, rules: FraudRules = DEFAULT_RULES
) -> list[dict]:
    def get_rows_since(start: datetime) -> list[dict]:
        return [
            row for row in rows if start <= row["trans_date"] <= midnight(day) + DAY
        ]

    hits = coalesce_hits(
        document_hits((row for row in rows if row["trans_date"].date() == day), rules),
        city_hits(get_rows_since(midnight(day) - rules.city_window), rules),
        probe_hits(get_rows_since(midnight(day) - rules.probe_window), rules),
    )
    return [hit | {"report_dt": day} for hit in hits]
