"""Schema definitions for every table the library reads or writes."""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT = "string"
DATE = "date"
TIME = "timestamp_ntz"
FLAG = "boolean"
COUNT = "bigint"
AMOUNT, TOTAL = "decimal(18,2)", "decimal(28,2)"

# Partition name for rows whose partition value is null.
NULL_PARTITION_VALUE = "none"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec defined by a SQL expression. `is_wide` means that one write can touch many partitions.

    `sorted_by` sorts files by a column so that Parquet can skip data when filtering on it.
    Large writes are shuffled by partition first to reduce the file count, unless `written_in_place` is set.
    """

    expression: str
    is_wide: bool = False
    sorted_by: str | None = None
    written_in_place: bool = False

    def name(self) -> Column:
        """Return a column with each row's partition name."""
        return F.expr(
            f"coalesce(CAST({self.expression} AS STRING), '{NULL_PARTITION_VALUE}')"
        )

    def is_among(self, partitions: Collection) -> Column:
        names = {str(partition) for partition in partitions}
        values = (
            ", ".join(f"'{name}'" for name in sorted(names - {NULL_PARTITION_VALUE}))
            or "NULL"
        )
        return F.expr(
            f"{self.expression} IN ({values}) OR {NULL_PARTITION_VALUE in names} AND {self.expression} IS NULL"
        )


def partition_by_day(column: str) -> Partitioning:
    return Partitioning(f"CAST({column} AS DATE)", is_wide=True)


def partition_by_day_sorted(column: str) -> Partitioning:
    """Partition by day and sort by timestamp, for tables that a stream appends to and reads a few hours at a time."""
    return Partitioning(
        f"CAST({column} AS DATE)", is_wide=True, sorted_by=column, written_in_place=True
    )


def partition_by_hash(column: str, buckets: int) -> Partitioning:
    return Partitioning(
        f"pmod(xxhash64({column}), {buckets})", is_wide=True, sorted_by=column
    )


def partition_by_month(column: str) -> Partitioning:
    return Partitioning(f"trunc({column}, 'MM')", is_wide=True)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, typed columns and optional warehouse partitioning.

    A table with a `fold` is append-only and merged on read. The fold reduces any subset of stored rows to a smaller,
    equivalent set on every read or compaction. Columns prefixed with an underscore are used only by the fold.
    """

    name: str
    columns: dict[str, str]
    partitioning: Partitioning | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None

    @property
    def key(self) -> str:
        """The business key, which is always the first column."""
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the table schema by column name. Missing columns become null; unknown ones raise an error."""
        input_columns = df.columns
        if unknown_columns := [
            name for name in input_columns if name not in self.columns
        ]:
            raise ValueError(f"{self.name} has no column {', '.join(unknown_columns)}")
        exprs = {
            name: f"`{name}`" if name in input_columns else "NULL"
            for name in self.columns
        }
        return df.selectExpr(
            *(
                f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def restrict(self, df: DataFrame, partitions: Collection | None) -> DataFrame:
        """Filter `df` to the given partitions, or return it unchanged if `partitions` is None."""
        return (
            df
            if partitions is None
            else df.where(self.partitioning.is_among(partitions))
        )

    def frame(
        self, spark: SparkSession, records: Sequence[Mapping[str, object]] = ()
    ) -> DataFrame:
        """Create a DataFrame with the table schema from a small number of records, such as a file listing."""
        rows = F.from_json(
            F.lit(json.dumps(list(records), default=str)),
            f"array<struct<{self.schema}>>",
        )
        return (
            spark.range(1, numPartitions=1)
            .select(F.inline(rows))
            .where(F.lit(bool(records)))
        )


def _rename_columns(columns: Mapping[str, str], **renames: str) -> dict[str, str]:
    return {renames.get(name, name): dtype for name, dtype in columns.items()}


_CLIENT_COLUMNS = {
    "client_id": TEXT,
    "last_name": TEXT,
    "first_name": TEXT,
    "patrinymic": TEXT,
    "date_of_birth": DATE,
    "passport_num": TEXT,
    "passport_valid_to": DATE,
    "phone": TEXT,
}
_ACCOUNT_COLUMNS = {"account_num": TEXT, "valid_to": DATE, "client": TEXT}
_CARD_COLUMNS = {"card_num": TEXT, "account_num": TEXT}
_TERMINAL_COLUMNS = {
    "terminal_id": TEXT,
    "terminal_type": TEXT,
    "terminal_city": TEXT,
    "terminal_address": TEXT,
}
_BLACKLIST_COLUMNS = {"passport_num": TEXT, "entry_dt": DATE}
_AUDIT_COLUMNS = {"create_dt": TIME, "update_dt": TIME}
_SCD2_COLUMNS = {"effective_to": DATE, "is_current": FLAG}
_FILE_COLUMNS = {"file_name": TEXT}
_BATCH_COLUMNS = {"batch_date": DATE}
_REJECTION_COLUMNS = {"reason": TEXT, "copies": COUNT} | _BATCH_COLUMNS
_BATCH_PARTITIONING = Partitioning("batch_date")

# Holds the raw line when its field count differs from the header's; null otherwise.
CORRUPT_RECORD_COLUMN = "damaged_line"

RAW_TRANSACTION_COLUMNS = {
    "transaction_id": TEXT,
    "transaction_date": TEXT,
    "amount": TEXT,
    "card_num": TEXT,
    "oper_type": TEXT,
    "oper_result": TEXT,
    "terminal": TEXT,
}
TRANSACTION_COLUMNS = {
    "trans_id": TEXT,
    "trans_date": TIME,
    "card_num": TEXT,
    "oper_type": TEXT,
    "amt": AMOUNT,
    "oper_result": TEXT,
    "terminal": TEXT,
}

# Input files, with the column names from their headers.
TRANSACTIONS_FILE = Table(
    "transactions", RAW_TRANSACTION_COLUMNS | {CORRUPT_RECORD_COLUMN: TEXT}
)
TERMINALS_FILE = Table("terminals", _TERMINAL_COLUMNS)
BLACKLIST_FILE = Table("passport_blacklist", {"date": DATE, "passport": TEXT})

# The same feeds stored as tables, one row per data line.
TXN_FEED = Table("txn_feed", RAW_TRANSACTION_COLUMNS | _FILE_COLUMNS)
TERMINAL_FEED = Table("terminal_feed", _TERMINAL_COLUMNS | _FILE_COLUMNS)
BLACKLIST_FEED = Table(
    "blacklist_feed", {"passport": TEXT, "entry_date": DATE} | _FILE_COLUMNS
)

# Source tables from the operational system.
SRC_CLIENTS = Table(
    "src_clients",
    _rename_columns(_CLIENT_COLUMNS, patrinymic="patronymic") | _AUDIT_COLUMNS,
)
SRC_ACCOUNTS = Table(
    "src_accounts",
    _rename_columns(_ACCOUNT_COLUMNS, account_num="account") | _AUDIT_COLUMNS,
)
SRC_CARDS = Table(
    "src_cards", _rename_columns(_CARD_COLUMNS, account_num="account") | _AUDIT_COLUMNS
)

# Landing: raw transaction lines per batch date. The load compares and quarantines them as strings.
LANDED_LINES = Table(
    "landed_lines",
    TRANSACTIONS_FILE.columns | _FILE_COLUMNS | _BATCH_COLUMNS,
    _BATCH_PARTITIONING,
)

# Staging: unvalidated input for each batch date.
STG_CLIENTS = Table(
    "stg_clients",
    _CLIENT_COLUMNS | _AUDIT_COLUMNS | _BATCH_COLUMNS,
    _BATCH_PARTITIONING,
)
STG_ACCOUNTS = Table(
    "stg_accounts",
    _ACCOUNT_COLUMNS | _AUDIT_COLUMNS | _BATCH_COLUMNS,
    _BATCH_PARTITIONING,
)
STG_CARDS = Table(
    "stg_cards", _CARD_COLUMNS | _AUDIT_COLUMNS | _BATCH_COLUMNS, _BATCH_PARTITIONING
)
STG_TERMINALS = Table(
    "stg_terminals",
    _TERMINAL_COLUMNS | _FILE_COLUMNS | _BATCH_COLUMNS,
    _BATCH_PARTITIONING,
)
STG_BLACKLIST = Table(
    "stg_blacklist",
    _BLACKLIST_COLUMNS | _FILE_COLUMNS | _BATCH_COLUMNS,
    _BATCH_PARTITIONING,
)
STG_TRANSACTIONS = Table(
    "stg_transactions",
    TRANSACTION_COLUMNS | _FILE_COLUMNS | _BATCH_COLUMNS,
    _BATCH_PARTITIONING,
)

# Quarantine: rejected staging rows, with the rejection reason.
REJ_CLIENTS = Table(
    "rej_clients",
    _CLIENT_COLUMNS | _AUDIT_COLUMNS | _REJECTION_COLUMNS,
    _BATCH_PARTITIONING,
)
REJ_ACCOUNTS = Table(
    "rej_accounts",
    _ACCOUNT_COLUMNS | _AUDIT_COLUMNS | _REJECTION_COLUMNS,
    _BATCH_PARTITIONING,
)
REJ_CARDS = Table(
    "rej_cards",
    _CARD_COLUMNS | _AUDIT_COLUMNS | _REJECTION_COLUMNS,
    _BATCH_PARTITIONING,
)
REJ_TERMINALS = Table(
    "rej_terminals",
    _TERMINAL_COLUMNS | _FILE_COLUMNS | _REJECTION_COLUMNS,
    _BATCH_PARTITIONING,
)
REJ_BLACKLIST = Table(
    "rej_blacklist",
    _BLACKLIST_COLUMNS | _FILE_COLUMNS | _REJECTION_COLUMNS,
    _BATCH_PARTITIONING,
)
REJ_TRANSACTIONS = Table(
    "rej_transactions",
    TRANSACTIONS_FILE.columns | _FILE_COLUMNS | _REJECTION_COLUMNS,
    _BATCH_PARTITIONING,
)

# SCD1 dimensions, overwritten in place.
DIM_CLIENTS = Table("dim_clients", _CLIENT_COLUMNS | _AUDIT_COLUMNS)
DIM_ACCOUNTS = Table("dim_accounts", _ACCOUNT_COLUMNS | _AUDIT_COLUMNS)
DIM_CARDS = Table("dim_cards", _CARD_COLUMNS | _AUDIT_COLUMNS)
DIM_TERMINALS = Table("dim_terminals", _TERMINAL_COLUMNS | _AUDIT_COLUMNS)

# SCD2 history tables. Closed versions have their own partition so that a load rewrites only the current ones.
CURRENT, CLOSED = "current", "closed"
_SCD2_PARTITIONING = Partitioning(f"IF(is_current, '{CURRENT}', '{CLOSED}')")
DIM_CLIENTS_HIST = Table(
    "dim_clients_hist",
    _CLIENT_COLUMNS | _AUDIT_COLUMNS | _SCD2_COLUMNS,
    _SCD2_PARTITIONING,
)
DIM_ACCOUNTS_HIST = Table(
    "dim_accounts_hist",
    _ACCOUNT_COLUMNS | _AUDIT_COLUMNS | _SCD2_COLUMNS,
    _SCD2_PARTITIONING,
)
DIM_CARDS_HIST = Table(
    "dim_cards_hist", _CARD_COLUMNS | _AUDIT_COLUMNS | _SCD2_COLUMNS, _SCD2_PARTITIONING
)
DIM_TERMINALS_HIST = Table(
    "dim_terminals_hist",
    _TERMINAL_COLUMNS | {"create_dt": TIME} | _SCD2_COLUMNS,
    _SCD2_PARTITIONING,
)

FACT_BLACKLIST = Table(
    "fact_passport_blacklist", _BLACKLIST_COLUMNS, partition_by_month("entry_dt")
)
# `fraud_label` is set by a later manual review; `file_date` identifies the batch that loaded the row.
FACT_TRANSACTIONS = Table(
    "fact_transactions",
    TRANSACTION_COLUMNS | {"fraud_label": FLAG, "file_date": DATE},
    partition_by_day("trans_date"),
)

ALERT_COLUMNS = {
    "trans_id": TEXT,
    "event_dt": TIME,
    "passport": TEXT,
    "fio": TEXT,
    "phone": TEXT,
    "event_type": TEXT,
}
REP_FRAUD = Table(
    "rep_fraud", ALERT_COLUMNS | {"report_dt": DATE}, partition_by_day("event_dt")
)

# The source files loaded for each committed batch date.
LOAD_LOG = Table(
    "load_log",
    _FILE_COLUMNS | {"file_size": COUNT, "checksum": TEXT} | _BATCH_COLUMNS,
    _BATCH_PARTITIONING,
)

STAGING_TABLES = (
    STG_CLIENTS,
    STG_ACCOUNTS,
    STG_CARDS,
    STG_TERMINALS,
    STG_BLACKLIST,
    STG_TRANSACTIONS,
)
QUARANTINE_TABLES = (
    REJ_CLIENTS,
    REJ_ACCOUNTS,
    REJ_CARDS,
    REJ_TERMINALS,
    REJ_BLACKLIST,
    REJ_TRANSACTIONS,
)
DIMENSION_TABLES = (DIM_CLIENTS, DIM_ACCOUNTS, DIM_CARDS, DIM_TERMINALS)
HISTORY_TABLES = (
    DIM_CLIENTS_HIST,
    DIM_ACCOUNTS_HIST,
    DIM_CARDS_HIST,
    DIM_TERMINALS_HIST,
)
CORE_TABLES = (
    *DIMENSION_TABLES,
    *HISTORY_TABLES,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    REP_FRAUD,
)
WAREHOUSE_TABLES = (
    LANDED_LINES,
    *STAGING_TABLES,
    *QUARANTINE_TABLES,
    *CORE_TABLES,
    LOAD_LOG,
)
