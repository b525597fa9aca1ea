"""DuckDB SQL for the expected table contents after each load."""

from cardhouse.plans.sql import (
    BLACKLIST_ROWS_CTE,
    CARDS_WATERMARK,
    CLIENTS_WATERMARK,
    TERMINAL_LISTINGS_CTES,
    TERMINAL_ROWS_CTE,
    TRANSACTION_LINES_CTE,
)

_INITIAL_WATERMARK = "TIMESTAMP '1000-01-01'"
_CURRENT_VERSION_COLUMNS = "DATE '9999-12-31' AS effective_to, true AS is_current"
_CLIENT_TRACKED_COLUMNS = (
    "last_name",
    "first_name",
    "patrinymic",
    "date_of_birth",
    "passport_num",
    "passport_valid_to",
    "phone",
)
_ACCOUNT_TRACKED_COLUMNS = ("valid_to", "client")
_CARD_TRACKED_COLUMNS = ("account_num",)

UNKNOWN_CARD = """
    line.card_num IS NOT NULL
    AND NOT EXISTS (FROM dim_cards c WHERE c.card_num = line.card_num)
    AND NOT EXISTS (FROM src_cards c WHERE c.card_num = line.card_num)"""

UNKNOWN_TERMINAL = """
    line.terminal IS NOT NULL
    AND NOT EXISTS (FROM dim_terminals WHERE terminal_id = line.terminal)
    AND NOT EXISTS (FROM terminal_rows t WHERE terminal_id = line.terminal AND t.file_date <= line.file_date)"""


def _unambiguous_changes_sql(source: str, key: str, watermark: str) -> str:
    """Build SQL for the deduplicated rows changed after the watermark, excluding null and conflicting keys."""
    return f"""(
    SELECT * FROM (SELECT DISTINCT * FROM {source} WHERE coalesce(update_dt, create_dt) > {watermark})
    WHERE {key} IS NOT NULL QUALIFY count(*) OVER (PARTITION BY {key}) = 1
)"""


_CHANGED_CLIENTS = f"""
SELECT * RENAME (patronymic AS patrinymic) FROM {_unambiguous_changes_sql("src_clients", "client_id", CLIENTS_WATERMARK)}"""

_CHANGED_ACCOUNTS = f"""
SELECT * RENAME (account AS account_num) FROM {_unambiguous_changes_sql("src_accounts", "account", CARDS_WATERMARK)}
WHERE client IS NULL OR client IN (SELECT client_id FROM dim_clients UNION SELECT client_id FROM src_clients)"""

_CHANGED_CARDS = f"""
SELECT * RENAME (account AS account_num) FROM {_unambiguous_changes_sql("src_cards", "card_num", CARDS_WATERMARK)}
WHERE account IS NULL OR account IN (SELECT account_num FROM dim_accounts UNION SELECT account FROM src_accounts)"""


def _columns_differ_sql(tracked_columns: tuple[str, ...]) -> str:
    return (
        "("
        + " OR ".join(
            f"stored.{name} IS DISTINCT FROM staged.{name}" for name in tracked_columns
        )
        + ")"
    )


def _scd1_upsert_sql(
    table: str, changes_sql: str, key: str, tracked_columns: tuple[str, ...]
) -> str:
    return f"""
WITH staged AS ({changes_sql}),
changed AS (
    SELECT staged.* REPLACE (stored.create_dt AS create_dt, TIMESTAMP '2024-02-27' AS update_dt)
    FROM staged JOIN {table} stored USING ({key}) WHERE {_columns_differ_sql(tracked_columns)}
)
SELECT * FROM {table} ANTI JOIN changed USING ({key})
UNION ALL SELECT * FROM changed
UNION ALL SELECT * FROM staged ANTI JOIN {table} USING ({key})"""


def _scd2_merge_sql(
    history_sql: str, changes_sql: str, key: str, tracked_columns: tuple[str, ...]
) -> str:
    return f"""
WITH stored AS ({history_sql}), staged AS ({changes_sql}),
changed AS (SELECT {key} FROM staged JOIN stored USING ({key}) WHERE is_current AND {_columns_differ_sql(tracked_columns)}),
marked AS (SELECT *, is_current AND {key} IN (FROM changed) AS closes FROM stored),
kept AS (
    SELECT * EXCLUDE (closes)
        REPLACE (if(closes, DATE '2024-02-26', effective_to) AS effective_to, is_current AND NOT closes AS is_current)
    FROM marked
)
SELECT * FROM kept
UNION ALL
SELECT *, {_CURRENT_VERSION_COLUMNS} FROM staged ANTI JOIN (FROM kept WHERE is_current) USING ({key})
WHERE {key} NOT IN (SELECT {key} FROM stored) OR {" OR ".join(f"{name} IS NOT NULL" for name in tracked_columns)}"""


CLIENTS_DIM_LOAD = _scd1_upsert_sql(
    "dim_clients", _CHANGED_CLIENTS, "client_id", _CLIENT_TRACKED_COLUMNS
)
ACCOUNTS_DIM_LOAD = _scd1_upsert_sql(
    "dim_accounts", _CHANGED_ACCOUNTS, "account_num", _ACCOUNT_TRACKED_COLUMNS
)
CARDS_DIM_LOAD = _scd1_upsert_sql(
    "dim_cards", _CHANGED_CARDS, "card_num", _CARD_TRACKED_COLUMNS
)

CLIENTS_HISTORY_LOAD = _scd2_merge_sql(
    f"SELECT *, {_CURRENT_VERSION_COLUMNS} FROM dim_clients",
    _CHANGED_CLIENTS,
    "client_id",
    _CLIENT_TRACKED_COLUMNS,
)
ACCOUNTS_HISTORY_LOAD = _scd2_merge_sql(
    f"SELECT *, {_CURRENT_VERSION_COLUMNS} FROM dim_accounts",
    _CHANGED_ACCOUNTS,
    "account_num",
    _ACCOUNT_TRACKED_COLUMNS,
)
CARDS_HISTORY_LOAD = _scd2_merge_sql(
    "FROM dim_cards_hist", _CHANGED_CARDS, "card_num", _CARD_TRACKED_COLUMNS
)


def _terminal_states_sql(base_table: str) -> str:
    """Build CTEs for each terminal's initial state (stored or from the feed) and every subsequent change."""
    return f"""{TERMINAL_LISTINGS_CTES},
sightings AS (
    SELECT *, to_json([terminal_type, terminal_city, terminal_address]) AS description
    FROM (FROM {base_table} UNION ALL BY NAME SELECT *, file_date::TIMESTAMP AS create_dt FROM listings)
),
states AS (
    SELECT *, row_number() OVER by_date AS state_no, lead(file_date) OVER by_date AS next_date
    FROM (
        FROM sightings QUALIFY description IS DISTINCT FROM
            lag(description) OVER (PARTITION BY terminal_id ORDER BY file_date NULLS FIRST)
    )
    WINDOW by_date AS (PARTITION BY terminal_id ORDER BY file_date NULLS FIRST)
)"""


def terminal_history_sql(base_table: str) -> str:
    """Build SQL for the SCD2 history produced by applying the daily terminal snapshots to `base_table`."""
    return f"""
WITH {_terminal_states_sql(base_table)}
SELECT terminal_id, terminal_type, terminal_city, terminal_address, create_dt,
       coalesce(next_date - 1, DATE '9999-12-31') AS effective_to, next_date IS NULL AS is_current
FROM states WHERE state_no = 1 OR coalesce(terminal_type, terminal_city, terminal_address) IS NOT NULL"""


TERMINALS_DIM_LOAD = f"""
WITH {_terminal_states_sql("dim_terminals")}
SELECT terminal_id, latest.terminal_type, latest.terminal_city, latest.terminal_address, earliest.create_dt,
       if(latest.state_no > 1, latest.file_date::TIMESTAMP, earliest.update_dt) AS update_dt
FROM states latest JOIN states earliest USING (terminal_id)
WHERE latest.next_date IS NULL AND earliest.state_no = 1"""

TERMINALS_HISTORY_LOAD = terminal_history_sql("dim_terminals")

BLACKLIST_LOAD = f"""
WITH RECURSIVE {BLACKLIST_ROWS_CTE},
staged AS (
    SELECT file_date, passport, min(entry_date) AS entry_dt FROM blacklist_rows WHERE passport IS NOT NULL GROUP BY ALL
),
dates AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS step, min(entry_dt) AS first_entry
    FROM staged GROUP BY file_date
),
state(step, passport, is_listed, entry_dt) AS (
    SELECT DISTINCT 0::BIGINT, passport, false, NULL::DATE FROM staged
    UNION ALL
    SELECT step, passport, stays OR is_staged, if(stays, stored_dt, staged_dt)
    FROM (
        SELECT dates.step, state.passport, state.entry_dt AS stored_dt, staged.entry_dt AS staged_dt,
               staged.passport IS NOT NULL AS is_staged,
               is_listed AND NOT coalesce(date_trunc('month', state.entry_dt) = first_entry, false) AS stays
        FROM state JOIN dates ON dates.step = state.step + 1
        LEFT JOIN staged ON staged.file_date = dates.file_date AND staged.passport = state.passport
    )
)
SELECT passport AS passport_num, entry_dt FROM state WHERE is_listed AND step = (SELECT max(step) FROM dates)"""


def validated_lines_sql(
    unknown_card: str = UNKNOWN_CARD, unknown_terminal: str = UNKNOWN_TERMINAL
) -> str:
    """Build the `screened` CTE: each date's distinct transaction lines with their first rejection reason."""
    return f"""{TRANSACTION_LINES_CTE}, {TERMINAL_ROWS_CTE},
checked AS (
    SELECT *, CASE WHEN transaction_id IS NULL THEN 'null_id'
                   WHEN count(*) OVER (PARTITION BY file_date, transaction_id) > 1 THEN 'conflict'
                   WHEN bad_time THEN 'bad_time'
                   WHEN bad_amount THEN 'bad_amount'
                   WHEN {unknown_card} THEN 'unknown_card'
                   WHEN {unknown_terminal} THEN 'unknown_terminal' END AS fault
    FROM (SELECT * EXCLUDE (file_name), count(*) AS copies FROM transaction_lines GROUP BY ALL) line
),
screened AS (
    SELECT *, CASE WHEN fault IS NOT NULL THEN fault
                   WHEN transaction_id IN (SELECT trans_id FROM fact_transactions) OR EXISTS (
                       FROM checked other WHERE other.transaction_id = line.transaction_id
                       AND other.file_date < line.file_date AND other.fault IS NULL
                   ) THEN 'already_loaded' END AS reason
    FROM checked line
)"""


APPENDED_ROWS = """
SELECT transaction_id AS trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, file_date
FROM screened WHERE reason IS NULL"""

TRANSACTIONS_LOAD = f"WITH {validated_lines_sql()} {APPENDED_ROWS}"

FACTS_COMPACTION = f"""
SELECT trans_date::DATE AS trans_day, count(*) AS row_count, count(DISTINCT card_num) AS card_count,
       count(fraud_label) AS reviewed_rows, min(trans_id) AS first_id, max(trans_id) AS last_id,
       coalesce(sum(amt), 0)::DECIMAL(28, 2) AS amount_sum
FROM (FROM fact_transactions UNION ALL BY NAME FROM ({TRANSACTIONS_LOAD}))
GROUP BY ALL"""

TRANSACTIONS_QUARANTINE = f"""
WITH {validated_lines_sql()}
SELECT file_date, transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, reason, copies
FROM screened WHERE reason IS NOT NULL"""

SOURCE_EXTRACT = " UNION ALL ".join(
    f"""
SELECT '{source}' AS source, {key} AS business_key, coalesce(update_dt, create_dt) AS changed_at, {watermark} AS watermark
FROM {source} WHERE changed_at > {watermark}"""
    for source, key, watermark in (
        ("src_clients", "client_id", CLIENTS_WATERMARK),
        ("src_accounts", "account", CARDS_WATERMARK),
        ("src_cards", "card_num", CARDS_WATERMARK),
    )
)

WAREHOUSE_FIRST_LOAD = f"""
WITH {TERMINAL_LISTINGS_CTES},
clients AS {_unambiguous_changes_sql("src_clients", "client_id", _INITIAL_WATERMARK)},
accounts AS (
    FROM {_unambiguous_changes_sql("src_accounts", "account", _INITIAL_WATERMARK)}
    WHERE client IS NULL OR client IN (SELECT client_id FROM clients)
),
cards AS (
    FROM {_unambiguous_changes_sql("src_cards", "card_num", _INITIAL_WATERMARK)}
    WHERE account IS NULL OR account IN (SELECT account FROM accounts)
)
SELECT 'clients' AS dimension, client_id AS business_key, NULL::VARCHAR AS parent_key, create_dt, update_dt FROM clients
UNION ALL SELECT 'accounts', account, client, create_dt, update_dt FROM accounts
UNION ALL SELECT 'cards', card_num, account, create_dt, update_dt FROM cards
UNION ALL
SELECT 'terminals', terminal_id, NULL, file_date::TIMESTAMP, NULL
FROM listings WHERE file_date = (SELECT min(file_date) FROM terminal_rows)"""
