"""DuckDB SQL equivalents of the data quality checks."""

from cardhouse import tables as T
from cardhouse.plans.loading.sql import UNKNOWN_CARD, UNKNOWN_TERMINAL
from cardhouse.plans.sql import (
    BLACKLIST_ROWS_CTE,
    CARDS_WATERMARK,
    CLIENTS_WATERMARK,
    FILE_DATE,
    TERMINAL_LISTINGS_CTES,
    TERMINAL_ROWS_CTE,
    TRANSACTION_LINES_CTE,
)

_FEEDS = (T.TXN_FEED, T.TERMINAL_FEED, T.BLACKLIST_FEED)
_SOURCES = (T.SRC_CLIENTS, T.SRC_ACCOUNTS, T.SRC_CARDS)


def _key_violations_sql(table: T.Table, subquery: str) -> str:
    fields = ", ".join(name for name in table.columns if name != "file_name")
    return f"""
SELECT '{table.name}' AS source, file_date, {table.key} AS business_key, count(*) AS row_count,
       count(DISTINCT row({fields})) AS distinct_rows
FROM ({subquery}) GROUP BY file_date, business_key HAVING row_count > 1 OR business_key IS NULL"""


def _tracked_column_pairs(source: T.Table, dimension: T.Table) -> list[tuple[str, str]]:
    """Pair source and dimension column names by position, excluding the leading key and two trailing timestamps."""
    return list(zip(source.columns, dimension.columns))[1:-2]


def _reconciliation_sql(
    name: str, source: T.Table, dimension: T.Table, watermark: str
) -> str:
    is_changed = " OR ".join(
        f"s.{src_col} IS DISTINCT FROM d.{dim_col}"
        for src_col, dim_col in _tracked_column_pairs(source, dimension)
    )
    return f"""
SELECT DISTINCT * FROM (
    SELECT '{name}' AS dimension, coalesce(s.{source.key}, d.{dimension.key}) AS business_key,
           CASE WHEN s.{source.key} IS NULL THEN 'deleted'
                WHEN count(*) OVER (PARTITION BY s.{source.key}) > 1 THEN 'ambiguous'
                WHEN d.{dimension.key} IS NULL OR {is_changed}
                     THEN if(coalesce(s.update_dt, s.create_dt) > {watermark}, 'pending', 'missed') END AS status,
           d.{dimension.key} IS NULL AS is_new
    FROM (SELECT DISTINCT * FROM {source.name} WHERE {source.key} IS NOT NULL) s
    FULL JOIN {dimension.name} d ON s.{source.key} = d.{dimension.key}
) WHERE status IS NOT NULL"""


def _rejected_records_sql(
    name: str, key: str, staged_query: str, unknown_parent: str = "NULL"
) -> str:
    return f"""
SELECT '{name}' AS dimension, batch_date, business_key, reason, sum(copies)::BIGINT AS row_count,
       count(*) AS distinct_rows
FROM (
    SELECT *, {key} AS business_key,
           CASE WHEN {key} IS NULL THEN 'null_id'
                WHEN count(*) OVER (PARTITION BY batch_date, {key}) > 1 THEN 'conflict'
                ELSE {unknown_parent} END AS reason
    FROM (SELECT *, count(*) AS copies FROM ({staged_query}) GROUP BY ALL) child
) WHERE reason IS NOT NULL GROUP BY batch_date, business_key, reason"""


def _incremental_extract_sql(source: T.Table, watermark: str) -> str:
    return f"""
    SELECT *, DATE '2024-02-27' AS batch_date FROM {source.name} WHERE coalesce(update_dt, create_dt) > {watermark}"""


def _is_orphan_sql(column: str, *parents: T.Table) -> str:
    not_exists_clauses = (
        f"NOT EXISTS (FROM {table.name} parent WHERE parent.{table.key} = child.{column})"
        for table in parents
    )
    return " AND ".join([f"{column} IS NOT NULL", *not_exists_clauses])


DUPLICATE_KEYS_CHECK = " UNION ALL ".join(
    [
        _key_violations_sql(
            feed,
            f"SELECT *, {FILE_DATE} AS file_date FROM {feed.name} WHERE file_date IS NOT NULL",
        )
        for feed in _FEEDS
    ]
    + [
        _key_violations_sql(
            source, f"SELECT *, NULL::DATE AS file_date FROM {source.name}"
        )
        for source in _SOURCES
    ]
)

ORPHAN_REFERENCES_CHECK = " UNION ALL ".join(
    f"""
SELECT '{child.name}.{column}' AS reference, {column} AS missing_key, count(*) AS row_count,
       min({child.key}) AS first_child
FROM {child.name} child WHERE {_is_orphan_sql(column, parent_dimension, parent_source)} GROUP BY {column}"""
    for child, column, parent_dimension, parent_source in (
        (T.SRC_ACCOUNTS, "client", T.DIM_CLIENTS, T.SRC_CLIENTS),
        (T.SRC_CARDS, "account", T.DIM_ACCOUNTS, T.SRC_ACCOUNTS),
        (T.TXN_FEED, "card_num", T.DIM_CARDS, T.SRC_CARDS),
        (T.TXN_FEED, "terminal", T.DIM_TERMINALS, T.TERMINAL_FEED),
    )
)

MISSING_VALUES_CHECK = " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) FILTER ({column} IS NULL) AS null_count,
       count(*) FILTER (regexp_full_match({column}::VARCHAR, ' *')) AS blank_count,
       {column in (table.key, "effective_to", "is_current")} AS required, NOT required OR null_count = 0 AS passed
FROM {table.name}"""
    for table in (*_FEEDS, *_SOURCES, T.DIM_CARDS_HIST)
    for column in table.columns
)

CARDS_HISTORY_CHECK = """
SELECT card_num, 'several_current' AS problem, count(*) AS versions
FROM dim_cards_hist WHERE is_current GROUP BY card_num HAVING count(*) > 1
UNION ALL
SELECT card_num, 'flag_mismatch', count(*)
FROM dim_cards_hist WHERE is_current != (effective_to = DATE '9999-12-31') GROUP BY card_num
UNION ALL
SELECT card_num, 'same_end', count(*)
FROM (FROM dim_cards_hist WHERE NOT is_current QUALIFY count(*) OVER (PARTITION BY card_num, effective_to) > 1)
GROUP BY card_num
UNION ALL
SELECT card_num, 'drift', count(*)
FROM dim_cards_hist h JOIN dim_cards c USING (card_num)
WHERE is_current AND h.account_num IS DISTINCT FROM c.account_num GROUP BY card_num
UNION ALL
SELECT card_num, 'no_current', 0
FROM dim_cards ANTI JOIN (FROM dim_cards_hist WHERE is_current) USING (card_num) WHERE account_num IS NOT NULL
UNION ALL
SELECT card_num, 'unknown_card', count(*) FROM dim_cards_hist ANTI JOIN dim_cards USING (card_num) GROUP BY card_num"""

TRANSACTIONS_BATCH_GATE = f"""
WITH {TRANSACTION_LINES_CTE}, {TERMINAL_ROWS_CTE},
flagged AS (
    SELECT file_date, transaction_id IS NULL AS null_id, bad_time OR bad_amount AS is_unreadable,
           count(transaction_id) OVER (PARTITION BY file_date, transaction_id) > 1 AS repeated_id,
           EXISTS (FROM fact_transactions WHERE trans_id = line.transaction_id) OR EXISTS (
               FROM transaction_lines other
               WHERE other.transaction_id = line.transaction_id AND other.file_date < line.file_date
           ) AS earlier_id,
           {UNKNOWN_CARD} AS unknown_card, {UNKNOWN_TERMINAL} AS unknown_terminal
    FROM transaction_lines line
),
dates AS (
    SELECT file_date, count(*) AS row_count, count(*) FILTER (null_id) AS null_ids,
           count(*) FILTER (repeated_id) AS repeated_ids, count(*) FILTER (earlier_id) AS earlier_ids,
           count(*) FILTER (is_unreadable) AS unreadable, count(*) FILTER (unknown_card) AS unknown_cards,
           count(*) FILTER (unknown_terminal) AS unknown_terminals,
           null_ids + repeated_ids + earlier_ids + unreadable + unknown_cards + unknown_terminals = 0 AS clean
    FROM flagged GROUP BY file_date
)
SELECT *, bool_and(clean) OVER (ORDER BY file_date) AS publishable FROM dates"""

FEED_CONTROL_TOTALS = f"""
WITH {TRANSACTION_LINES_CTE}
SELECT file_date, trans_date::DATE AS trans_day, (file_date - trans_date::DATE)::INTEGER AS lag_days,
       count(*) AS row_count, count(DISTINCT transaction_id) AS id_count,
       coalesce(sum(amt), 0)::DECIMAL(28, 2) AS amount_sum, count(*) FILTER (bad_amount) AS unreadable_amounts
FROM transaction_lines GROUP BY ALL"""

TERMINAL_SNAPSHOT_DIFF = f"""
WITH {TERMINAL_LISTINGS_CTES},
dates AS (
    SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS previous
    FROM (SELECT DISTINCT file_date FROM terminal_rows)
),
earlier AS (
    SELECT dates.file_date, terminal_id, terminal_type, terminal_city, terminal_address
    FROM dates JOIN (FROM listings UNION ALL BY NAME FROM dim_terminals) listed
      ON listed.file_date IS NOT DISTINCT FROM previous
),
compared AS (
    SELECT file_date, terminal_id,
           CASE WHEN o.terminal_id IS NULL THEN 'added' WHEN n.terminal_id IS NULL THEN 'removed' ELSE 'changed'
           END AS change_type,
           if(o.terminal_type IS DISTINCT FROM n.terminal_type, ['terminal_type'], [])
           || if(o.terminal_city IS DISTINCT FROM n.terminal_city, ['terminal_city'], [])
           || if(o.terminal_address IS DISTINCT FROM n.terminal_address, ['terminal_address'], []) AS changed_columns,
           o.terminal_city AS old_city, n.terminal_city AS new_city
    FROM earlier o FULL JOIN listings n USING (file_date, terminal_id)
)
SELECT * REPLACE (if(change_type = 'changed', changed_columns, []) AS changed_columns)
FROM compared WHERE change_type != 'changed' OR len(compared.changed_columns) > 0"""

BLACKLIST_FILE_DIFF = f"""
WITH {BLACKLIST_ROWS_CTE},
entries AS (
    SELECT file_date, passport AS passport_num, min(entry_date) AS entry_dt
    FROM blacklist_rows WHERE passport IS NOT NULL AND entry_date IS NOT NULL GROUP BY ALL
),
deliveries AS (
    SELECT *, max(file_date) FILTER (is_full) OVER (
               PARTITION BY date_trunc('month', file_date) ORDER BY file_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS baseline
    FROM (SELECT file_date, day(min(entry_dt)) = 1 AS is_full FROM entries GROUP BY file_date)
),
earlier AS (SELECT d.file_date, passport_num, entry_dt FROM deliveries d JOIN entries e ON e.file_date = d.baseline),
compared AS (
    SELECT file_date, passport_num,
           CASE WHEN o.entry_dt IS NULL THEN 'added' WHEN n.entry_dt IS NULL THEN 'withdrawn' ELSE 'redated'
           END AS change_type,
           o.entry_dt AS old_entry_dt, n.entry_dt AS new_entry_dt
    FROM earlier o FULL JOIN entries n USING (file_date, passport_num)
)
SELECT compared.* FROM compared JOIN deliveries USING (file_date)
WHERE old_entry_dt IS DISTINCT FROM new_entry_dt AND (is_full OR change_type != 'withdrawn')"""

SOURCE_RECONCILIATION = " UNION ALL ".join(
    [
        _reconciliation_sql("clients", T.SRC_CLIENTS, T.DIM_CLIENTS, CLIENTS_WATERMARK),
        _reconciliation_sql(
            "accounts", T.SRC_ACCOUNTS, T.DIM_ACCOUNTS, CARDS_WATERMARK
        ),
        _reconciliation_sql("cards", T.SRC_CARDS, T.DIM_CARDS, CARDS_WATERMARK),
    ]
)

CLIENT_FIELD_CHANGES = " UNION ".join(
    f"""
SELECT client_id, '{dim_col}' AS column_name, d.{dim_col}::VARCHAR AS old_value, s.{src_col}::VARCHAR AS new_value
FROM src_clients s JOIN dim_clients d USING (client_id) WHERE s.{src_col} IS DISTINCT FROM d.{dim_col}"""
    for src_col, dim_col in _tracked_column_pairs(T.SRC_CLIENTS, T.DIM_CLIENTS)
)

SHARED_PASSPORTS = """
SELECT passport_num, count(*) AS client_count, list(client_id ORDER BY client_id) AS client_ids,
       count(DISTINCT row(last_name, first_name, patrinymic, date_of_birth)) AS identities,
       (SELECT min(entry_date) FROM blacklist_feed WHERE passport = passport_num) AS listed_from
FROM dim_clients WHERE passport_num != '' GROUP BY passport_num HAVING count(*) > 1"""

REFUSED_RECORDS = f"WITH {TERMINAL_ROWS_CTE}" + " UNION ALL ".join(
    [
        _rejected_records_sql(
            "clients",
            "client_id",
            _incremental_extract_sql(T.SRC_CLIENTS, CLIENTS_WATERMARK),
        ),
        _rejected_records_sql(
            "accounts",
            "account",
            _incremental_extract_sql(T.SRC_ACCOUNTS, CARDS_WATERMARK),
            f"if({_is_orphan_sql('client', T.DIM_CLIENTS, T.SRC_CLIENTS)}, 'unknown_client', NULL)",
        ),
        _rejected_records_sql(
            "cards",
            "card_num",
            _incremental_extract_sql(T.SRC_CARDS, CARDS_WATERMARK),
            f"if({_is_orphan_sql('account', T.DIM_ACCOUNTS, T.SRC_ACCOUNTS)}, 'unknown_account', NULL)",
        ),
        _rejected_records_sql(
            "terminals",
            "terminal_id",
            "SELECT * EXCLUDE (file_name), file_date AS batch_date FROM terminal_rows",
        ),
    ]
)

WAREHOUSE_INTEGRITY_CHECK = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS kind, count(*) AS row_count,
       count(DISTINCT row({column})) FILTER (is_broken) AS broken_values, count(*) FILTER (is_broken) AS broken_rows,
       min({column}) FILTER (is_broken) AS example
FROM (SELECT {column}, {is_violation} AS is_broken FROM {table} child)"""
    for table, column, kind, is_violation in (
        *(
            (
                table.name,
                table.key,
                "primary_key",
                f"count({table.key}) OVER (PARTITION BY {table.key}) != 1",
            )
            for table in (*T.DIMENSION_TABLES, T.FACT_TRANSACTIONS)
        ),
        *(
            (table, column, "foreign_key", _is_orphan_sql(column, parent))
            for table, column, parent in (
                ("dim_accounts", "client", T.DIM_CLIENTS),
                ("dim_cards", "account_num", T.DIM_ACCOUNTS),
                ("fact_transactions", "card_num", T.DIM_CARDS),
                ("fact_transactions", "terminal", T.DIM_TERMINALS),
            )
        ),
    )
)

DOUBLE_SWIPES = """
SELECT card_num, trans_date, terminal, oper_type, amt, count(*) AS copies, min(trans_id) AS first_id,
       max(trans_id) AS last_id, (sum(amt) - amt)::DECIMAL(28, 2) AS excess_amount
FROM fact_transactions
WHERE oper_result = 'SUCCESS' AND COLUMNS(['card_num', 'trans_date', 'terminal', 'oper_type', 'amt']) IS NOT NULL
GROUP BY card_num, trans_date, terminal, oper_type, amt HAVING count(*) > 1"""
