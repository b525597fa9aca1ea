"""DuckDB SQL expressions and common table expressions (CTEs) shared across packages."""

FILE_DATE = "try_strptime(regexp_extract(file_name, '[0-9]{8}'), '%d%m%Y')::DATE"

LINE_TIME = """
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END"""

LINE_AMOUNT = """
    CASE WHEN regexp_full_match(amount, '-?[0-9]{1,16}([,.][0-9]{1,2})?')
    THEN replace(amount, ',', '.')::DECIMAL(18, 2) END"""

TRANSACTION_LINES_CTE = f"""
transaction_lines AS (
    SELECT *, {FILE_DATE} AS file_date, {LINE_TIME} AS trans_date, {LINE_AMOUNT} AS amt,
           transaction_date IS NOT NULL AND trans_date IS NULL AS bad_time,
           amount IS NOT NULL AND amt IS NULL AS bad_amount
    FROM txn_feed
    WHERE ends_with(file_name, '.txt') AND file_date IS NOT NULL
)"""

TERMINAL_ROWS_CTE = f"""
terminal_rows AS (SELECT *, {FILE_DATE} AS file_date FROM terminal_feed WHERE file_date IS NOT NULL)"""

TERMINAL_LISTINGS_CTES = f"""{TERMINAL_ROWS_CTE},
listings AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (file_name) FROM terminal_rows WHERE terminal_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY file_date, terminal_id) = 1
)"""

BLACKLIST_ROWS_CTE = f"""
blacklist_rows AS (SELECT *, {FILE_DATE} AS file_date FROM blacklist_feed WHERE file_date IS NOT NULL)"""

CLIENTS_WATERMARK = (
    "(SELECT coalesce(max(update_dt), TIMESTAMP '1000-01-01') FROM dim_clients)"
)
CARDS_WATERMARK = (
    "(SELECT coalesce(max(update_dt), TIMESTAMP '1000-01-01') FROM dim_cards)"
)

ENRICHED_TRANSACTIONS_CTE = """
held AS (
    SELECT f.*, c.account_num, a.client, a.valid_to, p.passport_num AS passport, p.passport_valid_to, p.phone,
           concat_ws(' ', p.last_name, p.first_name, p.patrinymic) AS fio, t.terminal_city AS city, t.terminal_type
    FROM fact_transactions f
    LEFT JOIN dim_cards c ON c.card_num = f.card_num
    LEFT JOIN dim_accounts a ON a.account_num = c.account_num
    LEFT JOIN dim_clients p ON p.client_id = a.client
    LEFT JOIN dim_terminals t ON t.terminal_id = f.terminal
)"""

REJECT_COUNT = "count(*) FILTER (oper_result = 'REJECT')"
SUCCESS_TOTAL = "coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2)"
