"""DuckDB reference queries that define the expected output of the history jobs."""

from cardhouse.plans.fraud.sql import max_city_count_sql
from cardhouse.plans.sql import LINE_TIME, TERMINAL_LISTINGS_CTES

_VERSIONS_CTE = """
versions AS (
    FROM dim_cards_hist
    QUALIFY row_number() OVER (
        PARTITION BY card_num, effective_to ORDER BY update_dt DESC NULLS LAST, account_num DESC NULLS LAST
    ) = 1
)"""

_BY_END_WINDOW = "WINDOW by_end AS (PARTITION BY card_num ORDER BY effective_to)"

_OWNER_AS_OF_CTES = f"""{_VERSIONS_CTE},
owned_then AS (
    SELECT f.*, v.account_num, a.client
    FROM fact_transactions f
    LEFT JOIN versions v ON v.card_num = f.card_num AND v.effective_to >= f.trans_date::DATE
    LEFT JOIN dim_accounts a ON a.account_num = v.account_num
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY v.effective_to) = 1
)"""

CARD_VALIDITY_PERIODS = f"""
WITH {_VERSIONS_CTE}
SELECT card_num, effective_to, lag(effective_to) OVER by_end + 1 AS effective_from,
       (row_number() OVER by_end)::INTEGER AS version_no, account_num,
       (nullif(effective_to, DATE '9999-12-31') - lag(effective_to) OVER by_end)::INTEGER AS days_in_force
FROM versions {_BY_END_WINDOW}"""

CARDS_AS_OF_DATE = f"""
WITH {_VERSIONS_CTE}
SELECT card_num, v.account_num, effective_to, c.account_num AS account_now,
       v.account_num IS DISTINCT FROM c.account_num AS moved
FROM versions v LEFT JOIN dim_cards c USING (card_num)
WHERE effective_to >= DATE '2024-01-15' {_BY_END_WINDOW} QUALIFY row_number() OVER by_end = 1"""

CARDS_HISTORY_COMPACTION = f"""
WITH {_VERSIONS_CTE},
run_ends AS (
    SELECT *, row_number() OVER by_end AS version_no FROM versions {_BY_END_WINDOW}
    QUALIFY lead(effective_to) OVER by_end IS NULL OR lead(account_num) OVER by_end IS DISTINCT FROM account_num
)
SELECT card_num, effective_to, lag(effective_to) OVER by_end + 1 AS effective_from, account_num,
       effective_to = DATE '9999-12-31' AS is_current,
       version_no - lag(version_no, 1, 0) OVER by_end AS versions_merged
FROM run_ends {_BY_END_WINDOW}"""

TRANSACTIONS_OWNER_AS_OF = f"""
WITH {_OWNER_AS_OF_CTES}
SELECT trans_id, o.account_num AS account_then, o.client AS client_then, c.account_num AS account_now,
       a.client AS client_now, coalesce(o.client != a.client, false) AS client_changed
FROM owned_then o
LEFT JOIN dim_cards c ON c.card_num = o.card_num
LEFT JOIN dim_accounts a ON a.account_num = c.account_num"""

RULE_MULTI_CITY_AS_OF = f"""
WITH {_OWNER_AS_OF_CTES},
placed AS (SELECT *, terminal_city AS city FROM owned_then LEFT JOIN dim_terminals ON terminal_id = terminal)
SELECT trans_id, client, trans_date AS event_dt, city
FROM placed WHERE client IS NOT NULL QUALIFY {max_city_count_sql()} >= 2"""

TRANSACTIONS_CITY_AS_OF = f"""
WITH {TERMINAL_LISTINGS_CTES},
waiting AS (
    SELECT DISTINCT transaction_id AS trans_id, {LINE_TIME} AS trans_date, terminal
    FROM txn_feed WHERE trans_id IS NOT NULL AND trans_date IS NOT NULL
)
SELECT waiting.*, l.file_date AS snapshot_date,
       if(l.file_date IS NULL, t.terminal_city, l.terminal_city) AS terminal_city
FROM waiting
LEFT JOIN listings l ON l.terminal_id = terminal AND l.file_date <= trans_date::DATE
LEFT JOIN dim_terminals t ON t.terminal_id = terminal
QUALIFY row_number() OVER (PARTITION BY trans_id, trans_date, terminal ORDER BY l.file_date DESC) = 1"""
