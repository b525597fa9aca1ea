"""DuckDB reference queries that define the expected output of the fraud jobs."""

from cardhouse.plans.sql import (
    BLACKLIST_ROWS_CTE,
    ENRICHED_TRANSACTIONS_CTE,
    SUCCESS_TOTAL,
    TRANSACTION_LINES_CTE,
)

_MULTI_CITY_LABEL = "'Совершение операций в разных городах за короткое время'"
_PROBE_LABEL = "'Попытка подбора суммы'"
_ALERT_COLUMNS = "trans_id, trans_date AS event_dt, passport, fio, phone"
_REVIEW_COUNTS = "count(*) FILTER (fraud_label) AS confirmed, count(*) FILTER (NOT fraud_label) AS cleared"

_DOCUMENT_VIOLATION = """
    CASE WHEN EXISTS (FROM blacklist_feed b WHERE b.passport = held.passport AND b.entry_date <= held.trans_date)
              THEN 'Заблокированный паспорт'
         WHEN trans_date > passport_valid_to THEN 'Просроченный паспорт'
         WHEN trans_date > valid_to THEN 'Недействующий договор' END"""

_IS_ATTEMPT = "oper_type IN ('WITHDRAW', 'PAYMENT') AND card_num IS NOT NULL AND trans_date IS NOT NULL"
_CARD_WINDOW = "PARTITION BY card_num ORDER BY trans_date, trans_id"

_TRAVELS_CTE = """
travels AS (
    SELECT *, row_number() OVER (PARTITION BY client ORDER BY trans_date, trans_id) AS place
    FROM held WHERE client IS NOT NULL AND city IS NOT NULL AND trans_date IS NOT NULL
)"""


def _city_count_sql(frame: str, per: str = "client") -> str:
    return f"count(DISTINCT city) OVER (PARTITION BY {per} ORDER BY trans_date RANGE BETWEEN {frame})"


def max_city_count_sql(minutes: int = 60, per: str = "client") -> str:
    """Build SQL for the larger of the distinct city counts in the `minutes` before and after each row."""
    count_before = _city_count_sql(
        f"INTERVAL {minutes} MINUTES PRECEDING AND CURRENT ROW", per
    )
    count_after = _city_count_sql(
        f"CURRENT ROW AND INTERVAL {minutes} MINUTES FOLLOWING", per
    )
    return f"greatest({count_before}, {count_after})"


def _is_probe_sql(reject_count: int = 3, minutes: int = 20) -> str:
    """Build a predicate matching rows that end an amount-probing sequence in the window named `by_card`."""
    reject_conditions = (
        f"lag(oper_result, {offset}) OVER by_card = 'REJECT' "
        f"AND lag(amt, {offset}) OVER by_card > lag(amt, {offset - 1}) OVER by_card"
        for offset in range(1, reject_count + 1)
    )
    time_condition = f"trans_date <= lag(trans_date, {reject_count}) OVER by_card + INTERVAL {minutes} MINUTES"
    return " AND ".join(["oper_result = 'SUCCESS'", *reject_conditions, time_condition])


CITY_HITS_CTE = f"""
city_hits AS (FROM held WHERE client IS NOT NULL AND trans_date IS NOT NULL QUALIFY {max_city_count_sql()} >= 2)"""

PROBE_HITS_CTE = f"""
probe_hits AS (
    SELECT *, lag(trans_id, 3) OVER by_card AS first_trans_id, lag(amt, 3) OVER by_card AS first_amt
    FROM held WHERE {_IS_ATTEMPT} WINDOW by_card AS ({_CARD_WINDOW}) QUALIFY {_is_probe_sql()}
)"""

RULE_EVALUATION_CTES = f"""{ENRICHED_TRANSACTIONS_CTE}, {CITY_HITS_CTE}, {PROBE_HITS_CTE},
flagged AS (
    SELECT *, {_DOCUMENT_VIOLATION} AS fault,
           trans_id IN (SELECT trans_id FROM city_hits) AS by_cities,
           trans_id IN (SELECT trans_id FROM probe_hits) AS by_probe
    FROM held
),
judged AS (
    SELECT *, fault IS NOT NULL AS by_documents,
           CASE WHEN by_documents THEN 'documents' WHEN by_cities THEN 'cities' WHEN by_probe THEN 'probe'
           END AS rule_name,
           CASE WHEN by_documents THEN fault WHEN by_cities THEN {_MULTI_CITY_LABEL} WHEN by_probe THEN {_PROBE_LABEL}
           END AS event_type
    FROM flagged
)"""


def _report_sql(report_dates_sql: str) -> str:
    """Build SQL for the fraud report after one run for each `report_dt` returned by `report_dates_sql`."""
    return f"""
WITH {ENRICHED_TRANSACTIONS_CTE},
runs AS (
    FROM held JOIN ({report_dates_sql}) ON trans_date BETWEEN report_dt - INTERVAL 1 HOUR AND report_dt + INTERVAL 1 DAY
),
hits AS (
    SELECT {_ALERT_COLUMNS}, {_DOCUMENT_VIOLATION} AS event_type, report_dt, 1 AS rule_no
    FROM runs AS held WHERE trans_date::DATE = report_dt
    UNION ALL
    SELECT {_ALERT_COLUMNS}, {_MULTI_CITY_LABEL}, report_dt, 2
    FROM runs WHERE client IS NOT NULL QUALIFY {max_city_count_sql(per="report_dt, client")} >= 2
    UNION ALL
    SELECT {_ALERT_COLUMNS}, {_PROBE_LABEL}, report_dt, 3
    FROM runs WHERE {_IS_ATTEMPT} AND trans_date >= report_dt - INTERVAL 20 MINUTES
    WINDOW by_card AS (PARTITION BY report_dt, card_num ORDER BY trans_date, trans_id) QUALIFY {_is_probe_sql()}
)
SELECT * EXCLUDE (rule_no) FROM hits WHERE event_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY report_dt, rule_no) = 1"""


FRAUD_REPORT_DAY = _report_sql("SELECT DATE '2024-02-14' AS report_dt")

FRAUD_REPORT_BACKFILL = _report_sql(
    "SELECT DISTINCT trans_date::DATE AS report_dt FROM fact_transactions"
)

HOLDER_ENRICHMENT = f"""
WITH {ENRICHED_TRANSACTIONS_CTE}
SELECT trans_id, trans_date, card_num, amt, account_num, client, valid_to, passport, fio, phone, city AS terminal_city
FROM held"""

RULE_DOCUMENTS = f"""
WITH {ENRICHED_TRANSACTIONS_CTE}
SELECT * FROM (SELECT {_ALERT_COLUMNS}, {_DOCUMENT_VIOLATION} AS event_type FROM held) WHERE event_type IS NOT NULL"""

LATE_ROWS_RECHECK = f"""
WITH {TRANSACTION_LINES_CTE},
late AS (
    SELECT transaction_id AS trans_id, trans_date, card_num, min(file_date) AS file_date
    FROM transaction_lines WHERE transaction_id IS NOT NULL AND trans_date::DATE < file_date GROUP BY ALL
),
held AS (
    SELECT late.*, a.valid_to, p.passport_num AS passport, p.passport_valid_to
    FROM late JOIN dim_cards USING (card_num) JOIN dim_accounts a USING (account_num)
    LEFT JOIN dim_clients p ON p.client_id = a.client
)
SELECT * FROM (
    SELECT trans_id, trans_date AS event_dt, card_num, {_DOCUMENT_VIOLATION} AS event_type, file_date,
           (file_date - trans_date::DATE)::INTEGER AS days_late
    FROM held
) WHERE event_type IS NOT NULL"""

BLACKLIST_LOOKBACK = f"""
WITH {ENRICHED_TRANSACTIONS_CTE}, {BLACKLIST_ROWS_CTE},
entries AS (
    SELECT passport, min(entry_date) AS entry_dt, min(file_date) AS first_file_date
    FROM blacklist_rows WHERE entry_date IS NOT NULL GROUP BY passport
)
SELECT trans_id, trans_date, amt, client, passport, entry_dt, first_file_date
FROM held JOIN entries USING (passport)
WHERE first_file_date >= DATE '2024-02-27' AND trans_date >= entry_dt AND trans_date < first_file_date"""

EXPIRING_DOCUMENTS = f"""
WITH {ENRICHED_TRANSACTIONS_CTE},
recent AS (FROM held WHERE trans_date::DATE BETWEEN DATE '2024-01-28' AND DATE '2024-02-26'),
papers AS (
    SELECT 'passport' AS document, client_id AS business_key, client_id AS client, phone,
           passport_valid_to AS valid_to, (SELECT count(*) FROM recent r WHERE r.client = p.client_id) AS recent_count
    FROM dim_clients p
    UNION ALL
    SELECT 'contract', account_num, client, phone, valid_to,
           (SELECT count(*) FROM recent r WHERE r.account_num = a.account_num)
    FROM dim_accounts a LEFT JOIN dim_clients ON client_id = client
)
SELECT * EXCLUDE (recent_count), (valid_to - DATE '2024-02-27')::INTEGER AS days_left, recent_count
FROM papers WHERE days_left BETWEEN 0 AND 30"""

RULE_MULTI_CITY = f"WITH {ENRICHED_TRANSACTIONS_CTE}, {CITY_HITS_CTE} SELECT {_ALERT_COLUMNS}, {_MULTI_CITY_LABEL} AS event_type, client FROM city_hits"

CITY_COUNTS_AROUND = f"""
WITH {ENRICHED_TRANSACTIONS_CTE},
placed AS (SELECT * REPLACE (if(client IS NULL OR trans_date IS NULL, NULL, city) AS city) FROM held)
SELECT trans_id, client,
       ({_city_count_sql("INTERVAL 1 HOUR PRECEDING AND CURRENT ROW")})::INTEGER AS cities_before,
       ({_city_count_sql("CURRENT ROW AND INTERVAL 1 HOUR FOLLOWING")})::INTEGER AS cities_after
FROM placed"""

MULTI_CITY_PRECHECK = f"""
WITH {ENRICHED_TRANSACTIONS_CTE}, {_TRAVELS_CTE}
SELECT t.trans_id, t.client, t.trans_date, t.city, other.trans_id AS other_trans_id, other.city AS other_city,
       (epoch_us(t.trans_date) - epoch_us(other.trans_date)) // 1000000 AS gap_seconds
FROM travels t JOIN travels other
  ON other.client = t.client AND other.place < t.place AND other.city != t.city
 AND other.trans_date >= t.trans_date - INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY t.trans_id ORDER BY other.place DESC) = 1"""

CITY_HOP_PAIRS = f"""
WITH {ENRICHED_TRANSACTIONS_CTE}, {_TRAVELS_CTE}
SELECT a.city AS from_city, b.city AS to_city, count(*) AS hops, count(DISTINCT a.client) AS client_count,
       min(epoch_us(b.trans_date) - epoch_us(a.trans_date)) // 1000000 AS min_gap_seconds,
       coalesce(sum(b.amt), 0)::DECIMAL(28, 2) AS amount_sum
FROM travels a JOIN travels b ON b.client = a.client AND b.place = a.place + 1
WHERE a.city != b.city AND b.trans_date <= a.trans_date + INTERVAL 1 HOUR
GROUP BY a.city, b.city"""

MULTI_CITY_EPISODES = f"""
WITH {ENRICHED_TRANSACTIONS_CTE}, {_TRAVELS_CTE},
marked AS (
    SELECT *, trans_date > lag(trans_date) OVER (PARTITION BY client ORDER BY place) + INTERVAL 1 HOUR AS after_gap
    FROM travels
),
numbered AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY client ORDER BY place) AS episode FROM marked)
SELECT client, min(trans_date) AS start_dt, max(trans_date) AS end_dt, count(*) AS trans_count,
       count(DISTINCT card_num) AS card_count, list_sort(list(DISTINCT city)) AS cities, {SUCCESS_TOTAL} AS amount_sum
FROM numbered GROUP BY client, episode HAVING count(DISTINCT city) >= 2"""

RULE_AMOUNT_PROBE = f"WITH {ENRICHED_TRANSACTIONS_CTE}, {PROBE_HITS_CTE} SELECT {_ALERT_COLUMNS}, {_PROBE_LABEL} AS event_type, card_num FROM probe_hits"

PREVIOUS_OPERATIONS = f"""
SELECT trans_id, card_num, trans_date, amt, oper_result,
       {", ".join(f"lag(oper_result, {offset}) OVER by_card AS result_{offset}" for offset in (1, 2, 3))},
       {", ".join(f"lag(amt, {offset}) OVER by_card AS amt_{offset}" for offset in (1, 2, 3))},
       lag(trans_date, 3) OVER by_card AS first_oper_trans_date
FROM fact_transactions WHERE {_IS_ATTEMPT} WINDOW by_card AS ({_CARD_WINDOW})"""

AMOUNT_PROBE_RUNS = f"""
WITH attempts AS (
    SELECT *, row_number() OVER by_card AS place,
           coalesce(lag(oper_result) OVER by_card = 'REJECT' AND amt < lag(amt) OVER by_card
                    AND trans_date <= lag(trans_date) OVER by_card + INTERVAL 20 MINUTES, false) AS continues
    FROM fact_transactions WHERE {_IS_ATTEMPT} WINDOW by_card AS ({_CARD_WINDOW})
),
numbered AS (SELECT *, count(*) FILTER (NOT continues) OVER ({_CARD_WINDOW}) AS run FROM attempts),
runs AS (
    SELECT arg_min(trans_id, place) AS first_trans_id, card_num, min(trans_date) AS start_dt,
           max(trans_date) AS end_dt, count(*) AS reject_count, max(amt) AS first_amt, min(amt) AS last_amt,
           max(place) AS last_place
    FROM numbered WHERE oper_result = 'REJECT' GROUP BY card_num, run HAVING count(*) >= 3
)
SELECT runs.* EXCLUDE (last_place), closing.trans_id AS success_trans_id, closing.amt AS success_amt
FROM runs LEFT JOIN (FROM attempts WHERE oper_result = 'SUCCESS' AND continues) closing
  ON closing.card_num = runs.card_num AND closing.place = runs.last_place + 1"""

MULTI_CITY_SWEEP = f"WITH {ENRICHED_TRANSACTIONS_CTE}" + " UNION ALL ".join(
    f"""
SELECT {minutes} AS window_minutes, {min_cities} AS min_cities, count(*) AS hits,
       count(DISTINCT client) AS client_count, {_REVIEW_COUNTS}
FROM (FROM held WHERE client IS NOT NULL AND trans_date IS NOT NULL QUALIFY {max_city_count_sql(minutes)} >= {min_cities})"""
    for minutes in (5, 15, 30, 60, 120, 240)
    for min_cities in (2, 3)
)

AMOUNT_PROBE_SWEEP = " UNION ALL ".join(f"""
SELECT {reject_count} AS reject_count, {minutes} AS window_minutes, count(*) AS hits,
       count(DISTINCT card_num) AS card_count, {_REVIEW_COUNTS}
FROM (
    FROM fact_transactions WHERE {_IS_ATTEMPT} WINDOW by_card AS ({_CARD_WINDOW}) QUALIFY {_is_probe_sql(reject_count, minutes)}
)""" for reject_count in (2, 3, 4, 5) for minutes in (5, 10, 20, 60))

RULE_OVERLAP = f"""
WITH {RULE_EVALUATION_CTES}
SELECT by_documents, by_cities, by_probe, count(*) AS trans_count, {_REVIEW_COUNTS},
       coalesce(sum(amt), 0)::DECIMAL(28, 2) AS amount_sum
FROM judged GROUP BY ALL"""

FRAUD_DAILY_SUMMARY = f"""
WITH {RULE_EVALUATION_CTES},
days AS (SELECT trans_date::DATE AS event_day, count(*) AS traffic FROM fact_transactions GROUP BY ALL)
SELECT event_day, rule_name, count(*) AS hits, count(DISTINCT client) AS client_count, {SUCCESS_TOTAL} AS amount_sum,
       count(*) / traffic AS day_share
FROM judged JOIN days ON event_day = trans_date::DATE
WHERE rule_name IS NOT NULL GROUP BY event_day, rule_name, traffic"""

TERMINAL_FRAUD_RANKING = f"""
WITH {RULE_EVALUATION_CTES},
terminals AS (
    SELECT terminal_id, terminal_city, count(*) AS trans_count, count(rule_name) AS hits,
           count(DISTINCT card_num) FILTER (rule_name IS NOT NULL) AS hit_cards
    FROM judged JOIN dim_terminals ON terminal_id = terminal GROUP BY ALL
)
SELECT terminal_id, terminal_city, (row_number() OVER by_city)::INTEGER AS city_rank,
       trans_count, hits, hit_cards, hits / trans_count AS hit_rate
FROM terminals WHERE hits > 0
WINDOW by_city AS (PARTITION BY terminal_city ORDER BY hit_cards DESC, hits DESC, terminal_id)
QUALIFY city_rank <= 10"""

CLIENT_FRAUD_SUMMARY = f"""
WITH {RULE_EVALUATION_CTES}
SELECT client, passport, phone, count(*) FILTER (rule_name = 'documents') AS document_hits,
       count(*) FILTER (rule_name = 'cities') AS city_hits, count(*) FILTER (rule_name = 'probe') AS probe_hits,
       min(trans_date) AS first_event_dt, max(trans_date) AS last_event_dt, {SUCCESS_TOTAL} AS amount_sum
FROM judged WHERE rule_name IS NOT NULL AND client IS NOT NULL GROUP BY ALL"""
