"""Reference DuckDB SQL queries that define the expected results of the exact analytics jobs."""

from cardhouse.plans.sql import ENRICHED_TRANSACTIONS_CTE, REJECT_COUNT, SUCCESS_TOTAL

_TOTAL_SPEND_SQL = (
    "sum(amt) FILTER (oper_result = 'SUCCESS' AND oper_type IN ('WITHDRAW', 'PAYMENT'))"
)

_CLIENT_LINKS_CTE = """
shares AS (
    SELECT client_id, 'passport' AS kind, passport_num AS item FROM dim_clients WHERE passport_num != ''
    UNION SELECT client_id, 'phone', phone FROM dim_clients WHERE phone != ''
    UNION
    SELECT client_id, 'card', card_num
    FROM dim_cards_hist JOIN dim_accounts USING (account_num) JOIN dim_clients ON client_id = client
),
links AS (SELECT DISTINCT a.client_id, b.client_id AS other FROM shares a JOIN shares b USING (kind, item)),
listed AS (SELECT client_id FROM dim_clients WHERE passport_num IN (SELECT passport FROM blacklist_feed))"""

CARD_VELOCITY = f"""
SELECT trans_id, card_num, count(*) OVER last_hour AS count_1h, {REJECT_COUNT} OVER last_hour AS rejects_1h,
       count(*) OVER last_day AS count_24h, count(DISTINCT terminal) OVER last_day AS terminals_24h,
       coalesce({_TOTAL_SPEND_SQL} OVER last_day, 0)::DECIMAL(28, 2) AS spent_24h
FROM fact_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
WINDOW last_hour AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 1 HOUR PRECEDING),
       last_day AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 24 HOURS PRECEDING)"""

TURNOVER_ROLLUP = f"""
WITH {ENRICHED_TRANSACTIONS_CTE},
placed AS (SELECT *, date_trunc('month', trans_date)::DATE AS month_start, city AS terminal_city FROM held)
SELECT (4 - bit_count(grouping(month_start, terminal_city, terminal_type, oper_type)))::INTEGER AS depth,
       month_start, terminal_city, terminal_type, oper_type, count(*) AS trans_count, {REJECT_COUNT} AS reject_count,
       count(DISTINCT card_num) AS card_count, {SUCCESS_TOTAL} AS turnover
FROM placed GROUP BY ROLLUP (month_start, terminal_city, terminal_type, oper_type) HAVING count(*) > 0"""

CLIENT_MONTHLY_ACTIVITY = f"""
WITH {ENRICHED_TRANSACTIONS_CTE},
dated AS (
    SELECT *, date_trunc('month', trans_date)::DATE AS month_start,
           count(city) OVER (PARTITION BY client, month_start, city) AS city_rows
    FROM held WHERE client IS NOT NULL AND trans_date IS NOT NULL
),
months AS (
    SELECT client, month_start, count(*) AS trans_count, {REJECT_COUNT} AS reject_count,
           count(DISTINCT card_num) AS card_count, count(DISTINCT trans_date::DATE)::INTEGER AS active_days,
           coalesce({_TOTAL_SPEND_SQL}, 0)::DECIMAL(28, 2) AS spent, first(city ORDER BY city_rows DESC, city) AS main_city
    FROM dated GROUP BY client, month_start
)
SELECT m.*, (m.spent - previous.spent)::DECIMAL(28, 2) AS spent_change
FROM months m LEFT JOIN months previous
  ON previous.client = m.client AND previous.month_start = m.month_start - INTERVAL 1 MONTH"""

LINKED_CLIENT_GROUPS = f"""
WITH RECURSIVE {_CLIENT_LINKS_CTE},
reached(client_id, origin) AS (
    SELECT client_id, client_id FROM dim_clients
    UNION SELECT other, origin FROM reached JOIN links USING (client_id) WHERE origin < other
),
members AS (SELECT client_id, min(origin) AS group_id, client_id IN (FROM listed) AS is_listed FROM reached GROUP BY 1)
SELECT client_id, group_id, count(*) OVER same_group AS group_size,
       count(*) FILTER (is_listed) OVER same_group AS listed_members
FROM members WINDOW same_group AS (PARTITION BY group_id)"""

BLACKLIST_LINK_DISTANCE = f"""
WITH RECURSIVE {_CLIENT_LINKS_CTE},
reached(client_id, distance, nearest_listed) USING KEY (client_id) AS (
    SELECT client_id, 0, client_id FROM listed
    UNION ALL
    SELECT other, min(distance) + 1, min(nearest_listed)
    FROM reached JOIN links USING (client_id)
    WHERE other NOT IN (SELECT client_id FROM recurring.reached) GROUP BY other
)
SELECT * FROM reached"""

RISK_PROPAGATION = """
WITH RECURSIVE used AS (FROM fact_transactions WHERE card_num IS NOT NULL AND terminal IS NOT NULL),
arcs AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY entity, business_key) AS part
    FROM (
        SELECT 'card' AS entity, card_num AS business_key, 'terminal' AS to_entity, terminal AS to_key,
               count(*) AS weight
        FROM used GROUP BY ALL
        UNION ALL SELECT 'terminal', terminal, 'card', card_num, count(*) FROM used GROUP BY ALL
    )
),
nodes AS (
    SELECT *, if(is_seed, 1 / count(*) FILTER (is_seed) OVER (), 0)::DOUBLE AS base
    FROM (
        SELECT 'card' AS entity, card_num AS business_key, count(*) FILTER (fraud_label) > 0 AS is_seed
        FROM used GROUP BY ALL
        UNION SELECT 'terminal', terminal, false FROM used
    )
),
scores(step, entity, business_key, is_seed, score) AS (
    SELECT 0, entity, business_key, is_seed, base FROM nodes
    UNION ALL
    SELECT step + 1, n.entity, n.business_key, n.is_seed, 0.15 * n.base + 0.85 * sum(score * part)
    FROM scores JOIN arcs USING (entity, business_key) JOIN nodes n ON n.entity = to_entity AND n.business_key = to_key
    WHERE step < 20 GROUP BY step, n.entity, n.business_key, n.is_seed, n.base
)
SELECT * EXCLUDE (step) FROM scores WHERE step = 20"""

COMPROMISED_TERMINALS = """
WITH uses AS (
    SELECT terminal, card_num, date_trunc('week', trans_date)::DATE AS week_start,
           min(trans_date) FILTER (fraud_label) OVER (PARTITION BY card_num) AS fraud_time,
           if(fraud_time <= trans_date + INTERVAL 336 HOUR, card_num, NULL) AS victim
    FROM fact_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
    QUALIFY terminal IS NOT NULL AND (fraud_time IS NULL OR trans_date < fraud_time)
),
weeks AS (SELECT week_start, count(DISTINCT victim) / count(DISTINCT card_num) AS usual FROM uses GROUP BY ALL)
SELECT terminal, week_start, count(DISTINCT card_num) AS card_count, count(DISTINCT victim) AS victim_count,
       count(DISTINCT card_num) FILTER (fraud_time IS NULL) AS cards_at_risk, victim_count / card_count / usual AS lift
FROM uses JOIN weeks USING (week_start)
GROUP BY terminal, week_start, usual HAVING victim_count >= 2"""
