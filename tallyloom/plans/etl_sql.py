"""DuckDB reference queries that define the expected results of the ETL analyses."""

from tallyloom.plans.shared_sql import (
    DECIMAL_AMOUNT,
    CLICKS,
    IS_KNOWN_TYPE,
    EVENT_LOG_CTE,
    PROFILES_SUBQUERY,
    REVENUE,
    VIEWS,
    json_integer,
    json_object,
    json_string,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?"


def _cast_if_matches(expr: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {data_type}) END"


EVENT_RANGE_SQL = """
SELECT event_id, ts, user_id, event_type FROM app_events WHERE ts >= '2024-03-01' AND ts < '2024-04-01'
"""

JSON_EVENTS_SQL = f"""
SELECT line_id, doc IS NULL AS malformed, {json_integer("$.event_id")} AS event_id,
       {_cast_if_matches(json_string("$.ts"), _TIMESTAMP_PATTERN, "TIMESTAMP")} AS ts, {json_integer("$.user_id")} AS user_id,
       {json_string("$.event_type")} AS event_type,
       CASE WHEN json_type(doc, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND isfinite(TRY_CAST(doc ->> '$.value' AS DOUBLE))
            THEN TRY_CAST(doc ->> '$.value' AS DOUBLE) END AS value,
       {json_string("$.props")} AS props
FROM (
    SELECT line_id, {json_object("raw_line")} AS doc
    FROM landing_lines WHERE file_format = 'json' AND raw_line <> ''
)
"""

CSV_EVENTS_SQL = f"""
WITH split AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(raw_line, '({_CSV_FIELD_PATTERN},){{5}}{_CSV_FIELD_PATTERN}') THEN list_transform(
               regexp_extract_all(raw_line || ',', '{_CSV_FIELD_PATTERN},', 1),
               lambda part: nullif(if(part LIKE '"%', replace(part[2:-2], '""', '"'), part), '')
           ) END AS parts
    FROM landing_lines
    WHERE file_format = 'csv' AND raw_line NOT IN ('', 'event_id,ts,user_id,event_type,value,props')
)
SELECT line_id, parts IS NULL AS malformed, {_cast_if_matches("parts[1]", _INTEGER_PATTERN, "BIGINT")} AS event_id,
       {_cast_if_matches("parts[2]", _TIMESTAMP_PATTERN, "TIMESTAMP")} AS ts, {_cast_if_matches("parts[3]", _INTEGER_PATTERN, "BIGINT")} AS user_id,
       parts[4] AS event_type,
       if(isfinite(TRY_CAST(parts[5] AS DOUBLE)), {_cast_if_matches("parts[5]", _NUMBER_PATTERN, "DOUBLE")}, NULL) AS value,
       parts[6] AS props
FROM split
"""

NORMALIZED_EVENTS_SQL = f"""
SELECT event_id, ts, ts::DATE AS day, user_id, nullif(lower(trim(event_type, ' ')), '') AS event_type,
       {DECIMAL_AMOUNT} AS value, {json_integer("$.k")} AS k, {json_integer("$.post_id")} AS post_id,
       {json_string("$.screen")} AS screen, {json_string("$.app_version")} AS app_version,
       {json_integer("$.fault.code")} AS fault_code
FROM (SELECT *, {json_object("props")} AS doc FROM app_events)
"""

EVENT_VERDICTS_SQL = f"""
WITH checked AS (
    SELECT event_id, list_filter([
        if(value >= 0 OR event_type <> 'purchase', NULL, 'amount_ok'),
        if(ts IS NOT NULL, NULL, 'has_ts'),
        if({IS_KNOWN_TYPE}, NULL, 'known_type'),
        if(user_id IN (SELECT user_id FROM app_users), NULL, 'known_user'),
        if(ts <= received_at, NULL, 'not_future')
    ], lambda name: name IS NOT NULL) AS failed_rules
    FROM (SELECT * REPLACE (lower(trim(event_type, ' ')) AS event_type) FROM app_events)
)
SELECT event_id, len(failed_rules) = 0 AS is_valid, failed_rules FROM checked
"""

LATEST_ORDER_LINES_SQL = """
SELECT l_orderkey, l_linenumber, l_shipdate, l_partkey, l_suppkey, l_quantity, l_extendedprice, l_discount,
       l_tax, l_returnflag, l_linestatus
FROM lineitem
QUALIFY row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber
    ORDER BY l_shipdate DESC, l_partkey DESC, l_suppkey DESC, l_quantity DESC, l_extendedprice DESC,
             l_discount DESC, l_tax DESC, l_returnflag DESC, l_linestatus DESC
) = 1
"""

ENRICHED_EVENTS_SQL = """
SELECT event_id, e.user_id, u.user_id IS NOT NULL AS user_known, os, channel, u.market, market_name, area
FROM app_events e LEFT JOIN app_users u ON e.user_id = u.user_id LEFT JOIN markets m ON u.market = m.market
"""

CURRENT_PROFILES_SQL = f"""
SELECT * FROM {PROFILES_SUBQUERY}
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY revision DESC, update_id DESC NULLS LAST) = 1
"""

USER_HISTORY_SQL = f"""
WITH kept AS (
    SELECT * FROM {PROFILES_SUBQUERY}
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY revision DESC, update_id DESC) = 1
), changes AS (
    SELECT * FROM kept
    QUALIFY lag([os, channel, market]) OVER (PARTITION BY user_id ORDER BY changed_at)
        IS DISTINCT FROM [os, channel, market]
)
SELECT user_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) AS valid_to,
       os, channel, market, valid_to IS NULL AS is_current
FROM changes
"""

EVENTS_WITH_PAST_PROFILES_SQL = f"""
SELECT event_id, e.user_id, ts, revision, os, market
FROM app_events e LEFT JOIN {PROFILES_SUBQUERY} p ON e.user_id = p.user_id AND changed_at <= ts
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY changed_at DESC, revision DESC, update_id DESC) = 1
"""

MERGED_ACTIVITY_SQL = f"""
WITH {EVENT_LOG_CTE}, chat AS (SELECT DISTINCT *, ts::DATE AS day FROM chat_messages)
SELECT user_id, day, coalesce(events, 0) AS events, coalesce(views, 0) AS views,
       coalesce(clicks, 0) AS clicks, coalesce(sent.n, 0) AS messages_sent,
       coalesce(received.n, 0) AS messages_received, coalesce(sent.partners, 0) AS users_sent,
       coalesce(received.partners, 0) AS users_received, coalesce(charged, 0)::DECIMAL(18, 2) AS charged
FROM (SELECT user_id, day, count(*) AS events, {VIEWS} AS views, {CLICKS} AS clicks FROM log GROUP BY ALL)
FULL JOIN (
    SELECT sender_id AS user_id, day, count(*) AS n, count(DISTINCT receiver_id) AS partners
    FROM chat GROUP BY ALL
) sent USING (user_id, day)
FULL JOIN (
    SELECT receiver_id AS user_id, day, count(*) AS n, count(DISTINCT sender_id) AS partners
    FROM chat GROUP BY ALL
) received USING (user_id, day)
FULL JOIN (
    SELECT user_id, charged_at::DATE AS day, sum(amount) AS charged FROM billing_charges GROUP BY ALL
) USING (user_id, day)
WHERE user_id IS NOT NULL
"""

DAILY_SLICES_SQL = f"""
WITH {EVENT_LOG_CTE}, sliced AS (
    SELECT log.*, unnest(['os', 'channel', 'market', 'total']) AS dimension,
           unnest([os, channel, market, NULL]) AS dimension_value
    FROM log LEFT JOIN app_users USING (user_id)
)
SELECT day, dimension, dimension_value, count(*) AS events, count(DISTINCT user_id) AS users,
       {REVENUE} AS revenue
FROM sliced GROUP BY ALL
"""

LEDGER_DIFFERENCES_SQL = f"""
WITH purchases AS (
    SELECT DISTINCT event_id, user_id, {DECIMAL_AMOUNT} AS amount
    FROM app_events WHERE lower(trim(event_type, ' ')) = 'purchase'
), ledger AS (SELECT event_id, user_id, amount FROM billing_charges)
SELECT 'missing' AS side, * FROM (FROM purchases EXCEPT ALL FROM ledger)
UNION ALL
SELECT 'extra', * FROM (FROM ledger EXCEPT ALL FROM purchases)
"""

SESSIONIZED_EVENTS_SQL = """
SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
FROM (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM counted WHERE user_id IS NOT NULL
)"""

VISITS_SQL = f"""
WITH {EVENT_LOG_CTE}, counted AS (FROM log)
SELECT user_id, session_no, min(ts) AS started, max(ts) AS ended, count(*) AS events, {VIEWS} AS views,
       {CLICKS} AS clicks, {REVENUE} AS revenue
FROM ({SESSIONIZED_EVENTS_SQL}) GROUP BY ALL
"""

DELIVERY_AUDIT_SQL = """
WITH copies AS (
    SELECT *, date_diff('microsecond', ts, received_at) / 1e6 AS lag, count(*) AS n FROM app_events GROUP BY ALL
)
SELECT received_at::DATE AS day, sum(n)::BIGINT AS raw_rows, count(*) AS events,
       count(*) FILTER (ts IS NULL) AS null_ts, count(*) FILTER (user_id IS NULL) AS null_user,
       count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag >= 600) AS late,
       quantile_cont(lag, 0.5) FILTER (lag >= 0) AS lag_p50, quantile_cont(lag, 0.99) FILTER (lag >= 0) AS lag_p99
FROM copies GROUP BY ALL
"""

PROPERTY_INVENTORY_SQL = f"""
WITH docs AS (
    SELECT received_at::DATE AS day, {json_object("props")} AS doc
    FROM (SELECT DISTINCT * FROM app_events WHERE props IS NOT NULL)
), pairs AS (
    SELECT day, member.key AS property,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type
    FROM docs, json_each(doc) member
    UNION ALL
    SELECT day, '(unreadable)', 'invalid' FROM docs WHERE doc IS NULL
)
SELECT property, json_type, count(*) AS events, min(day) AS first_day, max(day) AS last_day
FROM pairs GROUP BY ALL
"""
