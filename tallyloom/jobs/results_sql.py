"""DuckDB reference queries that define the expected results of the batch jobs."""

from tallyloom.plans.anomalies_sql import MONITORED_CTE, monitored_buckets_sql
from tallyloom.plans.etl_sql import (
    CSV_EVENTS_SQL,
    CURRENT_PROFILES_SQL,
    JSON_EVENTS_SQL,
)
from tallyloom.plans.experiments_sql import (
    ADJUSTED_CLICKS_SELECT,
    HASH_ASSIGNMENTS_SQL,
    SAMPLE_RATIOS_SELECT,
)
from tallyloom.plans.reports_sql import KPI_UNPIVOT_COLUMNS, FORMATTED_VALUE
from tallyloom.plans.shared_sql import (
    CLICKS,
    IS_KNOWN_TYPE,
    KPI_AGGREGATES,
    EVENT_LOG_CTE,
    REVENUE,
    VIEWS,
    incidents_sql,
    iqr_scores_sql,
    json_object,
    json_string,
)
from tallyloom.plans.statistics_sql import welch_tests_sql

DAILY_REPORT_SQL = f"""
WITH {EVENT_LOG_CTE}, report AS (
    SELECT day, segment, {KPI_UNPIVOT_COLUMNS}
    FROM (SELECT day, os AS segment, {KPI_AGGREGATES} FROM labelled WHERE {IS_KNOWN_TYPE} GROUP BY ALL)
)
SELECT day, segment, metric, value, (value - yesterday) / nullif(yesterday, 0) AS change_1d,
       (value - last_week) / nullif(last_week, 0) AS change_7d,
       day || ' ' || segment || ' ' || metric || ': ' || {FORMATTED_VALUE} AS line
FROM report
LEFT JOIN (SELECT day + 1 AS day, segment, metric, value AS yesterday FROM report) USING (day, segment, metric)
LEFT JOIN (SELECT day + 7 AS day, segment, metric, value AS last_week FROM report) USING (day, segment, metric)
WHERE day >= '2024-03-25' AND day < '2024-04-01'
"""

MESSAGING_SNAPSHOT_SQL = """
WITH chat AS (
    SELECT DISTINCT *, ts::DATE AS day,
           EXISTS (FROM app_events e WHERE e.user_id = sender_id AND e.ts::DATE = m.ts::DATE) AS in_feed
    FROM chat_messages m WHERE ts >= '2024-03-25' AND ts < '2024-04-01'
), figures AS (
    SELECT day, count(*) AS messages, count(DISTINCT sender_id) AS senders,
           count(DISTINCT list_sort([sender_id, receiver_id])) FILTER (sender_id <> receiver_id)
               AS conversations,
           count(DISTINCT sender_id) FILTER (in_feed) AS senders_in_feed,
           count(DISTINCT sender_id) FILTER (NOT in_feed) AS senders_chat_only
    FROM chat GROUP BY ALL
)
SELECT *, day || ' ' || metric || ': ' || value AS line
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (day)) INTO NAME metric VALUE value)
"""

ACTIVITY_MART_SQL = f"""
WITH {EVENT_LOG_CTE}, chat AS (SELECT DISTINCT * FROM chat_messages), actions AS (
    SELECT user_id, day, event_type, 0 AS sent, 0 AS received FROM log
    UNION ALL SELECT sender_id, ts::DATE, NULL, 1, 0 FROM chat
    UNION ALL SELECT receiver_id, ts::DATE, NULL, 0, 1 FROM chat
), sliced AS (
    SELECT actions.*, unnest(['os', 'gender', 'age_band', 'total']) AS dimension,
           unnest([os, gender, CASE WHEN age < 25 THEN 'under_25' WHEN age < 45 THEN '25_44'
                                    WHEN age >= 45 THEN '45_plus' END, 'all']) AS label
    FROM actions LEFT JOIN app_users USING (user_id) WHERE user_id IS NOT NULL
)
SELECT day, dimension, coalesce(label, 'unknown') AS dimension_value, count(DISTINCT user_id) AS users,
       {VIEWS} AS views, {CLICKS} AS clicks, sum(sent)::BIGINT AS messages_sent,
       sum(received)::BIGINT AS messages_received
FROM sliced GROUP BY ALL
"""

REPAIRED_REPORT_SQL = f"""
WITH {EVENT_LOG_CTE}
SELECT day, count(*) AS events, count(DISTINCT user_id) AS dau, {REVENUE} AS revenue,
       count(*) FILTER (received_at < '2024-03-18') AS events_before,
       max(received_at) >= '2024-03-18' AS rewritten
FROM log GROUP BY ALL
"""

UPSERTED_USERS_SQL = CURRENT_PROFILES_SQL

USER_TOTALS_SQL = f"""
WITH {EVENT_LOG_CTE}
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       count(DISTINCT day) AS active_days, {REVENUE} AS revenue
FROM log WHERE user_id IS NOT NULL GROUP BY ALL
"""

LANDED_EVENTS_SQL = f"""
WITH parsed AS (
    SELECT * REPLACE (lower(trim(event_type, ' ')) AS event_type)
    FROM (FROM ({JSON_EVENTS_SQL}) UNION ALL FROM ({CSV_EVENTS_SQL}))
)
SELECT event_id, ts, ts::DATE AS day, user_id, event_type, value, nullif(props, '') AS props, line_id
FROM parsed WHERE event_id IS NOT NULL AND ts IS NOT NULL AND {IS_KNOWN_TYPE}
QUALIFY line_id = max(line_id) OVER (PARTITION BY event_id)
"""

QUEUED_INCIDENTS_SQL = f"""
WITH {EVENT_LOG_CTE}, {MONITORED_CTE}, by_os AS (
    SELECT os, bucket, unnest(['events', 'errors']) AS metric,
           unnest([count(event_id), count(*) FILTER (event_type = 'error')]) AS n
    FROM {monitored_buckets_sql("os", "1 HOUR")} GROUP BY os, bucket
), series AS (
    SELECT metric, 'all' AS segment, bucket, sum(n)::DOUBLE AS value FROM by_os GROUP BY ALL
), causes AS (
    SELECT * FROM (
        SELECT metric, bucket AS started, os AS top_os,
               n - lag(n, 24) OVER (PARTITION BY metric, os ORDER BY bucket) AS top_change
        FROM by_os
    )
    WHERE top_change <> 0
    QUALIFY row_number() OVER (PARTITION BY metric, started ORDER BY abs(top_change) DESC, top_os) = 1
)
SELECT * FROM ({incidents_sql(iqr_scores_sql("series"))})
LEFT JOIN causes USING (metric, started) ANTI JOIN sent_alerts USING (metric, segment, started)
"""

_LISTED_UNITS = """
SELECT experiment, arm, adjusted AS y
FROM (SELECT experiment, unnest(arms, recursive := true) FROM experiments WHERE salt IS NOT NULL)
LEFT JOIN units USING (experiment, arm)"""

READOUT_SQL = f"""
WITH {EVENT_LOG_CTE}, assigned AS ({HASH_ASSIGNMENTS_SQL}), units AS ({ADJUSTED_CLICKS_SELECT})
SELECT experiment, arm, n_a, n_b, coalesce(theta, 0) AS theta, effect, statistic, df, p_value, ci_low,
       ci_high, srm_p
FROM ({welch_tests_sql(_LISTED_UNITS, "experiment")})
LEFT JOIN (SELECT experiment, max(theta) AS theta FROM units GROUP BY ALL) USING (experiment)
LEFT JOIN (SELECT experiment, max(p_value) AS srm_p FROM ({SAMPLE_RATIOS_SELECT}) GROUP BY ALL) USING (experiment)
"""

RELEASE_REPORT_SQL = f"""
WITH {EVENT_LOG_CTE}, versioned AS (
    SELECT *, {json_string("$.app_version")} AS app_version
    FROM (SELECT *, {json_object("props")} AS doc FROM labelled WHERE user_id IS NOT NULL)
), user_days AS (
    SELECT day, os, app_version, bool_or(event_type = 'error') OVER (PARTITION BY day, user_id, app_version) AS failed
    FROM versioned WHERE app_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, user_id ORDER BY ts DESC, event_id DESC) = 1
), versions AS (
    SELECT *, sum(users) OVER peers - users AS other_users, sum(error_users) OVER peers - error_users AS other_errors,
           sum(error_users) OVER peers / sum(users) OVER peers AS pooled
    FROM (
        SELECT day, os, app_version, count(*) AS users, count(*) FILTER (failed) AS error_users
        FROM user_days GROUP BY ALL
    )
    WINDOW peers AS (PARTITION BY day, os)
)
SELECT day, os, app_version, users, error_users, users / (users + other_users) AS adoption,
       CASE WHEN other_users > 0 AND pooled > 0 AND pooled < 1 THEN (error_users / users - other_errors / other_users)
           / sqrt(pooled * (1 - pooled) * (1 / users + 1 / other_users)) END AS statistic,
       coalesce(statistic > 3 AND least(users, other_users) >= 30, false) AS regressed
FROM versions
"""

REVIEWED_WEEKS_SQL = """
WITH tickets AS (
    SELECT *, coalesce(started > max(ended) OVER earlier, true) AS opens
    FROM outage_tickets WHERE ended > started
    WINDOW earlier AS (PARTITION BY metric, segment ORDER BY started ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), merged AS (
    SELECT metric, segment, min(started) AS down, max(ended) AS up
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY metric, segment ORDER BY started) AS run FROM tickets)
    GROUP BY metric, segment, run
), sent AS (
    SELECT metric, segment, started, min(sent_at) AS sent_at
    FROM sent_alerts WHERE segment IS NOT NULL AND started IS NOT NULL GROUP BY ALL
), matches AS (
    FROM merged JOIN sent USING (metric, segment) WHERE sent_at >= down AND sent_at < up + INTERVAL 2 HOUR
), downtime AS (
    SELECT date_trunc('week', down)::DATE AS week, metric, count(*) AS outages,
           sum((epoch_us(up) - epoch_us(down)) / 6e7) AS outage_minutes, count(told) AS detected,
           median((epoch_us(told) - epoch_us(down)) / 6e7) AS median_delay
    FROM merged LEFT JOIN (SELECT metric, segment, down, min(sent_at) AS told FROM matches GROUP BY ALL)
        USING (metric, segment, down)
    GROUP BY ALL
), noise AS (
    SELECT date_trunc('week', sent_at)::DATE AS week, metric, count(*) AS alerts, count(*) - count(hit) AS false_alerts
    FROM sent LEFT JOIN (SELECT DISTINCT metric, segment, started, true AS hit FROM matches)
        USING (metric, segment, started)
    GROUP BY ALL
)
SELECT week, metric, coalesce(outages, 0) AS outages, coalesce(outage_minutes, 0) AS outage_minutes,
       coalesce(detected, 0) AS detected, median_delay, coalesce(alerts, 0) AS alerts,
       coalesce(false_alerts, 0) AS false_alerts
FROM downtime FULL JOIN noise USING (week, metric)
"""

EXPIRED_ARCHIVE_SQL = f"""
WITH archived AS (
    SELECT least(ts, received_at)::DATE AS day, CASE WHEN {IS_KNOWN_TYPE} THEN event_type ELSE 'other' END AS event_type,
           user_id, value
    FROM (SELECT DISTINCT * REPLACE (lower(trim(event_type, ' ')) AS event_type) FROM app_events)
)
SELECT day, event_type, count(*) AS events, {REVENUE} AS revenue, count(*) FILTER (day >= '2024-03-04') AS raw_rows,
       count(DISTINCT user_id) FILTER (day >= '2024-03-04') AS raw_users
FROM archived GROUP BY ALL
"""
