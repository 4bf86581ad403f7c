"""DuckDB reference SQL for the expected output of the streaming jobs once all input has arrived."""

from tallyloom.plans.etl_sql import CURRENT_PROFILES_SQL, SESSIONIZED_EVENTS_SQL
from tallyloom.plans.shared_sql import (
    DECIMAL_AMOUNT,
    CLICKS,
    IS_KNOWN_TYPE,
    KPI_AGGREGATES,
    EVENT_LOG_CTE,
    REVENUE,
    VIEWS,
    incidents_sql,
    sigma_scores_sql,
)

_ON_TIME_PREDICATE = "received_at >= ts AND received_at < ts + INTERVAL 10 MINUTE"
_ON_TIME_EVENTS_CTE = (
    f"{EVENT_LOG_CTE}, counted AS (FROM labelled WHERE {_ON_TIME_PREDICATE})"
)
_WATERMARK_SUBQUERY = "(SELECT max(ts) - INTERVAL 10 MINUTE FROM counted)"

INGESTED_EVENTS_SQL = f"SELECT DISTINCT * FROM app_events WHERE {_ON_TIME_PREDICATE}"

REPAIRED_ARCHIVE_SQL = f"""
WITH {EVENT_LOG_CTE}
SELECT day, count(*) AS stored_rows, count(*) AS distinct_events, count(*) FILTER (user_id IS NULL) AS anonymous_rows
FROM log GROUP BY ALL
"""

CURRENT_USERS_SQL = CURRENT_PROFILES_SQL

ENDED_SESSIONS_SQL = f"""
WITH {_ON_TIME_EVENTS_CTE}
SELECT user_id, min(ts) AS started, max(ts) AS ended, count(*) AS events
FROM ({SESSIONIZED_EVENTS_SQL}) GROUP BY user_id, session_no HAVING ended + INTERVAL 30 MINUTE < {_WATERMARK_SUBQUERY}
"""

UNBILLED_PURCHASES_SQL = f"""
WITH purchases AS (
    SELECT DISTINCT event_id, user_id, received_at, {DECIMAL_AMOUNT} AS amount
    FROM app_events WHERE lower(trim(event_type, ' ')) = 'purchase'
)
SELECT * FROM purchases p
WHERE received_at + INTERVAL 70 MINUTE < (SELECT max(received_at) FROM purchases)
  AND received_at + INTERVAL 70 MINUTE < (SELECT max(charged_at) FROM billing_charges WHERE event_id NOTNULL)
  AND NOT EXISTS (
      FROM billing_charges c
      WHERE c.event_id = p.event_id AND charged_at >= received_at AND charged_at < received_at + INTERVAL 1 HOUR
  )
"""

QUARTER_HOUR_METRICS_SQL = f"""
WITH {_ON_TIME_EVENTS_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS bucket, count(*) AS events, {VIEWS} AS views,
       {CLICKS} AS clicks, count(*) FILTER (event_type = 'error') AS errors,
       {CLICKS} / nullif({VIEWS}, 0) AS ctr, {REVENUE} AS revenue
FROM counted WHERE bucket + INTERVAL 15 MINUTE <= {_WATERMARK_SUBQUERY} GROUP BY ALL
"""

# The streaming job approximates `users`; its estimate must be close to this exact distinct count.
EXACT_SLIDING_USERS_SQL = f"""
WITH {_ON_TIME_EVENTS_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(back) AS bucket, os AS segment, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM counted, range(0, 60, 15) starts(back) WHERE bucket + INTERVAL 1 HOUR <= {_WATERMARK_SUBQUERY} GROUP BY ALL
"""

LIVE_SCORES_SQL = f"""
WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM metric_points)
    QUALIFY bucket = max(bucket) OVER (PARTITION BY metric, segment ORDER BY received_at, bucket)
), series AS (
    SELECT metric, segment, bucket,
           CASE WHEN isfinite(value) THEN value
                WHEN received_at IS NULL AND metric IN ('requests', 'errors') THEN 0 END AS value
    FROM (
        SELECT metric, segment, unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket
        FROM accepted GROUP BY metric, segment
    )
    LEFT JOIN accepted USING (metric, segment, bucket)
)
{sigma_scores_sql("series")}
"""

LIVE_INCIDENTS_SQL = f"""
WITH {_ON_TIME_EVENTS_CTE}, hours AS (
    SELECT if({IS_KNOWN_TYPE}, event_type, 'other') AS segment, date_trunc('hour', ts) AS bucket, count(*) AS n
    FROM counted WHERE bucket + INTERVAL 1 HOUR <= {_WATERMARK_SUBQUERY} GROUP BY ALL
), series AS (
    SELECT 'events' AS metric, segment, bucket, coalesce(n, 0)::DOUBLE AS value
    FROM (
        SELECT segment, unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket
        FROM hours GROUP BY segment
    )
    LEFT JOIN hours USING (segment, bucket)
)
{incidents_sql(sigma_scores_sql("series"))}
"""

LIVE_DAILY_KPIS_SQL = (
    f"WITH {EVENT_LOG_CTE} SELECT day, {KPI_AGGREGATES} FROM log GROUP BY ALL"
)

LIVE_ENROLMENT_SQL = """
WITH listed AS (SELECT experiment, unnest(arms, recursive := true) FROM experiments), enrolled AS (
    SELECT experiment, user_id, first(arm ORDER BY exposed_at, exposure_id) AS arm,
           count(DISTINCT arm) > 1 AS switched
    FROM exposures SEMI JOIN listed USING (experiment, arm) WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT experiment, arm, count(user_id) AS users, count(*) FILTER (switched) AS switched_users,
       count(user_id) / sum(count(user_id)) OVER (PARTITION BY experiment) AS share,
       weight / 10000 AS planned_share
FROM listed LEFT JOIN enrolled USING (experiment, arm)
WHERE experiment IN (SELECT experiment FROM enrolled) GROUP BY experiment, arm, weight
"""
