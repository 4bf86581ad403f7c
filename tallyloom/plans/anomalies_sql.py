"""DuckDB reference queries for the anomaly detection plans that can be expressed in SQL."""

from tallyloom.plans.shared_sql import (
    CLICKS,
    EVENT_LOG_CTE,
    VIEWS,
    incidents_sql,
    iqr_scores_sql,
    json_integer,
    json_object,
    out_of_bounds_sql,
    sigma_scores_sql,
)

MONITORED_CTE = (
    "monitored AS (FROM labelled WHERE ts >= '2024-02-05' AND ts < '2024-04-01')"
)

_SERIES_CTE = """
series AS (
    SELECT metric, segment, bucket, value
    FROM (
        SELECT metric, segment, unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket
        FROM metric_points GROUP BY metric, segment
    )
    LEFT JOIN (SELECT DISTINCT * FROM metric_points WHERE isfinite(value)) USING (metric, segment, bucket)
)"""


def monitored_buckets_sql(dimension: str, interval: str) -> str:
    """Build a FROM clause with every time bucket for each value of `dimension`, left joined to its events."""
    return f"""(
        SELECT {dimension}, unnest(range(TIMESTAMP '2024-02-05', TIMESTAMP '2024-04-01', INTERVAL {interval})) AS bucket
        FROM (SELECT DISTINCT {dimension} FROM monitored)
    ) LEFT JOIN (SELECT *, time_bucket(INTERVAL {interval}, ts) AS bucket FROM monitored) USING ({dimension}, bucket)"""


QUARTER_HOUR_SERIES_SQL = f"""
WITH {EVENT_LOG_CTE}, {MONITORED_CTE}
SELECT unnest(['events', 'users', 'ctr']) AS metric, os AS segment, bucket,
       unnest([count(event_id), count(DISTINCT user_id), {CLICKS} / nullif({VIEWS}, 0)]) AS value
FROM {monitored_buckets_sql("os", "15 MINUTE")} GROUP BY os, bucket
"""

PERIOD_DEVIATIONS_SQL = f"""
WITH {_SERIES_CTE}, banded AS (
    SELECT s.*, e.value AS expected, e.value - abs(e.value) / 2 AS lower, e.value + abs(e.value) / 2 AS upper
    FROM series s
    LEFT JOIN series e ON e.metric = s.metric AND e.segment = s.segment AND e.bucket = s.bucket - INTERVAL 1 DAY
)
SELECT *, {out_of_bounds_sql("lower", "upper")} AS is_anomaly FROM banded
"""

SIGMA_SCORES_SQL = f"WITH {_SERIES_CTE} {sigma_scores_sql('series')}"

IQR_SCORES_SQL = f"WITH {_SERIES_CTE} {iqr_scores_sql('series')}"

SEASONAL_SCORES_SQL = f"WITH {_SERIES_CTE} {sigma_scores_sql('series', 7, partition='metric, segment, hour(bucket)')}"

DETECTOR_VOTES_SQL = f"""
SELECT metric, segment, bucket, p.value, p.is_anomaly AS by_period, s.is_anomaly AS by_sigma,
       q.is_anomaly AS by_iqr, d.is_anomaly AS by_season,
       len(list_filter([p.is_anomaly, s.is_anomaly, q.is_anomaly, d.is_anomaly], lambda flag: flag))::INT AS votes
FROM ({PERIOD_DEVIATIONS_SQL}) p
JOIN ({SIGMA_SCORES_SQL}) s USING (metric, segment, bucket)
JOIN ({IQR_SCORES_SQL}) q USING (metric, segment, bucket)
JOIN ({SEASONAL_SCORES_SQL}) d USING (metric, segment, bucket)
WHERE votes >= 2
"""

UNSENT_INCIDENTS_SQL = f"""
SELECT * FROM ({incidents_sql(IQR_SCORES_SQL)}) ANTI JOIN sent_alerts USING (metric, segment, started)
"""

SILENT_SERIES_SQL = """
WITH due AS (
    SELECT metric, segment, last_due, unnest(generate_series(first_due, last_due, INTERVAL 1 HOUR)) AS bucket
    FROM (
        SELECT metric, segment, min(bucket) AS first_due, max(max(bucket)) OVER () AS last_due
        FROM metric_points GROUP BY metric, segment
    )
), silent AS (
    SELECT *, bucket - to_hours(row_number() OVER (PARTITION BY metric, segment ORDER BY bucket)) AS run
    FROM due ANTI JOIN (FROM metric_points WHERE isfinite(value)) USING (metric, segment, bucket)
)
SELECT metric, segment, min(bucket) AS started, max(bucket) AS ended, count(*) AS hours,
       max(bucket) = max(last_due) AS ongoing
FROM silent GROUP BY metric, segment, run HAVING count(*) >= 3
"""

_BACKTEST_RUNS_SQL = " UNION ALL ".join(
    f"SELECT {n} AS n, {k} AS k, * FROM ({sigma_scores_sql('series', n, k)})"
    for n in (12, 24, 48)
    for k in (2, 3, 4)
)

THRESHOLD_BACKTEST_SQL = f"""
WITH {_SERIES_CTE}, replays AS (
    SELECT *, EXISTS (
        FROM outage_tickets t
        WHERE t.metric = r.metric AND t.segment = r.segment AND bucket >= started AND bucket < ended
    ) AS is_outage
    FROM ({_BACKTEST_RUNS_SQL}) r
)
SELECT metric, n, k, count(is_anomaly) AS scored, count(*) FILTER (is_anomaly AND is_outage) AS hits,
       count(*) FILTER (is_anomaly AND NOT is_outage) AS false_alarms,
       count(*) FILTER (NOT is_anomaly AND is_outage) AS misses,
       hits / nullif(hits + false_alarms, 0) AS "precision", hits / nullif(hits + misses, 0) AS recall
FROM replays GROUP BY metric, n, k
"""

MARKET_CONTRIBUTORS_SQL = f"""
WITH {EVENT_LOG_CTE}, {MONITORED_CTE}, hours AS (
    SELECT bucket, market, count(event_id) AS value,
           lag(count(event_id), 24) OVER (PARTITION BY market ORDER BY bucket) AS earlier
    FROM {monitored_buckets_sql("market", "1 HOUR")} GROUP BY market, bucket
)
SELECT bucket, (row_number() OVER (same_hour ORDER BY abs(value - earlier) DESC, market))::INT AS place,
       market, value, earlier, value - earlier AS change,
       (sum(value - earlier) OVER same_hour)::BIGINT AS total_change
FROM hours WINDOW same_hour AS (PARTITION BY bucket)
QUALIFY place <= 3 AND 2 * abs(total_change) > sum(earlier) OVER same_hour
"""

ROOT_CAUSES_SQL = f"""
WITH {EVENT_LOG_CTE}, slices AS (
    SELECT day, coalesce(l.os, '*') AS os, coalesce(l.channel, '*') AS channel, coalesce(l.market, '*') AS market,
           3 - bit_count(grouping(l.os, l.channel, l.market)) AS fixed, count(*) AS n
    FROM labelled l GROUP BY day, CUBE (l.os, l.channel, l.market)
), paired AS (
    SELECT day, os, channel, market, fixed, coalesce(s.n, 0) AS actual, coalesce(e.n, 0) AS earlier
    FROM slices s
    FULL JOIN (SELECT * REPLACE (day + 7 AS day) FROM slices) e USING (day, os, channel, market, fixed)
), scored AS (
    SELECT p.*, p.earlier * t.actual / t.earlier AS expected,
           pow(p.actual - expected, 2) / (p.actual + expected) AS score
    FROM paired p JOIN paired t USING (day) WHERE p.fixed > 0 AND t.fixed = 0 AND t.actual * t.earlier > 0
)
SELECT day, (row_number() OVER best)::INT AS place, os, channel, market, actual, earlier, expected, score
FROM scored WINDOW best AS (PARTITION BY day ORDER BY round(score, 6) DESC, fixed, os, channel, market)
QUALIFY place <= 5
"""

OUTLYING_USERS_SQL = f"""
WITH {EVENT_LOG_CTE}, user_days AS (
    SELECT day, user_id, count(*) AS events, median(count(*)) OVER (PARTITION BY day) AS day_median
    FROM log WHERE user_id IS NOT NULL GROUP BY day, user_id
)
SELECT *, median(abs(events - day_median)) OVER (PARTITION BY day) AS day_mad,
       (events - day_median) / greatest(day_mad, 1) AS score
FROM user_days QUALIFY score > 10
"""

HEAVY_HITTERS_SQL = f"""
WITH {EVENT_LOG_CTE}, items AS (
    SELECT week, unnest(['user', 'post']) AS kind, unnest([user_id, {json_integer("$.post_id")}]) AS item_id
    FROM (SELECT *, {json_object("props")} AS doc FROM log)
)
SELECT week, kind, item_id, (sum(count(*)) OVER (PARTITION BY week, kind))::BIGINT AS total, count(*) AS events
FROM items WHERE item_id IS NOT NULL GROUP BY week, kind, item_id QUALIFY count(*) * 100 >= total
"""

CTR_DECOMPOSITION_SQL = f"""
WITH {EVENT_LOG_CTE}, systems AS (
    SELECT day, os, {VIEWS} AS views, {CLICKS} AS clicks FROM labelled GROUP BY ALL
), days AS (
    SELECT day, {VIEWS} AS views, {CLICKS} / {VIEWS} AS ctr FROM log GROUP BY ALL HAVING views > 0
), paired AS (
    SELECT day, os, coalesce(s.views, 0) AS views, coalesce(s.clicks, 0) AS clicks,
           coalesce(e.views, 0) AS earlier_views, e.clicks / nullif(e.views, 0) AS earlier_ctr
    FROM systems s FULL JOIN (SELECT * REPLACE (day + 7 AS day) FROM systems) e USING (day, os)
)
SELECT p.day, os, (p.views / d.views - earlier_views / e.views) * coalesce(earlier_ctr - e.ctr, 0) AS mix_effect,
       (clicks - coalesce(earlier_ctr, e.ctr) * p.views) / d.views AS rate_effect, d.ctr - e.ctr AS total_change
FROM paired p JOIN days d ON d.day = p.day JOIN days e ON e.day = p.day - 7
"""

VALUE_DRIFT_SQL = f"""
WITH {EVENT_LOG_CTE}, samples AS (
    SELECT day + age::INT AS day, event_type, os, value, count(*) FILTER (age = 0) AS own,
           count(*) FILTER (age > 0) AS past
    FROM labelled, range(8) AS ages(age) WHERE event_type IN ('view', 'purchase') AND isfinite(value) GROUP BY ALL
), gaps AS (
    SELECT day, event_type, os, (sum(own) OVER whole)::BIGINT AS n, (sum(past) OVER whole)::BIGINT AS n_history,
           abs(sum(own) OVER up_to / n - sum(past) OVER up_to / nullif(n_history, 0)) AS gap
    FROM samples
    WINDOW whole AS (PARTITION BY day, event_type, os), up_to AS (PARTITION BY day, event_type, os ORDER BY value)
)
SELECT *, 1.95 * sqrt(1 / n + 1 / nullif(n_history, 0)) AS threshold, distance > threshold + 1e-9 AS drifted
FROM (SELECT day, event_type, os, n, n_history, max(gap) AS distance FROM gaps WHERE n > 0 GROUP BY ALL)
"""
