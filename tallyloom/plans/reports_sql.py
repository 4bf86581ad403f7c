"""DuckDB reference queries that compute the expected results of reports with exact, deterministic output."""

from tallyloom.plans.shared_sql import (
    CLICKS,
    IS_KNOWN_TYPE,
    KPI_AGGREGATES,
    EVENT_LOG_CTE,
    REVENUE,
    VIEWS,
    json_integer,
    json_object,
    json_string,
)

KPI_UNPIVOT_COLUMNS = """
    unnest(['dau', 'events', 'views', 'clicks', 'purchases', 'ctr', 'revenue']) AS metric,
    unnest([dau, events, views, clicks, purchases, ctr, revenue::DOUBLE]) AS value
"""

FORMATTED_VALUE = r"coalesce(regexp_replace(value::VARCHAR::DECIMAL(38, 4)::VARCHAR, '\.?0+$', ''), 'n/a')"

_MARKET_DAYS_SUBQUERY = f"(SELECT day, market, count(*) AS events, {REVENUE} AS revenue FROM labelled GROUP BY ALL)"

DAILY_KPIS_SQL = f"SELECT ts::DATE AS day, {KPI_AGGREGATES} FROM events WHERE ts IS NOT NULL GROUP BY ALL"

FEED_SNAPSHOT_SQL = f"""
WITH {EVENT_LOG_CTE}, report AS (
    SELECT day, {KPI_AGGREGATES} FROM log WHERE day >= '2024-03-25' AND day < '2024-04-01' GROUP BY ALL
)
SELECT *, day || ' ' || metric || ': ' || {FORMATTED_VALUE} AS line FROM (SELECT day, {KPI_UNPIVOT_COLUMNS} FROM report)
"""

ACTIVE_USERS_SQL = f"""
WITH {EVENT_LOG_CTE}
SELECT day + age::INT AS day, count(DISTINCT user_id) FILTER (age = 0) AS dau,
       count(DISTINCT user_id) AS active_7d, dau / active_7d AS stickiness
FROM log, range(7) ages(age)
WHERE user_id IS NOT NULL AND log.day + age::INT <= (SELECT max(day) FROM log)
GROUP BY 1
"""

CHANNEL_CHANGES_SQL = f"""
WITH {EVENT_LOG_CTE}, report AS (
    SELECT day, channel, unnest(['events', 'dau']) AS metric,
           unnest([count(*), count(DISTINCT user_id)]) AS value
    FROM labelled GROUP BY day, channel
)
SELECT r.day, r.channel, r.metric, offset_days, r.value, e.value AS earlier, r.value - e.value AS abs_change,
       (r.value - e.value) / nullif(e.value, 0) AS rel_change
FROM (SELECT *, unnest([1, 7]) AS offset_days FROM report) r
LEFT JOIN report e ON e.channel = r.channel AND e.metric = r.metric AND e.day = r.day - offset_days
"""

MARKET_TRENDS_SQL = f"""
WITH {EVENT_LOG_CTE}
SELECT *, avg(events) OVER recent AS events_mean_7d, avg(revenue) OVER recent AS revenue_mean_7d,
       (sum(events) OVER so_far)::BIGINT AS events_mtd, (sum(revenue) OVER so_far)::DECIMAL(18, 2) AS revenue_mtd
FROM {_MARKET_DAYS_SUBQUERY}
WINDOW recent AS (PARTITION BY market ORDER BY day RANGE INTERVAL 6 DAY PRECEDING),
       so_far AS (PARTITION BY market, date_trunc('month', day) ORDER BY day)
"""

TOP_MARKETS_SQL = f"""
WITH {EVENT_LOG_CTE}
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY revenue DESC, market))::INT AS place, market,
       revenue, revenue / nullif(sum(revenue) OVER (PARTITION BY day), 0) AS share
FROM {_MARKET_DAYS_SUBQUERY} QUALIFY place <= 3
"""

AREA_ROLLUP_SQL = f"""
WITH {EVENT_LOG_CTE}, tiers AS (
    SELECT (ts + to_minutes(coalesce(utc_offset_minutes, 0)))::DATE AS local_day,
           unnest(['market', 'area', 'total']) AS tier,
           unnest([coalesce(area, 'unknown'), coalesce(area, 'unknown'), 'all']) AS area,
           unnest([coalesce(m.market, 'unknown'), 'all', 'all']) AS market, user_id, event_type, value
    FROM log LEFT JOIN app_users u USING (user_id) LEFT JOIN markets m ON u.market = m.market
)
SELECT local_day, tier, area, market, count(*) AS events, count(DISTINCT user_id) AS users,
       {REVENUE} AS revenue
FROM tiers GROUP BY ALL
"""

TOP_POSTS_SQL = f"""
WITH {EVENT_LOG_CTE}, posts AS (
    SELECT week, {json_integer("$.post_id")} AS post_id, {VIEWS} AS views, {CLICKS} AS clicks,
           count(DISTINCT user_id) FILTER (event_type = 'view') AS reach
    FROM (SELECT *, {json_object("props")} AS doc FROM log) GROUP BY ALL
)
SELECT week, (row_number() OVER (PARTITION BY week ORDER BY views DESC, post_id))::INT AS place, post_id,
       views, clicks, reach, clicks / views AS ctr
FROM posts WHERE post_id IS NOT NULL AND views > 0 QUALIFY place <= 10
"""

WEEKLY_RETENTION_SQL = f"""
WITH {EVENT_LOG_CTE}, members AS (
    SELECT user_id, channel, min(week) AS cohort_week,
           count(*) OVER (PARTITION BY min(week), channel) AS cohort_size
    FROM labelled WHERE user_id IS NOT NULL GROUP BY user_id, channel
)
SELECT cohort_week, channel, ((week - cohort_week) // 7)::INT AS week_offset,
       count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM log JOIN members USING (user_id) GROUP BY cohort_week, channel, week_offset, cohort_size
"""

ORDER_RETENTION_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT o_custkey, date_trunc('month', min(o_orderdate))::DATE AS cohort_month
        FROM orders WHERE o_custkey IS NOT NULL GROUP BY ALL
    )
)
SELECT cohort_month, date_diff('month', cohort_month, o_orderdate)::INT AS month_offset,
       count(DISTINCT o_custkey) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM orders JOIN members USING (o_custkey) WHERE o_orderdate IS NOT NULL
GROUP BY cohort_month, month_offset, cohort_size
"""

COHORT_REVENUE_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, channel) AS cohort_size
    FROM (
        SELECT user_id, registered_at, date_trunc('week', registered_at)::DATE AS cohort_week,
               coalesce(channel, 'unknown') AS channel
        FROM app_users
    )
), weekly AS (
    SELECT cohort_week, channel, (date_sub('hour', registered_at, charged_at) // 168)::INT AS week_offset,
           cohort_size, count(DISTINCT user_id) AS payers, sum(amount)::DECIMAL(18, 2) AS revenue
    FROM billing_charges JOIN members USING (user_id) WHERE charged_at >= registered_at GROUP BY ALL
)
SELECT *, (sum(revenue) OVER so_far)::DECIMAL(18, 2) AS cumulative_revenue,
       sum(revenue) OVER so_far / cohort_size AS revenue_per_user
FROM weekly WINDOW so_far AS (PARTITION BY cohort_week, channel ORDER BY week_offset)
"""

PURCHASE_FUNNEL_SQL = f"""
WITH {EVENT_LOG_CTE}, viewed AS (
    SELECT user_id, min(ts) AS started FROM log WHERE event_type = 'view' AND user_id IS NOT NULL GROUP BY ALL
), clicked AS (
    SELECT user_id, started, min(ts) AS reached FROM log JOIN viewed USING (user_id)
    WHERE event_type = 'click' AND ts > started AND ts < started + INTERVAL 24 HOUR GROUP BY ALL
), bought AS (
    SELECT DISTINCT user_id FROM log JOIN clicked USING (user_id)
    WHERE event_type = 'purchase' AND ts > reached AND ts < started + INTERVAL 24 HOUR
), steps AS (
    SELECT 1 AS step, 'view' AS step_name, count(*) AS users FROM viewed
    UNION ALL SELECT 2, 'click', count(*) FROM clicked
    UNION ALL SELECT 3, 'purchase', count(*) FROM bought
)
SELECT *, users / nullif(first(users) OVER (ORDER BY step), 0) AS share_of_first,
       users / nullif(lag(users) OVER (ORDER BY step), 0) AS share_of_previous
FROM steps
"""

AUDIENCE_FLOW_SQL = """
WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS week
    FROM (SELECT user_id, ts FROM app_events UNION ALL SELECT sender_id, ts FROM chat_messages)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT week, count(first_week) AS active_users, count(*) FILTER (first_week = week) AS new_users,
       count(first_week) FILTER (was_active) AS retained_users,
       count(*) FILTER (first_week < week AND was_active IS NULL) AS returned_users,
       count(*) FILTER (first_week IS NULL) AS lost_users
FROM (SELECT *, min(week) OVER (PARTITION BY user_id) AS first_week FROM visits)
FULL JOIN (SELECT user_id, week + 7 AS week, true AS was_active FROM visits) USING (user_id, week)
WHERE week <= (SELECT max(week) FROM visits) GROUP BY ALL
"""

REVENUE_BY_LAST_CLICK_SQL = f"""
WITH {EVENT_LOG_CTE}, clicks AS (
    SELECT event_id, user_id, ts, coalesce({json_string("$.screen")}, 'unknown') AS screen
    FROM (SELECT *, {json_object("props")} AS doc FROM log WHERE event_type = 'click')
), credited AS (
    SELECT p.*, coalesce(screen, '(direct)') AS screen
    FROM (FROM log WHERE event_type = 'purchase') p
    LEFT JOIN clicks c ON c.user_id = p.user_id AND c.ts <= p.ts AND c.ts > p.ts - INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY c.ts DESC, c.event_id DESC) = 1
)
SELECT week, screen, count(*) AS purchases, {REVENUE} AS revenue FROM credited GROUP BY ALL
"""

ENGAGEMENT_CURVE_SQL = f"""
WITH {EVENT_LOG_CTE}, regulars AS (
    SELECT count(DISTINCT day) AS days FROM log
    WHERE user_id IS NOT NULL AND day >= '2024-03-04' AND day < '2024-04-01' GROUP BY user_id
)
SELECT active_days, count(*) FILTER (days = active_days) AS users,
       count(*) FILTER (days >= active_days) / count(*) AS share_at_least
FROM regulars, range(1, 29) levels(active_days) GROUP BY ALL HAVING share_at_least > 0
"""

VISIT_PATHS_SQL = f"""
WITH {EVENT_LOG_CTE}, steps AS (
    SELECT user_id, ts, event_id, CASE WHEN {IS_KNOWN_TYPE} THEN event_type ELSE 'other' END AS step,
           coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) + INTERVAL 30 MINUTE, true) AS opens
    FROM log WHERE user_id IS NOT NULL
), turns AS (
    SELECT *, count(*) FILTER (opens) OVER in_order AS visit FROM steps
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, event_id)
    QUALIFY opens OR step <> lag(step) OVER in_order
), visits AS (
    SELECT user_id, visit, ['start'] || list(step ORDER BY ts, event_id) || ['end'] AS actions
    FROM turns GROUP BY user_id, visit
), runs AS (
    SELECT actions[place:place + size - 1] AS run, count(*) AS occurrences,
           count(DISTINCT (user_id, visit)) AS sessions, count(DISTINCT user_id) AS users
    FROM (SELECT *, generate_subscripts(actions, 1) AS place FROM visits), (VALUES (2), (3), (4)) AS sizes(size)
    WHERE place + size - 1 <= len(actions) GROUP BY run
)
SELECT array_to_string(run, '>') AS path, len(run)::INT AS length, occurrences, sessions, users,
       occurrences / sum(occurrences) OVER (PARTITION BY run[:-2]) AS next_share
FROM runs
"""

TIME_TO_PURCHASE_SQL = f"""
WITH {EVENT_LOG_CTE}, members AS (
    SELECT coalesce(channel, 'unknown') AS channel, min(ts) AS bought,
           (epoch_us(coalesce(min(ts), '2024-04-01')) - epoch_us(registered_at)) // 86400000000 AS duration
    FROM app_users LEFT JOIN (FROM log WHERE event_type = 'purchase' AND ts < '2024-04-01') AS purchases
        ON purchases.user_id = app_users.user_id AND ts >= registered_at
    WHERE registered_at >= '2024-02-05' AND registered_at < '2024-04-01'
    GROUP BY app_users.user_id, channel, registered_at
), steps AS (
    SELECT channel, duration::INT AS duration,
           (sum(count(*)) OVER (PARTITION BY channel ORDER BY duration DESC))::BIGINT AS at_risk,
           count(bought) AS converted, count(*) - count(bought) AS censored
    FROM members GROUP BY channel, duration
)
SELECT *, 1 - product(1 - converted / at_risk) OVER so_far AS conversion,
       nullif(1 - conversion, 0) * sqrt(sum(converted / nullif(at_risk * (at_risk - converted), 0)) OVER so_far)
           AS std_error
FROM steps WINDOW so_far AS (PARTITION BY channel ORDER BY duration)
"""
