"""DuckDB reference queries that define the expected results of the experiment analyses expressible in SQL."""

from tallyloom.plans.shared_sql import CLICKS, EVENT_LOG_CTE, PURCHASES, REVENUE, VIEWS
from tallyloom.plans.statistics_sql import (
    chi_square_p_value,
    hash_bucket,
    normal_p_value,
    paired_arms_sql,
    welch_tests_sql,
)

_WELCH_COLUMNS = "effect, statistic, df, p_value, ci_low, ci_high"
_Z_95 = "1.959963984540054::DOUBLE"
_Z_POWER_80 = "0.8416212335729143::DOUBLE"

_EXPOSED_CTE = """
assigned AS (
    SELECT experiment, user_id AS unit_id, min(arm) AS arm
    FROM exposures SEMI JOIN experiments USING (experiment)
    WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT arm) = 1
)"""

_UNITS_CTE = f"""
{EVENT_LOG_CTE}, {_EXPOSED_CTE}, unit_events AS (
    FROM assigned JOIN experiments USING (experiment)
    LEFT JOIN log ON user_id = unit_id AND ts >= starts_at AND ts < ends_at
), units AS (
    SELECT experiment, unit_id, arm, count(event_id) AS events, {VIEWS} AS views, {CLICKS} AS clicks,
           {PURCHASES} AS purchases, count(DISTINCT day) AS active_days, {REVENUE} AS revenue,
           {CLICKS} / nullif({VIEWS}, 0) AS ctr
    FROM unit_events GROUP BY ALL
)"""

_UNTREATED_CTE = f"""
{EVENT_LOG_CTE}, untreated AS (
    SELECT user_id, coalesce(os, 'unknown') AS os, {VIEWS} AS views, {CLICKS} AS clicks
    FROM app_users LEFT JOIN (FROM log WHERE ts >= '2024-02-05' AND ts < '2024-02-19') USING (user_id)
    GROUP BY ALL
)"""

# The next two SELECT statements read their units from an `assigned` CTE defined by the enclosing query.
ADJUSTED_CLICKS_SELECT = """
SELECT *, coalesce(covar_samp(clicks, pre_clicks) OVER pooled / nullif(var_samp(pre_clicks) OVER pooled, 0), 0)
           AS theta,
       clicks - theta * (pre_clicks - avg(pre_clicks) OVER pooled) AS adjusted
FROM (
    SELECT experiment, unit_id, arm, count(*) FILTER (ts >= starts_at AND ts < ends_at) AS clicks,
           count(*) FILTER (ts >= starts_at - INTERVAL 14 DAY AND ts < starts_at) AS pre_clicks
    FROM assigned JOIN experiments USING (experiment)
    LEFT JOIN log ON user_id = unit_id AND event_type = 'click' GROUP BY ALL
)
WINDOW pooled AS (PARTITION BY experiment)"""

SAMPLE_RATIOS_SELECT = f"""
SELECT *, p_value < 0.05 AS mismatch FROM (
    SELECT *, {chi_square_p_value("statistic", "df")} AS p_value FROM (
        SELECT *, sum(pow(observed - expected, 2) / expected) OVER (PARTITION BY experiment) AS statistic,
               (count(*) OVER (PARTITION BY experiment) - 1)::INT AS df
        FROM (
            SELECT experiment, arm, count(unit_id) AS observed,
                   sum(count(unit_id)) OVER (PARTITION BY experiment) * weight / 10000 AS expected
            FROM (SELECT experiment, unnest(arms, recursive := true) FROM experiments)
            LEFT JOIN assigned USING (experiment, arm) GROUP BY experiment, arm, weight
        )
        WHERE expected > 0
    )
)"""

HASH_ASSIGNMENTS_SQL = f"""
WITH ranges AS (
    SELECT *, sum(weight) OVER (PARTITION BY experiment ORDER BY place) AS stop
    FROM (
        SELECT experiment, salt, generate_subscripts(arms, 1) AS place, unnest(arms, recursive := true)
        FROM experiments WHERE salt IS NOT NULL
    )
)
SELECT experiment, user_id AS unit_id, {hash_bucket("salt", "user_id")} AS bucket, arm
FROM app_users, ranges WHERE bucket >= stop - weight AND bucket < stop
"""

SAMPLE_SIZES_SQL = f"""
WITH {_UNTREATED_CTE}, systems AS (
    SELECT os, unnest([2, 5, 10]) AS lift_pct, count(*) AS units, avg(clicks) AS mean,
           var_samp(clicks) AS variance
    FROM untreated GROUP BY os
)
SELECT *, mean * lift_pct / 100 AS effect,
       ceil(2 * nullif(variance, 0) * pow({_Z_95} + {_Z_POWER_80}, 2) / pow(effect, 2))::BIGINT AS units_per_arm
FROM systems
"""

_AA_SPLITS_SELECT = f"""
SELECT split, if({hash_bucket("'aa' || split", "user_id")} < 5000, 'a', 'b') AS arm,
       unnest(['views', 'clicks']) AS metric, unnest([views, clicks]) AS y
FROM untreated, range(1, 1001) splits(split)"""

AA_CHECK_SQL = f"""
WITH {_UNTREATED_CTE}
SELECT metric, (SELECT count(*) FROM app_users) AS units, count(p_value) AS tested,
       count(*) FILTER (p_value < 0.05) AS rejected, rejected / nullif(tested, 0) AS reject_share
FROM (VALUES ('views'), ('clicks')) metrics(metric)
LEFT JOIN ({welch_tests_sql(_AA_SPLITS_SELECT, "split, metric")}) USING (metric) GROUP BY metric
"""

EXPOSURE_AUDIT_SQL = """
WITH served AS (
    SELECT *, count(DISTINCT arm) OVER (PARTITION BY experiment, user_id) > 1 AS mixed,
           user_id NOT IN (SELECT user_id FROM app_users) AS stranger
    FROM (SELECT DISTINCT * FROM exposures)
)
SELECT experiment, arms IS NOT NULL AS listed, count(*) AS exposure_rows,
       count(*) FILTER (user_id IS NULL) AS anonymous_rows, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (mixed) AS mixed_users,
       count(DISTINCT user_id) FILTER (stranger) AS unknown_users,
       sum(NOT list_contains(list_transform(arms, lambda entry: entry.arm), arm))::BIGINT AS unlisted_arm_rows,
       sum(exposed_at < starts_at OR exposed_at >= ends_at)::BIGINT AS outside_rows
FROM served LEFT JOIN experiments USING (experiment) GROUP BY ALL
"""

SAMPLE_RATIOS_SQL = f"WITH {_EXPOSED_CTE} {SAMPLE_RATIOS_SELECT}"

UNIT_METRICS_SQL = f"WITH {_UNITS_CTE} FROM units"

_UNPIVOTED_METRICS_SELECT = """
SELECT experiment, arm, unnest(['views', 'clicks', 'revenue']) AS metric,
       unnest([views, clicks, revenue::DOUBLE]) AS y
FROM units"""

MEAN_TESTS_SQL = f"WITH {_UNITS_CTE} FROM ({welch_tests_sql(_UNPIVOTED_METRICS_SELECT, 'experiment, metric')})"

CONVERSION_TESTS_SQL = f"""
WITH {_UNITS_CTE}, arms AS (
    SELECT experiment, arm, count(*) AS n, count(*) FILTER (purchases > 0) AS buyers FROM units GROUP BY ALL
), tests AS (
    SELECT experiment, b.arm, coalesce(a.n, 0) AS n_a, b.n AS n_b, a.buyers / a.n AS rate_a,
           b.buyers / b.n AS rate_b, rate_b - rate_a AS effect, (a.buyers + b.buyers) / (a.n + b.n) AS pooled,
           CASE WHEN a.n > 1 AND b.n > 1 AND pooled NOT IN (0, 1)
                THEN effect / sqrt(pooled * (1 - pooled) * (1 / a.n + 1 / b.n)) END AS statistic
    FROM {paired_arms_sql("arms", "experiment")}
)
SELECT * EXCLUDE (pooled), {normal_p_value("statistic")} AS p_value FROM tests
"""

CTR_RANK_TESTS_SQL = f"""
WITH {_UNITS_CTE}, viewers AS (FROM units WHERE views > 0), ranked AS (
    SELECT experiment, treatment, arm = 'a' AS is_control, ctr,
           count(*) OVER (PARTITION BY experiment, treatment, ctr) AS ties,
           rank() OVER (PARTITION BY experiment, treatment ORDER BY ctr) + (ties - 1) / 2 AS midrank
    FROM viewers JOIN (SELECT DISTINCT experiment, arm AS treatment FROM viewers) USING (experiment)
    WHERE treatment <> 'a' AND arm IN ('a', treatment)
), sums AS (
    SELECT experiment, treatment AS arm, count(*) FILTER (is_control) AS n_a,
           count(*) FILTER (NOT is_control) AS n_b,
           sum(midrank) FILTER (NOT is_control) - n_b * (n_b + 1) / 2 AS u,
           CASE WHEN n_a > 1 AND n_b > 1 AND min(ctr) < max(ctr) THEN (u - n_a * n_b / 2) / sqrt(
               n_a * n_b / 12 * (count(*) + 1 - sum(ties * ties - 1) / (count(*) * (count(*) - 1)))
           ) END AS statistic
    FROM ranked GROUP BY experiment, treatment
)
SELECT *, {normal_p_value("statistic")} AS p_value FROM sums
"""

CTR_DELTA_TESTS_SQL = f"""
WITH {_UNITS_CTE}, arms AS (
    SELECT experiment, arm, count(*) AS n, sum(clicks) / nullif(sum(views), 0) AS ratio,
           (var_samp(clicks) - 2 * ratio * covar_samp(views, clicks) + ratio * ratio * var_samp(views))
               / (count(*) * pow(avg(views), 2)) AS variance
    FROM units GROUP BY experiment, arm
), tests AS (
    SELECT experiment, b.arm, coalesce(a.n, 0) AS n_a, b.n AS n_b, a.ratio AS ratio_a, b.ratio AS ratio_b,
           b.ratio - a.ratio AS effect,
           CASE WHEN a.variance + b.variance >= 1e-15 THEN sqrt(a.variance + b.variance) END AS std_error,
           effect / std_error AS statistic
    FROM {paired_arms_sql("arms", "experiment")}
)
SELECT *, {normal_p_value("statistic")} AS p_value, effect - {_Z_95} * std_error AS ci_low,
       effect + {_Z_95} * std_error AS ci_high
FROM tests
"""

_LINEARIZED_SELECT = "SELECT *, clicks - control_ctr * views AS y FROM units JOIN control USING (experiment)"

LINEARIZED_CTR_TESTS_SQL = f"""
WITH {_UNITS_CTE}, control AS (
    SELECT experiment, count(*) FILTER (arm = 'a') AS n,
           sum(clicks) FILTER (arm = 'a') / nullif(sum(views) FILTER (arm = 'a'), 0) AS control_ctr
    FROM units GROUP BY ALL
), sizes AS (SELECT experiment, arm, count(*) AS n FROM units GROUP BY ALL)
SELECT experiment, arm, control.n AS n_a, sizes.n AS n_b, control_ctr, {_WELCH_COLUMNS}
FROM ({welch_tests_sql(_LINEARIZED_SELECT, "experiment")})
JOIN sizes USING (experiment, arm) JOIN control USING (experiment)
"""

_BUCKET_RATIOS_SELECT = f"""
SELECT experiment, arm, sum(clicks) / sum(views) AS y
FROM units GROUP BY experiment, arm, {hash_bucket("'bucket'", "unit_id", 50)} HAVING sum(views) > 0"""

CTR_BUCKET_TESTS_SQL = f"""
WITH {_UNITS_CTE}
SELECT experiment, arm, n_a AS buckets_a, n_b AS buckets_b, effect, statistic, df, p_value
FROM ({welch_tests_sql(_BUCKET_RATIOS_SELECT, "experiment")})
"""

ADJUSTED_CLICKS_SQL = f"WITH {EVENT_LOG_CTE}, {_EXPOSED_CTE} {ADJUSTED_CLICKS_SELECT}"

_WINSORIZED_SPEND_SELECT = "SELECT *, least(spend, ceiling) AS y FROM spending"

WINSORIZED_REVENUE_TESTS_SQL = f"""
WITH {_EXPOSED_CTE}, spending AS (
    SELECT *, quantile_cont(spend, 0.99) OVER (PARTITION BY experiment) AS ceiling
    FROM (
        SELECT experiment, unit_id, arm, coalesce(sum(amount), 0)::DOUBLE AS spend
        FROM assigned JOIN experiments USING (experiment)
        LEFT JOIN billing_charges ON user_id = unit_id AND charged_at >= starts_at AND charged_at < ends_at
        GROUP BY ALL
    )
)
SELECT experiment, arm, n_a, n_b, ceiling, {_WELCH_COLUMNS}
FROM ({welch_tests_sql(_WINSORIZED_SPEND_SELECT, "experiment, ceiling")})
"""

_SEGMENTED_SELECT = """
SELECT experiment, unnest(['os', 'channel']) AS dimension,
       unnest([coalesce(os, 'unknown'), coalesce(channel, 'unknown')]) AS segment, arm, clicks AS y
FROM units LEFT JOIN app_users ON user_id = unit_id"""

SEGMENT_EFFECTS_SQL = f"""
WITH {_UNITS_CTE}, ranked AS (
    SELECT experiment, dimension, segment, arm, n_a, n_b, effect, p_value,
           p_value * count(p_value) OVER (PARTITION BY experiment)
               / row_number() OVER (PARTITION BY experiment ORDER BY p_value NULLS LAST) AS scaled
    FROM ({welch_tests_sql(_SEGMENTED_SELECT, "experiment, dimension, segment")})
)
SELECT * EXCLUDE (scaled),
       (SELECT min(scaled) FROM ranked o WHERE o.experiment = r.experiment AND o.p_value >= r.p_value) AS q_value
FROM ranked r
"""

_CUMULATIVE_CLICKS_SELECT = """
SELECT experiment, arm, unit_id, looked::DATE AS day,
       count(*) FILTER (event_type = 'click' AND ts < looked + INTERVAL 1 DAY) AS y
FROM (SELECT *, unnest(range(starts_at, ends_at, INTERVAL 1 DAY)) AS looked FROM unit_events) GROUP BY ALL"""

CUMULATIVE_EFFECTS_SQL = f"""
WITH {_UNITS_CTE}
SELECT experiment, arm, day, n_a, n_b, {_WELCH_COLUMNS} FROM ({welch_tests_sql(_CUMULATIVE_CLICKS_SELECT, "experiment, day")})
"""

SEQUENTIAL_TESTS_SQL = f"""
WITH {EVENT_LOG_CTE}, assigned AS (
    SELECT experiment, user_id AS unit_id, arm, exposed_at::DATE AS entered FROM exposures WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment, user_id ORDER BY exposed_at, exposure_id) = 1
), entrants AS (
    SELECT experiment, arm, entered, ends_at, {CLICKS} AS y
    FROM assigned JOIN experiments USING (experiment)
    LEFT JOIN log ON user_id = unit_id AND day = entered
    WHERE entered >= starts_at GROUP BY experiment, arm, entered, ends_at, unit_id
), arms AS (
    SELECT experiment, looked::DATE AS day, arm, count(*) AS n, avg(y) AS mean, var_samp(y) / count(*) AS share
    FROM (SELECT *, unnest(range(entered, ends_at, INTERVAL 1 DAY)) AS looked FROM entrants) GROUP BY ALL
), looks AS (
    SELECT experiment, b.arm, day, coalesce(a.n, 0) AS n_a, b.n AS n_b, b.mean - a.mean AS effect,
           CASE WHEN a.n >= 30 AND b.n >= 30 THEN nullif(a.share + b.share, 0) END AS v
    FROM {paired_arms_sql("arms", "experiment, day")}
)
SELECT * EXCLUDE (v),
       least(1, min(sqrt((v + 0.01) / v) * exp(-0.01 * effect * effect / (2 * v * (v + 0.01))))
           OVER (PARTITION BY experiment, arm ORDER BY day)) AS p_value,
       p_value < 0.05 AS decided
FROM looks
"""

VIEW_QUANTILE_EFFECTS_SQL = f"""
WITH {_UNITS_CTE}, arms AS (
    SELECT experiment, arm, count(*) AS n, unnest([25, 50, 75, 95]) AS percent,
           unnest(quantile_cont(views, [0.25, 0.5, 0.75, 0.95])) AS value
    FROM units GROUP BY experiment, arm
)
SELECT experiment, b.arm, percent, coalesce(a.n, 0) AS n_a, b.n AS n_b, a.value AS value_a, b.value AS value_b,
       b.value - a.value AS effect
FROM {paired_arms_sql("arms", "experiment, percent")}
"""

CLICK_INTERACTIONS_SQL = f"""
WITH {EVENT_LOG_CTE}, {_EXPOSED_CTE}, treatments AS (
    FROM (SELECT experiment, starts_at, ends_at, unnest(arms).arm AS arm FROM experiments WHERE salt IS NULL)
    WHERE arm <> 'a'
), tests AS (
    SELECT x.experiment AS experiment_1, y.experiment AS experiment_2, x.arm AS arm_1, y.arm AS arm_2,
           greatest(x.starts_at, y.starts_at) AS opens, least(x.ends_at, y.ends_at) AS closes
    FROM treatments x JOIN treatments y ON x.experiment < y.experiment WHERE opens < closes
), measured AS (
    SELECT experiment_1, experiment_2, arm_1, arm_2, x.arm = 'a' AS control_1, y.arm = 'a' AS control_2, x.unit_id,
           count(event_id) AS clicks
    FROM tests
    JOIN assigned x ON x.experiment = experiment_1 AND x.arm IN (arm_1, 'a')
    JOIN assigned y ON y.experiment = experiment_2 AND y.arm IN (arm_2, 'a') AND y.unit_id = x.unit_id
    LEFT JOIN (FROM log WHERE event_type = 'click') ON user_id = x.unit_id AND ts >= opens AND ts < closes
    GROUP BY ALL
), cells AS (
    SELECT * EXCLUDE (unit_id, clicks), count(*) AS n, avg(clicks) AS mean, var_samp(clicks) AS spread
    FROM measured GROUP BY ALL
), contrasts AS (
    SELECT experiment_1, experiment_2, arm_1, arm_2, coalesce(sum(n), 0)::BIGINT AS units,
           CASE WHEN count(mean) = 4 THEN sum(if(control_1 = control_2, mean, -mean)) END AS interaction,
           CASE WHEN count(spread) = 4 THEN nullif(sqrt(sum(spread / n)), 0) END AS std_error
    FROM tests LEFT JOIN cells USING (experiment_1, experiment_2, arm_1, arm_2) GROUP BY ALL
)
SELECT * EXCLUDE (statistic), {normal_p_value("statistic")} AS p_value
FROM (SELECT *, interaction / std_error AS statistic FROM contrasts)
"""
