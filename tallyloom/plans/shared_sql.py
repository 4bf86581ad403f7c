"""DuckDB SQL fragments shared by the reference queries.

The queries favour readability over performance and expect each input table to be registered under its own name.
"""

DECIMAL_AMOUNT = "TRY_CAST(value::VARCHAR AS DECIMAL(18, 2))"
REVENUE = f"coalesce(sum({DECIMAL_AMOUNT}) FILTER (event_type = 'purchase'), 0)::DECIMAL(18, 2)"
VIEWS = "count(*) FILTER (event_type = 'view')"
CLICKS = "count(*) FILTER (event_type = 'click')"
PURCHASES = "count(*) FILTER (event_type = 'purchase')"
IS_KNOWN_TYPE = "event_type IN ('view', 'click', 'purchase', 'signup', 'error')"

KPI_AGGREGATES = f"""
    count(DISTINCT user_id) AS dau, count(*) AS events, {VIEWS} AS views, {CLICKS} AS clicks,
    {PURCHASES} AS purchases, {CLICKS} / nullif({VIEWS}, 0) AS ctr, {REVENUE} AS revenue
"""

# `log` holds deduplicated events with a non-null timestamp; `labelled` enriches them with user attributes.
EVENT_LOG_CTE = """
log AS (
    SELECT * REPLACE (lower(trim(event_type, ' ')) AS event_type), ts::DATE AS day,
           date_trunc('week', ts)::DATE AS week
    FROM (SELECT DISTINCT * FROM app_events WHERE ts IS NOT NULL)
), labelled AS (
    SELECT log.*, coalesce(os, 'unknown') AS os, coalesce(channel, 'unknown') AS channel,
           coalesce(market, 'unknown') AS market
    FROM log LEFT JOIN app_users USING (user_id)
)"""

PROFILES_SUBQUERY = "(SELECT * FROM app_users UNION ALL BY NAME SELECT * EXCLUDE (received_at) FROM user_updates)"


def json_object(expr: str) -> str:
    """Return SQL that parses `expr` as a JSON object, yielding NULL for anything else."""
    return f"CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT' THEN TRY_CAST({expr} AS JSON) END"


def json_integer(path: str) -> str:
    """Return SQL that extracts the 64-bit integer at `path` from the JSON column `doc`."""
    integer_types = "('BIGINT', 'UBIGINT')"
    return f"CASE WHEN json_type(doc, '{path}') IN {integer_types} THEN TRY_CAST(doc ->> '{path}' AS BIGINT) END"


def json_string(path: str) -> str:
    """Return SQL that extracts the string at `path` from the JSON column `doc`."""
    return f"CASE WHEN json_type(doc, '{path}') = 'VARCHAR' THEN doc ->> '{path}' END"


def out_of_bounds_sql(lower: str, upper: str) -> str:
    """Return a predicate that checks whether `value` is out of bounds by more than the anomaly detectors' tolerance."""
    return f"(value < {lower} - 1e-9 OR value > {upper} + 1e-9)"


def _rolling_scores_sql(
    series: str, window_size: int, partition: str, expected: str, lower: str, upper: str
) -> str:
    return f"""
    SELECT metric, segment, bucket, value, {expected} AS expected, {lower} AS lower, {upper} AS upper,
           {out_of_bounds_sql(lower, upper)} AS is_anomaly
    FROM (
        SELECT *, CASE WHEN count(value) OVER past = {window_size} THEN list(value) OVER past END AS history
        FROM {series}
        WINDOW past AS (PARTITION BY {partition} ORDER BY bucket ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)
    )"""


def sigma_scores_sql(
    series: str, window_size: int = 24, k: int = 3, partition: str = "metric, segment"
) -> str:
    """Return SQL that scores a gap-free series by the mean and standard deviation of the previous `window_size` rows."""
    mean = "list_avg(history)"
    margin = f"{k} * list_stddev_samp(history)"
    return _rolling_scores_sql(
        series, window_size, partition, mean, f"{mean} - {margin}", f"{mean} + {margin}"
    )


def iqr_scores_sql(series: str) -> str:
    """Return SQL that scores a gap-free series by the interquartile range of the previous 24 rows."""
    q1, median, q3 = (
        f"list_aggregate(history, 'quantile_cont', {q})" for q in (0.25, 0.5, 0.75)
    )
    margin = f"1.5 * ({q3} - {q1})"
    return _rolling_scores_sql(
        series, 24, "metric, segment", median, f"{q1} - {margin}", f"{q3} + {margin}"
    )


def incidents_sql(scores_query: str) -> str:
    """Return SQL that groups consecutive anomalies at most two hours apart into incidents."""
    return f"""
    SELECT metric, segment, min(bucket) AS started, max(bucket) AS ended, count(*) AS points,
           max(abs(value - expected)) AS peak
    FROM (
        SELECT *, count(*) FILTER (pause > 2) OVER (PARTITION BY metric, segment ORDER BY bucket) AS run
        FROM (
            SELECT *, date_diff('hour', lag(bucket) OVER (PARTITION BY metric, segment ORDER BY bucket),
                                bucket) AS pause
            FROM ({scores_query}) WHERE is_anomaly
        )
    )
    GROUP BY metric, segment, run"""
