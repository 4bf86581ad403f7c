"""Statistical tests in DuckDB SQL.

DuckDB has no distribution functions, so densities are integrated numerically. This also provides an
independent check on the special functions that the library calls.
"""

_SIMPSON_INTERVALS = 2000


def _simpson_integral(density: str, upper: str) -> str:
    """Return SQL that integrates `density`, a template in `{x}`, from 0 to `upper` using Simpson's rule."""
    weight = f"CASE WHEN i IN (0, {_SIMPSON_INTERVALS}) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    integrand = density.format(x=f"(i * {upper} / {_SIMPSON_INTERVALS})")
    terms = f"list_transform(range({_SIMPSON_INTERVALS + 1}), lambda i: {weight} * {integrand})"
    return f"(list_sum({terms}) * {upper} / {3 * _SIMPSON_INTERVALS})"


def _clip_upper(value: str, limit: str) -> str:
    return f"(CASE WHEN {value} > {limit} THEN {limit} ELSE {value} END)"


def normal_p_value(z: str) -> str:
    """Return SQL for the two-sided p-value of a standard normal statistic."""
    return f"abs(1 - sqrt(2 / pi()) * {_simpson_integral('exp(-pow({x}, 2) / 2)', _clip_upper(f'abs({z})', '10'))})"


def chi_square_p_value(statistic: str, dof: str) -> str:
    """Return SQL for the chi-square upper-tail probability, using the density of the statistic's square root."""
    integral = _simpson_integral(
        f"pow({{x}}, {dof} - 1) * exp(-pow({{x}}, 2) / 2)",
        _clip_upper(f"sqrt({statistic})", "15"),
    )
    return f"abs(1 - {integral} / pow(2, {dof} / 2 - 1) / gamma({dof} / 2))"


_T_SCALE = "(2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()))"


def _t_central_probability(angle: str) -> str:
    """Return SQL for the probability that |t| < sqrt(df) * tan(angle)."""
    return f"{_T_SCALE} * {_simpson_integral('pow(cos({x}), df - 1)', angle)}"


def hash_bucket(salt: str, unit_id: str, num_buckets: int = 10000) -> str:
    """Return SQL that assigns a unit to a bucket using a salted hash."""
    return (
        f"(('0x' || md5({salt} || ':' || {unit_id})[:8])::BIGINT % {num_buckets})::INT"
    )


def paired_arms_sql(arms_table: str, join_keys: str) -> str:
    """Return a FROM clause that left joins each treatment arm (`b`) to its control (`a`)."""
    return f"(FROM {arms_table} WHERE arm <> 'a') b LEFT JOIN (FROM {arms_table} WHERE arm = 'a') a USING ({join_keys})"


def welch_tests_sql(units_query: str, group_cols: str) -> str:
    """Return SQL that runs Welch's t-tests on column `y` of a query with one row per unit."""
    critical_value_query = "SELECT *, atan(1.96 / sqrt(df)) AS angle FROM tests"
    for _ in range(6):
        newton_step = f"(0.95 - {_t_central_probability('angle')}) / {_T_SCALE} / pow(cos(angle), df - 1)"
        critical_value_query = f"SELECT * REPLACE (angle + {newton_step} AS angle) FROM ({critical_value_query})"
    return f"""
    WITH arms AS (
        SELECT {group_cols}, arm, count(y) AS n, avg(y) AS mean,
               CASE WHEN min(y) < max(y) THEN var_samp(y) / count(y) WHEN count(y) > 1 THEN 0 END AS share
        FROM ({units_query}) GROUP BY ALL
    ), tests AS (
        SELECT {group_cols}, b.arm, coalesce(a.n, 0) AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
               b.mean - a.mean AS effect, sqrt(nullif(a.share + b.share, 0)) AS std_error,
               effect / std_error AS statistic,
               pow(std_error, 4) / (pow(a.share, 2) / (a.n - 1) + pow(b.share, 2) / (b.n - 1)) AS df
        FROM {paired_arms_sql("arms", group_cols)}
    )
    SELECT * EXCLUDE (std_error, angle), abs(1 - {_t_central_probability("atan(abs(statistic) / sqrt(df))")}) AS p_value,
           effect - sqrt(df) * tan(angle) * std_error AS ci_low,
           effect + sqrt(df) * tan(angle) * std_error AS ci_high
    FROM ({critical_value_query})"""
