"""Tail probabilities and critical values for test statistics.

These expressions call the special functions of Apache Commons Math, which ships with Spark, so they run in the JVM.
They are intended for aggregated rows. A null argument returns null.
"""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    java_method,
    lit,
    log1p,
    sequence,
    sqrt,
    when,
)

_NEWTON_STEPS = 30

# Above this many degrees of freedom, a corrected normal approximation is more accurate than the beta function.
_NORMAL_APPROX_MIN_DF = 1e6


def _call_special_function(qualified_name: str, *args: Column | float) -> Column:
    class_name, method_name = qualified_name.split(".")
    double_args = [lit(arg).cast("double") for arg in args]
    result = java_method(
        lit(f"org.apache.commons.math3.special.{class_name}"),
        lit(method_name),
        *double_args,
    )
    return when(sum(double_args).isNotNull(), result.cast("double"))


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a standard normal statistic."""
    return _call_special_function("Erf.erfc", F.abs(z) / 2**0.5)


def normal_critical_value(alpha: float) -> float:
    """Return the two-sided critical z value at significance level `alpha`."""
    return NormalDist().inv_cdf(1 - alpha / 2)


def chi_square_p_value(statistic: Column, df: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    return _call_special_function("Gamma.regularizedGammaQ", df / 2, statistic / 2)


def t_p_value(t: Column, df: Column) -> Column:
    """Return the two-sided p-value of Student's t. The degrees of freedom `df` may be fractional."""
    t_squared = t * t
    # Near t = 0 the tail formula's argument is close to 1 and loses precision, so use the central probability there.
    central_prob = _call_special_function(
        "Beta.regularizedBeta", t_squared / (df + t_squared), 0.5, df / 2
    )
    tail_prob = _call_special_function(
        "Beta.regularizedBeta", df / (df + t_squared), df / 2, 0.5
    )
    normal_approx = normal_p_value(sqrt((df - 0.5) * log1p(t_squared / df)))
    return (
        when(df > _NORMAL_APPROX_MIN_DF, normal_approx)
        .when(t_squared < 1, 1 - central_prob)
        .otherwise(tail_prob)
    )


def t_critical_value(alpha: float, df: Column) -> Column:
    """Return the two-sided critical t value at significance level `alpha`.

    Uses Newton's method starting from the normal critical value. The tail probability is convex and the
    initial guess is below the root, so the iteration converges without overshooting.
    """

    def newton_step(t: Column, _step: Column) -> Column:
        log_density = -(df + 1) / 2 * log1p(t * t / df) - _call_special_function(
            "Beta.logBeta", df / 2, 0.5
        )
        return t + (t_p_value(t, df) - alpha) * sqrt(df) / (2 * exp(log_density))

    steps = sequence(lit(1), lit(_NEWTON_STEPS))
    return aggregate(steps, lit(normal_critical_value(alpha)), newton_step)
