"""Synthetic controls: counterfactual estimates for groups affected by a non-randomized change."""

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from tallyloom.sources.reuse import (
    checkpoint,
    repartition_by_keys,
    get_shuffle_parallelism,
)

_TARGETS_PER_TASK = 8
_NEGLIGIBLE_THRESHOLD = 1e-6
_ROUNDING_TOLERANCE = 1e-14


def fit_synthetic_controls(
    daily: DataFrame,
    group_col: str,
    count_col: str,
    start: date,
    change_date: date,
    end: date,
    penalty: float = 0.1,
) -> DataFrame:
    """Return each group's daily count in [start, end) with the `expected` count from its synthetic control.

    `daily` has one row per non-null `group_col` and `day`; missing days count as 0. Only groups with a positive
    count before `change_date` are included, and fewer than two such groups give an empty result. Each group is
    scaled by its pre-period mean and modelled as a weighted average of the others.

    `gap_ratio` is the post-period RMSE divided by the pre-period RMSE, or null if the pre-period fit is perfect.
    Every group serves as a placebo, so `p_value` is the fraction of ratios at least as large. Each task fits a
    subset of the groups and receives one compact row for every other group.
    """
    if not start < change_date < end:
        raise ValueError("the change must lie strictly within the period")
    num_pre_days = (change_date - start).days
    days = sequence(lit(start), date_sub(lit(end), 1))
    by_day = daily.groupBy(group_col).agg(
        map_from_entries(collect_list(struct("day", count_col))).alias("by_day")
    )
    counts = transform(
        days, lambda day: coalesce(try_element_at("by_day", day), lit(0)).cast("bigint")
    )
    panel = by_day.select(group_col, counts.alias("counts"))
    panel = checkpoint(panel.where(array_max(F.slice("counts", 1, num_pre_days)) > 0))

    num_tasks = min(
        get_shuffle_parallelism(daily.sparkSession),
        max(math.ceil(panel.count() / _TARGETS_PER_TASK), 1),
    )
    replicated = panel.withColumn(
        "_task", explode(sequence(lit(0), lit(num_tasks - 1)))
    )
    replicated = replicated.withColumn(
        "is_target", pmod(xxhash64(group_col), lit(num_tasks)) == col("_task")
    )
    schema = f"{panel.schema.toDDL()}, expected array<double>, gap_ratio double"
    by_task = repartition_by_keys(replicated, "_task").groupBy("_task")
    fits = checkpoint(
        by_task.applyInPandas(
            lambda pdf: _fit_targets(pdf, group_col, num_pre_days, penalty), schema
        )
    )

    rank_sql = f"count(*) OVER (ORDER BY gap_ratio DESC RANGE BETWEEN UNBOUNDED PRECEDING AND {_NEGLIGIBLE_THRESHOLD} FOLLOWING)"
    p_values = fits.dropna(subset="gap_ratio").select(
        group_col, expr(f"{rank_sql} / count(*) OVER ()").alias("p_value")
    )
    daily_rows = arrays_zip(
        days.alias("day"), col("counts").alias(count_col), "expected"
    )
    return fits.join(p_values, group_col, "left").select(
        group_col, inline(daily_rows), "gap_ratio", "p_value"
    )


def _fit_targets(
    panel: pd.DataFrame, group_col: str, num_pre_days: int, penalty: float
) -> pd.DataFrame:
    panel = panel.sort_values(group_col)
    counts = np.stack(panel["counts"].tolist())
    pre_means = counts[:, :num_pre_days].mean(axis=1)
    scaled, fits = counts / pre_means[:, None], []
    for target in np.flatnonzero(panel["is_target"]) if len(panel) > 1 else ():
        donors = np.delete(scaled, target, axis=0)
        expected = (
            pre_means[target]
            * solve_donor_weights(
                donors[:, :num_pre_days], scaled[target, :num_pre_days], penalty
            )
            @ donors
        )
        pre_rmse, post_rmse = (
            np.sqrt(np.mean(gaps**2))
            for gaps in np.split(counts[target] - expected, [num_pre_days])
        )
        gap_ratio = post_rmse / pre_rmse if pre_rmse >= _NEGLIGIBLE_THRESHOLD else None
        fits.append(
            (panel[group_col].iloc[target], counts[target], expected, gap_ratio)
        )
    return pd.DataFrame(fits, columns=[group_col, "counts", "expected", "gap_ratio"])


def solve_donor_weights(
    donors: np.ndarray, target: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights w >= 0 that sum to 1 and minimize |target - w @ donors|^2 + penalty * |w|^2.

    `penalty` must be positive. Newton's method solves the dual problem, whose variable is the residual: one value
    per day, regardless of the number of donors. The dual is piecewise quadratic, so a full step that leaves the
    active set of donors unchanged reaches the optimum.
    """

    def evaluate_dual(residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = _project_onto_simplex(donors @ residual / penalty)
        return weights, target - weights @ donors - residual

    residual = np.zeros(len(target))
    weights, neg_gradient = evaluate_dual(residual)
    while True:
        is_active = weights > 0
        centred = donors[is_active] - donors[is_active].mean(axis=0)
        step = np.linalg.solve(
            np.eye(len(target)) + centred.T @ centred / penalty, neg_gradient
        )
        weights, neg_gradient = evaluate_dual(residual + step)
        if np.array_equal(weights > 0, is_active) or np.abs(
            step
        ).max() < _ROUNDING_TOLERANCE * (1 + np.abs(residual).max()):
            return weights
        while step @ neg_gradient < 0:
            step /= 2
            weights, neg_gradient = evaluate_dual(residual + step)
        residual += step


def _project_onto_simplex(point: np.ndarray) -> np.ndarray:
    """Return the closest non-negative vector that sums to 1."""
    point = point - point.max()
    thresholds = (np.cumsum(np.sort(point)[::-1]) - 1) / np.arange(1, len(point) + 1)
    return np.maximum(point - thresholds.max(), 0)
