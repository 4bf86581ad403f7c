"""Release health metrics that compare each app version with the other active versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
)

from tallyloom.functions.values import all_not_null


def get_daily_versions(events: DataFrame) -> DataFrame:
    """Return each known user's last `app_version` per day, and whether they `had_error` in that version on that day.

    Events without a version are ignored, and timestamp ties go to the higher `event_id`. Duplicates do not
    affect the result, so events can be partially aggregated before any shuffle.
    """
    version_usage = (
        events.filter(all_not_null("user_id", "app_version"))
        .groupBy("day", "user_id", "app_version")
        .agg(
            F.max(struct("ts", "event_id")).alias("last_use"),
            bool_or(col("event_type").eqNullSafe("error")).alias("had_error"),
        )
    )
    latest = version_usage.groupBy("day", "user_id").agg(
        max_by(struct("app_version", "had_error"), "last_use").alias("last")
    )
    return latest.select("day", "user_id", "last.*")


def compute_version_health(
    user_days: DataFrame,
    group_keys: Sequence[str],
    z_threshold: float = 3.0,
    min_users: int = 30,
) -> DataFrame:
    """Compute each version's `adoption` per group and a pooled z-test of its user error rate against other versions.

    `statistic` is null if there are no other versions, or if no user or every user had an error. A version has
    `regressed` if the statistic exceeds `z_threshold` and both samples have at least `min_users` users.
    """
    users = col("users")
    error_users = col("error_users")
    versions = user_days.groupBy(*group_keys, "app_version").agg(
        F.count("*").alias("users"), count_if("had_error").alias("error_users")
    )
    total_users, total_error_users = (
        F.sum(count).over(Window.partitionBy(*group_keys))
        for count in (users, error_users)
    )
    other_users = total_users - users
    pooled_rate = total_error_users / total_users
    rate_diff = error_users / users - try_divide(
        total_error_users - error_users, other_users
    )
    z_score = try_divide(
        rate_diff,
        sqrt(
            pooled_rate
            * (1 - pooled_rate)
            * (1 / users + try_divide(lit(1), other_users))
        ),
    )
    regressed = coalesce(
        (z_score > z_threshold) & (least(users, other_users) >= min_users), lit(False)
    )
    return versions.withColumns(
        {"adoption": users / total_users, "statistic": z_score, "regressed": regressed}
    )
