"""Recurring product analytics reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping,
    lit,
    timestamp_add,
    to_date,
    when,
)

from tallyloom.functions.measures import (
    required_columns,
    affects_measures,
    measure_aggs,
    rollup_aggs,
)
from tallyloom.functions.times import (
    DAY,
    TimeLike,
    to_utc_date,
    in_time_range,
    trunc_to_week,
)
from tallyloom.functions.values import or_unknown, all_not_null
from tallyloom.operators.etl.enrichment import with_user_labels
from tallyloom.operators.events import deduplicate_events, aggregate_user_activity
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ranking import top_k
from tallyloom.operators.reports import (
    attribution,
    audience,
    behaviour,
    cohorts,
    kpis,
    paths,
    survival,
)
from tallyloom.plans.inputs import (
    load_events,
    load_events_with_property,
    load_labelled_user_days,
)
from tallyloom.plans.periods import LAST_TWO_WEEKS_START, MONITORING_START, REPORT_DATE
from tallyloom.sources.tables import read_table


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily active users, click-through rate and revenue from the already cleaned `events` table."""
    return kpis.compute_daily_kpis(read_table(spark, data_dir, "events"))


def feed_snapshot(
    spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_DATE
) -> DataFrame:
    """Return overall feed KPIs for the seven days before `as_of`, formatted as report lines."""
    events = load_events(
        spark, data_dir, to_utc_date(as_of) - 7 * DAY, to_utc_date(as_of)
    )
    kpi_df = kpis.compute_daily_kpis(
        deduplicate_events(events, "day", "user_id", *required_columns(*kpis.KPIS)),
        time="day",
    )
    return kpis.build_snapshot(kpis.unpivot_metrics(kpi_df, ["day"], kpis.KPIS), as_of)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily and trailing seven-day active users, and their ratio (stickiness)."""
    counts = audience.count_active_users(
        load_events(spark, data_dir), 7
    ).withColumnRenamed("active", "active_7d")
    return counts.withColumn("stickiness", col("dau") / col("active_7d"))


def approximate_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users over the trailing 7 and 30 days."""
    return audience.estimate_active_users(load_events(spark, data_dir), (7, 30))


def channel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day and week-over-week changes in events and users per acquisition channel."""
    channel_days = load_labelled_user_days(
        spark, data_dir, ["events"], "channel"
    ).groupBy("day", "channel")
    channel_days = channel_days.agg(
        *rollup_aggs("events"), count("user_id").alias("dau")
    )
    metrics_df = kpis.unpivot_metrics(
        channel_days, ["day", "channel"], ["events", "dau"]
    )
    return kpis.compute_period_change(metrics_df, ["channel", "metric"], (1, 7))


def _load_daily_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    user_days = load_labelled_user_days(
        spark, data_dir, ["events", "revenue"], "market"
    )
    return user_days.groupBy("day", "market").agg(*rollup_aggs("events", "revenue"))


def market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily events and revenue per market, with seven-day moving averages and month-to-date totals."""
    return kpis.with_trend_metrics(
        _load_daily_market_totals(spark, data_dir), ["market"], ["events", "revenue"], 7
    )


def top_markets(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top `k` markets by revenue for each day, with their share of daily revenue."""
    top_df = kpis.get_top_segments(
        _load_daily_market_totals(spark, data_dir), "market", "revenue", k
    )
    return top_df.select("day", "place", "market", "revenue", "share")


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, users and revenue by market and local day, with area subtotals and a grand total."""
    users = read_table(spark, data_dir, "app_users")
    markets = read_table(spark, data_dir, "markets")
    user_markets = lookup_join(users, markets, ["market"], "inner")
    events = lookup_join(
        load_events(spark, data_dir),
        user_markets.select("user_id", "utc_offset_minutes"),
        ["user_id"],
    )
    local_time = timestamp_add("MINUTE", coalesce("utc_offset_minutes", lit(0)), "ts")
    user_days = aggregate_user_activity(
        events, [to_date(local_time).alias("local_day")], ["events", "revenue"]
    )
    group_cols = ["local_day", "area", "market"]
    enriched_df = with_user_labels(user_days, user_markets, "area", "market")
    rollup_df = enriched_df.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        get(
            lit(["market", "area", "total"]), grouping("area") + grouping("market")
        ).alias("tier"),
        count("user_id").alias("users"),
        *rollup_aggs("events", "revenue"),
    )
    return rollup_df.fillna("all").select(
        "local_day", "tier", "area", "market", "events", "users", "revenue"
    )


def top_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` most viewed posts for each week, with distinct viewers and click-through rate."""
    events = load_events_with_property(spark, data_dir, "post_id").filter(
        affects_measures("views", "clicks")
    )
    events = deduplicate_events(
        events, trunc_to_week("ts").alias("week"), "post_id", "user_id", "event_type"
    )
    viewer_id = when(col("event_type") == "view", col("user_id"))
    post_metrics = events.groupBy("week", "post_id").agg(
        *measure_aggs("views", "clicks", "ctr"),
        count_distinct(viewer_id).alias("reach"),
    )
    # A filter on `post_id` alone would be pushed down to the scan and parse every event a second time.
    viewed_posts = post_metrics.filter(
        when(col("post_id").isNotNull(), col("views")) > 0
    )
    top_df = top_k(viewed_posts, ["week"], [desc("views"), "post_id"], k)
    return top_df.select("week", "place", "post_id", "views", "clicks", "reach", "ctr")


def value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate daily p50, p90 and p99 of purchase amounts and view durations."""
    events = load_events(spark, data_dir).filter(
        col("event_type").isin("view", "purchase")
    )
    events = deduplicate_events(events, "day", "event_type", "value")
    return kpis.compute_approximate_percentiles(
        events, ["day", "event_type"], "value", (50, 90, 99)
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly user retention by cohort (first active week) and acquisition channel."""
    active_weeks = cohorts.get_active_periods(load_events(spark, data_dir), "week")
    active_weeks = with_user_labels(
        active_weeks, read_table(spark, data_dir, "app_users"), "channel"
    )
    column_mapping = {
        "cohort": "cohort_week",
        "offset": "week_offset",
        "active": "active_users",
    }
    return cohorts.compute_retention(active_weeks, ["channel"]).withColumnsRenamed(
        column_mapping
    )


def order_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by cohort (first order month)."""
    active_months = cohorts.get_active_periods(
        read_table(spark, data_dir, "orders"), "month", "o_custkey", "o_orderdate"
    )
    column_mapping = {
        "cohort": "cohort_month",
        "offset": "month_offset",
        "active": "active_customers",
    }
    return cohorts.compute_retention(active_months).withColumnsRenamed(column_mapping)


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative billed revenue per registered user, by signup week and acquisition channel."""
    users = read_table(spark, data_dir, "app_users").withColumn(
        "channel", or_unknown("channel")
    )
    return cohorts.compute_cohort_revenue(
        users, read_table(spark, data_dir, "billing_charges"), ["channel"]
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each step of the view, click, purchase funnel within a day of their first view."""
    return cohorts.compute_funnel(
        load_events(spark, data_dir), ("view", "click", "purchase"), DAY
    )


def revenue_by_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute weekly purchases and revenue to the screen of the buyer's last click, with a one-day lookback."""
    clicks = load_events_with_property(spark, data_dir, "screen").filter(
        affects_measures("clicks")
    )
    purchases = load_events(spark, data_dir).filter(affects_measures("purchases"))
    purchases = deduplicate_events(purchases, "user_id", "ts", "event_type", "value")
    attributed_df = attribution.attribute_last_touch(
        purchases, clicks.withColumn("screen", or_unknown("screen")), "screen"
    )
    return attributed_df.groupBy(trunc_to_week("ts").alias("week"), "screen").agg(
        *measure_aggs("purchases", "revenue")
    )


def engagement_curve(
    spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_DATE, days: int = 28
) -> DataFrame:
    """Compute the distribution of active days per user before `as_of`, to distinguish regular from casual users."""
    return audience.compute_engagement_curve(
        load_events(
            spark, data_dir, to_utc_date(as_of) - days * DAY, to_utc_date(as_of)
        )
    )


def audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly growth accounting (new, retained, returned and lost users) across feed and chat."""
    feed = read_table(spark, data_dir, "app_events").select("user_id", "ts")
    chat = read_table(spark, data_dir, "chat_messages").select(
        col("sender_id").alias("user_id"), "ts"
    )
    return audience.compute_growth_accounting(feed.unionByName(chat))


def churn_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: TimeLike = LAST_TWO_WEEKS_START,
    lookback: int = 28,
    horizon: int = 14,
) -> DataFrame:
    """Predict churn probability over the next `horizon` days for users active in the `lookback` days before `cutoff`."""
    cutoff_date = to_utc_date(cutoff)
    events = load_events(
        spark,
        data_dir,
        cutoff_date - (lookback + horizon) * DAY,
        cutoff_date + horizon * DAY,
    )
    user_days = aggregate_user_activity(
        events.filter(all_not_null("user_id")), ["day"], ["events"]
    )
    return behaviour.predict_churn(user_days, cutoff_date, lookback, horizon)


def user_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Return each user's views, clicks, purchases, active days and behavioural segment."""
    measures = ("views", "clicks", "purchases")
    user_days = aggregate_user_activity(
        load_events(spark, data_dir).filter(all_not_null("user_id")), ["day"], measures
    )
    user_features = user_days.groupBy("user_id").agg(
        *rollup_aggs(*measures), count("*").alias("active_days")
    )
    return behaviour.segment_users(user_features, [*measures, "active_days"], k)


def visit_paths(spark: SparkSession, data_dir: str, longest: int = 4) -> DataFrame:
    """Count session paths of up to `longest` actions, with the probability of each next action or exit."""
    return paths.count_action_paths(load_events(spark, data_dir), longest)


def time_to_purchase(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = MONITORING_START,
    end: TimeLike = REPORT_DATE,
) -> DataFrame:
    """Compute cumulative purchase conversion by channel and days since signup, for users registered in [start, end)."""
    users = read_table(spark, data_dir, "app_users").filter(
        in_time_range("registered_at", start, end)
    )
    signups = users.select(
        "user_id", "registered_at", or_unknown("channel").alias("channel")
    )
    purchases = load_events(spark, data_dir, start, end).filter(
        affects_measures("purchases")
    )
    return survival.compute_conversion_curve(
        survival.with_days_to_first_event(signups, purchases, "registered_at", end),
        ["channel"],
    )
