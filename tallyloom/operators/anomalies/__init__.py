"""Anomaly detection and alerting for monitoring time series.

A series is keyed by `metric` and `segment` and has one `value` per `bucket`. Points are deduplicated before
any grouping by series, so series length depends on the time range rather than on traffic volume. Data grows
through additional series, which are distributed across all tasks.
"""
