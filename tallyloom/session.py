"""SparkSession setup and the configuration that results depend on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # All day, week and hour boundaries are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key instead of failing to parse the object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Merge streaming events into sessions before the shuffle to limit skew from very active users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the default INT96 encoding, this one has the statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_PROVIDER_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Applied when switching to RocksDB, unless already set on the session.
_ROCKSDB_DEFAULTS = {
    # Row tracking costs a lookup before every write and delete. When disabled, progress reports show `numRowsTotal` as 0.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition of each stateful operator preallocates 4 MB of local disk, regardless of state size.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session. Called by every reader in the library."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def enable_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Replace the default streaming state store, which keeps state on the executor heap, with RocksDB."""
    if (
        spark.conf.get(f"{_STATE_STORE_PREFIX}.providerClass")
        == f"{_STATE_PROVIDER_PACKAGE}.HDFSBackedStateStoreProvider"
    ):
        spark.conf.set(
            f"{_STATE_STORE_PREFIX}.providerClass",
            f"{_STATE_PROVIDER_PACKAGE}.RocksDBStateStoreProvider",
        )
        spark.conf.set(
            f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled", "true"
        )
        for key, value in _ROCKSDB_DEFAULTS.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


def build_session(
    app_name: str = "tallyloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`.

    Local sessions default to one shuffle partition per core.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    spark = configure_session(builder.getOrCreate())
    if is_local(spark) and not spark.sparkContext.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"
