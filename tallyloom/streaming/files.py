"""Streaming file sources, table sinks and query execution."""

import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyloom.session import configure_session, enable_rocksdb_state_store
from tallyloom.sources.folders import exists, is_file, publish_text
from tallyloom.sources.schemas import TABLE_SCHEMAS, Schema
from tallyloom.sources.tables import read_parquet, table_path

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming job. Neither setting affects its result.

    `files_per_batch` limits the number of files per micro-batch. If `poll_seconds` is set, the job polls for
    new files at that interval until stopped; otherwise it processes all available files and exits.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class StreamSink:
    """A configured stream writer, not yet started, and the `name` of its output under `output_dir`."""

    spark: SparkSession
    writer: DataStreamWriter
    output_dir: str
    name: str


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, trigger_config: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first. `path` may also be a single file."""
    if is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    # The default maxFileAge would silently skip a file that arrives a week after it was written.
    reader = (
        enable_rocksdb_state_store(configure_session(spark))
        .readStream.schema(schema)
        .option("maxFileAge", "36500d")
    )
    if trigger_config.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table: str,
    trigger_config: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream an input table using its schema from `TABLE_SCHEMAS`."""
    return stream_parquet(
        spark, table_path(input_dir, table), TABLE_SCHEMAS[table], trigger_config
    )


def create_table_sink(stream: DataFrame, output_dir: str, name: str) -> StreamSink:
    """Create a sink that appends to the table `name`. The file sink's commit log ensures exactly-once writes."""
    writer = stream.writeStream.format("parquet").option("path", f"{output_dir}/{name}")
    return StreamSink(stream.sparkSession, writer, output_dir, name)


def create_foreach_batch_sink(
    stream: DataFrame,
    output_dir: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamSink:
    """Create a sink that passes each micro-batch and its ID to `process_batch`. A restart may replay the last batch."""
    return StreamSink(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_batch),
        output_dir,
        name,
    )


def run_writers(sinks: Iterable[StreamSink], trigger_config: Pace) -> None:
    """Run each sink's query to completion in order or, when polling, run all concurrently until one stops or fails."""
    is_polling = trigger_config.poll_seconds is not None
    trigger_kwargs = (
        {"processingTime": f"{trigger_config.poll_seconds} seconds"}
        if is_polling
        else {"availableNow": True}
    )
    running_queries: list[_RunningQuery] = []
    try:
        for sink in sinks:
            writer = sink.writer.option(
                "checkpointLocation", f"{sink.output_dir}/_checkpoints/{sink.name}"
            )
            running_queries.append(
                _RunningQuery(sink, writer.trigger(**trigger_kwargs).start())
            )
            while not is_polling and not running_queries[-1].has_ended():
                continue
        while running_queries and not any(
            running_query.has_ended() for running_query in running_queries
        ):
            continue
    finally:
        for running_query in running_queries:
            running_query.query.stop()
        for running_query in running_queries:
            running_query.report_late_rows()


@dataclass
class _RunningQuery:
    output: StreamSink
    query: StreamingQuery
    last_reported: int = -1

    def has_ended(self) -> bool:
        """Report late rows, then wait up to one second and return whether the query has terminated."""
        self.report_late_rows()
        return self.query.awaitTermination(timeout=1)

    def report_late_rows(self) -> None:
        """Log a warning for each micro-batch with rows dropped by the watermark, and write the count to `late_rows`."""
        spark, name = self.output.spark, self.output.name
        for progress in self.query.recentProgress:
            batch_id = progress.batchId
            num_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if num_dropped and batch_id > self.last_reported:
                self.last_reported = batch_id
                _LOG.warning(
                    "%s: batch %d left out %d rows that came too late",
                    name,
                    batch_id,
                    num_dropped,
                )
                if not exists(
                    spark,
                    path := f"{self.output.output_dir}/late_rows/{name}-{batch_id}.json",
                ):
                    publish_text(
                        spark,
                        path,
                        json.dumps(
                            {"stream": name, "batch": batch_id, "rows": num_dropped}
                        ),
                    )


def run_stream_to_table(
    stream: DataFrame, output_dir: str, name: str, trigger_config: Pace
) -> DataFrame:
    """Append a stream to the table `name`, then read back the full table."""
    run_writers([create_table_sink(stream, output_dir, name)], trigger_config)
    return read_parquet(stream.sparkSession, f"{output_dir}/{name}", stream.schema)
