"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.reuse import repartition_small_scan
from tallyloom.sources.tables import read_parquet, table_path

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PAGES = "page_id bigint, url string, html string"
BENCHMARK = "item_id bigint, text string"
LABELS = "doc_id bigint, quality int, toxic int"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plain-text documents."""
    return repartition_small_scan(
        read_parquet(spark, table_path(data_dir, "documents"), DOCUMENTS)
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return repartition_small_scan(
        read_parquet(spark, table_path(data_dir, "pages"), PAGES)
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must not leak into training data."""
    return read_parquet(spark, table_path(data_dir, "benchmark"), BENCHMARK)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary quality and toxicity labels, which cover a subset of the documents."""
    return read_parquet(spark, table_path(data_dir, "labels"), LABELS)
