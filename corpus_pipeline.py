"""Build training shards from raw documents: filter, deduplicate, decontaminate, redact and mix.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All stages except the last
preserve the input columns, regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tallyloom.llm import decontamination, jaccard_join, mixing, quality, secret_scan
from tallyloom.llm.queries import SOURCE_WEIGHTS
from tallyloom.llm.tables import read_benchmark, read_documents
from tallyloom.session import build_session
from tallyloom.sources.folders import new_work_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a blocked source."""
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item's 10-gram, or a whole shorter item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, decontamination.build_benchmark_ngrams(read_benchmark(spark, sf_dir))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. No rows are dropped, and null texts are unchanged."""
    redacted_df = secret_scan.redact_secrets(
        docs,
        secret_scan.fit_randomness_model(secret_scan.generate_training_samples(docs)),
    )
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack words into blocks, one row per block, and mix sources by weight. Texts without words are skipped."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).blocks(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages, writing each stage's output under `output_dir` or, by default, a new shared work directory."""
    base_dir = output_dir or new_work_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.input_dir, arguments.output_dir)
