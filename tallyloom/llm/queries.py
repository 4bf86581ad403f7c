"""Queries that run the operators on the corpus tables with production settings. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    substring_index,
    transform,
)

from tallyloom.llm import (
    decontamination,
    html_text,
    jaccard_join,
    language_model,
    licenses,
    mixing,
    quality,
    secret_scan,
    toxicity,
    warc,
)
from tallyloom.llm.shingles import SimilarityConfig
from tallyloom.llm.tables import read_benchmark, read_documents, read_labels, read_pages
from tallyloom.sources.folders import new_work_dir

SOURCE_WEIGHTS = (5, 2, 1)
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, min_percent=90)
TOXICITY_THRESHOLD = 0.7


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license, if any, and all license matches as `license:start:end`."""
    spans = transform(
        "matches", lambda match: concat_ws(":", match.license, match.start, match.end)
    )
    return licenses.find_licenses(
        read_documents(spark, data_dir), keep=["doc_id"]
    ).select(
        "doc_id",
        "license",
        "dice",
        size("matches").cast("bigint").alias("n_matches"),
        array_join(spans, ",").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files to the shared directory, then read them back and return the captures."""

    def get_page_id(metadata_col: str) -> Column:
        return get(metadata_col, 0).fields["page-id"].cast("bigint")

    def resolve_payload_field(name: str) -> Column:
        return coalesce(f"original.response.{name}", f"response.{name}").alias(name)

    archives = warc.write_archives(
        read_pages(spark, data_dir), new_work_dir(spark, "warc")
    )
    captures = warc.assemble_captures(warc.read_archives(archives, with_payloads=False))
    return warc.resolve_revisits(captures).select(
        get_page_id("metadata").alias("page_id"),
        resolve_payload_field("payload_bytes"),
        resolve_payload_field("payload_digest"),
        "response.record_type",
        get_page_id("original.metadata").alias("refers_to"),
        "url",
        substring_index("request.http_head", "\r\n", 1).alias("request_line"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts by kind and a digest of the regex match spans."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    documents = read_documents(spark, data_dir)
    model = secret_scan.fit_randomness_model(
        secret_scan.generate_training_samples(documents)
    )
    return secret_scan.find_secrets(documents, model, keep=["doc_id"]).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("secrets", lambda secret: secret.kind != "random")),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and spans of each document's words that fall in a 10-gram shared with a benchmark item."""
    ngrams = decontamination.build_benchmark_ngrams(read_benchmark(spark, data_dir))
    return decontamination.find_contamination(
        read_documents(spark, data_dir), ngrams, keep=["doc_id"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        array_join(
            transform("spans", lambda span: concat_ws(":", span.start, span.end)), ","
        ).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes both the document and host filters."""
    return quality.evaluate_quality(
        read_documents(spark, data_dir), keep=["doc_id"]
    ).select(
        "doc_id",
        *quality.SIGNAL_COLUMNS,
        arrays_overlap("failed_rules", lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    texts = html_text.extract_text(read_pages(spark, data_dir), keep=["page_id", "url"])
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def close_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 90% Jaccard similarity on three-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the same size as the corpus."""
    documents = read_documents(spark, data_dir)
    return mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the `held_out` fold (1 of 3)."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = toxicity.fit_toxicity(
        documents, read_labels(spark, data_dir).filter(~held_out)
    )
    return toxicity.score_toxicity(documents, model, keep=["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability and perplexity with a model trained without the `held_out` fold (1 of 10)."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=10)
    model = language_model.fit_language_model(documents.filter(~held_out))
    return language_model.score_texts(documents, model, keep=["doc_id"]).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
