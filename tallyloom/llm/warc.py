"""Write pages to WARC archives, read archives, and assemble their records into captures."""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    map_entries,
    map_from_entries,
    md5,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyloom.llm.batches import CHUNK_BYTES, Batches, iter_chunks, materialize
from tallyloom.llm.columns import or_empty
from tallyloom.llm.warc_format import (
    BLANK_LINE,
    Fields,
    format_fields,
    gzip_record,
    parse_fields,
    read_records,
)
from tallyloom.operators.joins import join_group_summary
from tallyloom.sources.folders import exists, qualify_path
from tallyloom.sources.reuse import repartition_by_keys

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 256 * 2**20

RECORD_SCHEMA = (
    "record_id string, record_type string, url string, date string, concurrent_to array<string>, refers_to string, "
    "archive string, http_head string, fields map<string, string>, payload_bytes bigint, payload_digest string, "
    "payload binary"
)

_CAPTURE_TYPES = ("response", "revisit", "resource")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PATTERN = re.compile(r"(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?([^/?#]*))?([^#]*)")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) as .warc.gz files in a new directory and return each file's `path`.

    Each page produces a response record, plus request and metadata records linked by WARC-Concurrent-To. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID is the response and the
    rest become revisit records. Executors write to any Arrow-supported file system and rename each file on completion.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and null IDs sort last. Fully duplicate rows
    are written as repeats of one capture, with the same record IDs. Empty input produces no files.
    """
    spark = pages.sparkSession
    if exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} already exists")
    output_uri = qualify_path(spark, output_dir)
    payload = or_empty("html").cast("binary")
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    captures = captures.withColumn(
        "key", md5(to_json(struct("page_id", "url", "digest")))
    )
    by_digest = captures.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    original = F.min(
        struct(col("page_id").isNull().alias("unnamed"), "page_id", "key", "url")
    ).alias("original")
    duplicate_payloads = (
        by_digest.agg(original, F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )

    def write_partition(batches: Batches) -> Batches:
        transactions = (
            _serialize_transaction(row, date)
            for chunk in iter_chunks(batches, "payload")
            for row in chunk.to_pylist()
        )
        for path in _write_files(transactions, output_uri, archive_bytes):
            yield pa.record_batch({"path": [path]})

    return materialize(
        join_group_summary(captures, duplicate_payloads, ["digest"], "left").mapInArrow(
            write_partition, "path string"
        )
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the `path` of each .warc and .warc.gz file in a directory."""
    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select(col("_metadata.file_path").alias("path"))


def read_archives(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the files in the `path` column into one `RECORD_SCHEMA` row per record. Files are streamed and can be any size.

    `payload_bytes` and the SHA-256 `payload_digest` are computed from the bytes read, even if `with_payloads` is False.
    A corrupt file or a payload that does not match its declared SHA-256 fails the job with the file path in the error.
    """
    record_type = to_arrow_type(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for *row, payload in _read_file(path):
                rows.append((*row, payload if with_payloads else None))
                buffered_bytes += len(payload) + 512
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, record_type))
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, record_type))

    return repartition_by_keys(archives.select("path"), "path").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or resource record: `capture_id`, `url`, `response`, `request`, `metadata`.

    Crawlers link a transaction's records by WARC-Concurrent-To in either direction, and some attach the metadata
    to the request. All of these links are resolved across files. `metadata` is an array sorted by record ID.
    `request` is the request with the lowest ID, or null if there is none. Records not linked to a capture are dropped.
    """
    records = materialize(records)
    is_capture = col("record_type").isin(*_CAPTURE_TYPES)
    is_request = col("record_type") == "request"
    linked_ids = explode(array_append("concurrent_to", col("record_id"))).alias(
        "mention"
    )
    capture_links = records.where(is_capture).select(
        linked_ids, col("record_id").alias("capture_id")
    )
    request_links = records.where(is_request).select(
        "record_id", explode("concurrent_to")
    )
    capture_lookup = capture_links.union(request_links).distinct()

    record_struct = struct(
        "record_id",
        "date",
        "http_head",
        map_entries("fields").alias("fields"),
        "payload",
    )
    related_records = records.where(is_request | (col("record_type") == "metadata"))
    related_records = related_records.select(
        linked_ids, is_request.alias("is_request"), record_struct.alias("record")
    )
    related_by_capture = (
        related_records.join(capture_lookup, "mention")
        .select("capture_id", "is_request", "record")
        .distinct()
    )
    related_by_capture = related_by_capture.groupBy("capture_id").agg(
        F.min(when(col("is_request"), col("record")))
        .dropFields("fields")
        .alias("request"),
        sort_array(collect_list(when(~col("is_request"), col("record")))).alias(
            "metadata"
        ),
    )

    def to_metadata(record: Column) -> Column:
        return record.withField("fields", map_from_entries(record.fields)).dropFields(
            "http_head"
        )

    response_cols = (
        "record_type",
        "refers_to",
        "archive",
        "http_head",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    captures = records.where(is_capture).select(
        "record_id", "url", "date", struct(*response_cols).alias("response")
    )
    captures = captures.withColumnRenamed("record_id", "capture_id").join(
        related_by_capture, "capture_id", "left"
    )
    return captures.withColumn(
        "metadata", coalesce(transform("metadata", to_metadata), array())
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an `original` column with the capture each revisit refers to. It is null for non-revisits and unmatched rows."""
    captures = materialize(captures)
    with_original_id = captures.withColumn("original_id", col("response.refers_to"))
    originals = captures.select(
        col("capture_id").alias("original_id"), struct("*").alias("original")
    )
    originals = originals.join(
        with_original_id.select("original_id").distinct(), "original_id", "left_semi"
    )
    return join_group_summary(
        with_original_id,
        originals.dropDuplicates(["original_id"]),
        ["original_id"],
        "left",
    ).drop("original_id")


def _make_record_id(key: str, kind: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, key + kind).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters, which would otherwise break the header line."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _serialize_transaction(page: dict, date: str) -> bytes:
    """Serialize a page as its response (or revisit), request and metadata records."""
    key = page["key"]
    url = _encode_target_uri(page["url"])
    payload = page["payload"]
    original = page["original"]
    capture_id, (host, path) = (
        _make_record_id(key, "capture"),
        _URL_PATTERN.match(url).groups(),
    )

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_headers: dict[str, str],
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url,
        }
        return gzip_record(
            headers | extra_headers | {"Content-Type": content_type}, block
        )

    def build_concurrent_record(
        record_type: str, content_type: str, block: bytes
    ) -> bytes:
        return build_record(
            record_type,
            _make_record_id(key, record_type),
            content_type,
            block,
            {"WARC-Concurrent-To": capture_id},
        )

    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    record_type, extra_headers = "response", {
        "WARC-Payload-Digest": f"sha256:{page['digest']}"
    }
    if original and original["key"] != key:
        record_type, payload = "revisit", b""
        extra_headers["WARC-Profile"] = _REVISIT_PROFILE
        extra_headers["WARC-Refers-To"] = _make_record_id(original["key"], "capture")
        extra_headers["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
    request = f"GET {path or '/'} HTTP/1.1\r\nHost: {host or ''}".encode() + BLANK_LINE
    return (
        build_record(
            record_type,
            capture_id,
            "application/http; msgtype=response",
            http_head + BLANK_LINE + payload,
            extra_headers,
        )
        + build_concurrent_record(
            "request", "application/http; msgtype=request", request
        )
        + build_concurrent_record(
            "metadata",
            "application/warc-fields",
            format_fields({"page-id": page["page_id"]}),
        )
    )


def _write_files(
    transactions: Iterator[bytes], output_uri: str, archive_bytes: int
) -> Iterator[str]:
    """Write archives named by partition ID and file index, so a retried task overwrites its failed attempt's output."""
    file_system, root = FileSystem.from_uri(output_uri)
    for file_index, first_transaction in zip(count(), transactions):
        file_system.create_dir(root)
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        file_name = f"{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        with file_system.open_output_stream(temp_path, buffer_size=2**20) as stream:
            for transaction in chain([first_transaction], transactions):
                stream.write(transaction)
                if stream.tell() >= archive_bytes:
                    break
        file_system.move(temp_path, f"{root}/{file_name}")
        yield f"{output_uri}/{file_name}"


def _read_file(path: str) -> Iterator[tuple]:
    file_system, fs_path = FileSystem.from_uri(path)
    try:
        with file_system.open_input_stream(fs_path) as stream:
            for headers, block in read_records(io.BufferedReader(stream, 2**20)):
                yield _record_to_row(headers, block, path)
    except (OSError, ValueError) as error:
        raise ValueError(f"cannot read {path}: {error}") from error


def _record_to_row(headers: Fields, block: bytes, path: str) -> tuple:
    get_header = {name: values[0] for name, values in headers.items()}.get
    content_type = get_header("content-type", "").lower()
    http_head = None
    fields = None
    payload = block
    if content_type.startswith("application/http"):
        head, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http_head = head.decode(errors="replace")
        payload = b"".join(body)
    elif content_type.startswith("application/warc-fields"):
        fields = [
            (name, "\n".join(values)) for name, values in parse_fields(block).items()
        ]
    digest = hashlib.sha256(payload).hexdigest()
    declared_digest = get_header("warc-payload-digest", "").lower()
    is_complete_response = get_header("warc-type") == "response" and not get_header(
        "warc-truncated"
    )
    if (
        is_complete_response
        and re.fullmatch("sha256:[0-9a-f]{64}", declared_digest)
        and not declared_digest.endswith(digest)
    ):
        raise ValueError(
            f"the payload of {get_header('warc-record-id')} does not match its digest"
        )
    header_values = map(
        get_header, ("warc-record-id", "warc-type", "warc-target-uri", "warc-date")
    )
    links = headers["warc-concurrent-to"], get_header("warc-refers-to")
    return (
        *header_values,
        *links,
        path,
        http_head,
        fields,
        len(payload),
        digest,
        payload,
    )
