"""Tests for readers, strict CSV and JSON parsing, and table storage."""

import csv
import io
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyloom.sources import folders
from tallyloom.sources.keyed import KeyedTable
from tallyloom.sources.ledger import create_event_ledger
from tallyloom.sources.sinks import replace_partitions, write_batch
from tallyloom.sources.tables import extract, table_path
from tallyloom.sources.text import parse_lines
from tests.support import (
    assert_same_rows,
    at,
    list_parquet_files,
    create_df,
    hour,
    collect_sorted_rows,
)

SCHEMA = "id bigint, ts timestamp, value double"


def parse_and_collect(spark, file_format, schema, lines):
    lines_df = create_df(spark, "number int, raw_line string", enumerate(lines))
    return [
        row[2:]
        for row in sorted(
            collect_sorted_rows(parse_lines(lines_df, file_format, schema))
        )
    ]


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_text_formats_require_schema(spark, tmp_path, file_format):
    with pytest.raises(ValueError, match="declared schema"):
        extract(spark, str(tmp_path), file_format)


@pytest.mark.parametrize(
    ("file_format", "text"),
    [
        # The truncated last lines are synthetic test data.
        (
            "csv",
            "id,ts,value\n1,2024-03-01 00:00:00,1.5\n\n2,2024-03-02 00:00:00,\n3,20",
        ),
        (
            "json",
            '{"id":1,"ts":"2024-03-01 00:00:00","value":1.5}\n\n{"id":2,"ts":"2024-03-02 00:00:00"}\n{"id":3',
        ),
    ],
)
def test_extracts_text_files_in_full_or_by_time_range(
    spark, tmp_path, file_format, text
):
    (tmp_path / "events.txt").write_text(text)
    full_df = extract(spark, str(tmp_path), file_format, SCHEMA, ["id", "malformed"])
    assert_same_rows(full_df, [(1, False), (2, False), (None, True)])
    one_day_df = extract(
        spark,
        str(tmp_path),
        file_format,
        SCHEMA,
        ["id", "value"],
        "2024-03-01",
        "2024-03-02",
    )
    assert collect_sorted_rows(one_day_df) == [(1, 1.5)]


def test_adjacent_range_extracts_have_no_gaps_or_overlap(spark, awkward_dir):
    def extract_range(start, end):
        return collect_sorted_rows(
            extract(spark, table_path(awkward_dir, "app_events"), start=start, end=end)
        )

    combined_rows = extract_range("2024-02-19", "2024-03-01") + extract_range(
        "2024-03-01T02:00+02:00", "2024-03-18"
    )
    assert_same_rows(combined_rows, extract_range("2024-02-19", "2024-03-18"))


def test_csv_quoting_round_trip(spark):
    rng, lines, expected = random.Random(0), [], []
    for _ in range(500):
        record = [
            "".join(rng.choices('",\\ #a$1ж🙂\t', k=rng.randrange(5))) for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(record)
        lines.append(buffer.getvalue())
        expected.append((False, *(field or None for field in record)))
    assert (
        parse_and_collect(spark, "csv", "x string, y string, z string", lines)
        == expected
    )


def test_long_csv_fields_are_not_truncated(spark):
    field = 'a"' * 200_000
    quoted = '"' + field.replace('"', '""') + '"'
    lines = [f"1,{quoted}", f"1,{quoted[:-1]}"]
    assert parse_and_collect(spark, "csv", "id bigint, text string", lines) == [
        (False, 1, field),
        (True, None, None),
    ]


def test_invalid_field_becomes_null_without_affecting_other_fields(spark):
    lines = [
        "1.0,2024-02-29 23:59:59.999999,1e3",
        "9223372036854775808,2023-02-29 00:00:00,-.5",
        "-7,2024-3-1,NaN",
    ]
    assert parse_and_collect(spark, "csv", SCHEMA, lines) == [
        (False, None, at("2024-02-29 23:59:59.999999"), 1000.0),
        (False, None, None, -0.5),
        (False, -7, None, None),
    ]


def test_json_line_must_be_exactly_one_complete_object(spark):
    # The malformed lines are synthetic test data.
    malformed_lines = [
        '{"id":1} x',
        '{"id":1}}',
        '{"id":1},2',
        '{"id":1},0]',
        '{"id":1,}',
        "{'id':1}",
        '{"id":NaN}',
        "[]",
        " ",
    ]
    assert parse_and_collect(spark, "json", "id bigint", malformed_lines) == [
        (True, None)
    ] * len(malformed_lines)
    valid_lines = [
        ' {"id":1}\t',
        '{"id":1,"id":2}',
        '{"id":"1"}',
        '{"id":1.0}',
        '{"ID":1,"x":{"id":1}}',
        '{"i\\u0064":3}',
    ]
    assert parse_and_collect(spark, "json", "id bigint", valid_lines) == [
        (False, value) for value in (1, 2, None, None, None, 3)
    ]


def test_replace_partitions_overwrites_only_partitions_in_input(spark, tmp_path):
    replace_partitions(
        create_df(spark, "part int, x int", [(1, 10), (2, 20), (2, 21)]),
        str(tmp_path),
        "part",
    )
    untouched_files = {
        path for path in list_parquet_files(tmp_path) if path.startswith("part=1/")
    }
    for _ in range(2):
        stored_df = replace_partitions(
            create_df(spark, "part int, x int", [(2, 22), (3, 30)]),
            str(tmp_path),
            "part",
        )
    assert collect_sorted_rows(stored_df) == [(1, 10), (2, 22), (3, 30)]
    assert untouched_files < list_parquet_files(tmp_path)


def test_write_batch_is_idempotent(spark, tmp_path):
    for batch_id, rows in [(0, [(10,)]), (1, [(20,), (21,)]), (1, [(20,), (21,)])]:
        write_batch(create_df(spark, "x int", rows), str(tmp_path), batch_id)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (10, 0),
        (20, 1),
        (21, 1),
    ]


def create_counter_table(spark, path, max_layers=4):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return KeyedTable(
        spark,
        str(path),
        "id bigint, n bigint",
        ["id"],
        sum_by_id,
        max_layers=max_layers,
    )


def create_increments_df(spark, num_rows):
    return spark.range(num_rows).withColumn("n", lit(1))


def test_merge_writes_only_incoming_rows(spark, tmp_path):
    table = create_counter_table(spark, tmp_path)
    table.merge(create_increments_df(spark, 8000))
    files_before = list_parquet_files(tmp_path)
    table.merge(create_increments_df(spark, 40))
    assert (
        spark.read.parquet(
            *(
                str(tmp_path / name)
                for name in list_parquet_files(tmp_path) - files_before
            )
        ).count()
        == 40
    )
    assert_same_rows(table.read(), [(key, 1 + (key < 40)) for key in range(8000)])
    assert table.unused_versions() == []


def test_merge_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    table = create_counter_table(spark, tmp_path)
    table.merge(create_increments_df(spark, 3), 0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders, "publish_text", lambda *_: 1 / 0)
        table.merge(create_increments_df(spark, 3), 1)
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 1), (2, 1)]
    for _ in range(2):
        table.merge(create_increments_df(spark, 3), 1)
    assert collect_sorted_rows(table.read()) == [(0, 2), (1, 2), (2, 2)]
    assert table.last_batch() == 1
    assert table.unused_versions() == [f"{tmp_path}/table_version=000000002"]


def test_compaction_bounds_storage_without_rewriting_base_layer(spark, tmp_path):
    table = create_counter_table(spark, tmp_path, max_layers=2)
    table.merge(create_increments_df(spark, 8000))
    base_files = list_parquet_files(tmp_path)
    for _ in range(7):
        table.merge(create_increments_df(spark, 2))
        assert len(list(tmp_path.iterdir())) <= 4
    assert base_files < list_parquet_files(tmp_path)
    assert_same_rows(table.read(), [(key, 1 + 7 * (key < 2)) for key in range(8000)])


def test_layers_from_previous_run_are_compacted_but_not_deleted(spark, tmp_path):
    create_counter_table(spark, tmp_path).merge(create_increments_df(spark, 2))
    previous_files = list_parquet_files(tmp_path)
    table = create_counter_table(spark, tmp_path, max_layers=1)
    for _ in range(2):
        table.merge(create_increments_df(spark, 3))
    assert collect_sorted_rows(table.read()) == [(0, 3), (1, 3), (2, 2)]
    assert previous_files < list_parquet_files(tmp_path)
    assert f"{tmp_path}/table_version=000000001" in table.unused_versions()


def test_ledger_deduplicates_across_batches_and_is_idempotent_on_replay(
    spark, tmp_path
):
    def add_batch(event_ids, batch_id):
        batch_df = create_df(
            spark,
            "event_id bigint, received_at timestamp",
            [(n, hour(20 * n)) for n in event_ids],
        )
        return [
            row[0]
            for row in collect_sorted_rows(
                create_event_ledger(spark, str(tmp_path)).add(batch_df, batch_id)
            )
        ]

    assert add_batch([1, 1, 2], 0) == [1, 2]
    assert add_batch([0, 2, 3], 1) == add_batch([0, 2, 3], 1) == [0, 3]


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folders.publish_text(spark, str(tmp_path / "note"), "première")
    with pytest.raises(FileExistsError):
        folders.publish_text(spark, str(tmp_path / "note"), "second")
    assert folders.read_text(spark, str(tmp_path / "note")) == "première"


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = folders.new_work_dir(spark, "job")
    second_dir = folders.new_work_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
