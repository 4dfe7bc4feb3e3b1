"""Tests for tables, CSV files, landing files and the scratch directory."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.rows import at, day, frame, quote, parse_utc
from tickloom.schemas import INT, MT4_MARKS, MT4_TRADES, TEXT, columns
from tickloom.session import run_in_parallel
from tickloom.sources import landing, scratch
from tickloom.sources import table as table_module
from tickloom.sources.csv_files import find_latest_export, export_csv, read_csv
from tickloom.sources.files import Location
from tickloom.sources.table import Table

KEY_VALUE_SCHEMA = columns(key=INT, value=TEXT)


def test_table_ignores_uncommitted_writes_and_duplicate_labels(spark, tmp_path):
    table = Table(Location(spark, str(tmp_path)), KEY_VALUE_SCHEMA)
    initial_df = table.read()
    for rows, label in [
        ([(1, "a")], "x.y/z"),
        ([(2, "b")], "x.y/z"),
        ([], ""),
        ([(3, "c")], ""),
    ]:
        table.append(frame(spark, rows, KEY_VALUE_SCHEMA), label)
    with pytest.raises(ValueError, match="expected 2 rows, got 1"):
        table.replace(frame(spark, [(4, "d")], KEY_VALUE_SCHEMA), expected_rows=2)
    assert initial_df.isEmpty() and initial_df.dtypes == table.read().dtypes
    assert_rows_equal(table.read(), [(1, "a"), (3, "c")])
    assert len(table.unused_folders()) == 1


def test_upserts_keep_latest_row_per_key_and_auto_compact(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "MERGE_COMMITS", 3)
    monkeypatch.setattr(table_module, "MERGE_GROWTH", 1)
    table = Table(Location(spark, str(tmp_path)), KEY_VALUE_SCHEMA, key=("key",))
    table.register("merging.pairs")
    assert spark.table("merging.pairs").isEmpty()
    table.append(
        frame(spark, [(1, "x"), (1, "y"), (3, "z"), (3, "z")], KEY_VALUE_SCHEMA)
    )
    for rows in ([(1, "a"), (None, "a")], [(2, "b")], [(None, "c")], [(1, None)]):
        table.upsert(frame(spark, rows, KEY_VALUE_SCHEMA))
    for current_df in (table.read(), spark.table("merging.pairs")):
        assert_rows_equal(
            current_df, [(1, None), (2, "b"), (None, "c"), (3, "z"), (3, "z")]
        )
    assert len(table.commits()) == 3


def test_compaction_bounds_file_count_and_preserves_incremental_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MERGE_COMMITS", 5)
    table = Table(Location(spark, str(tmp_path)), KEY_VALUE_SCHEMA)
    for batch_id in range(40):
        table.append(
            frame(spark, [(batch_id, "x")], KEY_VALUE_SCHEMA).coalesce(1),
            f"stream-{batch_id}",
        )
        assert len(table.read().inputFiles()) <= 12
        if batch_id == 30:
            resume_commit_id = table.commits()[-1].id
    assert_rows_equal(table.read(), [(batch_id, "x") for batch_id in range(40)])
    table.compact()
    assert_rows_equal(
        table.read_since(resume_commit_id),
        [(batch_id, "x") for batch_id in range(31, 40)],
    )
    assert table.has_label("stream-39") and len(table.manifest().last_labelled) == 1


def test_catalog_entry_reflects_every_write_to_partitioned_table(spark, tmp_path):
    def open_table() -> Table:
        return Table(
            Location(spark, str(tmp_path)), KEY_VALUE_SCHEMA, partition_by="key"
        )

    open_table().append(frame(spark, [(1, "a"), (2, "b")], KEY_VALUE_SCHEMA))
    open_table().register("following.pairs")
    open_table().append(frame(spark, [(1, "c")], KEY_VALUE_SCHEMA))
    assert_rows_equal(
        spark.table("following.pairs").filter("key = 1"), [(1, "a"), (1, "c")]
    )
    open_table().replace(frame(spark, [(3, "d")], KEY_VALUE_SCHEMA))
    assert_rows_equal(spark.newSession().table("following.pairs"), [(3, "d")])


def test_partitions_are_sorted_and_pruned(spark, tmp_path):
    table = Table(
        Location(spark, str(tmp_path)),
        KEY_VALUE_SCHEMA,
        partition_by="key",
        sort_by=("value",),
    )
    for _ in range(2):
        table.append(
            spark.range(300).selectExpr(
                "int(id % 3) AS key", "md5(string(id)) AS value"
            )
        )
    files = list(tmp_path.glob("commit=*/key=*/*.parquet"))
    assert len(files) == 6
    for file in files:
        values = pq.ParquetFile(file).read()["value"].to_pylist()
        assert values == sorted(values)
        if file.parent.name != "key=1":
            file.write_bytes(b"made unreadable for the test")
    assert table.read().filter("key = 1").count() == 200


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text("ab ,\"'\\#\n\r\té😀") | st.text(), min_size=30, max_size=60
    )
)
def test_csv_export_round_trips_arbitrary_text(spark, texts):
    rows = [(text, number, text) for number, text in enumerate(texts)]
    df = frame(spark, rows, "first string, number int, last string")
    export_dir = export_csv(df, scratch.new_scratch_path(spark, "export"), "texts")
    assert_rows_equal(read_csv(spark, export_dir, df.schema, multi_line=True), rows)


def test_csv_export_formats_timestamps_in_local_time_zone(spark, tmp_path):
    rows = [
        (parse_utc("2024-06-16T03:02:28"), day("2024-05-31"), at(0.5), 'a "b"', 1e-7)
    ]
    df = frame(spark, rows, "a timestamp, b date, c timestamp_ntz, d string, e double")
    export_dir = export_csv(df, str(tmp_path), "times")
    lines = [
        line
        for part_file in Path(export_dir).glob("*.csv")
        for line in part_file.read_text().splitlines()
    ]
    assert set(lines) == {
        "a,b,c,d,e",
        "2024-06-16 06:02:28.000 +0300,2024-05-31 00:00:00,2024-03-10 02:00:00.500000,"
        '"a ""b""",1.0E-7',
    }
    assert_rows_equal(read_csv(spark, export_dir, df.schema), rows)


def test_typed_csv_is_read_by_position_and_fails_fast(spark, tmp_path):
    (tmp_path / "good.csv").write_text(
        'a,b,c,d,e,f\n1,,2024-03-10 02:00:00,2024-03-10 02:00:01.25,"",0\n2,7,,,,\n'
    )
    (tmp_path / "bad.csv").write_text("a,b\nnot a number,1\n")
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "good.csv"), MT4_TRADES),
        [(1, None, at(0), at(1.25), "", 0), (2, 7, None, None, None, None)],
    )
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "bad.csv"), MT4_MARKS).collect()


def test_latest_export_is_readable_after_failure_between_renames(spark, tmp_path):
    def fail_second_rename(
        source: Location, target: Location, original_move=Location.move_to
    ):
        if "_drafts" in source.path:
            raise InterruptedError
        original_move(source, target)

    export_csv(spark.range(1), str(tmp_path), "ids")
    with mock.patch.object(Location, "move_to", fail_second_rename):
        with pytest.raises(InterruptedError):
            export_csv(spark.range(2), str(tmp_path), "ids")
    assert (
        spark.read.csv(
            find_latest_export(spark, str(tmp_path), "ids"), header=True
        ).count()
        == 2
    )
    assert export_csv(spark.range(3), str(tmp_path), "ids") == str(tmp_path / "ids")


def test_landing_source_reads_json_records_and_raw_response_bodies(spark, tmp_path):
    def write_and_read(file_name: str, text: str, file_format: str):
        (tmp_path / file_format).mkdir()
        (tmp_path / file_format / file_name).write_text(text)
        df = landing.Landing(
            spark, str(tmp_path / file_format), format=file_format
        ).read()
        return collect_sorted_rows(
            df.filter("fetched_at IS NOT NULL").drop("fetched_at")
        )

    body = quote("2024-06-15T09:00", 1)[3]
    record = (
        '{"fetched_at": "2024-06-15T09:00:00Z", "asset": "BTC", "http_status": 503}'
    )
    assert write_and_read("polls.json", record, "json") == [("BTC", 503, None)]
    assert (
        write_and_read("BTC_1.json", f"{body}\n{body}", landing.BODY_LINES)
        == [("BTC", 200, body)] * 2
    )
    assert write_and_read("ETH_1.json", "{\n}", landing.BODY_FILES) == [
        ("ETH", 200, "{\n}")
    ]


def test_scratch_scope_cleans_up_only_its_own_tables(spark, tmp_path, configure):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({scratch.CHECKPOINT_DIR_KEY: str(tmp_path)})
    existing_df = scratch.materialize(spark.range(3), "earlier")
    with scratch.scratch_scope():
        run_in_parallel(
            spark, lambda name: scratch.materialize(existing_df, name), ["a", "b"]
        )
        assert len(list(tmp_path.glob("*/*"))) == 3
    assert [table_dir.name.split("-")[0] for table_dir in tmp_path.glob("*/*")] == [
        "earlier"
    ]
    assert existing_df.count() == 3


def test_scratch_tables_use_session_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert scratch.new_scratch_path(mock_spark, "links").startswith(
        "hdfs:///shared/tickloom-"
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_spark, "links")
