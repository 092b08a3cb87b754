"""Tests for ingesting raw CSV uploads. All file contents are synthetic."""

import gzip

import pytest

from tests.support import (
    make_input_df,
    get_query_plan,
    collect_sorted_rows,
    write_tables,
)
from tillstar.plans.ingest import ingest_any_layout, ingest_standard
from tillstar.quality.files import check_files
from tillstar.registry import all_jobs
from tillstar.schema import STANDARD_HEADER
from tillstar.sources import replay
from tillstar.sources.exports import open_exports, read_lines
from tillstar.sources.sinks import scratch_database

HEADER = ",".join(STANDARD_HEADER)


@pytest.fixture
def table(spark):
    return f"{scratch_database(spark)}.raw_sales"


def make_export_lines_df(spark, file_name: str, lines: list[str]):
    rows = (
        {"file_name": file_name, "line_no": n, "line_text": t}
        for n, t in enumerate(lines, 1)
    )
    return make_input_df(spark, "export_lines", *rows)


def test_files_with_nonstandard_header_are_skipped_and_reported(
    spark, tmp_path, table, caplog, any_size
):
    (tmp_path / "upper.csv").write_text(f'{HEADER.upper()}\n007,,"a, ""b"""\n\n  \n')
    (tmp_path / "turned.csv").write_text("status,order_id\nlost,2\n")
    for _ in range(2):
        raw_df = ingest_standard(spark, str(tmp_path), table)
    assert collect_sorted_rows(raw_df, "order_id", "order_date", "status") == [
        ("007", None, 'a, "b"')
    ]
    assert collect_sorted_rows(spark.table(f"{table}_set_aside")) == [
        ("turned.csv", "status,order_id")
    ]
    assert "files set aside for their header: 1" in caplog.text


def test_ingest_handles_crlf_bom_and_gzip(spark, tmp_path, table):
    (tmp_path / "windows.csv").write_bytes(f"\ufeff{HEADER}\r\n1\r\n".encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(f"{HEADER}\n2\n".encode()))
    assert collect_sorted_rows(
        ingest_standard(spark, str(tmp_path), table), "order_id"
    ) == [("1",), ("2",)]


def test_ingest_drops_only_first_line_of_multi_split_file(spark, tmp_path, table):
    lines = [*map(str, range(3000)), HEADER, *map(str, range(500))]
    (tmp_path / "long.csv").write_text("\n".join([HEADER, *lines]))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    raw_df = ingest_standard(small_split_session, str(tmp_path / "long.csv"), table)
    assert collect_sorted_rows(raw_df, "order_id") == sorted(
        (line.split(",")[0],) for line in lines
    )


def test_lines_are_numbered_across_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text("\n".join(map(str, range(1, 3000))))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    with open_exports(read_lines(small_split_session, str(tmp_path))) as exports:
        numbered_lines = collect_sorted_rows(exports.numbered_lines())
    assert numbered_lines == [
        ("long.csv", line_no, str(line_no)) for line_no in range(1, 3000)
    ]


def test_headers_are_dropped_without_caching_numbering_or_shuffling(spark, tmp_path):
    for order_id in range(20):
        (tmp_path / f"{order_id}.csv").write_text(f"{HEADER}\n\n{order_id:02d}\n")
    with open_exports(read_lines(spark, str(tmp_path))) as exports:
        plan = get_query_plan(exports.standard_rows())
        assert collect_sorted_rows(exports.standard_rows(), "order_id") == [
            (f"{n:02d}",) for n in range(20)
        ]
    assert not any(
        pattern in plan for pattern in ("InMemoryTable", "monotonically", ") Exchange")
    )


@pytest.mark.parametrize("header", ["order_id,status", "status,order_id"])
def test_data_lines_matching_nonstandard_header_are_preserved(
    spark, tmp_path, table, header
):
    (tmp_path / "a.csv").write_text("\n".join([header, header, "1,1", header]))
    raw_df = ingest_any_layout(spark, str(tmp_path), table)
    assert collect_sorted_rows(raw_df, "order_id") == [
        ("1",),
        ("order_id",),
        ("order_id",),
    ]


def test_line_with_100000_fields_is_truncated_to_36_columns(spark, tmp_path):
    fields = tuple(map(str, range(100_000)))
    numbered_lines = enumerate([HEADER, ",".join(fields)], 1)
    rows = [
        {"file_name": "a.csv", "line_no": n, "line_text": text}
        for n, text in numbered_lines
    ]
    input_dir = write_tables(tmp_path, export_lines=rows)
    jobs = all_jobs()
    assert collect_sorted_rows(jobs["ingest_raw_csv"](spark, input_dir)) == [
        fields[:36]
    ]
    assert collect_sorted_rows(jobs["ingest_csv_by_header"](spark, input_dir)) == [
        ("a.csv", *fields[:36], None)
    ]
    assert collect_sorted_rows(jobs["stream_csv_ingest"](spark, input_dir)) == [
        ("a.csv", 1, 0, 1)
    ]
    assert ("raw_table", 1, None) in collect_sorted_rows(
        jobs["sales_job_end_to_end"](spark, input_dir)
    )


def test_each_file_is_mapped_by_its_own_header(spark, tmp_path, table, any_size):
    (tmp_path / "a +%41.csv").write_text(
        "Note,STATUS,order_id,status\nhi,first,1,second,surplus\n"
    )
    (tmp_path / "b.csv").write_text("order_id,Phone No. \n2,000-555-0100\n")
    raw_df = ingest_any_layout(spark, str(tmp_path), table)
    assert collect_sorted_rows(
        raw_df, "file_name", "order_id", "status", "phone", "extra_fields"
    ) == [
        ("a +%41.csv", "1", "first", None, "Note=hi"),
        ("b.csv", "2", None, "000-555-0100", None),
    ]


def test_large_archived_export_is_restored_as_part_files(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(replay, "LINES_PER_TURN", 10)
    lines = [HEADER, *map(str, range(100))]
    upload_path = replay.restore_exports(
        make_export_lines_df(spark, "a b.csv", lines), str(tmp_path / "up")
    )
    assert len(list(tmp_path.rglob("part-*"))) > 4
    raw_df = ingest_any_layout(spark, upload_path, table)
    assert collect_sorted_rows(raw_df, "file_name", "order_id") == sorted(
        ("a b.csv", line) for line in lines[1:]
    )


def test_lines_with_wrong_field_count_are_quarantined(spark, tmp_path):
    lines = ["a,b", "1", '"1,2",3', "1,2,", " "]
    report_df = check_files(
        make_export_lines_df(spark, "x.csv", lines), str(tmp_path / "bad")
    )
    assert collect_sorted_rows(report_df) == [("x.csv", False, 36, 2, 1, 3, 1, 1)]
    quarantined_df = spark.read.parquet(str(tmp_path / "bad"))
    assert collect_sorted_rows(quarantined_df, "file_name", "line_text") == [
        ("x.csv", "1"),
        ("x.csv", "1,2,"),
    ]
