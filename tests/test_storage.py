"""Test atomic and idempotent table writes, and the shared scratch directory."""

import re
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import collect_list, input_file_name, lit

from tests.awkward_tables import EDGE_CASE_LABELS
from tests.support import make_literal_df, get_query_plan, collect_sorted_rows
from tillstar.operators.merge import append_missing, upsert
from tillstar.sources import table as tables
from tillstar.sources.files import Folder
from tillstar.sources.scratch import scratch_path, stage, staging_area
from tillstar.sources.sinks import Warehouse, scratch_database
from tillstar.sources.table import Step, Table

SCHEMA = "id bigint, part string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), SCHEMA, "part", cluster_by=["id"])


@pytest.fixture
def rows(spark):
    return lambda *records: make_literal_df(spark, records, SCHEMA)


def test_edge_case_partition_values_round_trip(tmp_path, table, rows):
    records = list(enumerate([*EDGE_CASE_LABELS, None]))
    table.overwrite(rows(*records))
    assert collect_sorted_rows(table.read()) == records
    assert all(path.name.isascii() for path in tmp_path.rglob("*"))
    for row_id, partition_value in records:
        assert collect_sorted_rows(table.read([partition_value])) == [
            (row_id, partition_value)
        ]


def test_upsert_preserves_path_unsafe_partition_values(table, rows):
    records = list(
        enumerate(["📦" * 11, "📦" * 12, "/" * 500, "a\x00b", "x._COPYING_"])
    )
    table.overwrite(rows(*records))
    upsert(table, rows((2, "?" * 500)), ["id"])
    assert collect_sorted_rows(table.read()) == [
        *records[:2],
        (2, "?" * 500),
        *records[3:],
    ]


def test_long_partition_values_get_separate_directories(table, rows):
    table.overwrite(rows((1, "x" * 300), (2, "y" * 300)))
    assert collect_sorted_rows(table.read(["x" * 300]), "id") == [(1,)]
    untouched_files = table.read(["y" * 300]).inputFiles()
    upsert(table, rows((3, "x" * 300)), ["id"])
    assert set(untouched_files) < set(table.read().inputFiles())


def test_ignores_unrelated_files_in_commit_log(spark, tmp_path, table, rows):
    table.overwrite(rows((1, "a")))
    for file_name in ("_SUCCESS", "00000007.json.tmp"):
        (tmp_path / "commits" / file_name).touch()
    assert collect_sorted_rows(Table(spark, str(tmp_path), SCHEMA, "part").read()) == [
        (1, "a")
    ]


def test_appends_are_compacted_without_losing_step_history(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MERGED_AT_ONCE", 3)
    for batch_id in [*range(10), 9, 0]:
        table.append(rows((batch_id, "a")), Step("x", batch_id))
    assert collect_sorted_rows(table.read(), "id") == [
        (batch_id,) for batch_id in range(10)
    ]
    assert len(table.live_folders()) == 2
    assert collect_sorted_rows(table.read_added(version=2), "id") == [
        (batch_id,) for batch_id in range(2, 10)
    ]


def test_catalog_table_shows_live_rows_for_any_partition_value(spark, table, rows):
    table_name = f"{scratch_database(spark)}.parts"
    records = list(enumerate([*EDGE_CASE_LABELS, None, "x" * 300, "\\'${x}"]))
    for live_records in ([], records, records[:3]):
        table.overwrite(rows(*live_records))
        Warehouse().publish(table, table_name)
        assert collect_sorted_rows(spark.table(table_name)) == live_records
    assert len(table.superseded_folders()) == len(records)


def test_catalog_table_filter_prunes_partitions(spark, tmp_path, table, rows):
    table_name = f"{scratch_database(spark)}.parts"
    for row_id in (1, 2):
        table.append(rows((row_id, "a"), (row_id, "b")))
        Warehouse().publish(table, table_name)
    for path in tmp_path.rglob("part=b/*.parquet"):
        path.write_text("unreadable on purpose")
    filtered_df = spark.table(table_name).filter("part = 'a'")
    assert re.search(r"PartitionFilters: \[.*= a\)", get_query_plan(filtered_df))
    assert collect_sorted_rows(filtered_df) == [(1, "a"), (2, "a")]


def test_appends_are_published_incrementally_to_external_warehouse(
    spark, tmp_path, table, rows
):
    warehouse = Warehouse("orc", name_option="path")
    target_path = str(tmp_path / "copy")
    table.append(rows((1, "a")))
    warehouse.publish(table, target_path)
    files_before = warehouse.read(spark, target_path).inputFiles()
    table.append(rows((2, "a")))
    for _ in range(2):
        warehouse.publish(table, target_path)
    assert collect_sorted_rows(warehouse.read(spark, target_path)) == [
        (1, "a"),
        (2, "a"),
    ]
    assert set(files_before) < set(warehouse.read(spark, target_path).inputFiles())
    upsert(table, rows((1, "b")), ["id"])
    warehouse.publish(table, target_path)
    assert collect_sorted_rows(warehouse.read(spark, target_path)) == [
        (1, "b"),
        (2, "a"),
    ]


def test_failed_write_leaves_existing_rows_readable(spark, table, rows):
    table.overwrite(rows((1, "a")))
    with pytest.raises(SparkRuntimeException):
        table.overwrite(
            spark.range(9).selectExpr("id", "if(id < 8, 'b', raise_error('')) AS part")
        )
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_step_is_committed_once_per_writer(table, rows):
    for row_id, step in enumerate(
        [Step("x", 1), Step("x", 1), Step("x", 0), Step("y", 1)]
    ):
        table.append(rows((row_id, "a")), step)
    assert collect_sorted_rows(table.read(), "id") == [(0,), (3,)]
    assert collect_sorted_rows(table.read_before(Step("y", 1)), "id") == [(0,)]
    assert table.read_before(Step("x", 1)).isEmpty()


def test_table_can_be_overwritten_from_its_own_snapshot(table, rows):
    table.overwrite(rows((1, "a"), (1, "a")))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.distinct())
    assert (snapshot_df.count(), table.read().count()) == (2, 1)
    assert len(table.superseded_folders()) == 1


def test_rejects_conflicting_commit_from_second_writer(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for file_name in ("first", "second"):
        folder.create_text(file_name, file_name)
    folder.publish("first", "commit")
    with pytest.raises(FileExistsError):
        folder.publish("second", "commit")
    assert folder.read_text("commit") == "first"


def test_files_respect_row_limit_and_are_sorted(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, "part", ["id"], max_rows_per_file=10)
    table.overwrite(spark.range(25, 0, -1, 1).withColumn("part", lit("a")))
    ids_per_file_df = (
        table.read().groupBy(input_file_name()).agg(collect_list("id").alias("ids"))
    )
    assert sorted(row.ids for row in ids_per_file_df.collect()) == [
        list(range(1, 11)),
        list(range(11, 21)),
        list(range(21, 26)),
    ]


def test_partition_column_filter_prunes_partitions(tmp_path, table, rows):
    table.overwrite(rows((1, ""), (2, "b")))
    for path in tmp_path.rglob("part=b/*.parquet"):
        path.write_text("unreadable on purpose")
    filtered_df = table.read().filter("part = ''")
    assert "PartitionFilters" in get_query_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == [(1, "")]


def test_upsert_moves_keys_across_partitions_and_keeps_untouched_files(
    table, rows, any_size
):
    table.overwrite(rows((1, "a"), (1, "b"), (2, "b"), (None, "b"), (3, "c")))
    untouched_files = table.read(["c"]).inputFiles()
    for _ in range(2):
        upsert(table, rows((1, "d"), (None, "d")), ["id"])
    assert collect_sorted_rows(table.read()) == [
        (None, "d"),
        (1, "d"),
        (2, "b"),
        (3, "c"),
    ]
    assert set(untouched_files) < set(table.read().inputFiles())


def test_append_missing_is_idempotent(table, rows, any_size):
    table.overwrite(rows((1, "a"), (1, "a"), (None, "a")))
    files_before = table.read().inputFiles()
    for _ in range(2):
        append_missing(table, rows((1, "b"), (None, "b"), (2, "a")), ["id"])
    assert collect_sorted_rows(table.read()) == [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
    ]
    assert set(files_before) < set(table.read().inputFiles())


def test_staging_area_cleans_up_only_its_own_files(spark):
    def create_staged_file() -> Path:
        return Path(urlparse(stage(spark.range(1)).inputFiles()[0]).path)

    outside_file = create_staged_file()
    with staging_area(spark):
        inside_file = create_staged_file()
        assert (
            inside_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inside_file.exists()
        )
    assert outside_file.exists() and not inside_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "anything")


def test_publish_via_connector_creates_partitioned_catalog_table(spark, table, rows):
    table_name = f"{scratch_database(spark)}.parts"
    for row in [(1, "a"), (2, "b")]:
        table.append(rows(row))
        Warehouse("json").publish(table, table_name)
    assert collect_sorted_rows(spark.table(table_name)) == [(1, "a"), (2, "b")]
    assert [
        column.name
        for column in spark.catalog.listColumns(table_name)
        if column.isPartition
    ] == ["part"]
