"""Test streaming jobs across micro-batches, with crashes and restarts after table writes."""

import os
import re

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    connect_duckdb,
    make_input_df,
    moment,
    get_query_plan,
    collect_sorted_rows,
    run_with_crashes,
    written_plans,
)
from tillstar.operators import skew
from tillstar.plans.cleaning import clean_sales_filter_first
from tillstar.plans.dimensions import (
    build_fact_rows,
    build_location_dimension,
    build_product_dimension,
)
from tillstar.plans.star import Star
from tillstar.quality.star import audit_history
from tillstar.registry import all_jobs, expected_sql
from tillstar.schema import PRODUCT_COLUMNS, STANDARD_HEADER
from tillstar.sources.exports import stream_lines
from tillstar.sources.inputs import read_input, stream_input
from tillstar.sources.replay import replay_exports, replay_rows
from tillstar.sources.table import Step
from tillstar.sources.watch import stream_parquet
from tillstar.streaming import line_status
from tillstar.streaming.ingest import Cleaner, ExportIngest, stream_clean_sales
from tillstar.streaming.line_status import LineTracker, stream_line_status
from tillstar.streaming.revenue import DailyRevenue, LiveMart, RegionRevenue
from tillstar.streaming.runner import run_available_now
from tillstar.streaming.star import CustomerVersioner, StarLoader


@pytest.fixture
def root(tmp_path):
    return str(tmp_path)


@pytest.fixture
def feed(spark, awkward_dir):
    return read_input(spark, awkward_dir, "cleaned_feed")


def run_streams_with_crashes(streams, start_query, root: str) -> None:
    """Run the first stream normally and the rest with injected crashes, then rerun the last one."""
    for index, stream_df in enumerate(streams):
        if index == 0:
            run_available_now(stream_df, start_query, root)
        else:
            assert (
                run_with_crashes(
                    lambda: run_available_now(stream_df, start_query, root)
                )
                > 0
            )
    assert index > 0
    run_available_now(stream_df, start_query, root)


def stream_rows_with_crashes(
    df, order_by: str, start_query, root: str, waves: int = 2
) -> None:
    input_dirs = replay_rows(df, order_by, root, waves)
    run_streams_with_crashes(
        (stream_parquet(df.sparkSession, path, df.schema) for path in input_dirs),
        start_query,
        root,
    )


def get_expected_job_sql(job_name: str) -> str:
    return expected_sql(all_jobs()[job_name])


def test_each_export_is_ingested_once(spark, awkward_dir, root):
    ingest = ExportIngest(spark, root)
    input_dirs = replay_exports(read_input(spark, awkward_dir, "export_lines"), root, 2)
    run_streams_with_crashes(
        (stream_lines(spark, path) for path in input_dirs), ingest.start, root
    )
    assert_matches_sql(
        ingest.raw.read().drop("file_name"),
        get_expected_job_sql("ingest_raw_csv"),
        awkward_dir,
    )
    rejected_exports = [
        name.removesuffix(".csv")
        for (name,) in collect_sorted_rows(ingest.set_aside.read(), "file_name")
    ]
    assert rejected_exports == ["blank_header", "headless", "narrow", "turned", "wide"]


def test_export_with_old_modification_time_is_ingested(spark, tmp_path, root):
    ingest = ExportIngest(spark, root)
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for order_id, mtime in enumerate([1_600_000_000, 1_500_000_000]):
        (upload_dir / f"{order_id}.csv").write_text(
            f"{','.join(STANDARD_HEADER)}\n{order_id}"
        )
        os.utime(upload_dir / f"{order_id}.csv", (mtime, mtime))
        run_available_now(stream_lines(spark, str(upload_dir)), ingest.start, root)
    assert collect_sorted_rows(ingest.raw.read(), "file_name") == [
        ("0.csv",),
        ("1.csv",),
    ]


def test_cleaner_keeps_first_valid_record_per_order_line(spark, root):
    raw_df = make_input_df(
        spark,
        "raw_sales",
        {"order_id": "1", "year": "1"},
        {"order_id": "2", "year": "1", "price": None},
        {"order_id": "1", "year": "2"},
        {"order_id": "2", "year": "2"},
    )
    cleaner = Cleaner(spark, root)
    stream_rows_with_crashes(raw_df, "int(year)", cleaner.start, root)
    assert collect_sorted_rows(cleaner.cleaned.read(), "order_id", "year") == [
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted_rows(cleaner.quarantine.read(), "reject_reason") == [
        ("null_required",)
    ]


def test_backlog_is_shuffled_and_sorted_once(spark, root):
    raw_df = make_input_df(
        spark, "raw_sales", *({"order_id": str(n)} for n in range(500))
    )
    with written_plans() as plans:
        Cleaner(spark, root).apply(raw_df, Step("stream", 0))
    main_plan = plans[-1].partition("BroadcastExchange")[0]
    assert re.findall(r"\b(Sort|Exchange) ", main_plan) == ["Sort", "Exchange"]


def test_backlog_with_edge_case_and_hot_keys_is_deduplicated_and_sorted_after_crashes(
    spark, tmp_path, any_size, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_TASK", 10)
    order_ids = [
        "12",
        "12.0",
        " 12",
        "-5",
        "9e18",
        *(str(n * 30_000) for n in range(100)),
    ]
    line_keys = [(order_id, "7") for order_id in order_ids] + [
        ("3", f"item {n}") for n in range(60)
    ]
    rows = [
        {"order_id": order_id, "item_id": item_id, "status": status, "year": year}
        for order_id, item_id in line_keys + line_keys[:1] * 50
        for status, year in (("", "1"), (None, "2"))
    ]
    raw_df = make_input_df(
        spark, "raw_sales", *rows, {"order_id": None}, {"item_id": ""}
    )
    cleaner = Cleaner(spark, str(tmp_path))
    assert run_with_crashes(lambda: cleaner.apply(raw_df, Step("stream", 0)))
    cleaned_df = cleaner.cleaned.read().select(
        "raw_order_id", "raw_item_id", "order_id", "year"
    )
    assert_rows(
        cleaned_df,
        [
            (order_id, item_id, int(float(order_id)), 2)
            for order_id, item_id in line_keys
        ],
    )
    assert cleaner.quarantine.read().count() == 2
    files = list(tmp_path.rglob("order_range=*/*.parquet"))
    assert len(files) < len(
        {path.parent for path in files}
    ) + skew.shuffle_partition_count(raw_df)
    for path in files:
        stored_ids = pq.ParquetFile(path).read()["order_id"].to_pylist()
        assert stored_ids == sorted(stored_ids)


@pytest.mark.parametrize("rows", [[], [{"order_id": None}]])
def test_cleaner_handles_backlog_with_no_valid_rows(spark, root, rows):
    cleaner = Cleaner(spark, root)
    cleaner.apply(make_input_df(spark, "raw_sales", *rows), Step("stream", 0))
    assert (cleaner.cleaned.read().count(), cleaner.quarantine.read().count()) == (
        0,
        len(rows),
    )


def test_streaming_cleaning_matches_batch_cleaning(spark, awkward_dir):
    streamed_df = stream_clean_sales(spark, awkward_dir).drop(
        "raw_order_id", "raw_item_id"
    )
    batch_result = (
        connect_duckdb(awkward_dir)
        .sql(expected_sql(clean_sales_filter_first))
        .to_arrow_table()
    )
    assert_rows(streamed_df, collect_sorted_rows(batch_result, *streamed_df.columns))


def test_star_loader_keeps_latest_dimension_row_per_key(spark, awkward_dir, feed, root):
    star = Star(spark, root)
    stream_rows_with_crashes(feed, "row_id", StarLoader(star).start, root)
    assert_matches_sql(
        star.live_rows_per_partition(),
        get_expected_job_sql("stream_star_load"),
        awkward_dir,
    )
    assert_rows(star.facts.read(), collect_sorted_rows(build_fact_rows(feed)))
    assert_rows(
        star.locations.read(), collect_sorted_rows(build_location_dimension(feed))
    )
    products_df = star.products.read()
    assert_rows(
        build_product_dimension(feed),
        collect_sorted_rows(products_df.filter("valid_to IS NULL"), *PRODUCT_COLUMNS),
    )
    assert audit_history(products_df, "item_id").isEmpty()


def test_replayed_batch_adds_no_customer_version(spark, awkward_dir, feed, root):
    customers = Star(spark, root).customers
    customers.overwrite(read_input(spark, awkward_dir, "stored_customers"))
    stream_rows_with_crashes(
        feed, "loaded_at", CustomerVersioner(customers).start, root
    )
    assert_matches_sql(
        customers.read(), get_expected_job_sql("stream_scd2_customers"), awkward_dir
    )


def test_order_spanning_batches_is_counted_once(spark, awkward_dir, feed, root):
    mart = LiveMart(spark, root)
    stream_rows_with_crashes(feed, "row_id", mart.start, root, waves=3)
    assert_matches_sql(
        mart.result(), get_expected_job_sql("stream_monthly_mart"), awkward_dir
    )


def test_status_changes_are_counted_across_batches(spark, awkward_dir, feed, root):
    tracker = LineTracker(spark, root)
    stream_rows_with_crashes(feed, "row_id", tracker.start, root, waves=3)
    states_df = tracker.states.read().drop("first_seen")
    assert_matches_sql(
        states_df, get_expected_job_sql("stream_line_status"), awkward_dir
    )


def test_interrupted_backfill_completes_on_rerun(spark, awkward_dir, root):
    assert run_with_crashes(lambda: stream_line_status(spark, awkward_dir, root)) == 2
    states_df = stream_line_status(spark, awkward_dir, root)
    assert_matches_sql(
        states_df, get_expected_job_sql("stream_line_status"), awkward_dir
    )


def test_region_totals_survive_restart(spark, awkward_dir, feed, root):
    region_revenue = RegionRevenue(
        root, read_input(spark, awkward_dir, "stored_locations")
    )
    stream_rows_with_crashes(feed, "row_id", region_revenue.start, root, waves=3)
    assert_matches_sql(
        region_revenue.weeks.read(),
        get_expected_job_sql("stream_region_revenue"),
        awkward_dir,
    )


def test_rows_behind_fourteen_day_watermark_are_routed_to_late_rows(spark, root):
    load_and_order_days = [(1, 1), (1, 20), (1, 20), (2, 5), (2, 6), (2, 30)]
    rows = [
        {"loaded_at": moment(load_day, 8), "order_date": day(order_day)}
        for load_day, order_day in load_and_order_days
    ]
    daily_revenue = DailyRevenue(spark, root)
    stream_rows_with_crashes(
        make_input_df(spark, "cleaned_feed", *rows),
        "loaded_at",
        daily_revenue.start,
        root,
    )
    assert collect_sorted_rows(daily_revenue.late_rows.read(), "order_date") == [
        (day(5),)
    ]
    assert collect_sorted_rows(
        daily_revenue.days.read(), "order_date", "line_count", "late_lines"
    ) == [
        (day(1), 1, 0),
        (day(5), 0, 1),
        (day(6), 1, 0),
        (day(20), 2, 0),
        (day(30), 1, 0),
    ]


def test_stream_input_limits_batch_size(spark, awkward_dir, feed, root):
    feed.repartition(2).write.parquet(f"{root}/cleaned_feed.parquet")
    batch_sizes = []

    def start_query(stream_df, run):
        return run.start(
            stream_df, lambda batch_df, step: batch_sizes.append(batch_df.count())
        )

    run_available_now(
        stream_input(spark, root, "cleaned_feed", max_bytes_per_batch=1),
        start_query,
        root,
    )
    assert batch_sizes == [feed.count() / 2] * 2


def test_deduplicating_old_order_reads_only_partitions_in_batch(spark, tmp_path, root):
    def make_orders_df(*id_multipliers: float):
        return make_input_df(
            spark,
            "raw_sales",
            *({"order_id": str(int(n * 2**20))} for n in id_multipliers),
        )

    cleaner = Cleaner(spark, root)
    cleaner.apply(make_orders_df(*range(10)), Step("stream", 0))
    middle_partition_files = list(tmp_path.rglob(f"order_range={5 * 2**20}/*.parquet"))
    middle_partition_files[0].write_text("unreadable on purpose")
    cleaner.apply(make_orders_df(0, 9.5), Step("stream", 1))
    assert cleaner.cleaned.read([0, 9 * 2**20]).count() == 3


def test_redelivered_old_line_does_not_shuffle_or_rewrite_unrelated_state(
    spark, root, monkeypatch
):
    def make_lines_df(*order_ids: int, **overrides):
        rows = (
            {"order_id": n, "item_id": 1, "loaded_at": moment(n)} | overrides
            for n in order_ids
        )
        return make_input_df(spark, "cleaned_feed", *rows)

    tracker = LineTracker(spark, root)
    plans = []
    original_stage = line_status.stage
    tracker.apply(make_lines_df(*range(1, 20)), Step("stream", 0))
    files_before = set(tracker.states.read().inputFiles())
    monkeypatch.setattr(
        line_status,
        "stage",
        lambda df: plans.append(get_query_plan(df)) or original_stage(df),
    )
    tracker.apply(
        make_lines_df(1, 25, loaded_at=moment(25), status="refunded"), Step("stream", 1)
    )
    (lookup_plan,) = (plan for plan in plans if "line_states" in plan)
    assert (
        ") Exchange" not in lookup_plan and "LessThanOrEqual(order_id,1)" in lookup_plan
    )
    assert len(files_before - set(tracker.states.read().inputFiles())) == 1
    assert collect_sorted_rows(
        tracker.states.read().filter("status_changes > 0"), "order_id"
    ) == [(1,)]
