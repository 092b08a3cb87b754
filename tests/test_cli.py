"""End-to-end CLI tests, from CSV files to reports. All exports are synthetic."""

import pytest

from tests.support import VALID_RAW, day, make_input_df, moment, collect_sorted_rows
from tillstar.cli import STREAMS, main
from tillstar.plans.star import Star
from tillstar.registry import all_jobs
from tillstar.schema import RAW_COLUMNS, STANDARD_HEADER
from tillstar.sources.sinks import scratch_database


def write_export(path, *rows: dict) -> None:
    lines = [
        ",".join((VALID_RAW | row).get(column, "") for column in RAW_COLUMNS)
        for row in rows
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([",".join(STANDARD_HEADER), *lines]))


def build_sales_command(root, table_prefix: str, *extra_args: str) -> list[str]:
    folder_args = [f"--{name}-folder={root}/{name}" for name in ("cleaned", "mart")]
    table_args = [
        f"--{name}-table={table_prefix}{name}" for name in ("raw", "cleaned", "mart")
    ]
    return [
        "sales",
        f"--input-path={root}/export.csv",
        *folder_args,
        *table_args,
        *extra_args,
    ]


def test_second_export_merges_idempotently_and_star_schema_is_queryable(
    spark, tmp_path
):
    database = scratch_database(spark)
    star_path = f"{tmp_path}/cleaned_star"
    write_export(tmp_path / "export.csv", {"sku": "old"}, {"order_id": "n/a"})
    main(build_sales_command(tmp_path, f"{database}.", "--loaded-at=2020-11-01"))
    write_export(tmp_path / "export.csv", {"order_id": "2", "sku": "new"})
    merge_command = build_sales_command(
        tmp_path, f"{database}.", "--loaded-at=2020-11-02", "--merge"
    )
    main(merge_command)
    main([*merge_command, f"--star-database={database}"])

    assert collect_sorted_rows(
        spark.table(f"{database}.dim_products"), "sku", "valid_from", "valid_to"
    ) == [
        ("new", moment(2, 11), None),
        ("old", moment(1, 11), moment(2, 11)),
    ]
    main(
        [
            "sql",
            "SELECT order_id FROM fact_orders",
            f"--star={star_path}",
            f"--output={tmp_path}/ids",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/ids")) == [(1,), (2,)]
    filter_args = ["--set=categories=|Toys", "--set=payment_methods="]
    main(
        [
            "run",
            "report_filtered",
            f"--data-dir={star_path}",
            f"--output={tmp_path}/report",
            *filter_args,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report")) == [
        (day(1, 10), 2, 2, 30.0)
    ]


def test_writes_tables_to_configured_data_source(spark, tmp_path):
    write_export(tmp_path / "export.csv", {})
    format_args = [
        "--table-format=orc",
        "--name-option=path",
        "--table-option=compression=zlib",
    ]
    main(build_sales_command(tmp_path, f"{tmp_path}/orc/", *format_args))
    assert list(tmp_path.glob("orc/mart/*.zlib.orc"))
    assert collect_sorted_rows(
        spark.read.orc(f"{tmp_path}/orc/mart"), "total_revenue"
    ) == [(15.0,)]


def test_nonstandard_csv_layout_is_reported_and_can_be_loaded(spark, tmp_path):
    row = VALID_RAW | {"Note": "gift"}
    (tmp_path / "export.csv").write_text(
        f"{','.join(row)}\n{','.join(row.values())}\ncut,short"
    )
    path_args = [f"--quarantine={tmp_path}/bad", f"--output={tmp_path}/report"]
    main(["check-files", f"--input-path={tmp_path}/export.csv", *path_args])
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert collect_sorted_rows(report_df) == [("export.csv", False, 28, 1, 0, 2, 1, 0)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/bad"), "line_no") == [
        (3,)
    ]

    main(build_sales_command(tmp_path, f"{scratch_database(spark)}.", "--any-layout"))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/mart"), "total_revenue"
    ) == [(15.0,)]


def test_loads_feed_and_compacts_fact_table_in_place(spark, tmp_path, capsys):
    make_input_df(spark, "cleaned_feed", {}, {}).write.parquet(f"{tmp_path}/feed")
    star = Star(spark, f"{tmp_path}/star")
    main(["load-star", f"--feed={tmp_path}/feed", f"--star={star.path}"])
    assert star.facts.read().count() == 2
    main(["compact", f"--star={star.path}"])
    assert star.facts.read().count() == 1
    database = scratch_database(spark)
    main(["publish", f"--star={star.path}", f"--database={database}"])
    assert [spark.table(f"{database}.{name}").count() for name in star.tables] == [
        0,
        0,
        1,
        0,
        1,
    ]
    main(["superseded", f"--star={star.path}"])
    assert capsys.readouterr().out.count(f"{star.path}/fact_orders/data/") == 1


@pytest.mark.parametrize("name", STREAMS)
def test_every_stream_starts_and_writes_a_table(spark, tmp_path, name):
    if name == "ingest":
        write_export(tmp_path / "in" / "export.csv", {})
    elif name == "clean":
        make_input_df(spark, "raw_sales", {}).write.parquet(f"{tmp_path}/in")
    else:
        row = {"order_date": day(1), "item_id": 1, "customer_id": 1}
        make_input_df(spark, "cleaned_feed", row).write.parquet(f"{tmp_path}/in")
    main(["stream", name, f"--input={tmp_path}/in", f"--output={tmp_path}/out"])
    assert list(tmp_path.glob("out/*/commits/*.json"))


def test_list_command_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "arguments",
    [
        ["sales", "--input-path=x"],
        build_sales_command("x", "x", "--merge"),
        ["run", "clean_sales", "--data-dir=x", "--set=colour=red"],
    ],
)
def test_rejects_missing_and_unknown_parameters(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code


def test_publishes_feed_incrementally_in_configured_format(spark, tmp_path):
    make_input_df(spark, "cleaned_feed", {}, {}).write.parquet(f"{tmp_path}/feed")
    database = scratch_database(spark)
    path_args = [f"--star={tmp_path}/star", f"--feed={tmp_path}/feed"]
    main(["publish", *path_args, f"--database={database}", "--table-format=orc"])
    assert spark.table(f"{database}.fact_orders_orc").count() == 2
    main(["load-star", *path_args])
    assert Star(spark, f"{tmp_path}/star").facts.read().count() == 2
