"""Turn retail order exports into cleaned tables, marts and a star schema, and report on them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.fact_loads import compact
from tillstar.plans.incremental import apply_pending_loads
from tillstar.plans.mart import CLEANED_VIEW
from tillstar.plans.sales_job import SalesJobConfig, run_sales_job
from tillstar.plans.star import Star
from tillstar.plans.warehouse import DEFAULT_DATABASE, PublishedStar
from tillstar.quality.files import check_uploads
from tillstar.registry import Job, all_jobs, job_summary
from tillstar.schema import CLEANED_SCHEMA, FEED_SCHEMA, RAW_SCHEMA
from tillstar.session import build_session
from tillstar.sources.exports import stream_lines
from tillstar.sources.scratch import staging_area
from tillstar.sources.sinks import Warehouse
from tillstar.sources.star_tables import star_table
from tillstar.sources.table import MAX_ROWS_PER_FILE
from tillstar.sources.watch import MAX_BYTES_PER_BATCH, stream_parquet
from tillstar.streaming.ingest import Cleaner, ExportIngest
from tillstar.streaming.line_status import LineTracker
from tillstar.streaming.revenue import DailyRevenue, LiveMart, RegionRevenue
from tillstar.streaming.runner import StreamRun, follow
from tillstar.streaming.star import CustomerVersioner, StarLoader

PREVIEW_ROWS = 50

# Stream processor factories by name. Each takes the Spark session and the output directory.
STREAMS = {
    "ingest": ExportIngest,
    "clean": Cleaner,
    "star": lambda spark, path: StarLoader(Star(spark, path)),
    "customers": lambda spark, path: CustomerVersioner(Star(spark, path).customers),
    "mart": LiveMart,
    "line-status": LineTracker,
    "daily-revenue": DailyRevenue,
    "region-revenue": lambda spark, path: RegionRevenue(
        path, Star(spark, path).locations.read()
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run a subcommand; ``--help`` lists them."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.action(options)


def _sales(options: argparse.Namespace) -> None:
    """Run the batch job: CSV exports to raw table, cleaned data, monthly mart and star schema."""
    if options.merge and not options.loaded_at:
        raise SystemExit(
            "--merge needs --loaded-at, by which a repeated run is recognised"
        )
    config = SalesJobConfig(
        input_path=options.input_path,
        raw_table=options.raw_table,
        cleaned_folder=options.cleaned_folder,
        cleaned_table=options.cleaned_table,
        mart_folder=options.mart_folder,
        mart_table=options.mart_table,
        star_folder=options.star,
        star_database=options.star_database,
        full_refresh=not options.merge,
        any_layout=options.any_layout,
        loaded_at=options.loaded_at or datetime.now(timezone.utc).replace(tzinfo=None),
        warehouse=_create_warehouse(options),
    )
    _write_or_show(run_sales_job(_create_session(options), config))


def _check_files(options: argparse.Namespace) -> None:
    """Check CSV exports for header drift and lines with the wrong number of fields."""
    report_df = check_uploads(
        _create_session(options), options.input_path, options.quarantine
    )
    _write_or_show(report_df, options.output)


def _load_star(options: argparse.Namespace) -> None:
    """Apply a feed's pending loads to the star schema."""
    spark = _create_session(options)
    star = Star(spark, options.star)
    apply_pending_loads(star, spark.read.schema(FEED_SCHEMA).parquet(options.feed))
    _write_or_show(
        star.sizes_per_load().orderBy(
            "loaded_at", "table_name", ascending=[False, True]
        )
    )


def _publish(options: argparse.Namespace) -> None:
    """Publish the star schema to a database and optionally apply a feed's pending loads to both."""
    spark = _create_session(options)
    published = PublishedStar(
        spark, options.database, _create_warehouse(options), options.star
    )
    published.publish()
    if options.feed:
        published.apply(spark.read.schema(FEED_SCHEMA).parquet(options.feed))
        _write_or_show(published.changes.read().orderBy("loaded_at", ascending=False))


def _compact(options: argparse.Namespace) -> None:
    """Compact the fact table's files and remove exact duplicate rows."""
    fact_table = star_table(
        _create_session(options), options.star, "fact_orders", options.max_rows_per_file
    )
    _write_or_show(compact(fact_table.read(), fact_table))


def _superseded(options: argparse.Namespace) -> None:
    """List star schema directories with no live rows, for a retention job to expire."""
    for table in Star(_create_session(options), options.star).tables.values():
        for folder in table.superseded_folders():
            print(folder)


def _stream(options: argparse.Namespace) -> None:
    """Stream exports, raw rows or feed rows from a directory, resuming from the last checkpoint."""
    spark = _create_session(options)
    if options.name == "ingest":
        source = stream_lines(
            spark, options.input, options.batch_bytes or MAX_BYTES_PER_BATCH
        )
    else:
        schema = RAW_SCHEMA if options.name == "clean" else FEED_SCHEMA
        source = stream_parquet(spark, options.input, schema, options.batch_bytes)
    config = StreamRun(f"{options.output}/checkpoints/{options.name}", options.interval)
    follow(source, STREAMS[options.name](spark, options.output).start, config)


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL against the star schema tables and the cleaned_sales view."""
    spark = _create_session(options)
    if options.star:
        Star(spark, options.star).create_views()
    if options.cleaned_folder:
        cleaned_df = spark.read.schema(CLEANED_SCHEMA).parquet(options.cleaned_folder)
        cleaned_df.createOrReplaceTempView(CLEANED_VIEW)
    _write_or_show(spark.sql(options.statement), options.output)


def _run(options: argparse.Namespace) -> None:
    """Run a registered job on a data directory or a star schema."""
    job = all_jobs()[options.job]
    parameters = _parse_job_parameters(job, dict(options.set))
    spark = _create_session(options)
    with staging_area(spark):
        _write_or_show(job(spark, options.data_dir, **parameters), options.output)


def _list(options: argparse.Namespace) -> None:
    """List the registered jobs."""
    for name, job in all_jobs().items():
        print(f"{name:31} {job_summary(job)}")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(f"tillstar {options.command}", dict(options.conf))


def _create_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        options.table_format,
        dict(options.table_option),
        options.name_option,
        options.partition_option,
        options.cluster_option,
    )


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROWS, truncate=40)


def _parse_job_parameters(job: Job, raw_values: dict[str, str]) -> dict:
    """Parse each string into its parameter's annotated type; lists are delimited by ``|``."""
    parsers = {
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime | None: datetime.fromisoformat,
        Sequence[str]: lambda text: text.split("|"),
        Warehouse: Warehouse,
    }
    optional_params = list(inspect.signature(job).parameters.values())[2:]
    types = {parameter.name: parameter.annotation for parameter in optional_params}
    if unknown := raw_values.keys() - types.keys():
        known = ", ".join(types) or "none"
        raise SystemExit(
            f"unknown parameter {min(unknown)}; {job.__name__} has: {known}"
        )
    return {
        name: parsers.get(types[name], str)(text) for name, text in raw_values.items()
    }


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    key_value_kwargs = {
        "action": "append",
        "type": _assignment,
        "default": [],
        "metavar": "NAME=VALUE",
    }
    output_help = (
        "new Parquet folder for the result; without it, the first rows are shown"
    )

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--conf", **key_value_kwargs, help="Spark setting; may be repeated"
        )
        return subparser.add_argument

    def add_warehouse_options(add_arg: Callable) -> None:
        add_arg("--table-format", default="parquet", help="data source of the tables")
        add_arg(
            "--table-option",
            **key_value_kwargs,
            help="option of that data source; may be repeated",
        )
        add_arg(
            "--name-option", help="option by which the data source takes a table's name"
        )
        add_arg(
            "--partition-option", help="option by which it takes the partition column"
        )
        add_arg(
            "--cluster-option", help="option by which it takes the clustering columns"
        )

    add_arg = add_command("sales", _sales)
    add_arg("--input-path", required=True, help="a CSV export, or a folder of them")
    add_arg("--raw-table", required=True, help="table for the uncleaned rows")
    add_arg(
        "--cleaned-folder", required=True, help="Parquet folder for the cleaned rows"
    )
    add_arg("--cleaned-table", required=True, help="table for the cleaned rows")
    add_arg("--mart-folder", required=True, help="Parquet folder for the monthly mart")
    add_arg("--mart-table", required=True, help="table for the monthly mart")
    add_arg("--star", help="folder of the star (default: beside the cleaned folder)")
    add_arg(
        "--star-database", help="also publish the star's five tables in this database"
    )
    add_arg(
        "--any-layout",
        action="store_true",
        help="also load files with other columns or order",
    )
    add_arg(
        "--merge",
        action="store_true",
        help="merge into the star instead of rebuilding it",
    )
    add_arg(
        "--loaded-at",
        type=datetime.fromisoformat,
        help="UTC time of the load; --merge needs it",
    )
    add_warehouse_options(add_arg)

    add_arg = add_command("check-files", _check_files)
    add_arg("--input-path", required=True, help="a CSV export, or a folder of them")
    add_arg(
        "--quarantine", required=True, help="Parquet folder for the malformed lines"
    )
    add_arg("--output", help=output_help)

    add_arg = add_command("load-star", _load_star)
    add_arg(
        "--feed",
        required=True,
        help="Parquet path of cleaned rows with row_id and loaded_at",
    )
    add_arg("--star", required=True, help="folder of the star")

    add_arg = add_command("publish", _publish)
    add_arg("--star", required=True, help="folder of the star")
    add_arg("--database", default=DEFAULT_DATABASE, help="database for the five tables")
    add_arg(
        "--feed", help="Parquet path of loads to apply and publish one after the other"
    )
    add_warehouse_options(add_arg)

    add_arg = add_command("compact", _compact)
    add_arg("--star", required=True, help="folder of the star")
    add_arg("--max-rows-per-file", type=int, default=MAX_ROWS_PER_FILE)

    add_arg = add_command("superseded", _superseded)
    add_arg("--star", required=True, help="folder of the star")

    add_arg = add_command("stream", _stream)
    add_arg("name", choices=STREAMS)
    add_arg("--input", required=True, help="folder to watch")
    add_arg(
        "--output", required=True, help="folder of the stream's tables and checkpoint"
    )
    add_arg("--interval", help='keep running and look this often, such as "5 minutes"')
    add_arg(
        "--batch-bytes",
        type=int,
        help="most input per micro-batch; it may split a load",
    )

    add_arg = add_command("sql", _sql)
    add_arg("statement")
    add_arg("--star", help="folder of the star")
    add_arg("--cleaned-folder", help="Parquet folder of cleaned rows")
    add_arg("--output", help=output_help)

    add_arg = add_command("run", _run)
    add_arg(
        "job", choices=all_jobs(), metavar="JOB", help="a name from the list command"
    )
    add_arg("--data-dir", required=True, help="folder of input tables, or of a star")
    add_arg("--set", **key_value_kwargs, help="parameter of the job; may be repeated")
    add_arg("--output", help=output_help)

    add_command("list", _list)
    return parser
