"""Ingest uploaded CSV exports into the raw table, uncleaned and with all columns as strings."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstar.registry import writing_job
from tillstar.sources.exports import open_exports, read_lines
from tillstar.sources.inputs import read_input
from tillstar.sources.replay import restore_exports
from tillstar.sources.scratch import staging_path
from tillstar.sources.sinks import Warehouse, scratch_database

log = logging.getLogger(__name__)


def ingest_standard(
    spark: SparkSession, input_path: str, table: str, warehouse: Warehouse = Warehouse()
) -> DataFrame:
    """Overwrite the raw table with the files that have the standard header, and read it back.

    All other files are rejected, since loading them by position would put values in the wrong
    columns. The table ``<table>_set_aside`` lists the rejected files with their headers.
    """
    with open_exports(read_lines(spark, input_path)) as exports:
        if rejected_count := warehouse.overwrite(
            exports.set_aside(), f"{table}_set_aside"
        ).count():
            log.warning(
                "files set aside for their header: %d, see %s_set_aside",
                rejected_count,
                table,
            )
        return warehouse.overwrite(exports.standard_rows().drop("file_name"), table)


def ingest_any_layout(
    spark: SparkSession, input_path: str, table: str, warehouse: Warehouse = Warehouse()
) -> DataFrame:
    """Overwrite the raw table with all files, each mapped by its own header, and read it back."""
    with open_exports(read_lines(spark, input_path)) as exports:
        return warehouse.overwrite(exports.rows_by_header(), table)


def restore_archived_uploads(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV files archived in ``export_lines`` and return their staging folder."""
    archive = read_input(spark, data_dir, "export_lines")
    return restore_exports(archive, staging_path(spark, "uploads"))


@writing_job
def ingest_raw_csv(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the exports that have the standard header into the raw table."""
    table = f"{database or scratch_database(spark)}.raw_sales"
    return ingest_standard(spark, restore_archived_uploads(spark, data_dir), table)


@writing_job
def ingest_csv_by_header(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load exports with reordered, missing or extra columns into one raw table."""
    table = f"{database or scratch_database(spark)}.raw_sales"
    return ingest_any_layout(spark, restore_archived_uploads(spark, data_dir), table)
