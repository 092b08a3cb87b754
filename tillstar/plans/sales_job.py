"""End-to-end batch job: CSV exports to raw table, cleaned data, monthly mart and star schema.

Each layer is materialised once and read back by the next, so all outputs are consistent and an
executor failure never triggers recomputation from the CSV files. A failed run is safe to retry:
outputs are overwritten, and the star schema merge is idempotent per ``loaded_at``.
"""

import logging
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import timestamp_ntz_literal
from tillstar.plans.cleaning import publish_cleaned
from tillstar.plans.ingest import (
    ingest_any_layout,
    ingest_standard,
    restore_archived_uploads,
)
from tillstar.plans.mart import CLEANED_VIEW, publish_mart
from tillstar.plans.star import Star, load_step, bootstrap_star
from tillstar.registry import writing_job
from tillstar.schema import RAW_COLUMNS
from tillstar.sources.inputs import read_input
from tillstar.sources.scratch import output_folder
from tillstar.sources.sinks import Warehouse, scratch_database

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SalesJobConfig:
    """Input locations, output locations and load options for a run.

    The star schema is written next to the cleaned folder unless ``star_folder`` is set, and is
    also published to the warehouse if ``star_database`` is set. When ``full_refresh`` is false,
    the run is merged as an incremental load and history is preserved. With ``any_layout``,
    non-standard files are parsed using their own headers instead of being rejected.
    ``loaded_at`` identifies the load, so a retry must use the same timestamp.
    """

    input_path: str
    raw_table: str
    cleaned_folder: str
    cleaned_table: str
    mart_folder: str
    mart_table: str
    loaded_at: datetime
    star_folder: str | None = None
    star_database: str | None = None
    full_refresh: bool = True
    any_layout: bool = False
    warehouse: Warehouse = Warehouse()

    @property
    def star_path(self) -> str:
        return self.star_folder or f"{self.cleaned_folder.rstrip('/')}_star"


def run_sales_job(spark: SparkSession, config: SalesJobConfig) -> DataFrame:
    """Write all ten outputs, then read them back and return their row counts and revenue."""
    warehouse = config.warehouse
    ingest = ingest_any_layout if config.any_layout else ingest_standard
    raw = ingest(spark, config.input_path, config.raw_table, warehouse).selectExpr(
        *RAW_COLUMNS
    )
    cleaned, _ = publish_cleaned(
        raw, config.cleaned_folder, config.cleaned_table, warehouse
    )
    cleaned.createOrReplaceTempView(CLEANED_VIEW)
    mart = publish_mart(cleaned, config.mart_folder, config.mart_table, warehouse)
    star = Star(spark, config.star_path)
    loaded_at = timestamp_ntz_literal(config.loaded_at)
    step = load_step(config.loaded_at, "exports")
    if config.full_refresh:
        star.rebuild(cleaned, loaded_at, step)
    elif star.facts.has(step):
        log.warning(
            "the star is left alone: it has a load of %s or later", config.loaded_at
        )
    else:
        star.merge(cleaned.withColumn("loaded_at", loaded_at), step)
    if config.star_database:
        star.publish(warehouse, config.star_database)

    outputs = {
        "raw_table": raw,
        "cleaned_folder": cleaned,
        "cleaned_table": warehouse.read(spark, config.cleaned_table),
        "mart_folder": mart,
        "mart_table": warehouse.read(spark, config.mart_table),
        **{name: table.read() for name, table in star.tables.items()},
    }
    return reduce(
        DataFrame.union, (_summarise_output(*output) for output in outputs.items())
    )


def _summarise_output(name: str, df: DataFrame) -> DataFrame:
    amount_cols = [
        column for column in ("total_amount", "total_revenue") if column in df.columns
    ]
    revenue_sql = f"sum({amount_cols[0]})" if amount_cols else "double(NULL)"
    return df.selectExpr(
        f"'{name}' AS output_name", "count(*) AS row_count", f"{revenue_sql} AS revenue"
    )


def _archive_config(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    database: str | None,
    loaded_at: datetime | None = None,
) -> SalesJobConfig:
    """Build a config that reads the archived exports and writes to one folder and one database."""
    root = output_folder(spark, output_dir)
    database = database or scratch_database(spark)
    last_upload = read_input(spark, data_dir, "export_lines").agg(F.max("uploaded_at"))
    return SalesJobConfig(
        input_path=restore_archived_uploads(spark, data_dir),
        raw_table=f"{database}.raw_sales",
        cleaned_folder=f"{root}/cleaned_sales",
        cleaned_table=f"{database}.cleaned_sales",
        mart_folder=f"{root}/monthly_mart",
        mart_table=f"{database}.monthly_mart",
        loaded_at=loaded_at or last_upload.first()[0] or datetime.min,
        star_folder=root,
    )


@writing_job
def sales_job_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the full batch job on the archived exports and summarise its ten outputs."""
    return run_sales_job(spark, _archive_config(spark, data_dir, output_dir, database))


@writing_job
def sales_job_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Run the batch job as an incremental load into the stored star schema, preserving history.

    ``loaded_at`` defaults to the latest upload time, so the same exports are merged only once.
    """
    star = bootstrap_star(spark, data_dir, output_dir)
    config = _archive_config(spark, data_dir, star.path, database, loaded_at)
    return run_sales_job(spark, replace(config, full_refresh=False))
