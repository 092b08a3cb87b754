"""Read input tables from a data folder, each a Parquet file or folder named ``<name>.parquet``.

A star schema written by this library can also serve as a data folder: its five tables are used
when a job requests the corresponding ``stored_*`` inputs.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar import schema
from tillstar.sources.star_tables import STAR_LAYOUTS, star_table
from tillstar.sources.watch import MAX_BYTES_PER_BATCH, stream_parquet

STORED_TABLES = {
    "stored_customers": "dim_customers",
    "stored_products": "dim_products",
    "stored_locations": "dim_location",
    "stored_dates": "dim_date",
    "stored_orders": "fact_orders",
}

INPUT_SCHEMAS = {
    "export_lines": schema.EXPORT_LINES_SCHEMA,
    "raw_sales": schema.RAW_SCHEMA,
    "cleaned_feed": schema.FEED_SCHEMA,
    **{name: STAR_LAYOUTS[table].schema for name, table in STORED_TABLES.items()},
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    if name in STORED_TABLES:
        table = star_table(spark, data_dir, STORED_TABLES[name])
        if not table.is_new():
            return table.read()
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stored(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read stored star schema tables, given their names without the ``stored_`` prefix."""
    return [read_input(spark, data_dir, f"stored_{name}") for name in names]


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream an input table's files in whatever order they were written."""
    # The file stream source accepts a single file only if its path is a glob pattern.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    return stream_parquet(spark, glob_pattern, INPUT_SCHEMAS[name], max_bytes_per_batch)
