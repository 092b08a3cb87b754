"""Storage locations and layouts of the five star schema tables."""

from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillstar import schema
from tillstar.sources.table import MAX_ROWS_PER_FILE, Table


class TableLayout(NamedTuple):
    """A table's schema, partition column and clustering (sort) columns."""

    schema: StructType
    partition_by: str
    cluster_by: tuple[str, ...] = ()


# In load order: dimension tables first, then the fact table.
STAR_LAYOUTS = {
    "dim_customers": TableLayout(
        schema.CUSTOMER_SCHEMA, "customer_since_month", ("customer_id", "valid_from")
    ),
    "dim_products": TableLayout(schema.PRODUCT_SCHEMA, "category"),
    "dim_location": TableLayout(schema.LOCATION_SCHEMA, "region"),
    "dim_date": TableLayout(schema.DATE_SCHEMA, "month"),
    "fact_orders": TableLayout(schema.FACT_SCHEMA, "month", ("order_id",)),
}


def star_table(
    spark: SparkSession,
    star_path: str,
    name: str,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> Table:
    """Return the named star schema table under ``star_path``."""
    return Table(spark, f"{star_path}/{name}", *STAR_LAYOUTS[name], max_rows_per_file)
