"""Erase the personal data (PII) of long-inactive customers from all their SCD2 versions.

Gender, age, zip and validity intervals are retained, so report results do not change.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, regexp_replace

from tillstar.operators.skew import lookup
from tillstar.plans.star import output_star, read_table_or_input
from tillstar.registry import writing_job
from tillstar.schema import schema_of
from tillstar.session import limit_listing_parallelism
from tillstar.sources.scratch import stage
from tillstar.sources.table import Table

PERSONAL_COLUMNS = [
    "name_prefix",
    "full_name",
    "first_name",
    "middle_initial",
    "last_name",
    "email",
    "social_security_number",
    "phone",
    "user_name",
]


class ErasureIncomplete(RuntimeError):
    """PII was erased from the live rows but remains in ``folders`` written by earlier runs."""

    def __init__(self, folders: list[str]) -> None:
        super().__init__(
            "\n".join(["expire these folders to finish the erasure:", *folders])
        )
        self.folders = folders


def active_customers(customers: DataFrame, facts: DataFrame, cutoff: date) -> DataFrame:
    """Return the distinct ids of customers who ordered or signed up on or after ``cutoff``."""
    ordered = facts.filter(col("order_date") >= cutoff).select("customer_id")
    signed_up = customers.filter(col("customer_since") >= cutoff).select("customer_id")
    return ordered.union(signed_up).dropna().distinct()


def erase_inactive_customers(customers: DataFrame, active_ids: DataFrame) -> DataFrame:
    """Return all versions, with PII columns set to empty strings for inactive customers."""
    flagged = lookup(
        customers, active_ids.withColumn("_active", lit(True)), ["customer_id"]
    )
    redactions = {name: expr(f"if(_active, {name}, '')") for name in PERSONAL_COLUMNS}
    return flagged.withColumns(redactions).drop("_active")


def _find_pending_erasures(
    customers: DataFrame, active_ids: DataFrame, location_column: str
) -> DataFrame:
    """Return the id and storage location of each inactive customer version that still has PII."""
    with_pii = customers.filter(concat_ws("", *PERSONAL_COLUMNS) != "")
    return lookup(
        with_pii.select("customer_id", location_column),
        active_ids,
        ["customer_id"],
        "anti",
    )


def _folders_to_expire(table: Table, active_ids: DataFrame) -> list[str]:
    """Scan all data files, live or not, and return the folders with PII of inactive customers."""
    reader = table.spark.read.schema(schema_of(["customer_id", *PERSONAL_COLUMNS]))
    with limit_listing_parallelism(table.spark):
        all_rows = reader.parquet(f"{table.path}/data", recursiveFileLookup=True)
    with_folder = all_rows.withColumn(
        "folder", regexp_replace("_metadata.file_path", "/[^/]*$", "")
    )
    pii_folders = (
        _find_pending_erasures(with_folder, active_ids, "folder")
        .select("folder")
        .distinct()
    )
    return sorted(row.folder for row in pii_folders.collect())


@writing_job
def erase_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2019, 7, 1),
) -> DataFrame:
    """Erase the PII of customers who have neither ordered nor signed up since ``cutoff``.

    A new dimension is redacted before it is written, and only ids are staged, so its files never
    contain that PII. If the dimension exists in ``output_dir``, affected partitions are replaced.
    Files from earlier runs are never deleted here: the job raises ``ErasureIncomplete`` listing
    their folders, and succeeds once those have been expired.
    """
    star = output_star(spark, output_dir)
    table = star.customers
    facts = read_table_or_input(star.facts, data_dir, "stored_orders")
    customers = read_table_or_input(table, data_dir, "stored_customers")
    active_ids = stage(active_customers(customers, facts, cutoff))
    if table.is_new():
        table.overwrite(erase_inactive_customers(customers, active_ids))
    elif partitions := table.partitions_of(
        _find_pending_erasures(customers, active_ids, table.partition_by)
    ):
        table.replace_partitions(
            partitions, erase_inactive_customers(table.read(partitions), active_ids)
        )
    if folders := _folders_to_expire(table, active_ids):
        raise ErasureIncomplete(folders)
    return table.read()
