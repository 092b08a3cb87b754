"""Sinks for downstream consumers: plain Parquet folders and warehouse tables."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.catalog import register_view
from tillstar.sources.files import Folder
from tillstar.sources.scratch import scratch_path
from tillstar.sources.table import Table

# File formats with typed columns. Any other format is handled by its connector.
FILE_FORMATS = ("parquet", "orc", "avro")


def overwrite_folder(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder, writing from all tasks in parallel, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Warehouse:
    """A destination for named tables: Spark's catalog or any connector on the classpath.

    Connectors that take the table name as an option need ``name_option``, for example
    ``Warehouse("bigquery", {...}, "table")`` or ``Warehouse("jdbc", {...}, "dbtable")``.
    ``partition_option`` and ``cluster_option`` likewise name the connector's partitioning and
    clustering options, such as ``partitionField`` and ``clusteredFields``.
    """

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    name_option: str | None = None
    partition_option: str | None = None
    cluster_option: str | None = None

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite a table and read it back."""
        self._save(df, name, "overwrite")
        return self.read(df.sparkSession, name)

    def publish(self, table: Table, name: str) -> None:
        """Sync a partitioned table to the warehouse with minimal data movement.

        By default, register a catalog view over the existing Parquet files. For other file formats
        or options, the view points to a replica updated with only new rows and changed partitions.
        Connectors get an incremental append if rows were only added, otherwise a full overwrite.
        """
        destination_id = sha256(f"{self.format} {name}".encode()).hexdigest()
        if self == Warehouse():
            register_view(table, name)
        elif self.format in FILE_FORMATS and not self.name_option:
            register_view(
                self._copy_of(table, f"{table.path}/copies/{destination_id}"), name
            )
        else:
            self._send(table, name, destination_id)

    def _copy_of(self, table: Table, path: str) -> Table:
        layout = table.schema, table.partition_by, table.cluster_by
        replica = Table(
            table.spark,
            path,
            *layout,
            file_format=self.format,
            write_options=self.options,
        )
        replica.follow(table)
        return replica

    def _send(self, table: Table, name: str, destination_id: str) -> None:
        layout = {
            self.partition_option: table.partition_by,
            self.cluster_option: ",".join(table.cluster_by),
        }
        options = {
            option: value for option, value in layout.items() if option and value
        }
        target = replace(self, options={**options, **self.options})

        def save(df: DataFrame, mode: str) -> None:
            if self.name_option or self.partition_option:
                target._save(df, name, mode)
            else:
                target._save(table.clustered(df), name, mode, table.partition_by)

        publish_log = Folder(table.spark, f"{table.path}/published")
        version = table.version()
        published_version = publish_log.greatest_number(destination_id)
        added_df = table.read_added(published_version) if published_version else None
        if added_df is None or not self._lacks_just(added_df, table, name):
            save(table.read(), "overwrite")
        elif not added_df.isEmpty():
            save(added_df, "append")
        if version > published_version:
            publish_log.create_text(f"{destination_id}/{version:08d}", "")

    def _lacks_just(self, added_df: DataFrame, table: Table, name: str) -> bool:
        """Check by row count that the target is missing only the added rows.

        Return False if the target was dropped or an interrupted run already appended to it.
        """
        try:
            return (
                self.read(table.spark, name).count() + added_df.count()
                == table.read().count()
            )
        except AnalysisException:
            return False

    def _save(
        self, df: DataFrame, name: str, mode: str, partition_by: str | None = None
    ) -> None:
        writer = df.write.format(self.format).options(**self.options).mode(mode)
        if self.name_option:
            writer.option(self.name_option, name).save()
        else:
            location_options = _table_location_options(df.sparkSession, name)
            writer.saveAsTable(name, partitionBy=partition_by, **location_options)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if not self.name_option:
            return spark.table(name)
        return spark.read.load(
            format=self.format, **self.options, **{self.name_option: name}
        )


def _table_location_options(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the writer options that allow a table to be overwritten across sessions.

    Without a metastore, table metadata is lost when the session ends but the files remain.
    Spark then refuses to overwrite them unless the table's default path is set explicitly.
    """
    database_name, _, table_name = name.rpartition(".")
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        return {}
    database = spark.catalog.getDatabase(
        database_name or spark.catalog.currentDatabase()
    )
    if database.catalog != "spark_catalog":
        return {}
    return {"path": f"{database.locationUri}/{table_name.lower()}"}


def scratch_database(spark: SparkSession) -> str:
    """Create a database in the shared scratch folder, so table names never collide across runs."""
    name = f"tillstar_{uuid.uuid4().hex}"
    location = scratch_path(spark, "database").replace("'", r"\'")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
