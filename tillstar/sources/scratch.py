"""Materialise intermediate results in shared storage so that they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import small_tasks, unsorted_writes
from tillstar.sources.files import Folder

log = logging.getLogger(__name__)

_STAGING_FOLDER: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tillstar-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/tillstar"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used before."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up with the active ``staging_area``, if any."""
    return (
        f"{_STAGING_FOLDER.get() or _scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new scratch path."""
    folder = output_dir or scratch_path(spark, "output")
    log.info("outputs go to %s", folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage, so that all consumers see the same rows."""
    _scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet for accurate size statistics and column pruning."""
    path = staging_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_partitioned(rows: DataFrame, partition_by: str) -> DataFrame:
    """Like ``stage``, but partition by a temporal or numeric column to allow partition pruning."""
    spark = rows.sparkSession
    path = staging_path(spark, "stage")
    with small_tasks(spark), unsorted_writes(spark):
        rows.write.partitionBy(partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def stage_bucketed(rows: DataFrame, bucket_key: str) -> DataFrame:
    """Stage rows just grouped by a key in buckets, so later joins on it do not shuffle them.

    Spark reads bucketing metadata only from the catalog, so the files are temporarily registered
    as an external table.
    """
    spark = rows.sparkSession
    table_name = f"tillstar_stage_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = rows.write.bucketBy(num_buckets, bucket_key)
    writer.saveAsTable(table_name, "parquet", path=staging_path(spark, "stage"))
    staged = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return staged


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[None]:
    """Stage data in a temporary folder that is deleted when the block exits.

    DataFrames created inside the block must not be used after it.
    """
    with Folder(spark, _scratch_root(spark)).temporary_subfolder() as path:
        token = _STAGING_FOLDER.set(path)
        try:
            yield
        finally:
            _STAGING_FOLDER.reset(token)
