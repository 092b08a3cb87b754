"""Structured Streaming sources that read files as they arrive in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Approximate micro-batch size limit for a backlog, so that a restart reprocesses only one batch.
MAX_BYTES_PER_BATCH = 2**40


def file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that recursively picks up every new file under a path.

    ``maxFileAge`` is raised because by default Spark ignores files more than a week older than
    the newest one, which could skip late-arriving exports.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under a folder.

    Without a size limit, each micro-batch includes all new files, so files delivered by a single
    rename are never split across batches.
    """
    return file_stream_reader(spark, max_bytes_per_batch).schema(schema).parquet(path)
