"""Spark session creation and temporary configuration overrides."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SMALL_PARTITION = "8m"

_LOCK = Lock()
_ACTIVE_OVERRIDES: Counter = Counter()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a UTC session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording a call site for every column operation makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One star schema load generates more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | dict(settings or {})).getOrCreate()


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per directory."""
    cores = str(spark.sparkContext.defaultParallelism)
    return default_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


def pack_files_by_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost so files are packed into tasks by actual size.

    Spark adds 4 MB per file by default. With many small files, this puts all large ones in one task.
    """
    return default_setting(spark, "spark.sql.files.openCostInBytes", "64k")


def parallelise_small_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit AQE coalescing, since writing many small files from one task is slow."""
    return default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task write several output partitions concurrently to avoid a sort."""
    return default_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "8")


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce input and shuffle partition sizes to one eighth of Spark's defaults.

    Spark sizes partitions by compressed bytes, and narrow numeric rows are 10x larger in memory.
    """
    with (
        default_setting(spark, "spark.sql.files.maxPartitionBytes", "16m"),
        default_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SMALL_PARTITION
        ),
    ):
        yield


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of a block, unless the user has already set it.

    Blocks may overlap across threads; the last one to exit unsets the value.
    """
    override_key = (spark._jsparkSession.hashCode(), key)
    with _LOCK:
        should_override = (
            _ACTIVE_OVERRIDES[override_key] > 0 or spark.conf.get(key, None) is None
        )
        if should_override:
            _ACTIVE_OVERRIDES[override_key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _LOCK:
            if should_override:
                _ACTIVE_OVERRIDES[override_key] -= 1
                if _ACTIVE_OVERRIDES[override_key] == 0:
                    del _ACTIVE_OVERRIDES[override_key]
                    spark.conf.unset(key)
