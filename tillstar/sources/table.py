"""Partitioned Parquet tables with atomic, retry-safe writes.

Spark's built-in overwrite deletes the old files first, and its append cannot distinguish a retry
from new data. Here every write goes to a new folder and is then committed by publishing a small
JSON manifest of the live folders::

    <table>/data/write_id=<id>/<column>=<value>/*.parquet
    <table>/commits/00000001.json

Files are never deleted, so a DataFrame read before a write stays valid. A table supports only one
writer at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType, StructField, StructType

from tillstar.session import parallelise_small_writes, limit_listing_parallelism
from tillstar.sources import partition_names
from tillstar.sources.files import Folder
from tillstar.sources.partition_names import (
    LONG_TEXT,
    PartitionValue,
    folders_for_values,
    is_hashed,
)

MAX_ROWS_PER_FILE = 5_000_000

# Compact a partition's folders into one once appends leave this many at the same compaction level.
MERGED_AT_ONCE = 16


class Step(NamedTuple):
    """An idempotency key: a writer and its increasing number, such as a load or micro-batch ID.

    A table commits each step at most once, so a write is safe to retry after an interruption.
    """

    writer: str
    number: int


class _Commit(NamedTuple):
    version: int
    folders: list[str]
    steps: dict[str, int]

    def covers(self, step: Step | None) -> bool:
        last_committed = self.steps.get(step.writer) if step else None
        return last_committed is not None and last_committed >= step.number


def _commit_file(version: int) -> str:
    return f"commits/{version:08d}.json"


def _compaction_count(folder: str) -> int:
    """Return a folder's compaction level, encoded as one ``m`` per compaction in its write ID."""
    return folder.split("/")[1].count("m")


class Table:
    """A Parquet table with atomic writes.

    ``partition_by`` names the partition column. Files within a partition are sorted by
    ``cluster_by``, so that a filter on those columns skips most row groups.
    ``file_format`` and ``write_options`` support consumers that need a format other than Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
        file_format: str = "parquet",
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.cluster_by = list(cluster_by)
        self.file_format = file_format
        self.write_options = {
            "maxRecordsPerFile": max_rows_per_file,
            **(write_options or {}),
        }
        self._root = Folder(spark, path)
        self.path = self._root.path
        self._known = self._version(0)
        self._last_scan: tuple[list[str], DataFrame] | None = None
        self.text_partitions = bool(partition_by) and (
            self.schema[partition_by].dataType == StringType()
        )

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally only some partitions. A new table reads as empty."""
        folders = self.live_folders()
        if partitions is not None:
            folders = folders_for_values(folders, partitions)
        if self._last_scan is None or self._last_scan[0] != folders:
            self._last_scan = (folders, self._scan(folders))
        return self._last_scan[1]

    def read_before(self, step: Step) -> DataFrame:
        """Read the snapshot from just before ``step`` was committed."""
        return self._scan(self._last_without(step).folders)

    def read_at(self, version: int, partitions: Iterable[PartitionValue]) -> DataFrame:
        """Read the given partitions as of ``version``."""
        return self._scan(
            folders_for_values(self._version(version).folders, partitions)
        )

    def changed_partitions(
        self, from_version: int, to_version: int
    ) -> set[PartitionValue]:
        """Return the partitions whose files differ between two versions."""
        changed = set(self._version(from_version).folders) ^ set(
            self._version(to_version).folders
        )
        return {
            partition_names.decode_name(partition_names.name_of(folder))
            for folder in changed
        }

    def version_before(self, step: Step) -> int:
        """Return the latest version that does not include ``step``."""
        return self._last_without(step).version

    def took_in_a_row(self, first_step: Step, second_step: Step) -> bool:
        """Return whether two steps were committed consecutively, with no write in between."""
        return self.version_before(first_step) + 1 == self.version_before(second_step)

    def read_added(self, version: int) -> DataFrame | None:
        """Return rows appended after ``version``, or None if rows were replaced or files expired."""
        added = []
        previous = set(self._version(version).folders)
        for base_version in range(version, self.version()):
            current = set(self._version(base_version + 1).folders)
            if not any(map(_compaction_count, current - previous)):
                if previous - current:
                    return None
                added += sorted(current - previous)
            previous = current
        return self._scan(added) if all(map(self._root.exists, added)) else None

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._latest().version

    def live_folders(self) -> list[str]:
        """Return the folders in the latest snapshot, relative to the table's path."""
        return self._latest().folders

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return self.version() == 0

    def has(self, step: Step | None) -> bool:
        """Return whether this step, or a later one from the same writer, is already committed."""
        return self._latest().covers(step)

    def partitions_of(self, *dfs: DataFrame) -> set[PartitionValue]:
        """Return the DataFrames' distinct partition values, collecting one row per partition."""
        values = reduce(DataFrame.union, (df.select(self.partition_by) for df in dfs))
        if not self.text_partitions:
            return {row[0] for row in values.distinct().collect()}
        names = partition_names.encode(values, self.partition_by).drop(LONG_TEXT)
        return {
            partition_names.decode_name(row[0]) for row in names.distinct().collect()
        }

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column and sort; Spark splits skewed partitions over tasks."""
        rebalanced = df.hint("rebalance", self.partition_by)
        return rebalanced.sortWithinPartitions(self.partition_by, *self.cluster_by)

    def overwrite(self, df: DataFrame, step: Step | None = None) -> None:
        """Replace all rows but keep the record of committed steps, as a compaction does."""
        self._commit(self._latest(), [], df, step)

    def restart(self, df: DataFrame, step: Step | None = None) -> None:
        """Replace all rows and clear the committed steps, so that earlier loads can be replayed."""
        self._commit(self._latest()._replace(steps={}), [], df, step)

    def append(self, df: DataFrame, step: Step | None = None) -> None:
        """Append rows. Compaction keeps the live folder count logarithmic in the append count."""
        latest = self._latest()
        self._commit(latest, latest.folders, df, step)
        while to_compact := self._crowded_folders():
            retained = sorted(set(self.live_folders()) - set(to_compact))
            level = _compaction_count(to_compact[0]) + 1
            self._commit(self._latest(), retained, self._scan(to_compact), None, level)

    def replace_partitions(
        self,
        partitions: Iterable[PartitionValue],
        df: DataFrame,
        step: Step | None = None,
    ) -> None:
        """Truncate the given partitions and add rows, leaving other partitions' files untouched."""
        latest = self._latest()
        replaced = set(folders_for_values(latest.folders, partitions))
        self._commit(
            latest, [name for name in latest.folders if name not in replaced], df, step
        )

    def follow(self, source: "Table") -> None:
        """Sync from ``source`` by appending its new rows, or else replacing changed partitions."""
        synced_version = self._latest().steps.get("source", 0)
        step = Step("source", source.version())
        if (added_df := source.read_added(synced_version)) is not None:
            self.append(added_df, step)
        else:
            changed = source.changed_partitions(synced_version, step.number)
            self.replace_partitions(changed, source.read(changed), step)

    def superseded_folders(self) -> list[str]:
        """List formerly live folders for retention cleanup. In-progress writes are never listed."""
        latest = self._latest()
        historical = {
            name for v in range(latest.version) for name in self._version(v).folders
        }
        superseded = filter(self._root.exists, sorted(historical - set(latest.folders)))
        return [f"{self._root.path}/{name}" for name in superseded]

    def _crowded_folders(self) -> list[str]:
        """Return the next folders due for compaction, all at the same compaction level."""
        tiers = defaultdict(list)
        for folder in self.live_folders():
            tiers[(_compaction_count(folder), *folder.split("/")[2:])].append(folder)
        due = [
            folder
            for tier in tiers.values()
            if len(tier) >= MERGED_AT_ONCE
            for folder in tier
        ]
        return [
            folder
            for folder in due
            if _compaction_count(folder) == _compaction_count(due[0])
        ]

    def _scan(self, folders: list[str]) -> DataFrame:
        df = self._files([name for name in folders if not is_hashed(name)], self.schema)
        if self.text_partitions:
            decoded_value = expr(partition_names.decode_sql(self.partition_by))
            df = df.withColumn(self.partition_by, decoded_value)
        if hashed := list(filter(is_hashed, folders)):
            schema = StructType([*self.schema, StructField(LONG_TEXT, StringType())])
            hashed_df = self._files(hashed, schema).withColumn(
                self.partition_by, col(LONG_TEXT)
            )
            df = df.unionByName(hashed_df, allowMissingColumns=True)
        return df.selectExpr(*self.schema.names)

    def _files(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema)
        root = self._root.path
        if not folders:
            return reader.parquet().limit(0)
        with limit_listing_parallelism(self.spark):
            paths = [f"{root}/{name}" for name in folders]
            return reader.load(paths, self.file_format, basePath=f"{root}/data")

    def _latest(self) -> _Commit:
        version = self._known.version or self._root.greatest_number("commits", ".json")
        while self._root.exists(_commit_file(version + 1)):
            version += 1
        if version != self._known.version:
            self._known = self._version(version)
        return self._known

    def _last_without(self, step: Step) -> _Commit:
        commit = self._latest()
        while commit.covers(step):
            commit = self._version(commit.version - 1)
        return commit

    def _version(self, version: int) -> _Commit:
        if version == 0:
            return _Commit(0, [], {})
        return _Commit(**json.loads(self._root.read_text(_commit_file(version))))

    def _commit(
        self,
        base: _Commit,
        retained: list[str],
        df: DataFrame,
        step: Step | None,
        level: int = 0,
    ) -> None:
        if base.covers(step):
            return
        folder = f"data/write_id=w{'m' * level}{uuid.uuid4().hex}"
        steps = base.steps | dict([step] if step else [])
        commit = _Commit(base.version + 1, retained + self._write(df, folder), steps)
        self._root.create_text(f"{folder}/_commit", json.dumps(commit._asdict()))
        self._root.publish(f"{folder}/_commit", _commit_file(commit.version))

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        """Write rows under a new folder and return the folders that contain the data files."""
        writer = (
            self._lay_out(df)
            .write.format(self.file_format)
            .options(**self.write_options)
        )
        if not self.partition_by:
            writer.save(f"{self._root.path}/{folder}")
            return [folder]
        with parallelise_small_writes(df.sparkSession):
            writer.partitionBy(self.partition_by).save(f"{self._root.path}/{folder}")
        return [f"{folder}/{name}" for name in self._root.names(folder) if "=" in name]

    def _lay_out(self, df: DataFrame) -> DataFrame:
        df = df.to(self.schema)
        if not self.partition_by:
            return df
        if self.text_partitions:
            df = partition_names.encode(df, self.partition_by)
        return self.clustered(df)


class PrepartitionedTable(Table):
    """A table that skips rebalancing, as each partition is already spread evenly over few tasks."""

    def clustered(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.partition_by, *self.cluster_by)
