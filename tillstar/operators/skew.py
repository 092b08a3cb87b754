"""Hot key detection, repartitioning and salted joins for skewed data."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    rand,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillstar.sources.scratch import stage

# Hot keys are detected by sampling, which affects how work is distributed but never the results.
PROBE_FRACTION = 0.01
MIN_PROBE_HITS = 10
MIN_SHUFFLE_PARTITIONS = 8

# Spark does not coalesce small partitions that were assigned by ID, so enforce a minimum size.
MIN_ROWS_PER_TASK = 50_000


def shuffle_partition_count(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions, at least ``MIN_SHUFFLE_PARTITIONS``."""
    return max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MIN_SHUFFLE_PARTITIONS,
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``; for a plain scan, the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def stage_for_broadcast(rows: DataFrame) -> DataFrame:
    """Stage a likely small DataFrame to get its real size, unless it can already be broadcast.

    Spark estimates an aggregate to be as large as its input, which would rule out a broadcast.
    """
    return rows if fits_broadcast(rows) else stage(rows)


class HotKeyDetector:
    """Lazily detects hot keys for several key sets of one DataFrame in a single pass."""

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]) -> None:
        self.rows = rows
        self.key_sets = [list(keys) for keys in key_sets]

    def hot_keys(self, keys: Sequence[str]) -> dict[int, float]:
        key_set_index = self.key_sets.index(list(keys))
        return {
            key_hash: num_tasks
            for index, key_hash, num_tasks in self._hot
            if index == key_set_index
        }

    @cached_property
    def _hot(self) -> list[tuple[int, int, float]]:
        if self.rows.isStreaming:
            return []
        hashes = array(*(xxhash64(*keys) for keys in self.key_sets)).alias("keys")
        sample = self.rows.select(hashes).sample(PROBE_FRACTION, seed=0)
        key_counts = sample.select(posexplode("keys")).groupBy("pos", "col").count()
        sample_size = key_counts.agg(F.sum("count") / len(self.key_sets)).scalar()
        num_tasks = col("count") * shuffle_partition_count(self.rows) / sample_size
        hot_key_counts = key_counts.filter(
            (col("count") >= MIN_PROBE_HITS) & (num_tasks >= 1)
        )
        return hot_key_counts.select("pos", "col", num_tasks).collect()


def find_hot_keys(
    rows: DataFrame | HotKeyDetector, keys: Sequence[str]
) -> dict[int, float]:
    """Map each hot key's hash to the number of average-sized tasks it fills (at least one).

    Hot keys cannot outnumber tasks. Streaming DataFrames cannot be sampled and return none.
    """
    return (
        rows if isinstance(rows, HotKeyDetector) else HotKeyDetector(rows, keys)
    ).hot_keys(keys)


def is_hot_key(keys: Sequence[str], hot_hashes: Iterable[int]) -> Column:
    """Return a non-null predicate matching the keys reported by ``find_hot_keys``."""
    return expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)})"
    )


def is_sampled() -> Column:
    """Return a filter sampling ``PROBE_FRACTION`` of rows; it can share a scan with other work."""
    return rand(0) < PROBE_FRACTION


def is_skewed_key(sample: DataFrame, key: str) -> Column:
    """Return a non-null predicate for keys estimated to fill at least a quarter of a task."""
    key_counts = sample.groupBy(xxhash64(key).alias("hash")).count()
    threshold = key_counts.agg(
        F.sum("count") / (4 * shuffle_partition_count(sample))
    ).scalar()
    hot_keys = key_counts.filter(
        col("count") >= greatest(threshold, lit(MIN_PROBE_HITS))
    ).collect()
    return is_hot_key([key], [row.hash for row in hot_keys]) if hot_keys else lit(False)


def repartition_by_group(
    rows: DataFrame, sample: DataFrame, group: str, salt_hash: Column
) -> DataFrame:
    """Repartition evenly, keeping each group in as few partitions as it needs.

    Each group gets consecutive partitions in proportion to its share of ``sample`` (drawn with
    ``is_sampled``). ``salt_hash`` picks one of them, and its ID is added as ``_task``. Group
    counts are broadcast, so the number of groups must stay bounded as the data grows.
    """
    sample_size = max(sample.count(), 1)
    num_partitions = min(
        max(int(sample_size / PROBE_FRACTION) // MIN_ROWS_PER_TASK, 1),
        shuffle_partition_count(rows),
    )
    group_ranges = sample.groupBy(group).agg(F.count("*").alias("_hits"))
    group_ranges = group_ranges.selectExpr(
        "*", f"sum(_hits) OVER (ORDER BY {group}) - _hits AS _start"
    )
    # A group missing from the sample is small, so hash it to a single partition.
    position = coalesce(
        col("_start") + pmod(salt_hash, "_hits"), pmod(xxhash64(group), sample_size)
    )
    return (
        rows.join(broadcast(group_ranges), group, "left")
        .select(
            (position * num_partitions / sample_size).cast("int").alias("_task"),
            *rows.columns,
        )
        .repartitionById(num_partitions, "_task")
    )


def _salt_count(keys: Sequence[str], hot_keys: Mapping[int, float]) -> Column:
    """Return the number of salts for a row's key, so each fills at most a quarter of a task.

    Counts are powers of four, which limits the expression to a few set lookups.
    """
    hashes_by_count = defaultdict(list)
    for key_hash, num_tasks in hot_keys.items():
        hashes_by_count[4 ** (1 + math.ceil(math.log(num_tasks, 4)))].append(key_hash)
    count_exprs = (
        when(is_hot_key(keys, hashes), count)
        for count, hashes in hashes_by_count.items()
    )
    return coalesce(*count_exprs, lit(1))


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
    keys_from: DataFrame | HotKeyDetector | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted in
    proportion to their frequency, and only their lookup rows are replicated for each salt.

    ``how`` is left, inner, semi or anti, and ``where`` is an extra join condition. If ``rows`` is
    expensive, pass a cheaper DataFrame with the same keys, or its detector, as ``keys_from``.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    right_keys = [f"_table_{key}" for key in keys]
    lookup_df = lookup_df.selectExpr(
        *(
            f"CAST({key} AS {rows.schema[key].dataType.simpleString()}) AS {right_key}"
            for key, right_key in zip(keys, right_keys)
        ),
        *(column for column in lookup_df.columns if column not in keys),
    )
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        expr(f"{key} {equality_op} {right_key}")
        for key, right_key in zip(keys, right_keys)
    ]
    if where is not None:
        conditions.append(where)

    if fits_broadcast(lookup_df):
        lookup_df = broadcast(lookup_df)
    elif hot_keys := find_hot_keys(rows if keys_from is None else keys_from, keys):
        # Include the input partition ID in the salt so exact duplicates are also distributed.
        hashable_cols = [
            name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)
        ]
        salt = pmod(
            F.hash(*hashable_cols, spark_partition_id()), _salt_count(keys, hot_keys)
        )
        rows = rows.withColumn(
            "_salt", when(is_hot_key(keys, hot_keys), salt).otherwise(0)
        )
        all_salts = sequence(lit(0), _salt_count(right_keys, hot_keys) - 1)
        lookup_df = lookup_df.withColumn("_table_salt", explode(all_salts))
        conditions.append(expr("_salt = _table_salt"))
    return rows.join(lookup_df, reduce(and_, conditions), how).drop(
        *right_keys, "_salt", "_table_salt"
    )
