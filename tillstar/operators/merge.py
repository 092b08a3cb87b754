"""Insert-only merges and upserts for partitioned tables. Key comparisons are null-safe."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright
from pyspark.sql.types import LongType

from tillstar.operators.skew import fits_broadcast, lookup
from tillstar.sources.scratch import stage, staging_area
from tillstar.sources.table import Step, Table

MAX_RANGES = 16

# IDs are grouped into 2**12 equal-width buckets to find the gaps between them.
_CELL_BITS = 12


def filter_to_batch_ranges(
    existing: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter existing rows to those that could match the batch, based on its value ranges.

    The filter is pushed down to the Parquet scan, so a recent batch skips older files. For 64-bit
    IDs, the range is split at its widest gaps so a few old IDs do not force a scan of all of it.
    """
    min_max_aggs = [F.min(column), F.max(column)]
    min_value, max_value = batch.agg(*min_max_aggs).first()
    ranges = [(min_value, max_value)]
    if batch.schema[column].dataType == LongType() and min_value != max_value:
        bucket = shiftright(
            column, max((max_value - min_value).bit_length() - _CELL_BITS, 0)
        )
        bucket_bounds = batch.dropna(subset=column).groupBy(bucket).agg(*min_max_aggs)
        ranges = _merge_nearby_ranges(sorted(bucket_bounds.collect()))
    predicates = (col(column).between(*bounds) for bounds in ranges)
    return existing.filter(reduce(or_, predicates) | col(column).isNull())


def _merge_nearby_ranges(
    bucket_bounds: list[tuple[int, int, int]],
) -> list[tuple[int, int]]:
    _, starts, ends = zip(*bucket_bounds)
    gaps = [(end, start) for end, start in zip(ends, starts[1:]) if start > end + 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = sorted(
        [starts[0], *(bound for gap in widest_gaps for bound in gap), ends[-1]]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def find_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing``.

    The batch must be staged and unique by key. If its keys can be broadcast, a semi join
    filters the existing keys first, which avoids shuffling the existing table.
    """
    existing_keys = existing.select(*keys)
    batch_keys = batch.select(*keys)
    if fits_broadcast(batch_keys):
        existing_keys = lookup(
            existing_keys, batch_keys, keys, "semi", nulls_match=True
        )
    existing_keys = existing_keys.distinct().toDF(*(f"_known_{key}" for key in keys))
    return batch.join(
        existing_keys, [expr(f"{key} <=> _known_{key}") for key in keys], "anti"
    )


def append_missing(
    table: Table, batch: DataFrame, keys: Sequence[str], step: Step | None = None
) -> None:
    """Append rows whose key is not in any table partition. The batch must be unique by key."""
    if table.has(step):
        return
    if table.is_new():
        table.append(batch, step)
        return
    with staging_area(table.spark):
        batch = stage(batch)
        table.append(
            find_new_rows(
                batch, filter_to_batch_ranges(table.read(), batch, keys[0]), keys
            ),
            step,
        )


def upsert(
    table: Table, batch: DataFrame, keys: Sequence[str], step: Step | None = None
) -> None:
    """Upsert the batch, replacing rows with matching keys in any partition.

    The batch must be unique by key. Only partitions that gain or lose rows are rewritten.
    """
    if table.has(step):
        return
    if table.is_new():
        table.append(batch, step)
        return
    with staging_area(table.spark):
        batch = stage(batch)
        batch_keys = batch.select(*keys)
        key_and_partition_cols = list(dict.fromkeys([*keys, table.partition_by]))
        candidates = filter_to_batch_ranges(table.read(), batch, keys[0]).select(
            *key_and_partition_cols
        )
        matched = lookup(candidates, batch_keys, keys, "semi", nulls_match=True)
        affected_partitions = table.partitions_of(matched, batch)
        unchanged = lookup(
            table.read(affected_partitions), batch_keys, keys, "anti", nulls_match=True
        )
        table.replace_partitions(
            affected_partitions, unchanged.unionByName(batch), step
        )
