"""Grouping sets with exact distinct counts and a shuffle cost independent of the number of sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit


def distinct_subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    masks: Sequence[int],
    entity: str,
    count_name: str,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Compute sums and the distinct count of non-null ``entity`` values for each grouping set.

    A mask has one bit per dimension, most significant first; a set bit rolls up that dimension
    and outputs it as null. The mask is returned in ``rollup_mask``.

    ``cube`` with ``count_distinct`` would shuffle each row once per grouping set. Instead, rows
    are pre-aggregated per entity at the finest grain, which bounds even a hot entity's row count,
    then repartitioned by entity so each set is deduplicated without another shuffle.
    """
    sum_aggs = [F.sum(name).alias(name) for name in sums]
    dimension_bits = {
        name: 1 << position for position, name in enumerate(reversed(dimensions))
    }
    return (
        df.groupBy(entity, *dimensions)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .repartition(entity)
        .withColumn("rollup_mask", explode(lit(list(masks))))
        .withColumns(
            {
                name: expr(f"if(rollup_mask & {bit} = 0, {name}, NULL)")
                for name, bit in dimension_bits.items()
            }
        )
        .groupBy(entity, "rollup_mask", *dimensions)
        .agg(*sum_aggs)
        .groupBy("rollup_mask", *dimensions)
        .agg(count(entity).alias(count_name), *sum_aggs)
    )
