"""Deterministic deduplication.

``dropDuplicates`` keeps an arbitrary row, so results can differ between runs. These helpers pick
the row by an explicit ordering. Spark applies the rank-1 filter both before and after the
shuffle, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr


def packed(columns: Sequence[str]) -> Column:
    """Pack columns into a struct, which compares field by field with nulls equal and first."""
    return expr(f"struct({', '.join(columns)})")


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def min_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row per key, ordered by the non-key columns left to right, nulls first."""
    return _top_row_per_key(
        df, keys, ", ".join(name for name in df.columns if name not in keys)
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return each key's row with the smallest ``order_col``, which must be unique per key."""
    return _top_row_per_key(df, keys, order_col)


def last_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return each key's row with the largest ``order_col``, which must be unique per key."""
    return _top_row_per_key(df, keys, f"{order_col} DESC")


def _top_row_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS _rank"
    return df.selectExpr("*", rank_sql).filter("_rank = 1").drop("_rank")
