"""Query SCD Type 2 dimensions whose versions may overlap, leave gaps or all be open."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, sequence

from tillstar.functions.dates import next_midnight
from tillstar.operators.dedupe import last_per_key
from tillstar.operators.skew import lookup
from tillstar.sources.scratch import stage

# Histories with more spans than this are joined in buckets of this many days.
BUCKET_DAYS = 32

# Sentinel end date for open versions, later than any timestamp.
_FAR_FUTURE_DATE_SQL = "date_from_unix_date(1000000000)"


def current_versions(history: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each key's open version, using the latest if there are several."""
    open_versions = history.filter("valid_to IS NULL").select(
        key, "valid_from", *columns
    )
    return last_per_key(open_versions, [key], "valid_from").drop("valid_from")


def effective_spans(
    history: DataFrame,
    key: str,
    columns: Sequence[str],
    ceil_date: Callable[[str], Column],
) -> DataFrame:
    """Flatten each key's versions into disjoint spans ``[span_from, span_to)``.

    Where versions overlap, the one with the latest start supplies ``valid_from`` and ``columns``.
    ``span_to`` is null for open-ended spans. ``ceil_date`` rounds a timestamp up to the next date
    on which the dimension is queried. Versions not effective on any such date are dropped first,
    so the number of dates bounds a key's spans regardless of how many versions it has.
    """
    aligned = history.select(
        key,
        ceil_date("valid_from").alias("_from"),
        coalesce(ceil_date("valid_to"), expr(_FAR_FUTURE_DATE_SQL)).alias("_to"),
        "valid_from",
        *columns,
    ).filter("_from < _to")
    versions = last_per_key(aligned, [key, "_from", "_to"], "valid_from")
    candidates = (
        _spans_by_start(aligned, key)
        .join(versions, [key, "_from"])
        .filter("span_from < _to")
    )
    latest_per_span = last_per_key(
        candidates, [key, "_from", "span_from"], "valid_from"
    )
    return latest_per_span.select(key, "span_from", "span_to", "valid_from", *columns)


def _spans_by_start(aligned: DataFrame, key: str) -> DataFrame:
    """Split each key's timeline into spans at every version start and end.

    A span's ``_from`` is the latest start date among the versions still effective in it.
    """
    spans_sql = """inline(transform(cuts, (cut, at) -> named_struct(
        'span_from', cut.day,
        'span_to', get(cuts, at + 1).day,
        '_from', array_max(filter(slice(cuts, 1, at + 1), past -> past.reach > cut.day).day))))"""
    return (
        aligned.selectExpr(key, "explode(array(_from, _to)) AS day", "_to")
        .filter(f"day < {_FAR_FUTURE_DATE_SQL}")
        .groupBy(key, "day")
        .agg(F.max("_to").alias("reach"))
        .groupBy(key)
        .agg(expr("sort_array(collect_list(struct(day, reach))) AS cuts"))
        .selectExpr(key, spans_sql)
    )


def lookup_as_of(
    df: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``valid_from`` and ``columns`` from the version effective at the start of each row's day.

    No row is dropped or duplicated, and each is compared with at most ``BUCKET_DAYS`` spans.
    See ``lookup`` for ``keys_from``.
    """
    keys_from = df if keys_from is None else keys_from
    spans = stage(effective_spans(history, key, columns, next_midnight))
    join_keys = [key]
    long_histories = stage(
        spans.groupBy(key)
        .agg(
            expr("count(*) AS _spans"),
            expr("min(span_from) AS _first"),
            expr("max(span_from) AS _last"),
        )
        .filter(f"_spans > {BUCKET_DAYS}")
        .drop("_spans")
    )
    if not long_histories.isEmpty():

        def add_bucket(
            input_df: DataFrame, bucket: Column, keys_df: DataFrame
        ) -> DataFrame:
            with_bounds = lookup(input_df, long_histories, [key], keys_from=keys_df)
            return with_bounds.withColumn("_page", bucket).drop("_first", "_last")

        buckets = sequence(_page("span_from"), _page("coalesce(span_to - 1, _last)"))
        spans = stage(add_bucket(spans, explode(buckets), spans))
        df = add_bucket(df, _page(date_col), keys_from)
        keys_from = add_bucket(keys_from, _page(date_col), keys_from)
        join_keys.append("_page")

    is_effective = expr(
        f"span_from <= {date_col} AND (span_to IS NULL OR {date_col} < span_to)"
    )
    joined = lookup(df, spans, join_keys, where=is_effective, keys_from=keys_from)
    return joined.drop("span_from", "span_to", "_page")


def _page(date_sql: str) -> Column:
    """Return a date's bucket index within a long history; short histories only use bucket 0."""
    return expr(
        f"greatest(datediff(least({date_sql}, _last), _first), 0) div {BUCKET_DAYS}"
    )
