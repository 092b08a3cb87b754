"""Read uploaded CSV exports, parsing each file according to its own header.

Spark's CSV source applies one schema to a whole folder and silently misaligns the columns of
any file that differs. Files are therefore read as splittable text, and their lines are parsed
into the declared schema only after each file's header has been identified.

The text is neither cached nor shuffled. The first pass extracts each file's header and counts
header-like lines. The second pass filters out all such lines and joins only against files with
non-standard headers. The rare data lines that look like headers are restored from the counts.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tillstar.functions.csv_text import field_at, split_line
from tillstar.functions.text import is_blank
from tillstar.operators.skew import lookup, stage_for_broadcast
from tillstar.schema import RAW_COLUMNS, STANDARD_HEADER
from tillstar.session import limit_listing_parallelism, pack_files_by_size
from tillstar.sources.scratch import stage, staging_area
from tillstar.sources.watch import MAX_BYTES_PER_BATCH, file_stream_reader

# Placeholder first line for a restored export whose original header is missing.
MISSING_HEADER = "<header lost>"

# An export may be stored as a ``file_name=<name>.parts`` folder; each part repeats the header.
PARTS_SUFFIX = ".parts"

STANDARD_NAMES_SQL = (
    "array(" + ", ".join(f"'{name.lower()}'" for name in STANDARD_HEADER) + ")"
)

# Matches the standard header regardless of case or quoting, and most non-standard headers.
_HEADER_PREDICATE_SQL = (
    f"""startswith(lower(replace(left(line_text, 16), '"')), '{STANDARD_HEADER[0]}')"""
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text lines of a CSV file, or of all files under a folder."""
    with limit_listing_parallelism(spark):
        return _with_file_metadata(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(
    spark: SparkSession, path: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Streaming version of ``read_lines``. A file is never split across micro-batches."""
    with limit_listing_parallelism(spark):
        return _with_file_metadata(
            file_stream_reader(spark, max_bytes_per_batch).text(path)
        )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def parse_headers(headers: DataFrame) -> DataFrame:
    """Parse ``header`` into ``spelling`` (original case), lowercase ``names`` and ``header_ok``."""
    return (
        headers.withColumn("spelling", split_line("header"))
        .withColumn("names", F.expr("transform(spelling, name -> lower(name))"))
        .withColumn("header_ok", F.expr(f"names = {STANDARD_NAMES_SQL}"))
    )


@dataclass(frozen=True)
class Exports:
    """A set of CSV files with parsed headers. Create one with ``open_exports``."""

    lines: DataFrame
    headers: DataFrame
    lookalikes: DataFrame

    def set_aside(self) -> DataFrame:
        """Return the name and header of each file excluded from ``standard_rows``."""
        return (
            self.headers.filter("NOT header_ok")
            .select("file_name", "header")
            .distinct()
        )

    def numbered_lines(self) -> DataFrame:
        """Return ``file_name``, 1-based ``line_no`` and ``line_text``, including header lines."""
        lines = stage(self.lines.withColumn("line_id", monotonically_increasing_id()))
        split_keys = ["file_path", "split_start"]
        prior_lines_sql = (
            "sum(size) OVER (PARTITION BY file_path ORDER BY split_start) - size"
        )
        offsets = stage(
            lines.groupBy(*split_keys)
            .agg(F.expr("min(line_id) AS first_id"), F.expr("count(*) AS size"))
            .selectExpr(*split_keys, f"{prior_lines_sql} + 1 - first_id AS shift")
            .withColumn("file_name", _file_name())
        )
        joined = lookup(lines, offsets, split_keys)
        return joined.selectExpr("file_name", "line_id + shift AS line_no", "line_text")

    def standard_rows(self) -> DataFrame:
        """Parse files with the standard header into ``file_name`` and the raw columns."""
        nonstandard = stage_for_broadcast(
            self.headers.filter("NOT header_ok").select("file_path")
        )
        lines = self._data_lines(self.lines)
        lines = lookup(lines, nonstandard, ["file_path"], "anti", keys_from=self.lines)
        columns = (
            f"{field_at('fields', i)} AS {name}" for i, name in enumerate(RAW_COLUMNS)
        )
        return lines.withColumn("fields", split_line("line_text")).selectExpr(
            "file_name", *columns
        )

    def rows_by_header(self) -> DataFrame:
        """Parse files of any layout into ``file_name``, the raw columns and ``extra_fields``.

        Columns missing from a file are null. Non-empty values of unrecognised columns are kept
        in ``extra_fields`` as ``name=value`` pairs delimited by ``|``.
        """
        mappings = self.headers.filter("NOT header_ok").selectExpr(
            "file_path",
            f"header = '{MISSING_HEADER}' AS lost",
            f"transform({STANDARD_NAMES_SQL}, name -> int(array_position(names, name)) - 1) AS places",
            f"""filter(
                transform(spelling, (name, place) -> named_struct('name', name, 'at', place)),
                extra -> NOT array_contains({STANDARD_NAMES_SQL}, names[extra.at])) AS extras""",
        )
        positions = F.expr(f"coalesce(places, sequence(0, {len(RAW_COLUMNS) - 1}))")
        columns = (field_at("fields", f"places[{i}]") for i in range(len(RAW_COLUMNS)))
        extra_field_sql = f"extra.name || '=' || {field_at('fields', 'extra.at')}"
        lines = self._data_lines(self._without_unlike_headers())
        return (
            lookup(
                lines,
                stage_for_broadcast(mappings),
                ["file_path"],
                keys_from=self.lines,
            )
            .filter("lost IS NOT TRUE")
            .withColumns({"fields": split_line("line_text"), "places": positions})
            .selectExpr(
                "file_name",
                *columns,
                f"nullif(array_join(transform(extras, extra -> {extra_field_sql}), '|'), '')",
            )
            .toDF("file_name", *RAW_COLUMNS, "extra_fields")
        )

    def _data_lines(self, lines: DataFrame) -> DataFrame:
        """Drop blank lines and the headers that match the header predicate."""
        non_headers = lines.filter(f"NOT {_HEADER_PREDICATE_SQL}").select(
            "file_path", "line_text"
        )
        data_lines = non_headers.union(_repeat_lines(self.lookalikes)).filter(
            ~is_blank("line_text")
        )
        return data_lines.withColumn("file_name", _file_name())

    def _without_unlike_headers(self) -> DataFrame:
        """Drop headers the predicate misses. Restoring identical data lines takes an extra pass."""
        keys = ["file_path", "line_text"]
        headers = self.headers.select("file_path", "header").toDF(*keys)
        unmatched = headers.filter(f"NOT {_HEADER_PREDICATE_SQL}")
        if unmatched.isEmpty():
            return self.lines
        unmatched = stage_for_broadcast(unmatched)
        lines = self.lines.select(*keys)
        duplicates = (
            lookup(lines, unmatched, keys, "semi")
            .groupBy(*keys)
            .agg(F.expr("count(*) - 1 times"))
        )
        return lookup(lines, unmatched, keys, "anti").union(_repeat_lines(duplicates))


@contextmanager
def open_exports(lines: DataFrame) -> Iterator[Exports]:
    """Extract each file's header from ``read_lines`` output or a ``stream_lines`` micro-batch."""
    candidate_sql = (
        "if(split_start = 0, struct(monotonically_increasing_id(), line_text), NULL)"
    )
    header_like_sql = f"if({_HEADER_PREDICATE_SQL}, line_text, NULL)"
    counts = (
        lines.selectExpr(
            "file_path", f"{header_like_sql} AS line_text", f"{candidate_sql} AS line"
        )
        .groupBy("file_path", "line_text")
        .agg(F.min("line").alias("first"), count("*").alias("lines"))
        .selectExpr(
            "*", "(first = min(first) OVER (PARTITION BY file_path)) IS TRUE AS heads"
        )
    )
    with staging_area(lines.sparkSession), pack_files_by_size(lines.sparkSession):
        counts = stage(counts.filter("heads OR line_text IS NOT NULL"))
        headers = counts.filter("heads").select(
            "file_path",
            col("first.line_text").alias("header"),
            _file_name().alias("file_name"),
        )
        header_like = counts.selectExpr(
            "file_path", "line_text", "lines - int(heads) AS times"
        )
        yield Exports(
            lines, parse_headers(headers), header_like.filter("line_text IS NOT NULL")
        )


def _repeat_lines(lines: DataFrame) -> DataFrame:
    """Replicate each line by the count in its ``times`` column."""
    exploded = lines.filter("times > 0").withColumn(
        "copy", F.expr("explode(sequence(1, times))")
    )
    return exploded.select("file_path", "line_text")


def _file_name() -> Column:
    """Extract the file name from ``file_path``, using the folder name for a multi-part export."""

    def url_decode_sql(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    folder_sql = (
        f"get(regexp_extract_all(file_path, '/file_name=([^/]*){PARTS_SUFFIX}/'), 0)"
    )
    return F.expr(
        url_decode_sql(
            f"coalesce({url_decode_sql(folder_sql)}, substring_index(file_path, '/', -1))"
        )
    )
