"""Validate uploaded CSV files before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, signum, when

from tillstar.functions.csv_text import count_fields
from tillstar.functions.text import is_blank
from tillstar.operators.skew import lookup
from tillstar.registry import job
from tillstar.schema import STANDARD_HEADER
from tillstar.sources.exports import (
    STANDARD_NAMES_SQL,
    parse_headers,
    open_exports,
    read_lines,
)
from tillstar.sources.inputs import read_input
from tillstar.sources.scratch import checkpoint, output_folder, stage, staging_area
from tillstar.sources.sinks import overwrite_folder


def check_files(export_lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Report each file's schema drift from the standard header and its malformed line counts.

    Lines whose field count differs from their file's header are quarantined. A single scan finds
    them and counts the rest, so valid lines are never shuffled.
    """
    header_lines = export_lines.filter("line_no = 1").selectExpr(
        "file_name", "line_text AS header"
    )
    headers = stage(
        parse_headers(header_lines).selectExpr(
            "file_name",
            "header_ok",
            "size(names) AS header_fields",
            f"size(array_except({STANDARD_NAMES_SQL}, names)) AS missing",
            f"size(filter(names, name -> NOT array_contains({STANDARD_NAMES_SQL}, name))) AS extra",
        )
    )
    field_diff_sign = signum(
        count_fields("line_text") - expr("coalesce(header_fields, 0)")
    )
    line_type = (
        when(col("line_no") == 1, "header")
        .when(is_blank("line_text"), "blank")
        .otherwise(lit(["short", "sound", "long"])[field_diff_sign.cast("int") + 1])
    )
    malformed = expr(
        "if(kind IN ('short', 'long'), struct(line_no, line_text), NULL) AS line"
    )
    line_counts = stage(
        lookup(
            export_lines, headers.select("file_name", "header_fields"), ["file_name"]
        )
        .withColumn("kind", line_type)
        .groupBy("file_name", "kind", malformed)
        .count()
    )
    quarantined = line_counts.filter("line IS NOT NULL").select(
        "file_name", "line.*", "kind"
    )
    overwrite_folder(quarantined, quarantine_path)
    return (
        line_counts.groupBy("file_name")
        .agg(
            expr("sum(if(kind = 'blank', count, 0)) AS blank_lines"),
            expr("sum(if(kind IN ('header', 'blank'), 0, count)) AS data_lines"),
            expr("sum(if(kind = 'short', count, 0)) AS short_lines"),
            expr("sum(if(kind = 'long', count, 0)) AS long_lines"),
        )
        .join(headers, "file_name", "left")
        .selectExpr(
            "file_name",
            "coalesce(header_ok, false) AS header_ok",
            f"coalesce(missing, {len(STANDARD_HEADER)}L) AS missing_columns",
            "coalesce(extra, 0L) AS extra_columns",
            "blank_lines",
            "data_lines",
            "short_lines",
            "long_lines",
        )
    )


def check_uploads(
    spark: SparkSession, input_path: str, quarantine_path: str
) -> DataFrame:
    """Run ``check_files`` on the CSV files under ``input_path``. File names must be unique."""
    with open_exports(read_lines(spark, input_path)) as exports:
        return checkpoint(check_files(exports.numbered_lines(), quarantine_path))


@job
def csv_file_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check every uploaded file for header drift and lines with the wrong number of fields."""
    lines = read_input(spark, data_dir, "export_lines")
    with staging_area(spark):
        return checkpoint(
            check_files(lines, f"{output_folder(spark, output_dir)}/malformed_lines")
        )
