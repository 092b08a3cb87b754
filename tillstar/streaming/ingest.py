"""Streaming ingestion into the raw and cleaned tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tillstar.functions.parsing import parse_bigint
from tillstar.operators.dedupe import min_row_per_key
from tillstar.operators.merge import find_new_rows, filter_to_batch_ranges
from tillstar.operators.skew import repartition_by_group, is_skewed_key, is_sampled
from tillstar.plans.cleaning import validate_and_clean, first_defect
from tillstar.registry import job
from tillstar.schema import BIGINT, CLEANED_SCHEMA, LINE_KEY, RAW_SCHEMA, STRING
from tillstar.sources.exports import open_exports, stream_lines
from tillstar.sources.inputs import read_input, stream_input
from tillstar.sources.replay import replay_exports
from tillstar.sources.scratch import output_folder, stage
from tillstar.sources.table import Step, Table, PrepartitionedTable
from tillstar.streaming.runner import StreamRun, run_available_now

RAW_KEY = [f"raw_{column}" for column in LINE_KEY]


def _with_string_fields(schema: StructType, *names: str) -> StructType:
    return StructType([*schema, *(StructField(name, STRING) for name in names)])


def _order_range(order_id_col: str = "order_id") -> Column:
    """Return the lower bound of the id range that contains the order.

    A range spans 2^20 ids or 1/2048 of the id's power-of-two interval, whichever is larger,
    so the whole 64-bit id space maps to fewer than 140,000 ranges.
    """
    shift_bits = f"greatest(int(log2(abs(double({order_id_col})))) - 11, 20)"
    return expr(f"shiftleft(shiftright({order_id_col}, {shift_bits}), {shift_bits})")


def _with_order_range(raw: DataFrame) -> DataFrame:
    parsed = raw.select(parse_bigint("order_id").alias("_order_id"), "*")
    return parsed.select(_order_range("_order_id").alias("order_range"), "*")


def _dedupe_in_table_order(valid: DataFrame, sample: DataFrame) -> DataFrame:
    """Keep the minimum row per order line, reusing the shuffle for the cleaned table's layout.

    Each order goes to one task, except skewed orders, which are deduplicated first and then
    salted by item id.
    """
    is_skewed = is_skewed_key(sample, "order_id")
    rows = valid.filter(~is_skewed).union(
        min_row_per_key(valid.filter(is_skewed), LINE_KEY)
    )
    salted_hash = xxhash64("order_id", when(is_skewed, col("item_id")))
    repartitioned = repartition_by_group(
        _with_order_range(rows), _with_order_range(sample), "order_range", salted_hash
    )
    return min_row_per_key(
        repartitioned, ["order_range", "_order_id", "_task", *LINE_KEY]
    )


class ExportIngest:
    """Appends uploaded exports to the raw table and records files rejected for their header."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.raw = Table(
            spark, f"{path}/raw_sales", _with_string_fields(RAW_SCHEMA, "file_name")
        )
        self.set_aside = Table(
            spark, f"{path}/set_aside", "file_name string, header string"
        )

    def start(self, lines: DataFrame, config: StreamRun) -> StreamingQuery:
        """Start ingesting the lines that ``stream_lines`` reads from the upload folder."""
        return config.start(lines, self.apply)

    def apply(self, lines: DataFrame, step: Step) -> None:
        with open_exports(lines) as exports:
            self.set_aside.append(exports.set_aside(), step)
            self.raw.append(exports.standard_rows(), step)


class Cleaner:
    """Cleans and deduplicates raw rows, keeping the first valid delivery of each order line.

    Duplicates can arrive arbitrarily late, so a watermark could never safely expire a key.
    Checking keys against the cleaned table avoids keeping a second copy in the state store.
    The table is partitioned by order id range, and each batch reads only its own ranges.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = _with_string_fields(CLEANED_SCHEMA, *RAW_KEY).add(
            "order_range", BIGINT
        )
        table_args = f"{path}/cleaned_sales", schema, "order_range", ["order_id"]
        self.cleaned = Table(spark, *table_args)
        self._unshuffled = PrepartitionedTable(spark, *table_args)
        self.quarantine = Table(
            spark,
            f"{path}/quarantine",
            _with_string_fields(RAW_SCHEMA, "reject_reason"),
        )

    def start(self, raw: DataFrame, config: StreamRun) -> StreamingQuery:
        return config.start(raw, self.apply)

    def apply(self, raw: DataFrame, step: Step) -> None:
        if self.cleaned.is_new():
            self._fill(raw, step)
            return
        self._set_aside(raw, step)
        if self.cleaned.has(step):
            return
        valid = validate_and_clean(raw, keep_raw=LINE_KEY).withColumn(
            "order_range", _order_range()
        )
        valid = stage(valid)
        existing = self.cleaned.read(self.cleaned.partitions_of(valid))
        valid = find_new_rows(
            valid, filter_to_batch_ranges(existing, valid, "order_id"), RAW_KEY
        )
        self.cleaned.append(valid, step)

    def _set_aside(self, raw: DataFrame, step: Step) -> None:
        invalid = raw.withColumn("reject_reason", first_defect()).dropna(
            subset="reject_reason"
        )
        self.quarantine.append(invalid, step)

    def _fill(self, raw: DataFrame, step: Step) -> None:
        """Load the initial backlog in one shuffle, as there are no existing keys to check.

        The scan for invalid rows also draws the sample used to repartition the valid rows.
        """
        invalid_or_sampled = stage(
            raw.filter(first_defect().isNotNull() | is_sampled())
        )
        self._set_aside(invalid_or_sampled, step)
        sample = stage(
            invalid_or_sampled.filter(first_defect().isNull()).select("order_id")
        )
        valid = validate_and_clean(
            raw, LINE_KEY, partial(_dedupe_in_table_order, sample=sample)
        )
        # Both columns hold the same ids, but Spark only tracks the sort order of _order_id.
        self._unshuffled.append(valid.withColumn("order_id", col("_order_id")), step)


@job
def stream_csv_ingest(
    spark: SparkSession, data_dir: str, waves: int = 3, output_dir: str | None = None
) -> DataFrame:
    """Ingest exports as they land in a watched folder and count the rows of each file."""
    root = output_folder(spark, output_dir)
    ingest = ExportIngest(spark, root)
    progress_dir = f"{root}/backfills/ingest"
    for landing_dir in replay_exports(
        read_input(spark, data_dir, "export_lines"), progress_dir, waves
    ):
        run_available_now(stream_lines(spark, landing_dir), ingest.start, progress_dir)
    return (
        ingest.raw.read()
        .groupBy("file_name")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(order_id IS NULL) AS null_order_ids"),
            expr("count(DISTINCT order_id) AS distinct_orders"),
        )
    )


@job
def stream_clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, cast and deduplicate streaming order lines, quarantining invalid rows."""
    root = output_folder(spark, output_dir)
    cleaner = Cleaner(spark, root)
    run_available_now(
        stream_input(spark, data_dir, "raw_sales"),
        cleaner.start,
        f"{root}/backfills/clean",
    )
    return cleaner.cleaned.read().select(
        *RAW_KEY,
        *LINE_KEY,
        "order_date",
        "status",
        "customer_id",
        "category",
        "payment_method",
        "state",
        "quantity",
        "unit_price",
        "total_amount",
    )
