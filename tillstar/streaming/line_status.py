"""Track the current status of each order line across redeliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.merge import filter_to_batch_ranges
from tillstar.operators.ordered import add_window_columns
from tillstar.operators.skew import lookup
from tillstar.registry import job
from tillstar.schema import LINE_KEY
from tillstar.sources.inputs import read_input
from tillstar.sources.scratch import output_folder, stage
from tillstar.sources.table import Step, Table
from tillstar.streaming.runner import StreamRun, backfill

_STATE_SCHEMA = """
    order_id bigint, item_id bigint, deliveries bigint, first_status string, last_status string,
    status_changes bigint, total_amount double, last_loaded_at timestamp_ntz, first_seen date
"""


class LineTracker:
    """Maintains one state row per order line from feed rows that arrive in ``row_id`` order.

    The table is partitioned by the date a line was first seen. Redeliveries mostly affect recent
    lines, so a batch rewrites few partitions however large the table grows. Existing states are
    filtered to the batch's keys before the join.
    """

    COLUMNS = [*LINE_KEY, "row_id", "loaded_at", "status", "total_amount"]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.states = Table(
            spark, f"{path}/line_states", _STATE_SCHEMA, "first_seen", LINE_KEY
        )

    def start(self, feed: DataFrame, config: StreamRun) -> StreamingQuery:
        return config.start(
            feed.filter("item_id IS NOT NULL").select(self.COLUMNS), self.apply
        )

    def apply(self, deliveries: DataFrame, step: Step) -> None:
        if self.states.has(step):
            return
        new_states = stage(summarise_deliveries(deliveries))
        batch_keys = new_states.select(*LINE_KEY)
        candidates = filter_to_batch_ranges(self.states.read(), new_states, "order_id")
        old_states = stage(lookup(candidates, batch_keys, LINE_KEY, "semi"))
        joined = new_states.alias("new").join(old_states.alias("old"), LINE_KEY, "left")
        merged = joined.selectExpr(
            *LINE_KEY,
            "new.deliveries + coalesce(old.deliveries, 0) AS deliveries",
            "coalesce(old.first_status, new.first_status) AS first_status",
            "new.last_status",
            """new.status_changes + coalesce(
                   old.status_changes + int(old.last_status != new.first_status), 0)
               AS status_changes""",
            "new.total_amount",
            "new.last_loaded_at",
            "coalesce(old.first_seen, new.first_seen) AS first_seen",
        )
        affected_partitions = self.states.partitions_of(merged)
        unchanged = lookup(
            self.states.read(affected_partitions), batch_keys, LINE_KEY, "anti"
        )
        self.states.replace_partitions(
            affected_partitions, unchanged.unionByName(merged), step
        )


def summarise_deliveries(deliveries: DataFrame) -> DataFrame:
    """Aggregate the given deliveries into one state row per order line, ignoring stored state."""
    with_previous = add_window_columns(
        deliveries, LINE_KEY, ["row_id"], previous={"before": col("status")}
    )
    return with_previous.groupBy(*LINE_KEY).agg(
        expr("count(*) AS deliveries"),
        expr("min_by(status, row_id) AS first_status"),
        expr("max_by(status, row_id) AS last_status"),
        expr("count_if(status != before) AS status_changes"),
        expr("max_by(total_amount, row_id) AS total_amount"),
        expr("max_by(loaded_at, row_id) AS last_loaded_at"),
        expr("date(min(loaded_at)) AS first_seen"),
    )


@job
def stream_line_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track every order line's current status and how often it changed."""
    root = output_folder(spark, output_dir)
    tracker = LineTracker(spark, root)
    feed = read_input(spark, data_dir, "cleaned_feed").select(LineTracker.COLUMNS)
    backfill(feed, "row_id", tracker.start, f"{root}/backfills/lines")
    return tracker.states.read().drop("first_seen")
