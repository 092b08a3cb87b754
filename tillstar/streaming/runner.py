"""Run streaming queries with exactly-once semantics for each micro-batch.

Spark may replay a batch after a restart. Each handler therefore receives a ``Step`` to pass to
its table writes, and tables skip any step they have already committed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.skew import estimated_bytes
from tillstar.session import limit_listing_parallelism, pack_files_by_size
from tillstar.sources.replay import replay_rows
from tillstar.sources.scratch import staging_area
from tillstar.sources.table import Step
from tillstar.sources.watch import MAX_BYTES_PER_BATCH, stream_parquet

# Minimum number of waves that a backfill splits a stored table into.
MIN_BACKFILL_WAVES = 2


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, such as "5 minutes", the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, Step], None],
        mode: str = "append",
    ) -> StreamingQuery:
        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            # The query id and batch ids are stable for the lifetime of the checkpoint.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with staging_area(batch.sparkSession):
                handler(batch, Step(query_id, batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(handle_batch)
            .outputMode(mode)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()


# Signature of the ``start`` method on the library's streaming classes.
QueryStarter = Callable[[DataFrame, StreamRun], StreamingQuery]


def follow(stream: DataFrame, start_query: QueryStarter, config: StreamRun) -> None:
    """Start a file-source streaming query and block until it terminates."""
    with limit_listing_parallelism(stream.sparkSession), pack_files_by_size(
        stream.sparkSession
    ):
        start_query(stream, config).awaitTermination()


def run_available_now(
    stream: DataFrame, start_query: QueryStarter, progress_dir: str
) -> None:
    """Process data that arrived since the last call with the same ``progress_dir``, then stop."""
    follow(stream, start_query, StreamRun(f"{progress_dir}/checkpoint"))


def backfill(
    df: DataFrame, order_col: str, start_query: QueryStarter, progress_dir: str
) -> None:
    """Replay stored rows through a streaming query, ordered by ``order_col``.

    Each wave holds at most roughly ``MAX_BYTES_PER_BATCH``, unless rows tied on ``order_col``
    exceed that. Progress is saved under ``progress_dir``, so a rerun resumes where it left off.
    """
    num_waves = max(MIN_BACKFILL_WAVES, estimated_bytes(df) // MAX_BYTES_PER_BATCH + 1)
    for landing_dir in replay_rows(df, order_col, progress_dir, num_waves):
        run_available_now(
            stream_parquet(df.sparkSession, landing_dir, df.schema),
            start_query,
            progress_dir,
        )
