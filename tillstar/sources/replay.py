"""Replay archived tables as the input files that the jobs expect, for backfills.

Rows are repartitioned but never modified. A replay restarted with the same root resumes where
it stopped.
"""

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, concat, expr, lit, percentile_approx

from tillstar.operators.skew import shuffle_partition_count
from tillstar.sources.exports import MISSING_HEADER, PARTS_SUFFIX
from tillstar.sources.files import Folder

# Large exports are distributed round-robin across write tasks in chunks of this many lines.
LINES_PER_TURN = 20_000


def restore_exports(export_lines: DataFrame, path: str, waves: int = 1) -> str:
    """Write archived lines as CSV files under ``path``, hash-partitioned into ``wave=<n>`` folders.

    Large exports are split into parts that each repeat the header, so they are written in parallel.
    """
    num_partitions = shuffle_partition_count(export_lines)
    lines = export_lines.selectExpr(
        f"pmod(xxhash64(file_name), {waves}) AS wave",
        "file_name",
        f"int(pmod(hash(file_name) + line_no div {LINES_PER_TURN}, {num_partitions})) AS task",
        "nullif(line_no, 1) AS line_no",
        "line_text",
    )
    headers = export_lines.filter("line_no = 1").select("file_name", "line_text")
    parts = lines.select("wave", "file_name", "task").distinct()
    part_headers = parts.join(headers, "file_name", "left").fillna(
        {"line_text": MISSING_HEADER}
    )
    (
        lines.filter("line_no IS NOT NULL")
        .unionByName(part_headers, allowMissingColumns=True)
        .withColumn("file_name", concat("file_name", lit(PARTS_SUFFIX)))
        .repartitionById(num_partitions, "task")
        .sortWithinPartitions("wave", "file_name", asc_nulls_first("line_no"))
        .drop("task", "line_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("wave", "file_name")
        .text(path)
    )
    return path


def replay_exports(export_lines: DataFrame, root: str, waves: int) -> Iterator[str]:
    """Deliver complete exports to an inbox under ``root``, yielding its path after each wave."""
    folder = Folder(export_lines.sparkSession, root)
    return _deliver_waves(
        folder, lambda path: restore_exports(export_lines, path, waves)
    )


def replay_rows(df: DataFrame, order: str, root: str, waves: int) -> Iterator[str]:
    """Deliver rows as Parquet to an inbox under ``root``, yielding its path after each wave.

    Rows are range-partitioned by the SQL expression ``order`` into waves of similar size.
    Rows with equal values land in the same wave.
    """
    quantiles = [wave / waves for wave in range(1, waves + 1)]
    bounds = df.agg(percentile_approx(expr(order), quantiles, 1000)).scalar()
    wave_sql = " + ".join(
        ["0", *(f"int({order} > _ends[{wave}])" for wave in range(waves - 1))]
    )
    waves_df = (
        df.withColumn("_ends", bounds).withColumn("wave", expr(wave_sql)).drop("_ends")
    )
    return _deliver_waves(
        Folder(df.sparkSession, root), waves_df.write.partitionBy("wave").parquet
    )


def _deliver_waves(root: Folder, write_waves: Callable[[str], object]) -> Iterator[str]:
    if not root.exists("outbox"):
        staged_name = f"draft-{uuid.uuid4().hex}"
        write_waves(f"{root.path}/{staged_name}")
        root.publish(staged_name, "outbox")
    if root.exists("inbox"):
        yield f"{root.path}/inbox"
    waves = [name for name in root.names("outbox") if name.startswith("wave=")]
    for wave in sorted(waves, key=lambda name: int(name.removeprefix("wave="))):
        root.publish(f"outbox/{wave}", f"inbox/{wave}")
        yield f"{root.path}/inbox"
