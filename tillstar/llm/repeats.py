"""Exact substring deduplication: find and remove repeated passages using a sparse suffix array.

Only suffixes that start at a phrase boundary are sorted, about one in 33 for 200-byte windows.
Prefix doubling ranks them, a pair of ranks identifies a window's core, and windows that share a
core are then compared by their flanks. Every window is therefore checked, with byte precision.
Phrases are sorted as 64-bit hashes; a false positive needs a collision in otherwise equal windows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm import blocks
from tillstar.llm.corpus import (
    evaluate_once,
    digest,
    deduplicate_texts,
    limit_arrow_batches,
    unwrap_rows,
    sanitize_text,
    join_to_texts,
    workspace,
    wrap_rows,
)
from tillstar.llm.phrases import PhraseParse, WindowRuns
from tillstar.llm.prefix_doubling import rank_suffixes
from tillstar.operators.skew import find_hot_keys, is_hot_key, lookup
from tillstar.session import small_tasks
from tillstar.sources.scratch import stage

MIN_LENGTH = 200

_CORE_KEYS = ["phrases", "head", "tail"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_BLOCK_BYTES = 1 << 20


def find_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Add a ``repeats`` column with the maximal spans (``start``, ``end``) of repeated UTF-8 bytes.

    A byte is repeated if it is in a ``min_length``-byte window that also occurs elsewhere, in the
    same text or another. Every occurrence is marked, including the first, so duplicate texts and
    rows are covered in full. Null, empty and shorter texts have no spans, and longer ones are never
    truncated. The output has one row per input row, so empty input yields no rows. Only ``text`` is
    read, and an existing ``repeats`` column is overwritten.
    """
    if min_length < 3:
        raise ValueError("min_length must be at least 3")
    with workspace(docs.sparkSession) as persist_result, small_tasks(docs.sparkSession):
        texts = deduplicate_texts(
            docs.where(octet_length(sanitize_text()) >= min_length)
        )
        texts = texts.withColumn("text", col("text").cast("binary"))
        ranks = rank_suffixes(_extract_phrases(texts, min_length))
        runs = stage(_runs_with_shared_phrases(texts, ranks, min_length))
        full_spans = texts.where("copies > 1").selectExpr(
            "text_no", "0 AS start", "length(text) AS end"
        )
        spans = _merge_spans(
            _find_repeated_windows(runs, min_length).unionByName(full_spans)
        )
        repeats = persist_result(
            spans.join(texts.select("text_no", "digest"), "text_no").drop("text_no")
        )
    joined = lookup(
        wrap_rows(docs, digest=digest(sanitize_text())), repeats, ["digest"]
    )
    return unwrap_rows(joined, repeats=coalesce("repeats", array().cast(_SPANS_TYPE)))


def kept_bytes(text: Column, repeats: Column) -> Column:
    """Return the bytes of ``text`` outside ``repeats``, which may split multi-byte characters."""

    def remove_repeats(data: Column) -> Column:
        return _bytes_outside_spans(data, repeats["start"], repeats["end"])

    return evaluate_once(text.cast("binary"), remove_repeats)


def kept_text(text: Column, repeats: Column) -> Column:
    """Return ``text`` without the characters that fully or partially overlap ``repeats``."""

    def remove_repeats(data: Column) -> Column:
        starts = transform(
            repeats["start"], lambda pos: _snap_to_char_boundary(data, pos, -1)
        )
        ends = transform(
            repeats["end"], lambda pos: _snap_to_char_boundary(data, pos, 1)
        )
        return _bytes_outside_spans(data, starts, ends)

    return evaluate_once(text.cast("binary"), remove_repeats).cast("string")


def _snap_to_char_boundary(data: Column, offset: Column, step: int) -> Column:
    """Move a byte offset to the nearest UTF-8 character boundary in the direction of ``step``."""

    def advance(pos: Column, _: Column) -> Column:
        is_continuation = substring(data, pos + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        return when(is_continuation, pos + step).otherwise(pos)

    return aggregate(sequence(lit(1), lit(3)), offset, advance)


def _bytes_outside_spans(data: Column, starts: Column, ends: Column) -> Column:
    """Return the bytes outside the spans, joined as hex because repeated appends are quadratic."""
    gaps = zip_with(
        array_prepend(ends, 0),
        array_append(starts, F.length(data)),
        lambda start, end: F.hex(substring(data, start + 1, end - start)),
    )
    return when(size(starts) > 0, unhex(array_join(gaps, ""))).otherwise(data)


def _flat_map_texts(
    texts: DataFrame, map_fn: Callable[..., dict], ddl: str
) -> DataFrame:
    """Flat-map ``map_fn`` over each row's values except ``text_no``, which is passed through."""
    schema = StructType.fromDDL(f"text_no long, {ddl}")
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.iter_row_blocks(batches, "text", _BLOCK_BYTES):
            results = [
                map_fn(*values)
                for values in zip(*block.drop_columns("text_no").columns)
            ]
            columns = {
                name: np.concatenate([res[name] for res in results])
                for name in results[0]
            }
            row_counts = [len(next(iter(res.values()))) for res in results]
            columns["text_no"] = np.repeat(block["text_no"].to_numpy(), row_counts)
            yield pa.record_batch(columns, schema=arrow_schema)

    limit_arrow_batches(texts)
    return texts.mapInArrow(map_batches, schema)


def _extract_phrases(texts: DataFrame, length: int) -> DataFrame:
    def parse_phrases(text: pa.Scalar) -> dict:
        parse = PhraseParse(text.as_py(), length)
        return {
            "position": np.arange(len(parse.anchors) - 1),
            "symbol": parse.symbols(),
            "reach": parse.reaches(),
            "naming_levels": parse.naming_levels(),
        }

    ddl = "position int, symbol long, reach int, naming_levels int"
    return _flat_map_texts(texts.select("text_no", "text"), parse_phrases, ddl)


def _runs_with_shared_phrases(
    texts: DataFrame, ranks: DataFrame, length: int
) -> DataFrame:
    """Return the candidate window runs whose core may be duplicated, with their flanks.

    A core is keyed by its number of ``phrases`` and the ranks of its ``head`` and ``tail``, whose
    length is the largest power of two that fits. ``lead`` is the length of the left flank.
    """

    def find_candidates(text: pa.Scalar, shared_ranks: pa.Scalar) -> dict:
        parse = PhraseParse(text.as_py(), length)
        level, position, rank = (
            field.to_numpy() for field in shared_ranks.values.flatten()
        )
        ranks_by_level = np.full((length.bit_length(), len(parse.anchors)), -1)
        ranks_by_level[level, position] = rank
        level, *starts = parse.runs.halves()
        head, tail = (ranks_by_level[level, start] for start in starts)
        is_candidate = (head >= 0) & (tail >= 0)
        runs = WindowRuns(*(column[is_candidate] for column in parse.runs))
        return {
            "start": runs.start,
            "windows": runs.windows,
            "phrases": runs.last_anchor - runs.first_anchor,
            "head": head[is_candidate],
            "tail": tail[is_candidate],
            "lead": parse.anchors[runs.first_anchor] - runs.start,
            "flanks": np.array(parse.flanks(runs), object),
        }

    shared_ranks = collect_list(struct("level", "position", "rank")).alias("shared")
    core_ranks = ranks.where("getbit(naming_levels, level) = 1")
    ranked_texts = join_to_texts(core_ranks.groupBy("text_no").agg(shared_ranks), texts)
    ddl = "start int, windows int, phrases int, head long, tail long, lead int, flanks binary"
    return _flat_map_texts(
        ranked_texts.select("text_no", "text", "shared"), find_candidates, ddl
    )


def _find_repeated_windows(runs: DataFrame, length: int) -> DataFrame:
    """Return spans covering all windows whose core and flanks occur more than once."""
    if not (hot_keys := find_hot_keys(runs, _CORE_KEYS)):
        return _compare_within_partitions(runs, length)
    unskewed = _compare_within_partitions(
        runs.where(~is_hot_key(_CORE_KEYS, hot_keys)), length
    )
    return unskewed.union(
        _compare_skewed_runs(runs.where(is_hot_key(_CORE_KEYS, hot_keys)), length)
    )


def _compare_skewed_runs(runs: DataFrame, length: int) -> DataFrame:
    """Compare runs whose core is a hot key, using aggregation and salted joins to avoid skew."""
    join_keys = [*_CORE_KEYS, "lead", "flanks"]
    run_counts = stage(
        runs.groupBy(*join_keys, "windows").agg(
            expr("count(*) AS copies"),
            expr("min(text_no) text_no"),
            expr("min(start) start"),
        )
    )
    dup_runs = lookup(
        runs, run_counts.where("copies > 1").select(join_keys), join_keys, "semi"
    )
    windows = _explode_windows(run_counts, col("windows"))
    window_counts = windows.groupBy(join_keys).agg(F.sum("copies").alias("copies"))
    dup_keys = stage(window_counts.where("copies > 1").drop("copies"))
    dup_windows = lookup(windows.where("copies = 1"), dup_keys, join_keys, "semi")
    run_spans = dup_runs.selectExpr(
        "text_no", "start", f"start + windows - 1 + {length} AS end"
    )
    return run_spans.union(
        dup_windows.selectExpr("text_no", "place", f"place + {length}")
    )


def _explode_windows(runs: DataFrame, num_windows: Column) -> DataFrame:
    """Explode each run into its first ``num_windows`` windows.

    Each window gets its own byte offset (``place``), ``lead`` and ``flanks``.
    """
    return runs.withColumn(
        "step", explode(sequence(lit(0), num_windows - 1))
    ).withColumns(
        {
            "place": expr("start + step"),
            "lead": expr("lead - step"),
            "flanks": expr("substring(flanks, step + 1, length(flanks) - windows + 1)"),
        }
    )


def _compare_within_partitions(runs: DataFrame, length: int) -> DataFrame:
    """Compare the runs of each core within one partition, using a single shuffle.

    A run with an exact duplicate is repeated in full. Runs are only exploded into windows if their
    core has a unique run, and then only one representative of each duplicate group is exploded.
    """
    core_spec = Window.partitionBy(*_CORE_KEYS).orderBy("lead", "flanks")
    full_frame = core_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def equals_adjacent(offset: int) -> Column:
        lead, flanks = (
            lag(name, offset).over(core_spec) for name in ("lead", "flanks")
        )
        return lead.eqNullSafe(col("lead")) & flanks.eqNullSafe(col("flanks"))

    runs = (
        runs.withColumns(
            {"follows": equals_adjacent(1), "precedes": equals_adjacent(-1)}
        )
        .withColumn("twin", expr("follows OR precedes"))
        .withColumn("settled", F.min("twin").over(full_frame))
        .withColumn("runs", count("*").over(full_frame))
        .where("runs > 1")
    )
    return (
        _explode_windows(runs, expr("if(settled OR follows, 1, windows)"))
        .withColumn("repeated", col("twin") | equals_adjacent(1) | equals_adjacent(-1))
        .where("repeated")
        # All windows in a run overlap, so the first and last determine their union.
        .groupBy(*_CORE_KEYS, "text_no", col("start").alias("run"))
        .agg(
            F.min("place").alias("start"),
            expr(f"max(if(twin, start + windows - 1, place)) + {length}").alias("end"),
        )
        .select("text_no", "start", "end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into a sorted ``repeats`` array."""
    text_spec = Window.partitionBy("text_no").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_frame = text_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.withColumn("opens", col("start") > coalesce(prev_max_end, lit(-1)))
        .withColumn("repeat", count_if("opens").over(cumulative_frame))
        .groupBy("text_no", "repeat")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("text_no")
        .agg(sort_array(collect_list("span")).alias("repeats"))
    )
