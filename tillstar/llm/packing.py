"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

A document is only split if it exceeds the sequence length. Documents are hashed into groups of
bounded size that are packed independently, which wastes about one sequence per group.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillstar.llm import blocks
from tillstar.llm.bpe import BLOCK_BYTES, Vocabulary
from tillstar.llm.corpus import (
    limit_arrow_batches,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from tillstar.operators.skew import find_hot_keys, is_hot_key
from tillstar.sources.scratch import stage

SEQUENCE_LENGTH = 2048
CHUNKS_PER_GROUP = 4096

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "ids array<int>"
)


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``capacity`` ids.

    Each chunk has ``doc_id``, its ``start`` in the document, its ``length``, its ``ids``, their
    checksum ``ids_crc32`` (over little-endian 32-bit values), and the document's ``doc_tokens``.
    Every input row is treated as a document, even if its ``doc_id`` is null or duplicated. Null or
    empty text yields only ``end_id``, long text is never truncated, and empty input yields no rows.
    Other columns are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks.iter_row_blocks(batches, "text", BLOCK_BYTES):
            ids, doc_offsets = vocabulary.encode_block(block["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id).astype("<i4", copy=False)
            doc_tokens = np.diff(doc_offsets) + 1
            chunk_counts = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(block)), chunk_counts)
            starts = (
                blocks.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
                * capacity
            )
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            chunk_offsets = blocks.lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "ids_crc32": [
                        zlib.crc32(part) for part in np.split(ids, chunk_offsets[1:-1])
                    ],
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": blocks.to_list_array(ids, chunk_offsets),
                }
            )

    limit_arrow_batches(docs)
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def first_fit(
    lengths: Iterable[int], num_bins: int, capacity: int
) -> Iterator[tuple[int, int]]:
    """Assign each length to the first bin that fits it, yielding the bin index and offset.

    The leaves of a tournament tree store each bin's free space and internal nodes store the
    maximum of their children, so finding and updating a bin takes logarithmic time.
    """
    num_leaves = 1 << (num_bins - 1).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    for length in lengths:
        if length > free_space[1]:
            raise ValueError(f"no sequence has room for a piece of {length} ids")
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        yield node - num_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_group: int = CHUNKS_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Ties on length are broken by ``doc_id`` and ``start``. Other columns go through the shuffle,
    so drop ``ids`` first if only the layout is needed. Empty input yields no rows.
    """
    chunks = stage(chunks)
    num_groups = max(1, -(-chunks.count() // pieces_per_group))
    doc_keys = ["doc_id", "doc_tokens"]
    group_hash = xxhash64(lit(seed), *doc_keys)
    if hot_keys := find_hot_keys(chunks, doc_keys):
        # Row ids of a staged table are stable across task retries, so they are a safe salt.
        salted_hash = xxhash64(group_hash, monotonically_increasing_id())
        group_hash = when(is_hot_key(doc_keys, hot_keys), salted_hash).otherwise(
            group_hash
        )
    sort_keys = [("length", "descending")] + [
        (name, "ascending") for name in ("doc_id", "start", "ids_crc32")
    ]

    def pack_group(group: pa.Table) -> pa.Table:
        rows = group["row"].combine_chunks()
        key_table = pa.table({name: rows.field(name) for name, _ in sort_keys})
        rows = rows.take(pc.sort_indices(key_table, sort_keys))
        layout = np.array(
            list(first_fit(rows.field("length").to_pylist(), len(rows), capacity))
        )
        sequence_ids = layout[:, 0] * num_groups + group["group"][0].as_py()
        return pa.table(
            {"row": rows, "sequence_id": sequence_ids, "offset": layout[:, 1]}
        )

    bucketed = wrap_rows(chunks, group=pmod(group_hash, lit(num_groups)))
    schema = (
        StructType([bucketed.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = bucketed.groupBy("group").applyInArrow(pack_group, schema)
    return unwrap_rows(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate chunks into one row per ``sequence_id``.

    Each row has the sequence's ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks.
    ``n_tokens`` counts the ids before padding. A sequence is padded to ``capacity`` unless its
    length is a power of two.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        chunks, F.sum("length").alias("n_tokens")
    )
    pad_length = expr(f"if(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens))")
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces.ids"), array_repeat(lit(pad_id), pad_length)).alias(
            "ids"
        ),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
