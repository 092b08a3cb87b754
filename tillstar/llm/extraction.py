"""Extract the main text of web pages using wrappers inferred from all pages of each host.

Each task aggregates its own pages into one partial wrapper per host. These are merged in two
stages, the first one salted, so no task handles more than a few wrappers for a heavily skewed host.
"""

import json
import math
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lower, regexp_extract, spark_partition_id

from tillstar.llm import blocks
from tillstar.llm.corpus import (
    limit_arrow_batches,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from tillstar.llm.main_text import extract_article_text
from tillstar.llm.markup import Page
from tillstar.llm.wrappers import (
    Node,
    Values,
    from_plain,
    merge_wrapper,
    prune,
    finalize_wrapper,
    to_plain,
    build_wrapper,
)
from tillstar.operators.skew import lookup, shuffle_partition_count
from tillstar.sources.scratch import stage

# Final wrappers above this size are pruned of nodes seen only once. Recurring nodes are always kept.
MAX_WRAPPER_NODES = 2000

_PAGE_BLOCK_BYTES = 8 << 20
_WRAPPER_SCHEMA = "host string, wrapper string"


def _extract_host() -> Column:
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"
    return lower(regexp_extract(sanitize_text("url"), pattern, 1))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` in ``url``, with a JSON ``wrapper`` inferred from its ``html``.

    Pages without a host have no shared template and produce no wrapper.
    """
    limit_arrow_batches(pages)
    host_pages = pages.select(
        _extract_host().alias("host"), sanitize_text("html").alias("html")
    )
    salt = spark_partition_id() % math.isqrt(shuffle_partition_count(pages))
    wrappers = host_pages.filter("host != ''").mapInArrow(
        _build_partial_wrappers, _WRAPPER_SCHEMA
    )
    for keys, final in ((["host", salt], False), (["host"], True)):
        partitioned = wrappers.repartition(*keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = partitioned.mapInArrow(
            partial(_merge_wrappers_by_host, final=final), _WRAPPER_SCHEMA
        )
    return wrappers


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with the article and headline from ``html``, one block per line.

    ``wrappers`` is a stored result of ``infer_wrappers``; if omitted, wrappers are inferred from
    ``pages``. They are broadcast if they pass the size check. A page with no wrapper for its host
    (e.g. a null ``url``) falls back to its own markup. HTML is never truncated, and null or empty
    HTML produces an empty string. The row count is preserved, including for empty input. Duplicate
    pages do not cause their text to be classified as template. An existing ``text`` column is
    replaced.
    """

    @arrow_udf("string")
    def extract_article_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        load_wrapper = lru_cache(256)(
            lambda serialized: serialized and from_plain(json.loads(serialized))
        )
        for html_batch, wrapper_batch in batches:
            pairs = zip(_iter_strings(html_batch), _iter_strings(wrapper_batch))
            texts = [
                extract_article_text(Page(html), load_wrapper(wrapper))
                for html, wrapper in pairs
            ]
            yield pa.array(texts, pa.string())

    limit_arrow_batches(pages)
    if wrappers is None:
        wrappers = stage(infer_wrappers(pages))
    rows = lookup(wrap_rows(pages, host=_extract_host()), wrappers, ["host"])
    return unwrap_rows(
        rows, text=extract_article_udf(sanitize_text("row.html"), "wrapper")
    )


def _iter_strings(values: pa.Array) -> Iterator[str | None]:
    return (value.as_py() for value in values)


def _build_page_wrapper(html: str) -> Node:
    """Build a page's wrapper with its slot values. The longest block's hash identifies the article."""
    page = Page(html)
    wrapper = build_wrapper(page.root)
    article_hash = zlib.crc32(max(page.blocks, key=len, default="").encode())
    for node in wrapper.nodes():
        if node.slot:
            hashes = {zlib.crc32(page.blocks[index].encode()) for index in node.slot}
            node.slot = Values(hashes, {article_hash})
    return wrapper


def _serialize_wrappers(host_wrappers: Iterable[tuple[str, Node]]) -> pa.RecordBatch:
    hosts, serialized = [], []
    for host, wrapper in host_wrappers:
        hosts.append(host)
        serialized.append(json.dumps(to_plain(wrapper), separators=(",", ":")))
    return pa.record_batch({"host": hosts, "wrapper": serialized})


def _build_partial_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in blocks.iter_row_blocks(batches, "html", _PAGE_BLOCK_BYTES):
        wrappers_by_host: dict[str, Node] = {}
        for host, html in zip(
            _iter_strings(pages["host"]), _iter_strings(pages["html"])
        ):
            wrapper = _build_page_wrapper(html)
            if wrappers_by_host.setdefault(host, wrapper) is not wrapper:
                merge_wrapper(wrappers_by_host[host], wrapper)
        yield _serialize_wrappers(wrappers_by_host.items())


def _merge_wrappers_by_host(
    batches: Iterator[pa.RecordBatch], final: bool
) -> Iterator[pa.RecordBatch]:
    """Merge each host's wrappers, loading one at a time. The input must be sorted by host."""
    rows = (row for batch in batches for row in zip(*map(_iter_strings, batch.columns)))
    for host, host_rows in groupby(rows, key=lambda row: row[0]):
        wrappers = (from_plain(json.loads(serialized)) for _, serialized in host_rows)
        merged = next(wrappers)
        for wrapper in wrappers:
            merge_wrapper(merged, wrapper)
        if final:
            prune(merged, MAX_WRAPPER_NODES)
            finalize_wrapper(merged)
        yield _serialize_wrappers([(host, merged)])
