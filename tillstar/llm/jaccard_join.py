"""Self-join documents on the Jaccard similarity of their word shingles.

Exact duplicates are collapsed first. Spark groups the texts by LSH forest node and assigns texts
that share nodes to blocks, so near-duplicates are shuffled together instead of once per pair. A
tile is a pair of blocks that share a node. Each task searches a tile's tries, verifies candidates
by exact similarity, and summarizes each text's links (matches) as a count and one edge. Each pair
belongs to only one tile, and large groups of near-duplicates are split into many blocks, so no
task holds more than two blocks at a time.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from tillstar.llm import blocks
from tillstar.llm.corpus import (
    digest,
    deduplicate_texts,
    limit_arrow_batches,
    unwrap_rows,
    sanitize_text,
    join_to_texts,
    word_hashes,
    workspace,
    wrap_rows,
)
from tillstar.llm.lsh_forest import LSHForest
from tillstar.operators.components import connected_components, find_local_components
from tillstar.operators.skew import lookup, shuffle_partition_count
from tillstar.sources.scratch import stage

# Approximate maximum words per block. A fixed overhead per text bounds the number of pairs.
BLOCK_WORDS = 1 << 19
_WORDS_PER_TEXT = 512
# Blocks are not split below this size just to increase parallelism.
MIN_BLOCK_TEXTS = 128
# A bucket (``home``) with more texts than this is treated as oversized.
CROWD_TEXTS = 4096

_HASH_BATCH_SIZE = 1 << 16
_SUMMARY_SCHEMA = "node long, parent long, links long"


def cluster_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Add ``class_id`` and ``n_links``, the number of other rows meeting the similarity threshold.

    A cluster is a connected component of linked rows, and ``class_id`` is its minimum ``doc_id``
    (null if all are null). Words are lowercased and split on whitespace. Null texts and texts
    without words are treated as identical, and a text shorter than a shingle only matches texts
    with the same words. Duplicate rows match each other, and texts are never truncated. The row
    count is preserved, including for empty input. Existing columns with either name are replaced.
    """
    rows = _with_clusters(docs, forest, count_links=True)
    return unwrap_rows(rows, class_id=col("class_id"), n_links=col("n_links"))


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each cluster (see ``cluster_near_duplicates``).

    Ties are broken by keeping one row with the smallest text digest. Links do not need to be
    counted here, so runtime is linear in the size of a large near-duplicate cluster.
    """
    rows = _with_clusters(docs, forest, count_links=False)
    return unwrap_rows(
        rows.filter("leads AND row.doc_id <=> class_id").dropDuplicates(["digest"])
    )


def find_similar_pairs(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` once per matching pair of distinct texts.

    Each text is identified by the minimum id among its exact duplicates. Large near-duplicate
    clusters produce very many pairs; ``cluster_near_duplicates`` avoids listing them.
    """

    def format_pairs(
        members: pa.Table, pairs: np.ndarray, similarities: np.ndarray
    ) -> dict:
        left_ids, right_ids = (members["doc_id"].take(indices) for indices in pairs.T)
        return {"one": left_ids, "other": right_ids, "jaccard": similarities}

    with workspace(docs.sparkSession) as materialize:
        pairs = _SimilaritySearch(_distinct_texts_with_min_id(docs), forest).run(
            format_pairs, "one long, other long, jaccard double"
        )
        ordered_ids = [
            "least(one, other) AS doc_id",
            "greatest(one, other) AS other_id",
        ]
        return materialize(pairs.selectExpr(*ordered_ids, "jaccard"))


def _distinct_texts_with_min_id(docs: DataFrame) -> DataFrame:
    return deduplicate_texts(docs, F.min(col("doc_id").cast("long")).alias("doc_id"))


def _with_clusters(docs: DataFrame, forest: LSHForest, count_links: bool) -> DataFrame:
    """Return wrapped rows with a cluster id, a link count and a flag for the representative text."""
    with workspace(docs.sparkSession) as materialize:
        texts = _distinct_texts_with_min_id(docs)
        search = _SimilaritySearch(texts, forest)
        known_components = None if count_links else search.connect_crowds()
        summaries = stage(
            search.run(_summarize_tile, _SUMMARY_SCHEMA, known_components)
        )
        edges = (
            summaries
            if known_components is None
            else known_components.union(summaries.select("node", "parent"))
        )
        roots = connected_components(edges).toDF("text_no", "root")
        link_counts = summaries.groupBy(col("node").alias("text_no")).agg(
            F.sum("links").alias("links")
        )
        members = stage(
            texts.join(roots, "text_no", "left")
            .join(link_counts, "text_no", "left")
            .selectExpr(
                "digest",
                "doc_id",
                "coalesce(root, text_no) AS root",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
        )
        representative = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias(
            "leader"
        )
        clusters = materialize(
            lookup(
                members, members.groupBy("root").agg(representative), ["root"]
            ).selectExpr(
                "digest",
                "leader.doc_id AS class_id",
                "n_links",
                "leader.digest = digest AS leads",
            )
        )
    return lookup(
        wrap_rows(docs, digest=digest(sanitize_text())), clusters, ["digest"], "inner"
    )


def _summarize_tile(members: pa.Table, pairs: np.ndarray, _: np.ndarray) -> dict:
    """Return the linked row count and component root for each linked text in a tile."""
    text_ids = members["text_no"].to_numpy()
    copy_counts = members["copies"].to_numpy()
    link_counts = np.bincount(
        pairs.ravel(), copy_counts[pairs[:, ::-1]].ravel(), len(members)
    ).astype(int)
    parents = text_ids.copy()
    children, roots = find_local_components(pairs)
    parents[children] = text_ids[roots]
    return {
        "node": text_ids[link_counts > 0],
        "parent": parents[link_counts > 0],
        "links": link_counts[link_counts > 0],
    }


class _SimilaritySearch:
    """Similarity search over texts that share an LSH node with another text, bucketed by ``home``.

    A text's bucket is found by two hops, each to the smallest text id that shares a node. The
    second hop keeps texts at the edge of a large cluster from forming small buckets, each of which
    would have to be compared with the entire cluster.
    """

    def __init__(self, texts: DataFrame, forest: LSHForest) -> None:
        self.forest = forest
        signatures = stage(_with_lsh_labels(texts, forest))
        text_nodes = signatures.select("text_no", explode("nodes").alias("node"))
        node_stats = text_nodes.groupBy("node").agg(
            expr("min(text_no) least"), expr("count(*) size")
        )
        self.meetings = stage(
            lookup(text_nodes, stage(node_stats.filter("size > 1")), ["node"], "inner")
        )
        min_neighbors = stage(
            self.meetings.groupBy("text_no").agg(F.min("least").alias("least"))
        )
        buckets = lookup(
            min_neighbors, min_neighbors.toDF("least", "home"), ["least"]
        ).drop("least")
        self.members = stage(
            join_to_texts(buckets.join(signatures.drop("nodes"), "text_no"), texts)
        )

    def connect_crowds(self) -> DataFrame | None:
        """Find connected components within oversized buckets, or return None if there are none.

        Each block is compared only with its parent in a binary tree of the bucket's blocks.
        """
        bucket_sizes = self.members.groupBy("home").count()
        if (
            oversized_buckets := bucket_sizes.filter(col("count") > CROWD_TEXTS)
        ).isEmpty():
            return None
        assignments = _assign_blocks(
            lookup(self.members, stage(oversized_buckets), ["home"], "semi")
        )
        tiles = assignments.selectExpr(
            "xxhash64(home, part div 2) AS low", "block AS high"
        ).distinct()
        return connected_components(
            self._search(assignments, tiles, _summarize_tile, _SUMMARY_SCHEMA)
        )

    def run(
        self,
        build_output: Callable[..., dict],
        schema: str,
        known_components: DataFrame | None = None,
    ) -> DataFrame:
        """Search each tile and return the rows from ``build_output(members, pairs, similarities)``.

        Each of the ``known_components`` gets a negative bucket id, and pairs within it are skipped.
        """
        buckets = self.members
        if known_components is not None:
            with_roots = buckets.join(
                known_components.toDF("text_no", "root"), "text_no", "left"
            )
            buckets = with_roots.withColumn("home", expr("coalesce(-1 - root, home)"))
        assignments = _assign_blocks(buckets)
        node_blocks = (
            assignments.join(self.meetings.select("text_no", "node"), "text_no")
            .groupBy("node", "home")
            .agg(collect_set("block"))
        )
        tiles = (
            node_blocks.toDF("node", "home", "lows")
            .join(node_blocks.toDF("node", "other", "highs"), "node")
            .filter("home < other OR (home = other AND home >= 0)")
            .withColumn("low", explode("lows"))
            .withColumn("high", explode("highs"))
            .filter("home < other OR low <= high")
        )
        return self._search(
            assignments, tiles.select("low", "high").distinct(), build_output, schema
        )

    def _search(
        self,
        assignments: DataFrame,
        tiles: DataFrame,
        build_output: Callable[..., dict],
        schema: str,
    ) -> DataFrame:
        forest = self.forest

        def search_tile(members: pa.Table) -> pa.Table:
            members = members.sort_by("side")
            right_count = np.count_nonzero(members["side"])
            if right_count:
                pair_mask = np.ones((len(members) - right_count, right_count), bool)
            else:
                pair_mask = np.tri(len(members), k=-1, dtype=bool)
            labels = members["labels"].combine_chunks().flatten().to_numpy()
            words = members["words"].combine_chunks()
            matches = forest.links(words, labels.reshape(len(members), -1), pair_mask)
            return pa.table(build_output(members, *matches))

        sides_sql = "posexplode(array_distinct(array(low, high))) AS (side, block)"
        return (
            tiles.selectExpr("low", "high", sides_sql)
            .join(assignments.select("block", "text_no"), "block")
            .join(
                self.members.select("text_no", "doc_id", "copies", "labels", "text"),
                "text_no",
            )
            .repartition(shuffle_partition_count(tiles), "low", "high")
            .withColumn("words", word_hashes(col("text")))
            .drop("text")
            .groupBy("low", "high")
            .applyInArrow(search_tile, schema)
        )


def _with_lsh_labels(texts: DataFrame, forest: LSHForest) -> DataFrame:
    """Compute each text's ``weight`` and, per tree, its label and its node at ``meeting_depth``."""
    depth = forest.meeting_depth()

    @arrow_udf("weight long, labels array<long>, nodes array<long>")
    def compute_signatures_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in blocks.iter_array_blocks(batches, _HASH_BATCH_SIZE):
            offsets = np.arange(len(words) + 1) * forest.trees
            labels_and_nodes = forest.plant(words, depth)
            list_arrays = (
                blocks.to_list_array(values.ravel(), offsets)
                for values in labels_and_nodes
            )
            weights = blocks.get_lengths(words) + _WORDS_PER_TEXT
            yield pa.StructArray.from_arrays(
                [weights, *list_arrays], ["weight", "labels", "nodes"]
            )

    limit_arrow_batches(texts)
    signatures = texts.select(
        "text_no", compute_signatures_udf(word_hashes(col("text"))).alias("planted")
    )
    return signatures.select("text_no", "planted.*")


def _assign_blocks(texts: DataFrame) -> DataFrame:
    """Split each ``home`` bucket into numbered parts and assign each text a ``part`` and ``block``."""
    buckets = texts.select("text_no", "home", "weight")
    parts_for_parallelism = math.isqrt(2 * shuffle_partition_count(buckets))
    num_parts = greatest(
        ceil(F.sum("weight") / BLOCK_WORDS),
        least(ceil(count("*") / MIN_BLOCK_TEXTS), lit(parts_for_parallelism)),
    )
    with_part_counts = lookup(
        buckets,
        buckets.groupBy("home").agg(num_parts.alias("parts")),
        ["home"],
        "inner",
    )
    assignments = with_part_counts.selectExpr(
        "text_no", "home", "pmod(xxhash64(text_no), parts) AS part"
    )
    return stage(assignments.withColumn("block", xxhash64("home", "part")))
