"""Cluster near-duplicates: Order MinHash generates candidates, and banded alignment verifies them.

Texts that share a sketch form a bucket. Every pair in a bucket is a candidate and none is dropped,
but the pairs are never materialized:

1. Exact duplicates are collapsed into one node.
2. Each node is aligned with one likely match. This connects almost all of a near-duplicate cluster
   of any size with one alignment per member.
3. Buckets that still span multiple components are processed in `candidate_tiles`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    struct,
    unhex,
)

from classmill import storage
from classmill.llm.alignment import are_similar
from classmill.llm.arrays import Ragged, map_slices
from classmill.llm.candidate_tiles import TILE_KEY, assign_tiles, find_tile_edges
from classmill.llm.components import EDGE_SCHEMA, connected_components
from classmill.llm.expressions import coalesce_to_empty
from classmill.llm.joins import materialize_lookup
from classmill.llm.order_minhash import OrderMinHash, hash_words


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Search settings. Candidates match if their edit similarity over lowercased words is at least `threshold`.

    A tile holds at most about twice `block_words` words. This setting does not affect the results.
    """

    threshold: float = 0.8
    sketcher: OrderMinHash = OrderMinHash()
    block_words: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


def find_duplicate_clusters(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `kept` for each row. A cluster is a connected component of matches.

    Exactly one row per cluster is kept: the one with the smallest key, which becomes the `class_id`. Null keys
    sort last, and ties are broken by the text digest. Repeated rows count as duplicates. Null, empty and
    blank texts form one cluster, and long texts are compared without truncation. Empty input gives empty
    output, and other columns are not read.
    """
    return _cluster_documents(docs, config, key, text).drop("digest")


def drop_duplicates(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `find_duplicate_clusters` marks as kept, with all columns unchanged.

    If rows have the same key and text but differ in other columns, an arbitrary one is kept.
    """
    duplicates = _cluster_documents(docs, config, key, text).filter(
        col("class_size") > 1
    )
    grouped = duplicates.groupBy(_dedup_key(duplicates.doc_id, duplicates.digest))
    key_stats = grouped.agg(F.max("kept").alias("kept"), count("*").alias("n"))
    affected_keys = materialize_lookup(key_stats.filter(~col("kept") | (col("n") > 1)))
    rows = docs.select(
        struct("*").alias("row"), _dedup_key(docs[key], _digest(docs[text]))
    )
    deduped = rows.join(affected_keys, "identity", "left_anti")
    repeated_keys = affected_keys.filter("kept")
    if not repeated_keys.isEmpty():
        deduped = deduped.unionByName(
            rows.join(repeated_keys, "identity", "left_semi").dropDuplicates(
                ["identity"]
            )
        )
    return deduped.select("row.*")


def _digest(text: Column) -> Column:
    return unhex(md5(coalesce_to_empty(text))).alias("digest")


def _dedup_key(key: Column, digest: Column) -> Column:
    return concat(digest, coalesce_to_empty(key).cast("binary")).alias("identity")


def _cluster_documents(
    docs: DataFrame, config: NearDuplicateConfig, key: str, text: str
) -> DataFrame:
    texts = docs.select(
        docs[key].alias("doc_id"), _digest(docs[text]), docs[text].alias("text")
    )
    with storage.scratch_folder(docs.sparkSession, "near-copies") as folder:
        rows = storage.store(
            _compute_sketches(texts, config.sketcher), f"{folder}/rows"
        )
        node_ids = storage.store(
            rows.groupBy("digest").agg(F.min("row").alias("node")), f"{folder}/firsts"
        )
        members = storage.store(
            rows.select("row", "doc_id", "digest").join(node_ids, "digest"),
            f"{folder}/members",
        )
        duplicates = materialize_lookup(
            members.filter(col("row") != col("node")).select("row"), f"{folder}/copies"
        )
        nodes = rows.join(duplicates, "row", "left_anti").withColumnRenamed(
            "row", "node"
        )

        buckets = _find_candidate_buckets(nodes, folder)
        candidates = materialize_lookup(
            node_ids.join(buckets.select("node").distinct(), "node"), f"{folder}/wanted"
        )
        encode_words = map_slices("binary", lambda batch: hash_words(batch).to_binary())
        distinct = texts.join(candidates, "digest").dropDuplicates(["node"])
        words = storage.store(
            distinct.select("node", encode_words(distinct.text).alias("words")),
            f"{folder}/words",
        )
        return _assign_cluster_ids(
            _with_component_label(
                members, _find_components(buckets, words, config, folder)
            ),
            f"{folder}/classes",
        )


def _find_components(
    buckets: DataFrame, words: DataFrame, config: NearDuplicateConfig, folder: str
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return find_tile_edges(tile, config.sketcher, config.threshold)

    pivot_components = connected_components(
        _find_pivot_edges(buckets, words, config.threshold), f"{folder}/likely"
    )
    tiles = assign_tiles(
        _with_component_label(buckets, pivot_components),
        config.threshold,
        config.block_words,
        folder,
    )
    tile_edges = (
        tiles.join(words, "node")
        .groupBy(*TILE_KEY)
        .applyInArrow(find_edges, EDGE_SCHEMA)
    )
    return connected_components(pivot_components.union(tile_edges), f"{folder}/all")


def _assign_cluster_ids(labelled: DataFrame, path: str) -> DataFrame:
    canonical_row = F.min(
        struct(col("doc_id").isNull(), "doc_id", "digest", "row")
    ).alias("least")
    clusters = storage.store(
        labelled.groupBy("label").agg(canonical_row, count("*").alias("class_size")),
        path,
    )
    columns = (
        "doc_id",
        "least.doc_id AS class_id",
        "class_size",
        "row = least.row AS kept",
        "digest",
    )
    return storage.store(labelled.join(clusters, "label").selectExpr(*columns))


def _compute_sketches(texts: DataFrame, sketcher: OrderMinHash) -> DataFrame:
    """Return `doc_id`, `digest`, `n_words`, `sketches` and a unique `row` ID that is stable only once materialized."""

    def summarize(batch: pa.Array) -> pa.Array:
        words = hash_words(batch)
        sketches = Ragged(
            sketcher.sketches(words).reshape(-1),
            np.arange(len(batch) + 1) * sketcher.n_sketches,
        )
        return pa.StructArray.from_arrays(
            [words.lengths, sketches.to_lists()], ["n_words", "sketches"]
        )

    summary = map_slices("n_words long, sketches array<long>", summarize)(
        texts.text
    ).alias("summary")
    summarized = texts.select("doc_id", "digest", summary).select(
        "doc_id", "digest", "summary.*"
    )
    return summarized.withColumn("row", monotonically_increasing_id())


def _find_candidate_buckets(nodes: DataFrame, folder: str) -> DataFrame:
    """Return `bucket`, `node`, `n_words` and `pivot` for buckets with at least two members.

    The pivot is the bucket's shortest text, since it has the least content beyond what all members share.
    """
    entries = nodes.select(explode("sketches").alias("bucket"), "node", "n_words")
    shortest = min_by("node", shiftleft("n_words", 32) + F.hash("node"))
    bucket_stats = entries.groupBy("bucket").agg(
        shortest.alias("pivot"), count("*").alias("size")
    )
    pivots = storage.store(
        bucket_stats.filter(col("size") > 1).drop("size"), f"{folder}/pivots"
    )
    return storage.store(entries.join(pivots, "bucket"), f"{folder}/buckets")


def _find_pivot_edges(
    buckets: DataFrame, words: DataFrame, threshold: float
) -> DataFrame:
    """Align each node with the most frequent pivot among its buckets, and return the matches as edges."""
    counts = (
        buckets.filter(col("node") != col("pivot")).groupBy("node", "pivot").count()
    )
    top_pivots = counts.groupBy("node").agg(
        max_by("pivot", struct("count", -col("pivot"))).alias("other")
    )

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        combined = Ragged.of_bytes(pa.concat_arrays([left, right]), "u4")
        indices = np.arange(len(left))
        return pa.array(are_similar(combined, indices, indices + len(left), threshold))

    pairs = top_pivots.join(words, "node").join(
        words.toDF("other", "other_words"), "other"
    )
    return pairs.filter(is_similar("words", "other_words")).select("node", "other")


def _with_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        df.join(components, "node", "left")
        .withColumn("label", coalesce("other", "node"))
        .drop("other")
    )
