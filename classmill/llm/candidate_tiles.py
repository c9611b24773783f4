"""Compare all candidate pairs that are not yet connected, in tiles of bounded size, without materializing the pairs.

A bucket is often dominated by one known component, its *core*, whose members recur in dozens of buckets.
Each core is therefore compared once with all its non-core candidates and then excluded from those buckets.
Both kinds of group are sorted by length and split into blocks. A tile is a pair of blocks with similar text lengths.

Each tile prunes most of its pairs with an exact bound, aligns the rest, and returns only edges that merge
components. The cost is quadratic in the number of unconnected, similar-length members of a bucket, which can
be large when many different texts share a phrase. More minima per sketch shrink such buckets geometrically.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from classmill import storage
from classmill.llm.alignment import are_similar, find_candidate_pairs
from classmill.llm.arrays import Ragged
from classmill.llm.components import merge_roots
from classmill.llm.order_minhash import OrderMinHash

TILE_KEY = ("around_core", "group", "low", "high")
_LENGTH_BIN_KEY = ("around_core", "group", "in_core", "length_class")

_MIN_CORE_SIZE = 8
# `length_class` is the log length times this scale, so lengths within a bin differ by at most about 3%.
_LENGTH_SCALE = 32
# Added to each text's word count, so that limiting the words per block also limits its rows.
_ROW_OVERHEAD_WORDS = 256
_ALIGNMENTS_PER_BATCH = 2_000


def assign_tiles(
    members: DataFrame, threshold: float, block_words: int, folder: str
) -> DataFrame:
    """Map rows of `bucket`, `node`, `n_words` and component `label` to rows of `TILE_KEY`, `node`, `label` and `block`.

    A text is paired only with blocks in the length range that `threshold` allows, and is skipped if no other
    component has a text in that range. Pairs within a bucket's block are compared in just one of its tiles,
    flagged as `home`. Core blocks have negative indices.
    """
    groups = storage.store(
        _build_candidate_groups(members, f"{folder}/cores"), f"{folder}/groups"
    )
    bins = storage.store(_build_length_bins(groups, threshold), f"{folder}/shelves")
    around_core, in_core, block, partner = map(
        col, ("around_core", "in_core", "block", "partner")
    )

    def to_block(position: Column, is_core: Column) -> Column:
        index = floor(position / block_words)
        return when(is_core, -1 - index).otherwise(index)

    position = col("start") + pmod(xxhash64("node"), col("size"))
    partners = sequence(
        *(
            to_block(col(bound), around_core & ~in_core)
            for bound in ("first_met", "last_met")
        )
    )
    sibling = block.bitwiseXOR(1)
    home = when(sibling * block_words < col("total"), sibling).otherwise(
        greatest(block - 1, lit(0))
    )
    return (
        groups.join(bins, list(_LENGTH_BIN_KEY))
        .withColumn("block", to_block(position, in_core))
        .withColumn(
            "partner",
            explode(
                when(around_core, partners).otherwise(
                    array_union(partners, array(home))
                )
            ),
        )
        .withColumns({"low": least(block, partner), "high": greatest(block, partner)})
        .select(
            *TILE_KEY,
            "node",
            "label",
            "block",
            (~around_core & (partner == home)).alias("home"),
        )
    )


def find_tile_edges(
    tile: pa.Table, sketcher: OrderMinHash, threshold: float
) -> pa.Table:
    """Return (`node`, `other`) edges between the components joined by a tile's similar pairs. Requires `words`."""
    tile = tile.take(pc.sort_indices(pc.binary_length(tile["words"])))
    words = Ragged.of_bytes(tile["words"], "u4")
    blocks = tile["block"].to_numpy()
    is_home = tile["home"].to_numpy()
    labels, label_idx = np.unique(tile["label"].to_numpy(), return_inverse=True)
    sketches = np.zeros((len(tile), sketcher.n_sketches), np.int64)
    is_sketched = np.zeros(len(tile), bool)

    def belongs_to_tile(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that a pair shares any sketch (core groups), or that this bucket is its first shared sketch."""
        missing = np.setdiff1d(
            np.concatenate([left, right]), np.flatnonzero(is_sketched)
        )
        if len(missing):
            sketches[missing], is_sketched[missing] = (
                sketcher.sketches(words.take(missing)),
                True,
            )
        shared = sketches[left] == sketches[right]
        if tile["around_core"][0].as_py():
            return shared.any(axis=1)
        return sketches[left, shared.argmax(axis=1)] == tile["group"][0].as_py()

    roots = np.arange(len(labels))
    for left, right in find_candidate_pairs(words, threshold):
        pending = np.flatnonzero(is_home[left] | (blocks[left] != blocks[right]))
        while len(
            pending := pending[
                roots[label_idx[left[pending]]] != roots[label_idx[right[pending]]]
            ]
        ):
            batch_slice = slice(None, None, 1 + len(pending) // _ALIGNMENTS_PER_BATCH)
            batch = pending[batch_slice]
            pending = np.delete(pending, batch_slice)
            batch = batch[belongs_to_tile(left[batch], right[batch])]
            batch = batch[are_similar(words, left[batch], right[batch], threshold)]
            roots = merge_roots(roots, label_idx[left[batch]], label_idx[right[batch]])
    is_merged = roots < np.arange(len(labels))
    return pa.table({"node": labels[is_merged], "other": labels[roots[is_merged]]})


def _build_candidate_groups(members: DataFrame, path: str) -> DataFrame:
    """Build a group per multi-component bucket, excluding its core, and a group per core with all its candidates."""
    counts = members.groupBy("bucket", "label").count()
    core = when(F.max("count") >= _MIN_CORE_SIZE, max_by("label", "count"))
    buckets = (
        counts.groupBy("bucket")
        .agg(count("*").alias("n_labels"), core.alias("core"))
        .filter("n_labels > 1")
    )
    length_class = floor(_LENGTH_SCALE * log1p("n_words"))
    unresolved = members.join(storage.store(buckets, path), "bucket").withColumn(
        "length_class", length_class
    )

    non_core = unresolved.filter("core IS NULL OR label != core AND n_labels > 2")
    with_core = unresolved.filter("core IS NOT NULL")
    columns = ("length_class", "node", "label", "n_words")
    return non_core.selectExpr(
        "false AS around_core", "bucket AS group", "false AS in_core", *columns
    ).union(
        with_core.selectExpr(
            "true AS around_core", "core AS group", "label = core AS in_core", *columns
        ).distinct()
    )


def _build_length_bins(groups: DataFrame, threshold: float) -> DataFrame:
    """Compute word offsets for each group in length order, from at most a few hundred sums per group.

    Core and non-core members form separate sequences. Each `_LENGTH_BIN_KEY` covers `size` of its sequence's
    `total` words, beginning at `start`. Its possible matches lie between `first_met` and `last_met`, in the
    same sequence or, for a core group, in the opposite one.
    """
    bounds = (
        F.min("label").alias("least_label"),
        F.max("label").alias("greatest_label"),
    )
    bins = groups.groupBy(*_LENGTH_BIN_KEY).agg(
        F.sum(col("n_words") + _ROW_OVERHEAD_WORDS).alias("size"), *bounds
    )
    by_length = Window.partitionBy(*TILE_KEY[:2]).orderBy("length_class")
    unbounded = Window.unboundedPreceding
    radius = math.floor(-_LENGTH_SCALE * math.log(threshold)) + 1
    nearby_bins = by_length.rangeBetween(-radius, radius)

    def sum_words_up_to(frame_end: int, is_core: Column) -> Column:
        core_words, non_core_words = (
            F.sum(when(col("in_core") == side, col("size"))).over(
                by_length.rangeBetween(unbounded, frame_end)
            )
            for side in (True, False)
        )
        return zeroifnull(when(is_core, core_words).otherwise(non_core_words))

    in_core = col("in_core")
    partner_in_core = col("around_core") & ~col("in_core")
    bin_offsets = bins.select(
        *_LENGTH_BIN_KEY,
        "size",
        sum_words_up_to(-1, in_core).alias("start"),
        sum_words_up_to(Window.unboundedFollowing, in_core).alias("total"),
        sum_words_up_to(-radius - 1, partner_in_core).alias("first_met"),
        (sum_words_up_to(radius, partner_in_core) - 1).alias("last_met"),
        (
            F.min("least_label").over(nearby_bins)
            < F.max("greatest_label").over(nearby_bins)
        ).alias("is_mixed"),
    )
    return bin_offsets.filter("is_mixed AND first_met <= last_met").drop("is_mixed")
