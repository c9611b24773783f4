import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from classmill.frames import create_local_df
from classmill.llm import joins
from classmill.llm.alignment import (
    are_similar,
    banded_edit_distances,
    find_candidate_pairs,
)
from classmill.llm.arrays import Ragged
from classmill.llm.candidate_tiles import TILE_KEY, assign_tiles
from classmill.llm.components import EDGE_SCHEMA, connected_components
from classmill.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_duplicates,
    find_duplicate_clusters,
)
from classmill.llm.order_minhash import OrderMinHash, hash_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    words,
)


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first):
        prev_row, row = row, [i + 1]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def is_similar(first, second):
    max_length = max(len(first), len(second))
    is_candidate = (
        5 * (max_length - (Counter(first) & Counter(second)).total()) <= max_length
    )
    return is_candidate and 5 * edit_distance(first, second) <= max_length


def get_component_min_ids(n_nodes, edges):
    min_ids = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((min_ids[a], min_ids[b]))
        min_ids = [low if label == high else label for label in min_ids]
    return min_ids


def count_shared_sketches(first, second):
    a, b = OrderMinHash().sketches(hash_words(pa.array([first, second])))
    return (a == b).sum()


def test_banded_alignment_and_candidate_filter_agree_with_full_edit_distance():
    rng, rows = random.Random(0), [[], [], [1]]
    for length in (6, 30, 150):
        base = rng.choices(range(6), k=length)
        for _ in range(8):
            shift = rng.randrange(length // 4)
            rows.append(
                [
                    w if rng.random() > 0.1 else 9
                    for w in base[shift:] + base[: rng.randrange(shift + 1)]
                ]
            )
    rows.sort(key=len)
    texts = Ragged.of_lengths(np.array(sum(rows, []), np.uint32), list(map(len, rows)))
    left, right = np.triu_indices(len(rows), 1)
    distances = np.array([edit_distance(rows[a], rows[b]) for a, b in zip(left, right)])
    expected = 5 * distances <= texts.lengths[right]
    assert list(banded_edit_distances(texts, left, right, 256)) == list(distances)
    assert (
        list(are_similar(texts, right, left, 0.8)) == list(expected)
        and 10 < expected.sum() < 80
    )
    candidate_pairs = {
        pair for block in find_candidate_pairs(texts, 0.8) for pair in zip(*block)
    }
    assert set(zip(left[expected], right[expected])) <= candidate_pairs


def test_alignment_widens_band_for_long_shifts():
    base = words(0, 3_000)
    texts = hash_words(
        pa.array(
            [" ".join(base), *(" ".join(base[n:] + words(1, n)) for n in (280, 320))]
        )
    )
    assert list(are_similar(texts, np.array([0, 0]), np.array([1, 2]), 0.8)) == [
        True,
        False,
    ]


@pytest.mark.parametrize("share, recall", [(0.1, 1.0), (0.15, 0.97), (0.2, 0.85)])
def test_sketches_meet_minimum_recall(share, recall):
    texts = [generate_text(seed, 200) for seed in range(300)]
    matched = [
        count_shared_sketches(text, apply_random_edits(text, int(200 * share), seed))
        > 0
        for seed, text in enumerate(texts)
    ]
    assert np.mean(matched) >= recall


def test_sketches_distinguish_order_and_repetition_despite_similar_shingle_sets():
    blocks = [generate_text(seed, 200) for seed in range(10)]
    assert (
        count_shared_sketches(
            " ".join(blocks), " ".join(blocks).upper().replace("SS", "ß")
        )
        > 50
    )
    assert count_shared_sketches(" ".join(blocks), " ".join(reversed(blocks))) < 16
    assert (
        count_shared_sketches(" ".join(blocks[:1] * 2), " ".join(blocks[:1] * 10)) < 20
    )


def test_finds_connected_components_spanning_multiple_tasks(spark, tmp_path):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(70, 90)),
        (65, 65),
        (66, 67),
        (67, 66),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, EDGE_SCHEMA), str(tmp_path), links_per_task=25
    )
    assert sorted(components_df.collect()) == [
        (node, min_id)
        for node, min_id in enumerate(get_component_min_ids(100, edges))
        if min_id < node
    ]


def test_tiles_cover_similar_length_pairs_once_and_prune_others(spark, tmp_path):
    rng = random.Random(3)
    cluster_nodes = range(600, 680)
    # Buckets: 0 is large with mixed lengths, 1 has a cluster plus singletons, 2 has equal lengths, 3 has no similar lengths.
    rows = [(0, node, int(rng.lognormvariate(5, 1.2)), node) for node in range(600)]
    rows += [
        (
            1,
            node,
            rng.randrange(60, 150),
            cluster_nodes[0] if node in cluster_nodes else node,
        )
        for node in range(600, 740)
    ]
    rows += [(2, node, 0, node) for node in range(740, 780)] + [
        (3, 780, 100, 780),
        (3, 781, 140, 781),
    ]
    members_df = create_local_df(
        spark, rows, "bucket long, node long, n_words long, label long"
    )
    assignments = assign_tiles(members_df, 0.8, 4_000, str(tmp_path)).collect()
    tiles = defaultdict(list)
    for row in sorted(assignments, key=lambda row: row.node):
        tiles[row[: len(TILE_KEY)]].append(row)

    pairs = (pair for tile in tiles.values() for pair in combinations(tile, 2))
    pair_counts = Counter(
        (a.node, b.node) for a, b in pairs if a.home or a.block != b.block
    )
    for (bucket, node, length, label), (
        other_bucket,
        other_node,
        other_length,
        other_label,
    ) in combinations(rows, 2):
        if (
            bucket == other_bucket
            and label != other_label
            and 5 * length >= 4 * other_length >= 3.2 * length
        ):
            assert pair_counts[node, other_node] == 1
    n_blocks = len({row.block for row in assignments if row.node < 600})
    assert sum(row.node < 600 for row in assignments) < 600 * n_blocks / 6
    assert (
        max(map(len, tiles.values())) < 50
        and max(row.node for row in assignments) < 780
    )


@pytest.mark.parametrize(
    "block_words, broadcast_keys",
    [(1 << 19, 1_000), (4_000, 0)],
    ids=["whole", "tiled"],
)
def test_clusters_match_brute_force_with_skewed_buckets(
    spark, monkeypatch, block_words, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    passage = generate_text(0, 50)
    # A shared passage skews the bucket sizes. Some of these texts are near-duplicates, but most are not.
    texts = [f"{passage} {generate_text(seed, 10 + seed)}" for seed in range(1, 30)]
    texts += [apply_random_edits(texts[seed], 2, seed) for seed in range(15, 25)]
    texts += [apply_random_edits(generate_text(40, 60), 3, seed) for seed in range(30)]
    edit_chain = [generate_text(41, 80)]
    for seed in range(6):
        edit_chain.append(apply_random_edits(edit_chain[-1], 8, seed))
    texts += (
        edit_chain
        + [generate_text(42)] * 3
        + [generate_text(43), " ".join(reversed(generate_text(43).split("\n")))]
    )
    random.Random(2).shuffle(texts)

    tokenized = [text.lower().split() for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_similar(tokenized[a], tokenized[b])
    ]
    expected = get_component_min_ids(len(texts), edges)
    clusters_df = find_duplicate_clusters(
        documents(spark, list(enumerate(texts))),
        NearDuplicateConfig(block_words=block_words),
    )
    assert sorted(clusters_df.collect()) == [
        (doc_id, cluster_id, expected.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    long_duplicate = (20, apply_random_edits(EDGE_CASE_ROWS[8][1], 1_000, 0))
    docs_df = documents(spark, [*EDGE_CASE_ROWS, long_duplicate], clashing=True)
    rows = docs_df.collect()
    assert Counter(drop_duplicates(docs_df).collect()) == Counter(
        rows[i] for i in (0, 3, 4, 5, 6, 7, 8, 9, 12, 13)
    )


def test_deduplication_handles_empty_input(no_docs):
    deduplicated_df = drop_duplicates(no_docs)
    assert (deduplicated_df.columns, deduplicated_df.collect()) == (no_docs.columns, [])
