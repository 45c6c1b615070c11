import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import bk_trees, simhash
from tests.builders import frame
from tests.compare import assert_rows_equal, rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate signed fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 5, 30]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


def make_edited_text(seed: int, num_edits: int) -> str:
    words = prose(seed, 1_500).split()
    return " ".join(["changed"] * num_edits + words[num_edits:])


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_search_matches_brute_force_within_bucket(radius):
    fingerprints = np.array(make_clustered_fingerprints(400))
    buckets = np.arange(len(fingerprints)) % 3
    forest = bk_trees.BKForest.from_bytes(
        bk_trees.BKForest.build(buckets, fingerprints).to_bytes()
    )
    actual = [
        pair
        for probes, nodes in forest.search(buckets, fingerprints, radius)
        for pair in zip(fingerprints[probes], forest.fingerprints[nodes], strict=True)
    ]
    is_match = (bk_trees.hamming(fingerprints[:, None], fingerprints) <= radius) & (
        buckets[:, None] == buckets
    )
    assert sorted(actual) == sorted(
        (fingerprints[i], fingerprints[j]) for i, j in np.argwhere(is_match)
    )


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 3_000)
    buckets = np.zeros_like(fingerprints)
    visit_counts = []
    hamming = bk_trees.hamming
    forest = bk_trees.BKForest.build(buckets, fingerprints)
    monkeypatch.setattr(
        bk_trees, "hamming", lambda a, b: visit_counts.append(len(a)) or hamming(a, b)
    )
    list(forest.search(buckets, fingerprints, 3))
    assert sum(visit_counts) < len(fingerprints) ** 2 / 5


@pytest.mark.parametrize(("shard_nodes", "bucket_nodes"), [(16_384, 1e-4), (60, 64)])
def test_connected_components_are_independent_of_sharding(
    spark, monkeypatch, shard_nodes, bucket_nodes, join_strategy
):
    monkeypatch.setattr(simhash, "SHARD_NODES", shard_nodes)
    monkeypatch.setattr(simhash, "BUCKET_NODES", bucket_nodes)
    fingerprints = make_clustered_fingerprints(400)
    edges_df = simhash.link_fingerprints(
        frame(spark, zip(fingerprints), "fingerprint bigint")
    )
    components = {fp: {fp} for fp in fingerprints}
    for src, dst in rows(edges_df):
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    assert {
        fp: min(component) for fp, component in components.items()
    } == plain.cluster_fingerprints(set(fingerprints), 3)


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_python_reference(spark, length):
    texts = [*EDGE_CASE_TEXTS, *(prose(n, n) for n in range(1, 12)), prose(0, 30_000)]
    result_df = simhash.with_fingerprints(documents(spark, texts), length)
    assert [
        fp % 2**64 for _, fp in rows(result_df.select("doc_id", "fingerprint"))
    ] == [plain.fingerprint(text, length) for text in texts]


def test_connected_components_match_all_pairs_comparison(spark):
    near_duplicates = [
        make_edited_text(seed, num_edits)
        for seed in range(3)
        for num_edits in range(0, 40, 2)
    ]
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *near_duplicates, *[prose(9)] * 50]),
        (None, near_duplicates[0]),
        (None, "alone"),
    ]
    fingerprints = [plain.fingerprint(text) for _, text in docs]
    roots = plain.cluster_fingerprints(set(fingerprints), 3)
    min_id_by_root = {}
    for (doc_id, _), fp in zip(docs, fingerprints, strict=True):
        min_id_by_root.setdefault(roots[fp], doc_id)
    assert len(min_id_by_root) < len(roots)
    result_df = simhash.near_copies(
        add_conflicting_columns(documents(spark, docs), "fingerprint", "root")
    )
    assert_rows_equal(
        result_df.select("doc_id", "component_id"),
        [
            (doc[0], min_id_by_root[roots[fp]])
            for doc, fp in zip(docs, fingerprints, strict=True)
        ],
    )


def test_deduplication_keeps_one_row_per_component(spark, join_strategy):
    expected = [
        (1, make_edited_text(0, 0)),
        (3, prose(3)),
        (4, prose(4)),
        (4, prose(5)),
        (None, "x"),
        (6, None),
    ]
    duplicates = [
        (2, make_edited_text(0, 0).upper()),
        (3, prose(3)),
        (None, prose(4)),
        (4, prose(3)),
        (7, ""),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*duplicates, *expected, (None, "x")]), "fingerprint", "stays"
    )
    docs_df = docs_df.withColumn("tags", F.create_map(F.lit("a"), F.lit(1)))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert simhash.near_copies(documents(spark, [])).isEmpty()
