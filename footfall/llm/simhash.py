"""Detect near-duplicates by the Hamming distance between their SimHash fingerprints.

Texts are read once and never shuffled, and exact duplicates are merged before the search. Distinct
fingerprints are bucketed so that any two within the radius share a bucket (Manku et al.,
"Detecting Near-Duplicates for Web Crawling", 2007). Buckets are grouped into bounded-size shards,
each a forest of BK-trees. A skewed shard is split, and its trees are replicated across its parts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from footfall.errors import BadArgument
from footfall.llm.bk_trees import BKForest, spanning_edges
from footfall.llm.tasks import (
    Columns,
    as_list,
    map_partitions,
    sanitize_text,
    with_batch_columns,
)
from footfall.llm.words import Words
from footfall.operators.graph import connected_components
from footfall.operators.joins import fits_broadcast, join_dimension
from footfall.runtime import StagingArea, checkpointed

HASH_SEED = 42
SHARD_NODES = 16_384
BUCKET_NODES = 64

_BITS_OF_BYTES = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bits set in over half of a text's shingle hashes.

    ASCII letters are lowercased, and shingles are weighted by frequency. A text shorter than
    ``shingle_words`` is a single shingle. A null text or one without words has fingerprint 0.
    """
    compute = partial(_compute_fingerprints, shingle_words)
    return with_batch_columns(docs, sanitize_text(text), compute, "fingerprint bigint")


def near_copies(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, text: str = "text"
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints are linked if they differ in at most ``radius`` bits. ``component_id`` is the
    minimum id in the connected component, and is null only if all its ids are null. Texts without
    words are duplicates of one another. Rows are linked by text only, never by a shared id.
    """
    members = _assign_clusters(docs, shingle_words, radius, text)
    return members.select(
        "row.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, text: str = "text"
) -> DataFrame:
    """Keep exactly one row per ``near_copies`` cluster, with all its columns.

    The canonical row is the one with the minimum id, nulls last. Ties are broken
    deterministically, regardless of row order.
    """
    members = _assign_clusters(docs, shingle_words, radius, text)
    is_canonical = F.col("row") == F.col("first")
    has_id = F.col("doc_id").isNotNull()
    id_stats = members.groupBy("row.doc_id").agg(
        F.count("*").alias("rows"), F.bool_or(is_canonical).alias("stays")
    )
    # Most documents are canonical and have a unique id, so they need no lookup entry.
    excluded_ids = checkpointed(
        id_stats.filter(~(has_id & F.col("stays") & (F.col("rows") == 1)))
    )
    rows = docs.select(
        "doc_id", _row_sort_key(text).alias("row"), F.struct("*").alias("doc")
    )
    deduplicated = join_dimension(
        rows.filter(has_id), excluded_ids.select("doc_id"), "doc_id", "left_anti"
    ).select("doc")
    if not excluded_ids.filter("stays").isEmpty():
        shared_ids = excluded_ids.filter("stays").select(
            F.col("doc_id").alias("shared_id")
        )
        is_shared = F.col("row.doc_id").eqNullSafe(F.col("shared_id"))
        canonical_keys = members.filter(is_canonical).select("row").distinct()
        candidates = join_dimension(
            rows,
            canonical_keys.join(shared_ids, is_shared, "left_semi"),
            "row",
            "left_semi",
        )
        canonical_docs = candidates.groupBy("row").agg(
            F.min_by("doc", F.md5(F.to_json("doc"))).alias("doc")
        )
        deduplicated = deduplicated.union(canonical_docs.select("doc"))
    return deduplicated.select("doc.*")


def link_fingerprints(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Return edges (``one``, ``other``) connecting all distinct fingerprints within ``radius``."""
    if not 0 <= radius < 32:
        raise BadArgument(f"The radius must be from 0 to 31 bits, not {radius}")
    count = fingerprints.count()
    masks = _bucket_masks(count, radius)
    n_shards = 2 * count * len(masks) // SHARD_NODES + 1
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    nodes = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    nodes = nodes.withColumn("shard", F.pmod("bucket", F.lit(n_shards)))
    part_counts = nodes.groupBy("shard").agg(
        F.ceil(F.count("*") / SHARD_NODES).alias("parts")
    )
    forests = checkpointed(
        join_dimension(nodes, part_counts.filter("parts > 1"), "shard")
        .fillna({"parts": 1})
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .groupBy("shard", "parts", "part")
        .applyInArrow(
            _build_forest, "shard bigint, parts bigint, part bigint, trees binary"
        )
    )
    search_pairs = forests.select("trees", F.col("trees").alias("probes"))
    if not (skewed_shards := forests.filter("parts > 1")).isEmpty():
        search_pairs = search_pairs.union(_pair_shard_parts(skewed_shards))
    return map_partitions(
        search_pairs, partial(_search_forests, radius), "one bigint, other bigint"
    )


def _row_sort_key(text: str) -> Column:
    """Build the key that identifies a row. The smallest key in a cluster is canonical."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64(text).alias("content")
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, radius: int, text: str
) -> DataFrame:
    """Return each ``row`` key with its ``fingerprint`` and its cluster's canonical key, ``first``."""
    rows = docs.select(_row_sort_key(text).alias("row"), F.col(text).alias("text"))
    rows = StagingArea(with_fingerprints(rows, shingle_words).drop("text")).rows
    fingerprints = checkpointed(
        rows.groupBy("fingerprint").agg(
            F.min("row").alias("first"), F.count("*").alias("copies")
        )
    )
    edges = link_fingerprints(fingerprints.select("fingerprint"), radius)
    non_roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    components = non_roots.union(non_roots.select("root", "root").distinct())
    canonical_keys = (
        components.join(fingerprints, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("least"))
    )
    # A document without duplicates is its own canonical row, so it needs no lookup entry.
    clusters = (
        fingerprints.join(
            join_dimension(components, canonical_keys, "root"), "fingerprint", "left"
        )
        .filter("copies > 1 OR least IS NOT NULL")
        .select("fingerprint", F.coalesce("least", "first").alias("first"))
    )
    return join_dimension(rows, clusters, "fingerprint").withColumn(
        "first", F.coalesce("first", "row")
    )


def _bucket_masks(count: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    The bits are split into blocks, of which at most ``radius`` can differ. More blocks give wider
    masks and smaller buckets, at the cost of more masks. This does not affect connectivity.
    """
    for n_matching in (1, 2, 3):
        n_blocks = radius + n_matching
        if count <= BUCKET_NODES * 2 ** (64 // n_blocks * n_matching):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, n_matching)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _pair_shard_parts(forests: DataFrame) -> DataFrame:
    """Pair the ``trees`` of each part of a shard with those of every later part, as ``probes``.

    Uses a broadcast join if the measured size of the trees allows it, otherwise a shuffle join.
    """
    trees = forests.select("shard", "parts", F.col("part").alias("sender"), "trees")
    probes = forests.filter("part > 0").select(
        "shard",
        "part",
        F.col("trees").alias("probes"),
        F.explode(F.sequence(F.lit(0), F.col("part") - 1)).alias("sender"),
    )
    if fits_broadcast(trees):
        parallelism = forests.sparkSession.sparkContext.defaultParallelism
        repartitioned = probes.repartition(4 * parallelism, "shard", "sender", "part")
        return repartitioned.join(F.broadcast(trees), ["shard", "sender"]).select(
            "trees", "probes"
        )
    replicated = trees.withColumn(
        "part", F.explode(F.sequence("sender", F.col("parts") - 1))
    )
    return probes.join(replicated, ["shard", "sender", "part"]).select(
        "trees", "probes"
    )


def _build_forest(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
    forest = BKForest.build(nodes["bucket"].to_numpy(), nodes["fingerprint"].to_numpy())
    columns = [*([value.as_py()] for value in key), [forest.to_bytes()]]
    return pa.table(columns, names=["shard", "parts", "part", "trees"])


def _search_forests(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for pair in zip(as_list(batch["trees"]), as_list(batch["probes"]), strict=True):
            src, dst = spanning_edges(*map(BKForest.from_bytes, pair), radius)
            yield {"one": src, "other": dst}


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    words = Words(pc.ascii_lower(texts))
    n_docs = len(texts)
    shingles, doc_indices = _extract_shingles(words, shingle_words)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(doc_indices)
    )
    # Deriving bit counts from a histogram of each byte is far cheaper than counting bits directly.
    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=n_docs * 256).reshape(
            n_docs, 256
        )
        @ _BITS_OF_BYTES
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = (
        2 * np.hstack(bit_counts) > np.bincount(doc_indices, minlength=n_docs)[:, None]
    )
    return {
        "fingerprint": np.packbits(is_set, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def _extract_shingles(
    words: Words, shingle_words: int
) -> tuple[list[bytes], np.ndarray]:
    """Return all shingles in a batch as UTF-8 bytes, and the document index of each."""
    doc_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    remaining_words = words.offsets[1:][doc_indices] - np.arange(len(doc_indices))
    widths = np.minimum(words.counts, shingle_words)[doc_indices]
    shingles, shingle_doc_indices = [], []
    for width in range(1, shingle_words + 1):
        starts = np.flatnonzero((widths == width) & (remaining_words >= width))
        columns = [words.all.take(starts + offset) for offset in range(width)]
        shingles += as_list(
            pc.binary_join_element_wise(*columns, " ").cast(pa.binary())
        )
        shingle_doc_indices.append(doc_indices[starts])
    return shingles, np.concatenate(shingle_doc_indices)
