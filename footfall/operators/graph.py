"""Iterative algorithms for distributed graphs with highly skewed degree distributions."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.errors import ConvergenceError
from footfall.operators import joins
from footfall.operators.joins import join_dimension
from footfall.runtime import cached, checkpointed, rebind_to_session

# Number of steps planned and run as one query before a checkpoint truncates the lineage.
STEPS_PER_CHECKPOINT = 6
MAX_STEPS = 1_000_000
NEAR_STEPS = 2 * STEPS_PER_CHECKPOINT

# Nodes whose out-degree exceeds this have their edges sharded across multiple tasks.
EDGES_PER_SHARD = 1_000_000

# Each step runs one task per core, adding tasks only if each would exceed this many edges.
EDGES_PER_TASK = 2_000_000


def propagate(
    edges: DataFrame,
    values: DataFrame,
    agg_exprs: Sequence[Column],
    steps: int | None = None,
    sends: Column | None = None,
) -> DataFrame:
    """Iteratively propagate the ``values`` of each ``node`` along ``edges``, from ``src`` to ``dst``.

    Each step joins edges to their ``src`` values, filters by the optional ``sends`` predicate and
    applies ``agg_exprs`` to compute the new values for each ``dst``. Runs for ``steps`` iterations
    if given, otherwise until the ``moved`` aggregate is false for every node.

    Values are shuffled between executors. Broadcasting would route them through the driver on
    every step, which becomes expensive even for moderately sized graphs.
    """
    edges = checkpointed(edges)
    node_lookup, to_node_id = _assign_node_ids(edges)
    session = _create_iteration_session(edges)
    edges = rebind_to_session(
        edges.withColumns({"src": to_node_id("src"), "dst": to_node_id("dst")}), session
    )
    values = rebind_to_session(values.withColumn("node", to_node_id("node")), session)
    with _partition_by_source(edges) as join_to_edges:
        for step in range(1, (MAX_STEPS if steps is None else steps) + 1):
            messages = join_to_edges(values.withColumnRenamed("node", "src"))
            messages = messages if sends is None else messages.filter(sends)
            values = messages.groupBy(F.col("dst").alias("node")).agg(*agg_exprs)
            if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
                values = checkpointed(values)
                if steps is None and values.filter("moved").isEmpty():
                    break
        else:
            if steps is None:
                raise ConvergenceError(
                    f"Values were still moving after {MAX_STEPS} steps"
                )
    values = rebind_to_session(values, node_lookup.sparkSession)
    return (
        values.join(node_lookup, "node")
        .drop("node", "moved")
        .withColumnRenamed("name", "node")
    )


def with_self_loops(edges: DataFrame) -> DataFrame:
    """Return ``edges`` plus a self-loop of ``weight`` 0 for each node, flagged by ``is_loop``.

    Each node receives its previous value through its self-loop, so a step can retain or compare
    that value without a second join. Nodes with no incoming edges also stay in the result.
    """
    self_loops = _nodes(edges).select("name", "name", F.lit(0), F.lit(True))
    return edges.select("src", "dst", "weight", F.lit(False).alias("is_loop")).union(
        self_loops
    )


def compute_transition_probabilities(steps: DataFrame) -> DataFrame:
    """Compute each edge's ``weight`` as its ``count`` divided by the total for its ``src``."""
    outgoing_totals = steps.groupBy("src").agg(F.sum("count").alias("leaving"))
    return join_dimension(steps, outgoing_totals, "src").select(
        "src", "dst", (F.col("count") / F.col("leaving")).alias("weight")
    )


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` per ``node`` from the link ``count`` per ``src`` and ``dst``.

    Iterates until the relative change in every score is at most ``tolerance``. Teleportation from
    dangling nodes is uniform, as it is from all other nodes, so it only scales the scores. Their
    rank mass can therefore be dropped as long as the scores are normalised at the end.
    """
    edges = with_self_loops(compute_transition_probabilities(checkpointed(links)))
    score = 1 + damping * F.sum(F.col("weight") * F.col("score"))
    previous_score = F.sum(F.when(F.col("is_loop"), F.col("score")))
    scores = propagate(
        edges,
        edges.filter("is_loop").select(
            F.col("src").alias("node"), F.lit(1.0).alias("score")
        ),
        [
            score.alias("score"),
            (F.abs(score - previous_score) > tolerance * score).alias("moved"),
        ],
    )
    total_score = scores.select(F.sum("score")).scalar()
    return scores.select("node", (F.col("score") / total_score).alias("score"))


def compute_shortest_distances(links: DataFrame, start: str) -> DataFrame:
    """Compute the shortest-path ``depth`` of each ``node`` reachable from ``start``.

    Links are directed from ``src`` to ``dst``. The first few steps reach most nodes. The rest are
    mostly long chains, such as crawler paths, and are searched separately using shortcut edges
    that traverse a chain in a few steps.
    """
    origin = links.sparkSession.range(0, 1, 1, 1).select(F.lit(start).alias("node"))
    links = links.select("src", "dst").union(origin.select("node", "node")).distinct()
    links = checkpointed(links).withColumn("weight", F.lit(1))
    near_depths = _relax_distances(
        links, origin.withColumn("depth", F.lit(0)), NEAR_STEPS
    )
    frontier = near_depths.filter(F.col("depth") == NEAR_STEPS)
    if frontier.isEmpty():
        return near_depths
    visited = near_depths.select(F.col("node").alias("dst"))
    remaining_links = checkpointed(join_dimension(links, visited, "dst", "left_anti"))
    far_depths = _relax_distances(
        remaining_links.unionByName(_build_shortcut_edges(remaining_links)), frontier
    )
    return near_depths.unionByName(far_depths.filter(F.col("depth") > NEAR_STEPS))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` has two columns of nodes. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which flatten a chain in
    a number of iterations logarithmic in its length and never increase the edge count.
    """
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("least")

    def get_min_neighbours(edges: DataFrame) -> DataFrame:
        return edges.groupBy("node").agg(F.min("root").alias("least"))

    endpoints = F.greatest(*links.columns).alias("node"), F.least(*links.columns).alias(
        "root"
    )
    edges = checkpointed(links.select(*endpoints).filter(node != root).distinct())
    while True:
        large_star_edges = join_dimension(
            edges, get_min_neighbours(edges).toDF("root", "least"), "root"
        ).select(
            node,
            F.coalesce(min_neighbour, root).alias("root"),
            min_neighbour.isNotNull().alias("moved"),
        )
        needs_relink = root != min_neighbour
        edges = checkpointed(
            join_dimension(
                large_star_edges, get_min_neighbours(large_star_edges), "node"
            )
            .groupBy(
                F.when(needs_relink, root).otherwise(node).alias("node"),
                min_neighbour.alias("root"),
            )
            .agg(F.bool_or(F.col("moved") | needs_relink).alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def _relax_distances(
    links: DataFrame, initial_depths: DataFrame, steps: int | None = None
) -> DataFrame:
    """Compute each ``depth`` by relaxing ``links`` from ``initial_depths``, with ``weight`` as length."""
    depth = F.min(F.col("depth") + F.col("weight"))
    previous_depth = F.min(F.when(F.col("is_loop"), F.col("depth")))
    depths = propagate(
        with_self_loops(links),
        initial_depths.withColumn("moved", F.lit(True)),
        [depth.alias("depth"), (~depth.eqNullSafe(previous_depth)).alias("moved")],
        steps,
        # Only nodes whose distance just decreased need to update their neighbours.
        sends=F.col("is_loop") | F.col("moved"),
    )
    return depths.select("node", "depth")


def _build_shortcut_edges(links: DataFrame) -> DataFrame:
    """Use pointer jumping to build edges spanning 1, 2, 4, ... hops along chains of in-degree 1."""
    jump_edges = checkpointed(
        links.filter(F.col("src") != F.col("dst"))
        .groupBy("dst")
        .agg(F.min("src").alias("src"), F.count("*").alias("ways_in"))
        .filter(F.col("ways_in") == 1)
        .select("src", "dst", F.lit(1).alias("weight"))
    )
    shortcuts, span = jump_edges, 1
    # Bound the span: doubling stops at the start of a chain but would never end on a cycle.
    while 2 * span <= jump_edges.count():
        preceding_edges = jump_edges.toDF("start", "src", "earlier_weight")
        span *= 2
        doubled = join_dimension(jump_edges, preceding_edges, "src", "inner").select(
            "start", "dst", F.lit(span)
        )
        jump_edges = checkpointed(doubled.toDF(*jump_edges.columns))
        shortcuts = shortcuts.unionByName(jump_edges)
    return shortcuts


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("name")).distinct()


def _assign_node_ids(edges: DataFrame) -> tuple[DataFrame, Callable[[str], Column]]:
    """Return a lookup table from ``name`` to ``node`` ID and a function mapping a column to IDs.

    Steps are much cheaper on 64-bit hashes than on URLs. Falls back to names on a hash collision.
    """
    names = checkpointed(_nodes(edges))
    is_collision_free = names.agg(
        F.count_distinct(F.xxhash64("name")) == F.count("*")
    ).first()[0]
    to_node_id = F.xxhash64 if is_collision_free else F.col
    return names.withColumn("node", to_node_id("name")), to_node_id


def _create_iteration_session(edges: DataFrame) -> SparkSession:
    """Create a session with a fixed number of shuffle partitions, sized for ``edges``.

    Each step's output is then already partitioned for the next, so a step needs only one shuffle.
    The caller's session, which other threads may be using, keeps its settings.
    """
    spark = edges.sparkSession.newSession()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(edges.count() / EDGES_PER_TASK)
    )
    spark.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    return spark


@contextmanager
def _partition_by_source(
    edges: DataFrame,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache ``edges`` partitioned by ``src`` and yield a function that joins node values to them.

    To reduce skew, each hub's edges are sharded and its values are replicated to every shard.
    """
    shard_counts = edges.groupBy("src").agg(
        F.ceil(F.count("*") / EDGES_PER_SHARD).alias("shards")
    )
    hubs = (
        shard_counts.filter(F.col("shards") > 1)
        .orderBy(F.desc("shards"), "src")
        .limit(joins.HOT_KEYS)
    )
    hubs = F.broadcast(checkpointed(hubs))
    # Replicating values to shards adds a second shuffle per step, so skip it if there are no hubs.
    has_hubs = not hubs.isEmpty()
    num_shards = F.coalesce("shards", F.lit(1))
    join_keys = ["src", "shard"] if has_hubs else ["src"]

    def add_shard_column(df: DataFrame, shard: Column) -> DataFrame:
        if not has_hubs:
            return df
        return df.join(hubs, "src", "left").withColumn("shard", shard).drop("shards")

    sharded_edges = add_shard_column(edges, F.pmod(F.xxhash64("dst"), num_shards))
    all_shards = F.explode(F.sequence(F.lit(0), num_shards - 1))
    with cached(
        sharded_edges.repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as cached_edges:
        cached_edges.count()
        # Force a sort-merge join; otherwise Spark would broadcast whichever side it considers small.
        yield lambda values: cached_edges.join(
            add_shard_column(values, all_shards).hint("merge"), join_keys
        )
