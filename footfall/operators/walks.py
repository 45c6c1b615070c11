"""Exact solutions for absorbing Markov chains, including chains with cycles.

For a transition matrix Q, the expected visit counts are the inverse of I - Q. That matrix is split
into square tiles and inverted by block Gauss-Jordan elimination. The iteration count is the number
of tiles per side, regardless of the probabilities, and no task holds more than three tiles.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import Dimension, join_dimension
from footfall.runtime import checkpointed

STATES_PER_TILE = 500

_CELL_COLUMNS = ["down", "across"]
_TILE_SCHEMA = "down int, across int, numbers binary"


def compute_absorption_probabilities(
    transitions: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute each node's goal absorption probability (``chance``) and expected visits (``stays``).

    ``transitions`` holds the probability (``weight``) of moving from ``src`` to ``dst``. ``states``
    holds the probability (``to_goal``) of moving from each ``node`` directly to the goal. A walk
    terminates with the remaining probability. ``stays`` is the expected number of visits to the
    starting node, including the initial one.

    Only states with both incoming and outgoing edges can be part of a cycle, so all other states
    are excluded from the matrix.
    """
    transitions, states = checkpointed(transitions), checkpointed(states)
    endpoints = [
        transitions.select(F.col(node_col).alias("node")).distinct()
        for node_col in ("src", "dst")
    ]
    interior_nodes = checkpointed(endpoints[0].join(endpoints[1], "node"))
    sink_states = states.join(endpoints[0], "node", "left_anti").select(
        "node", "to_goal"
    )
    interior_results = _solve_absorbing_chain(
        transitions,
        _compute_one_step_probabilities(transitions, states, sink_states).join(
            interior_nodes, "node"
        ),
    )
    solved_states = interior_results.select("node", "chance").union(sink_states)
    return (
        _compute_one_step_probabilities(transitions, states, solved_states)
        .join(interior_results.drop("chance"), "node", "left")
        .fillna({"stays": 1.0})
    )


def _compute_one_step_probabilities(
    transitions: DataFrame, states: DataFrame, solved_states: DataFrame
) -> DataFrame:
    """Compute each node's probability of reaching the goal directly or via a solved successor."""
    to_solved = join_dimension(
        transitions, solved_states.toDF("dst", "chance"), "dst", "inner"
    )
    contributions = to_solved.select("src", F.col("weight") * F.col("chance")).toDF(
        "node", "chance"
    )
    contributions = contributions.union(states.select("node", "to_goal"))
    return contributions.groupBy("node").agg(F.sum("chance").alias("chance"))


def _solve_absorbing_chain(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Compute absorption probabilities and expected visits for the chain restricted to ``states``.

    The input ``chance`` is each state's probability of exiting to the goal. The goal is an extra
    state at index 0 of block 0, and index 0 of every other block is unused.
    """
    states = checkpointed(states)
    num_blocks = states.count() // STATES_PER_TILE + 1
    block_id = F.pmod(F.xxhash64("node"), F.lit(num_blocks)).cast("int")
    index_in_block = F.row_number().over(Window.partitionBy("block").orderBy("node"))
    state_index = Dimension(
        states.withColumn("block", block_id).withColumn("place", index_in_block), "node"
    )
    tile_size = state_index.rows.agg(F.zeroifnull(F.max("place")) + 1).first()[0]

    def with_matrix_index(
        df: DataFrame, node_col: str, block_col: str, index_col: str
    ) -> DataFrame:
        joined = state_index.join(df.withColumnRenamed(node_col, "node"), "inner").drop(
            "node", "chance"
        )
        return joined.withColumnsRenamed({"block": block_col, "place": index_col})

    def build_tile(tile_key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
        tile = np.eye(tile_size) * (tile_key[0] == tile_key[1])
        tile[entries["row"], entries["column"]] -= entries["weight"].to_numpy()
        return pd.DataFrame([(*tile_key, tile.tobytes())])

    indexed_transitions = with_matrix_index(
        with_matrix_index(transitions, "src", "down", "row"), "dst", "across", "column"
    )
    zero = F.lit(0)
    entries = (
        indexed_transitions.select(*_CELL_COLUMNS, "row", "column", "weight").union(
            state_index.rows.select("block", zero, "place", zero, "chance")
        )
        # Every diagonal tile must exist, even if it contains no transitions.
        .union(
            transitions.sparkSession.range(num_blocks).selectExpr(
                "int(id)", "int(id)", "0", "0", "0d"
            )
        )
    )
    inverse = _invert_block_matrix(
        entries.groupBy(*_CELL_COLUMNS).applyInPandas(build_tile, _TILE_SCHEMA),
        num_blocks,
        tile_size,
    )

    def extract_entries(tile_filter: str, stride: int, name: str) -> DataFrame:
        @F.pandas_udf("array<double>")
        def take_every_nth(buffers: pd.Series) -> pd.Series:
            return buffers.map(lambda buffer: np.frombuffer(buffer)[::stride].tolist())

        values = F.posexplode(take_every_nth("numbers")).alias("place", name)
        return inverse.where(tile_filter).select(F.col("down").alias("block"), values)

    return checkpointed(
        state_index.rows.drop("chance")
        .join(extract_entries("across = 0", tile_size, "chance"), ["block", "place"])
        .join(
            extract_entries("across = down", tile_size + 1, "stays"), ["block", "place"]
        )
        .select("node", "chance", "stays")
    )


def _invert_block_matrix(
    tiles: DataFrame, num_blocks: int, tile_size: int
) -> DataFrame:
    """Invert a diagonally dominant matrix, which needs no pivoting. Missing tiles count as zero."""

    def combine_tiles(
        func: Callable[..., np.ndarray | None], **operands: DataFrame
    ) -> DataFrame:
        def compute_tile(tile_key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            arrays = [
                np.frombuffer(buffer).reshape(tile_size, tile_size)
                for buffer in pdf["numbers"]
            ]
            tile = func(**dict(zip(pdf["role"], arrays)))
            return pd.DataFrame([] if tile is None else [(*tile_key, tile.tobytes())])

        tagged_dfs = [
            df.withColumn("role", F.lit(role)) for role, df in operands.items()
        ]
        grouped = reduce(DataFrame.unionByName, tagged_dfs).groupBy(*_CELL_COLUMNS)
        return grouped.applyInPandas(compute_tile, _TILE_SCHEMA)

    def scale_tile(inverse, own=None):
        return None if own is None else inverse @ own

    def apply_elimination(own=None, left=None, top=None):
        if left is None or top is None:
            return own
        return -left @ top if own is None else own - left @ top

    tiles = checkpointed(tiles)
    block_ids = F.sequence(F.lit(0), F.lit(num_blocks - 1))
    for pivot_index in range(num_blocks):
        in_pivot_row = F.col("down") == pivot_index
        in_pivot_col = F.col("across") == pivot_index
        other_block_ids = F.explode(F.array_remove(block_ids, pivot_index))
        pivot_inverse = checkpointed(
            combine_tiles(np.linalg.inv, a=tiles.where(in_pivot_row & in_pivot_col))
        )
        scaled_tiles = combine_tiles(
            scale_tile,
            inverse=pivot_inverse.withColumn("across", other_block_ids),
            own=tiles.where(in_pivot_row & ~in_pivot_col),
        )
        pivot_row = checkpointed(pivot_inverse.unionByName(scaled_tiles))
        reduced_rows = combine_tiles(
            apply_elimination,
            own=tiles.where(~in_pivot_row & ~in_pivot_col),
            left=tiles.where(~in_pivot_row & in_pivot_col).withColumn(
                "across", F.explode(block_ids)
            ),
            top=pivot_row.withColumn("down", other_block_ids),
        )
        tiles = checkpointed(pivot_row.unionByName(reduced_rows))
    return tiles
