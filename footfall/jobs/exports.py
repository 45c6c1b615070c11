"""Data exports for use outside the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.errors import BadArgument
from footfall.functions.keys import pseudonymize
from footfall.functions.web import grid_cell
from footfall.operators.star import unique_sessions
from footfall.sinks.results import publish

MIN_USERS_PER_CELL = 5

# The maximum number of hex digits that a double can represent exactly.
_SAMPLE_HASH_DIGITS = 13


def export_shared_sessions(
    sessions: DataFrame,
    salt: str,
    output_path: str,
    min_users: int = MIN_USERS_PER_CELL,
) -> DataFrame:
    """Export one pseudonymized row per session for other teams, and return the published data.

    Ids are replaced with salted hashes, the user agent is dropped, and the location is generalized
    to a one-degree grid cell. Cells with fewer than ``min_users`` users are set to null because
    they could re-identify a person. The salt is not stored, as anyone with it can brute-force ids.
    """
    cell_columns = grid_cell(F.col("geolocation"))
    sessions_with_cells = unique_sessions(sessions).withColumns(cell_columns)
    eligible_cells = (
        sessions_with_cells.groupBy(*cell_columns)
        .agg(F.count_distinct("user_id").alias("users"))
        .filter(F.col("users") >= min_users)
    )
    # Safe to broadcast: there are at most 181 x 361 grid cells.
    pseudonymized = sessions_with_cells.join(
        F.broadcast(eligible_cells), list(cell_columns), "left"
    ).select(
        pseudonymize("session_key", salt).alias("session_token"),
        pseudonymize("user_id", salt).alias("user_token"),
        "device_type",
        *[
            F.when(F.col("users").isNotNull(), F.col(name)).alias(name)
            for name in cell_columns
        ],
    )
    return publish(pseudonymized, output_path)


def export_user_sample(
    visits: DataFrame, output_path: str, rate: float = 0.1, salt: str = "sample"
) -> DataFrame:
    """Export all visits for a sample of users as a smaller lake, and return the published data.

    Sampling is deterministic and depends only on the user id and the salt. Every run selects the
    same users, and a higher rate yields a superset of a lower one.
    """
    if not 0 <= rate <= 1:
        raise BadArgument(f"rate must lie between 0 and 1: {rate}")
    hash_prefix = F.substring(pseudonymize("user_id", salt), 1, _SAMPLE_HASH_DIGITS)
    normalized_hash = (
        F.conv(hash_prefix, 16, 10).cast("bigint") / 16**_SAMPLE_HASH_DIGITS
    )
    return publish(visits.filter(normalized_hash < rate), output_path)
