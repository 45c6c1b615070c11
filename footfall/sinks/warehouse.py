"""Storage locations and layouts of the lake and star schema tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.operators.star import Star
from footfall.runtime import run_concurrently
from footfall.sinks.tables import Layout, Table

# Reports filter by date range and look up individual sessions or users.
SESSION_LAYOUT = Layout(cluster_by=("session_id", "user_id"))
EVENT_LAYOUT = Layout("month", cluster_by="session_key")


def lake_table(spark: SparkSession, lake_dir: str) -> Table:
    """Return the lake's ``visits`` table: one nested row per visit, with no time partitions."""
    return Table(spark, f"{lake_dir}/{schemas.VISITS}", schemas.VISIT)


@dataclass(frozen=True)
class Warehouse:
    """A directory containing the four star schema tables and the per-minute counts."""

    spark: SparkSession
    root: str
    event_layout: Layout = EVENT_LAYOUT

    def table(self, name: str) -> Table:
        layout = SESSION_LAYOUT if name == schemas.SESSIONS else self.event_layout
        return Table(
            self.spark, f"{self.root}/{name}", schemas.STAR_SCHEMAS[name], layout
        )

    @property
    def tables(self) -> dict[str, Table]:
        return {name: self.table(name) for name in schemas.STAR_SCHEMAS}

    @property
    def realtime_events(self) -> Table:
        return Table(
            self.spark, f"{self.root}/{schemas.REALTIME_EVENTS}", schemas.MINUTE_COUNT
        )

    def read(self, first_day: date | None = None, last_day: date | None = None) -> Star:
        """Read the star schema tables. A date range filters events and prunes partitions."""
        pruned_star = Star(lambda name: self.table(name).read(first_day, last_day))
        return pruned_star.between(first_day, last_day)

    def append(self, table_dfs: Mapping[str, DataFrame], load_id: str) -> None:
        run_concurrently(self.spark, self.appends(table_dfs, load_id))

    def appends(
        self, table_dfs: Mapping[str, DataFrame], load_id: str
    ) -> list[Callable]:
        """Return one append task per table, validating all schemas before anything is written."""
        for name in table_dfs:
            self.table(name).as_stored().check_schema(table_dfs[name].schema)
        return [
            partial(self.table(name).append, table_dfs[name], load_id)
            for name in table_dfs
        ]
