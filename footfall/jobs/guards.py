"""Pre-load checks that prevent accidental data loss."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from footfall.errors import EmptySourceError
from footfall.sinks.tables import Table


def require_files(lines: DataFrame, source: str, tables: Iterable[Table]) -> None:
    """Raise :class:`EmptySourceError` if ``lines`` has no input files and any table is non-empty.

    A source without files usually means a wrong path or a late delivery rather than an intent to
    truncate the tables. An initial load from such a source is harmless.
    """
    if lines.inputFiles():
        return
    if non_empty_paths := [
        table.path for table in tables if not table.read().isEmpty()
    ]:
        raise EmptySourceError(
            f"{source} has no visit files; only a forced load may empty {non_empty_paths}"
        )
