"""Exceptions for errors that the user running a job can act on."""


class FootfallError(Exception):
    """Base class for Footfall errors. The CLI reports these without a traceback."""


class BadArgument(FootfallError, ValueError):
    """An argument has an invalid value."""


class TableMismatch(FootfallError):
    """A write was rejected because the existing table has a different schema or layout."""


class OutputConflictError(FootfallError):
    """The output directory already contains unrelated data."""


class EmptySourceError(FootfallError):
    """A load found no source files and would have truncated non-empty tables."""


class TotalsMismatchError(FootfallError):
    """Page view totals differ between charts, meaning a join dropped or duplicated rows."""


class JobDrainedError(FootfallError):
    """A drained job was restarted. Its windows are permanently closed, so use a new checkpoint."""


class ConvergenceError(FootfallError):
    """An iterative algorithm reached its iteration limit without converging."""
