"""Decorator-based command registration and shared CLI options."""

import inspect
from argparse import SUPPRESS, Namespace
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from footfall.functions.times import LABEL_LENGTHS
from footfall.sinks.tables import Layout

Option = tuple[str, dict]


class InputPath(str):
    """A path that must exist. A mistyped path would otherwise be read as an empty table."""


def option(flag: str, help: str, **kwargs) -> Option:
    return flag, {"help": help, **kwargs}


def path_option(flag: str, help: str, required: bool = True) -> Option:
    """Build an option that takes a path or URI."""
    return option(
        flag,
        help,
        required=required,
        metavar="PATH",
        type=lambda path: path.rstrip("/"),
    )


def existing(flag: str, help: str, required: bool = True) -> Option:
    """Build an option for a path or URI that must exist."""
    flag, kwargs = path_option(flag, help, required)
    return flag, {**kwargs, "type": lambda path: InputPath(path.rstrip("/"))}


def grain(default_label: str) -> Option:
    """Build ``--grain`` for :func:`layout_from_args`. ``default_label`` is only used in help."""
    return option(
        "--grain",
        f"one folder per {', '.join(LABEL_LENGTHS)}, or none (default: {default_label})",
        default=SUPPRESS,
        type=lambda name: None if name == "none" else name,
    )


def layout_from_args(args: Namespace, default: Layout) -> Layout:
    """Return ``default`` with any ``--grain`` and ``--cluster-by`` overrides applied."""
    overrides = {
        name: getattr(args, name) for name in ("grain", "cluster_by") if name in args
    }
    return replace(default, **overrides)


class CommandGroup:
    """A group of commands. A function's name and docstring become the command's name and help."""

    def __init__(self):
        self._declared: list[tuple[Callable, tuple[Option, ...]]] = []

    def command(self, *options: Option) -> Callable[[Callable], Callable]:
        def register(handler: Callable) -> Callable:
            self._declared.append((handler, options))
            return handler

        return register

    def add_to(self, subparsers) -> None:
        for handler, options in self._declared:
            doc = inspect.getdoc(handler)
            parser = subparsers.add_parser(
                handler.__name__.replace("_", "-"),
                help=doc.splitlines()[0],
                description=doc,
            )
            parser.set_defaults(run=handler)
            for flag, kwargs in options:
                parser.add_argument(flag, **kwargs)


SOURCE = existing("--source", "folder of *.jsonl visit files")
LAKE = path_option("--lake", "folder of the lake table")
WAREHOUSE = path_option("--warehouse", "folder of the star tables")
EXISTING_LAKE = existing("--lake", "folder of the lake table")
EXISTING_WAREHOUSE = existing("--warehouse", "folder of the star tables")
DEAD_LETTERS = path_option(
    "--dead-letters", "folder that holds the rejects of each run"
)
CHECKPOINT = path_option("--checkpoint", "folder where the job keeps its progress")
OUTPUT = path_option("--output", "folder for the result")
FORCE = option(
    "--force-recreate",
    "replace tables even if their schema or layout differs, or the source has no files",
    action="store_true",
)
LOAD_ID = option(
    "--load-id",
    "a name for these files; a rerun under it adds nothing twice",
    required=True,
)
FIRST_DAY = option(
    "--first-day", "first UTC day, YYYY-MM-DD", type=date.fromisoformat, required=True
)
LAST_DAY = option(
    "--last-day", "last UTC day, included", type=date.fromisoformat, required=True
)
