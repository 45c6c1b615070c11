"""Load, stream, maintain and query web-shop visits."""

import argparse
import logging
import sys
from collections.abc import Sequence

from footfall import fs
from footfall.cli import loading, maintenance, reporting, streaming
from footfall.cli.options import InputPath
from footfall.errors import BadArgument, FootfallError
from footfall.session import get_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (loading, streaming, maintenance, reporting):
        module.commands.add_to(subparsers)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = get_session(f"footfall {args.command}")
    try:
        for value in vars(args).values():
            if isinstance(value, InputPath) and not fs.exists(spark, value):
                raise BadArgument(f"{value} does not exist")
        args.run(spark, args)
    except FootfallError as error:
        print(f"footfall {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
