"""Command-line interface with one subcommand per job. Run ``python -m tuneloom --help`` to list them."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tuneloom.cli import batch, streams
from tuneloom.cli.options import Command
from tuneloom.runtime.session import build_session


def build_parser(
    program: str, description: str, *modules: ModuleType
) -> ArgumentParser:
    """Build an argument parser with a subcommand for each `Command` in `modules`."""
    parser = ArgumentParser(program, description=description)
    parser.add_argument(
        "--master", help="Spark master; by default that of the environment"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in (
        member for module in modules for member in vars(module).items()
    ):
        if isinstance(command, Command):
            help_text = command.run.__doc__
            command.configure(
                subparsers.add_parser(
                    name.replace("_", "-"), help=help_text, description=help_text
                )
            )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: ArgumentParser | None = None
) -> None:
    description = "Prepare chat training data and analyse training runs on Spark."
    args = (parser or build_parser("tuneloom", description, batch, streams)).parse_args(
        argv
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tuneloom").setLevel(logging.INFO)
    result = args.run(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if isinstance(result, DataFrame):
        result.show(truncate=60)
    else:
        print(result)
