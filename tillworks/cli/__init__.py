"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from tillworks.cli import batch, streams, upkeep
from tillworks.cli.options import Commands
from tillworks.session import build_session
from tillworks.streaming.monitoring import ProgressLoggingListener


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        "tillworks", description="Analytics for shop transactions."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = Commands(parser)
    for module in (batch, streams, upkeep):
        module.register(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    with build_session(f"tillworks {args.command.__name__}", args.master) as spark:
        spark.streams.addListener(ProgressLoggingListener())
        args.command(spark, args)
