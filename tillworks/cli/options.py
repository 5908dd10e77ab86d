"""Shared CLI helpers for subcommand registration, common options and output."""

import datetime
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.topics import FileTopic, KafkaTopic, Topic

Command = Callable[[SparkSession, Namespace], None]

_MAX_DISPLAY_ROWS = 50


class Commands:
    """Registry of subcommands, each named after its function and using its docstring as help."""

    def __init__(self, parser: ArgumentParser):
        self._parsers = parser.add_subparsers(required=True, metavar="command")

    def add(self, command: Command, *path_options: str, **kwargs) -> ArgumentParser:
        """Add a subcommand with a required path option for each name in `path_options`."""
        summary = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        parser = self._parsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        parser.set_defaults(command=command)
        for option in path_options:
            parser.add_argument(f"--{option}", required=True, metavar="PATH")
        return parser


def topic_options() -> ArgumentParser:
    """Build a parent parser with the options read by `topic_from_args`."""
    parser = ArgumentParser(add_help=False)
    default_topic = KafkaTopic()
    parser.add_argument("--brokers", default=default_topic.brokers)
    parser.add_argument("--topic", default=default_topic.name)
    parser.add_argument("--starting-offsets", default=default_topic.starting_offsets)
    parser.add_argument(
        "--kafka-option", action="append", default=[], metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--topic-folder", metavar="PATH", help="use this folder instead of Kafka"
    )
    return parser


def topic_from_args(args: Namespace) -> Topic:
    """Build a file-backed or Kafka topic from the parsed arguments."""
    if args.topic_folder:
        return FileTopic(args.topic_folder)
    options = dict(option.split("=", 1) for option in args.kafka_option)
    return KafkaTopic(args.brokers, args.topic, args.starting_offsets, options)


def now() -> datetime.datetime:
    """Return the current time in UTC."""
    return datetime.datetime.now(datetime.timezone.utc)


def show(results: Mapping[str, DataFrame]) -> None:
    """Print the first rows of each result under its name."""
    for name, df in results.items():
        print(name)
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
