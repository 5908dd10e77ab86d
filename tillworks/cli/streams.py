"""Subcommands that run streaming queries until interrupted or all available input is processed."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from tillworks.cli.options import Commands, topic_from_args, topic_options
from tillworks.operators.windows import TimeWindowSpec
from tillworks.sources import jsonl
from tillworks.streaming import (
    archive,
    customers,
    dashboard,
    dead_letters,
    landing,
    metrics,
    products,
    scoring,
    settlement,
)
from tillworks.streaming.console import ConsoleOptions
from tillworks.streaming.sinks import (
    DEFAULT_TRIGGER_INTERVAL,
    Destination,
    await_termination,
)

# Streaming jobs that only require a source topic and a destination.
TOPIC_STREAMS = {
    "archive": archive.start_archive,
    "deduplicated-archive": archive.start_deduplicated_archive,
    "dead-letters": dead_letters.start_dead_letters,
    "metrics": metrics.start_exact_metrics,
    "window-revenue": metrics.start_window_revenue,
    "platform-totals": metrics.start_platform_totals,
    "leaderboard": products.start_leaderboard,
    "segments": customers.start_segments,
    "sessions": customers.start_sessions,
    "failure-alerts": customers.start_failure_alerts,
    "settlement": settlement.start_settlement,
}


def live(spark: SparkSession, args: Namespace) -> None:
    """Archive the topic and show its sliding-window category metrics."""
    dashboard.start_dashboard(
        spark,
        topic_from_args(args),
        Destination(
            args.archive, f"{args.checkpoints}/archive", None, args.until_drained
        ),
        Destination(
            args.metrics,
            f"{args.checkpoints}/metrics",
            args.interval,
            args.until_drained,
        ),
        TimeWindowSpec(args.window, args.slide, args.lateness),
        display=dashboard.print_changes,
    ).wait()


def console(spark: SparkSession, args: Namespace) -> None:
    """Print updates to the sliding-window category metrics without persisting them."""
    window_spec = TimeWindowSpec(args.window, args.slide, args.lateness)
    await_termination(
        ConsoleOptions(window_spec, args.interval, args.until_drained).start(
            spark, topic_from_args(args)
        )
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run one streaming job from the topic into a table."""
    await_termination(
        TOPIC_STREAMS[args.job](
            topic_from_args(args).stream(spark), _destination_from_args(args)
        )
    )


def brands(spark: SparkSession, args: Namespace) -> None:
    """Aggregate hourly revenue by brand and home country, using the catalog and accounts."""
    records = topic_from_args(args).stream(spark)
    await_termination(
        products.start_brand_revenue(
            records, args.catalog, args.accounts, _destination_from_args(args)
        )
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score the topic's payments with the model saved by `train`."""
    await_termination(
        scoring.start_scoring(
            topic_from_args(args).stream(spark),
            args.model,
            _destination_from_args(args),
        )
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Curate JSON Lines files as they arrive in the landing directory."""
    landing_df = jsonl.read_landing_stream(spark, args.landing, args.max_files)
    await_termination(landing.start_curation(landing_df, _destination_from_args(args)))


def register(commands: Commands) -> None:
    """Register the streaming subcommands and their options."""
    trigger_parser = ArgumentParser(add_help=False)
    defaults_help = f"by default {DEFAULT_TRIGGER_INTERVAL}, and {archive.ARCHIVE_TRIGGER_INTERVAL} for an archive"
    trigger_parser.add_argument(
        "--interval", help=f"time between triggers; {defaults_help}"
    )
    trigger_parser.add_argument(
        "--until-drained", action="store_true", help="stop when caught up"
    )
    topic_parents = [topic_options(), trigger_parser]
    sink_args = ("table", "checkpoint")

    window_parser = ArgumentParser(add_help=False)
    window_parser.add_argument(
        "--window", default=TimeWindowSpec.length, help="how long a window is"
    )
    window_parser.add_argument(
        "--slide", default=TimeWindowSpec.slide, help="how often a window starts"
    )
    window_parser.add_argument(
        "--lateness", default=TimeWindowSpec.lateness, help="how late a message may be"
    )
    commands.add(
        live,
        "archive",
        "metrics",
        "checkpoints",
        parents=[*topic_parents, window_parser],
    )
    commands.add(console, parents=[*topic_parents, window_parser])
    commands.add(stream, *sink_args, parents=topic_parents).add_argument(
        "job", choices=TOPIC_STREAMS
    )
    commands.add(brands, "catalog", "accounts", *sink_args, parents=topic_parents)
    commands.add(score, "model", *sink_args, parents=topic_parents)
    watch_parser = commands.add(watch, "landing", *sink_args, parents=[trigger_parser])
    watch_parser.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )


def _destination_from_args(args: Namespace) -> Destination:
    return Destination(args.table, args.checkpoint, args.interval, args.until_drained)
