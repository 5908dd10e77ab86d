"""Table maintenance subcommands. Each one is safe to rerun."""

import datetime
from argparse import Namespace

from pyspark.sql import SparkSession

from tillworks.cli.options import Commands, show, topic_from_args, topic_options
from tillworks.operators.curation import clean
from tillworks.plans import archive_upkeep, customer_merge, erasure, ledger, restatement
from tillworks.sources import jsonl


def restate(spark: SparkSession, args: Namespace) -> None:
    """Add a delivery of JSON Lines files to the daily report, restating the affected days."""
    sales_df = clean(jsonl.read_transactions(spark, args.input))
    report_df = restatement.refresh_daily_report(sales_df, args.delivery, args.store)
    show({"days": report_df.groupBy("refresh_action").count()})


def start_customers(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the stored customer report from the curated table."""
    customer_merge.overwrite_customer_report(
        spark.read.parquet(args.curated), args.report
    )


def merge_customers(spark: SparkSession, args: Namespace) -> None:
    """Merge newly landed JSON Lines files into the stored customer report."""
    customer_merge.merge_landed_files(
        jsonl.read_numbered_lines(spark, args.input), args.report
    )
    report_df = customer_merge.read_customer_report(spark, args.report)
    show({"customers": report_df.groupBy("merge_action").count()})


def start_ledger(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the ledger of current transactions from JSON Lines files."""
    ledger.start_ledger(jsonl.read_transactions(spark, args.input), args.ledger)


def merge_ledger(spark: SparkSession, args: Namespace) -> None:
    """Upsert settlements and corrections from the topic's retained messages into the ledger."""
    ledger.upsert_messages(topic_from_args(args).replay(spark), args.ledger)
    show(
        {
            "transactions": ledger.read_ledger(spark, args.ledger)
            .groupBy("merge_action")
            .count()
        }
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill retained messages that are missing from the archive."""
    show(
        {
            "archive": archive_upkeep.backfill(
                topic_from_args(args).replay(spark), args.archive
            )
        }
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the archive's small files."""
    show({"archive": archive_upkeep.compact(spark, args.archive, args.rows_per_file)})


def erase(spark: SparkSession, args: Namespace) -> None:
    """Hard-delete customers last seen before the cutoff from the Parquet history and accounts."""
    remaining_df = erasure.erase_dormant(
        spark, args.history, args.accounts, args.cutoff
    )
    show({"customers": remaining_df.groupBy("has_account").count()})


def register(commands: Commands) -> None:
    """Register the maintenance subcommands and their options."""
    restate_parser = commands.add(restate, "input", "store")
    restate_parser.add_argument(
        "--delivery",
        type=int,
        required=True,
        help="a rising number; a used one is replaced",
    )
    commands.add(start_customers, "curated", "report")
    commands.add(merge_customers, "input", "report")
    commands.add(start_ledger, "input", "ledger")
    commands.add(merge_ledger, "ledger", parents=[topic_options()])
    commands.add(backfill, "archive", parents=[topic_options()])
    compact_parser = commands.add(compact, "archive")
    compact_parser.add_argument(
        "--rows-per-file", type=int, default=archive_upkeep.ROWS_PER_FILE
    )
    erase_parser = commands.add(erase, "history", "accounts")
    erase_parser.add_argument(
        "--cutoff", type=datetime.date.fromisoformat, required=True
    )
