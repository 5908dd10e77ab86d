"""Subcommands that generate, curate, validate and report on JSON Lines transactions."""

import datetime
import inspect
from argparse import Namespace, RawTextHelpFormatter

from pyspark.sql import SparkSession

from tillworks.cli.options import Commands, now, show, topic_from_args, topic_options
from tillworks.models.payment_failure import FailureModel
from tillworks.operators.curation import parse_timestamps
from tillworks.plans import analysis, curation, publishing, sample_data
from tillworks.plans.gate import MAX_MALFORMED_SHARE, validate_and_curate_files
from tillworks.quality import landing, topic
from tillworks.quality.preview import preview_files
from tillworks.registry import all_queries
from tillworks.reports.leaders import preview_sales
from tillworks.schemas import TRANSACTION
from tillworks.sources import files, jsonl


def generate(spark: SparkSession, args: Namespace) -> None:
    """Write sample transactions as JSON Lines."""
    customers_df = sample_data.make_customers(
        spark, args.customers, args.seed, args.as_of
    )
    products_df = sample_data.make_products(spark, args.products, args.seed)
    sample_data.write_sample(
        customers_df, products_df, args.output, args.rows, args.seed, args.as_of
    )


def peek(spark: SparkSession, args: Namespace) -> None:
    """Show the raw record count, the first five records and their schema, before any cleaning."""
    preview_df = spark.createDataFrame(preview_files(spark, args.input).toArrow())
    print(f"{max((row.raw_rows for row in preview_df.collect()), default=0)} records")
    show({"first records": preview_df.drop("raw_rows")})
    preview_df.select(TRANSACTION.names).printSchema()


def curate(spark: SparkSession, args: Namespace) -> None:
    """Clean JSON Lines transactions and write them to the curated table."""
    curated_df = curation.run_curation(spark, args.input, args.curated).table
    show(
        {
            "raw statuses": curation.read_status_counts(spark, args.curated),
            "curated": preview_sales(curated_df),
        }
    )


def gate(spark: SparkSession, args: Namespace) -> None:
    """Curate JSON Lines files that pass validation and quarantine failing files in full."""
    audit_df = validate_and_curate_files(
        spark, args.input, args.output, args.quarantine, args.max_malformed_share
    )
    show({"files": audit_df.groupBy("decision").count()})


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Curate JSON Lines transactions and write the six standard reports."""
    reports = analysis.run_analysis(spark, args.input, args.curated, args.reports)
    show({"raw statuses": curation.read_status_counts(spark, args.curated)})
    show(analysis.preview_reports(reports))


def views(spark: SparkSession, args: Namespace) -> None:
    """Show the archive row count and the top rows of each saved report."""
    show(analysis.read_views(spark, args.reports, args.archive))


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the lines rejected by curation, with their file, line number and reason."""
    files.require_non_overlapping_paths(spark, args.input, args.output)
    rejected_df = landing.quarantine(
        jsonl.read_numbered_lines(spark, args.input), args.output
    )
    show({"rejected": rejected_df.groupBy("reason").count()})


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish JSON Lines transactions to the topic."""
    df = jsonl.read_transactions(spark, args.input)
    if args.as_events:
        df = publishing.as_events(df, now(), args.seed)
    publishing.publish(df, topic_from_args(args))


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile JSON Lines transactions with the topic and write the IDs whose amounts differ."""
    files.require_non_overlapping_paths(
        spark, *filter(None, (args.input, args.topic_folder, args.output))
    )
    history_df = jsonl.read_transactions(spark, args.input)
    show(
        {
            "outcomes": topic.reconcile(
                history_df, topic_from_args(args).replay(spark), args.output
            )
        }
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the payment failure model on JSON Lines transactions and save it."""
    FailureModel.train(
        parse_timestamps(jsonl.read_transactions(spark, args.input))
    ).save(spark, args.model)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a directory of shop tables."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        show({args.name: result_df})


def register(commands: Commands) -> None:
    """Register the batch subcommands and their options."""
    generate_parser = commands.add(generate, "output")
    generate_parser.add_argument("--rows", type=int, default=5000)
    generate_parser.add_argument("--customers", type=int, default=100)
    generate_parser.add_argument("--products", type=int, default=50)
    generate_parser.add_argument("--seed", type=int, default=0)
    generate_parser.add_argument(
        "--as-of",
        type=datetime.datetime.fromisoformat,
        default=now(),
        help="UTC; by default now",
    )
    commands.add(peek, "input")
    commands.add(curate, "input", "curated")
    gate_parser = commands.add(gate, "input", "output", "quarantine")
    gate_parser.add_argument(
        "--max-malformed-share", type=float, default=MAX_MALFORMED_SHARE
    )
    commands.add(analyze, "input", "curated", "reports")
    commands.add(views, "reports", "archive")
    commands.add(quarantine, "input", "output")

    publish_parser = commands.add(publish, "input", parents=[topic_options()])
    publish_parser.add_argument(
        "--as-events", action="store_true", help="add platforms and flash sales"
    )
    publish_parser.add_argument("--seed", type=int, default=0)
    commands.add(reconcile, "input", "output", parents=[topic_options()])
    commands.add(train, "input", "model")

    queries = all_queries()
    query_help = "\n".join(
        f"  {name}: {inspect.getdoc(query_fn)}" for name, query_fn in queries.items()
    )
    query_parser = commands.add(
        query,
        "data",
        epilog=f"queries:\n{query_help}",
        formatter_class=RawTextHelpFormatter,
    )
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.add_argument(
        "--output", metavar="PATH", help="write to this new Parquet folder"
    )
