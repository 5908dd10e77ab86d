"""Batch analysis job that writes the six standard reports, and the views that read them."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.money import orders
from tillworks.plans.curation import export_landed_files, run_curation
from tillworks.registry import query
from tillworks.reports.leaders import REPORT_VIEWS
from tillworks.reports.standard import STANDARD_REPORTS
from tillworks.session import run_concurrently
from tillworks.sources import tables
from tillworks.sources.archive import create_archive, read_archive, to_archive_rows
from tillworks.sources.files import require_non_overlapping_paths
from tillworks.sources.parquet import overwrite_table
from tillworks.sources.scratch import create_scratch_dir


def write_reports(sales: DataFrame, reports_path: str) -> dict[str, DataFrame]:
    """Overwrite one directory per standard report and return the written reports by name."""

    def write_report(name: str) -> tuple[str, DataFrame]:
        return name, overwrite_table(
            STANDARD_REPORTS[name](sales), f"{reports_path}/{name}"
        )

    tasks = (partial(write_report, name) for name in STANDARD_REPORTS)
    return dict(run_concurrently(sales.sparkSession, *tasks))


def run_analysis(
    spark: SparkSession, input_path: str, curated_path: str, reports_path: str
) -> dict[str, DataFrame]:
    """Curate the JSON Lines files at `input_path`, then write reports from the curated table."""
    report_paths = (f"{reports_path}/{name}" for name in STANDARD_REPORTS)
    require_non_overlapping_paths(spark, input_path, curated_path, *report_paths)
    return write_reports(
        run_curation(spark, input_path, curated_path).table, reports_path
    )


def preview_reports(
    reports: dict[str, DataFrame], num_rows: int = 5
) -> dict[str, DataFrame]:
    """Return the first `num_rows` rows of each report, using its view's sort order."""
    return {
        view.report: view.head(reports[view.report], num_rows)
        for view in REPORT_VIEWS.values()
    }


def read_views(
    spark: SparkSession, reports_path: str, archive_path: str
) -> dict[str, DataFrame]:
    """Return the archive's transaction count and each report view, reading only stored outputs."""

    def read_view(name: str) -> tuple[str, DataFrame]:
        return name, REPORT_VIEWS[name].head(
            spark.read.parquet(f"{reports_path}/{REPORT_VIEWS[name].report}")
        )

    views = run_concurrently(
        spark, *(partial(read_view, name) for name in REPORT_VIEWS)
    )
    return {"archive_count": count_archive(spark, archive_path), **dict(views)}


def count_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return a single row with the count of archived messages that have a transaction ID."""
    return read_archive(spark, archive_path).agg(orders().alias("total_transaction"))


def _archive_topic(spark: SparkSession, data_dir: str) -> str:
    path = f"{create_scratch_dir(spark, 'archive')}/archive"
    create_archive(to_archive_rows(tables.topic(data_dir).replay(spark)), path)
    return path


@query
def complete_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job on the landed files and return revenue and orders per report row."""
    scratch_dir = create_scratch_dir(spark, "analysis")
    input_path = export_landed_files(spark, data_dir)
    reports = run_analysis(
        spark, input_path, f"{scratch_dir}/curated", f"{scratch_dir}/reports"
    )
    report_dfs = (
        reports[view.report].selectExpr(
            f"'{view.report}' AS report",
            f"string({view.keys[0]}) AS group_key",
            f"string({view.keys[1] if len(view.keys) > 1 else 'NULL'}) AS second_key",
            f"{view.revenue} AS revenue",
            f"{view.orders} AS orders",
        )
        for view in REPORT_VIEWS.values()
    )
    return reduce(DataFrame.unionByName, report_dfs)


@query
def saved_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the archive's transaction count and each stored report's top rows."""
    reports_path = f"{create_scratch_dir(spark, 'analysis')}/reports"
    archive_path, _ = run_concurrently(
        spark,
        lambda: _archive_topic(spark, data_dir),
        lambda: write_reports(tables.sales(spark, data_dir), reports_path),
    )
    views = read_views(spark, reports_path, archive_path)
    count_df = views["archive_count"].selectExpr(
        "'archive_count' AS view_name",
        "1 AS position",
        "string(NULL) AS label",
        "double(total_transaction) AS measure",
    )
    view_dfs = (
        views[name].selectExpr(
            f"'{name}'", "position", f"string({view.keys[0]})", view.revenue
        )
        for name, view in REPORT_VIEWS.items()
    )
    return reduce(DataFrame.union, view_dfs, count_df)


@query
def archive_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's retained messages and return the transaction count."""
    return count_archive(spark, _archive_topic(spark, data_dir))
