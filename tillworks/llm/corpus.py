"""Readers for the corpus tables, each a Parquet file or directory `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.tables import get_table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id` and `quality` (1 = good, 0 = bad)."""
    return spark.read.parquet(get_table_path(data_dir, "labels"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id`, `embedding` and `label`."""
    return spark.read.parquet(get_table_path(data_dir, "embeddings"))
