"""Streaming inference with the saved payment failure model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.rules import STATUSES, has_status
from tillworks.models.payment_failure import RISK_FIELDS, FailureModel
from tillworks.operators import messages
from tillworks.operators.curation import parse_timestamps
from tillworks.registry import query
from tillworks.sources import tables
from tillworks.sources.archive import RECORD_KEY
from tillworks.sources.parquet import read_table
from tillworks.sources.scratch import create_scratch_dir
from tillworks.streaming.sinks import Destination, start_append_sink, await_termination

_SCORES_SCHEMA = (
    "topic_partition bigint, record_offset bigint, transaction_id string, status string, "
    "failure_probability double"
)


def start_scoring(
    records: DataFrame, model_path: str, destination: Destination
) -> StreamingQuery:
    """Append each payment's failure probability. A restart loads the latest saved model."""
    model = FailureModel.load(records.sparkSession, model_path)
    output_fields = ("transaction_id", "status")
    payments = messages.decode(records, [*output_fields, *RISK_FIELDS]).filter(
        has_status(*STATUSES)
    )
    scores = model.score(parse_timestamps(payments)).select(
        *RECORD_KEY, *output_fields, "failure_probability"
    )
    return start_append_sink(scores, destination)


@query
def stream_failure_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the failure model on historical transactions and score each payment on the topic."""
    model_path = create_scratch_dir(spark, "failure-model")
    FailureModel.train(parse_timestamps(tables.transactions(spark, data_dir))).save(
        spark, model_path
    )
    destination = Destination.scratch(spark, "failure-scores")
    await_termination(
        start_scoring(tables.topic(data_dir).stream(spark), model_path, destination)
    )
    return read_table(spark, destination.table, _SCORES_SCHEMA)
