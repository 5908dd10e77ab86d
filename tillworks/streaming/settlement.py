"""Streaming job that matches pending payments to their outcomes and flags overdue payments.

A stream-stream join would pair every pending message with every outcome of the same ID, and a
Python state function would be called once per payment. Instead, each batch is joined with the
recent messages buffered by the previous batch, as static DataFrames.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.rules import PENDING, STATUSES, has_status
from tillworks.functions.times import MICROS_PER_SECOND
from tillworks.operators import messages
from tillworks.operators.ranking import top_n_per_group
from tillworks.operators.skew import join_dimension
from tillworks.registry import query
from tillworks.sources import files, tables
from tillworks.sources.parquet import overwrite_table, read_table
from tillworks.sources.scratch import persisted
from tillworks.streaming.sinks import (
    Destination,
    start_foreach_batch_sink,
    await_termination,
)

log = logging.getLogger(__name__)

OVERDUE = "overdue"

_TRANSACTION_KEY = ["transaction_id"]
_LATE_PENDING = "_filed/late_pending/"
_OUTCOMES = "_filed/outcomes/"
_MESSAGE_SCHEMA = "transaction_id string, status string, timestamp timestamp"
_DECISION_SCHEMA = (
    "transaction_id string, pending_at timestamp, settled_at timestamp, outcome string"
)


@dataclass(frozen=True)
class SettlementDeadline:
    """The timeout for a pending payment, and the additional grace period for late messages."""

    seconds: int = 600
    lateness_seconds: int = 60

    def decided_before(self, events: DataFrame) -> Column:
        """Return the cutoff before which pending payments are resolved, given `events` so far."""
        latest_micros = events.agg(unix_micros(F.max("timestamp"))).first()[0]
        delay_micros = (self.seconds + self.lateness_seconds) * MICROS_PER_SECOND
        return timestamp_micros(lit(latest_micros).cast("bigint") - delay_micros)


def resolve_payment_outcomes(
    events: DataFrame, deadline: SettlementDeadline
) -> DataFrame:
    """Return the outcome of each payment that has a pending message in `events`.

    The earliest outcome within the deadline is used. Ties go to 'completed', which sorts first.
    """
    pending = events.filter(has_status(PENDING))
    first_pending = pending.groupBy(_TRANSACTION_KEY).agg(
        F.min("timestamp").alias("pending_at")
    )
    elapsed_micros = expr("unix_micros(timestamp) - unix_micros(pending_at)")
    outcomes = (
        join_dimension(
            events.filter(~has_status(PENDING)), first_pending, _TRANSACTION_KEY
        )
        .filter(elapsed_micros.between(0, deadline.seconds * MICROS_PER_SECOND))
        .groupBy(_TRANSACTION_KEY)
        .agg(F.min(struct("timestamp", "status")).alias("earliest"))
    )
    return first_pending.join(outcomes, _TRANSACTION_KEY, "left").selectExpr(
        *first_pending.columns,
        "earliest.timestamp AS settled_at",
        f"coalesce(earliest.status, '{OVERDUE}') AS outcome",
    )


def start_settlement(
    records: DataFrame,
    destination: Destination,
    deadline: SettlementDeadline = SettlementDeadline(),
) -> StreamingQuery:
    """Append each pending payment's outcome once its deadline has passed.

    Only messages that can still affect a result are kept as state. The state alternates between
    two directories under the checkpoint, so that a replayed batch finds its input state intact.

    A pending message can arrive after its outcomes have been evicted from the state. All outcomes
    and late pending messages are therefore also written to side tables, which `read_settlements`
    joins. An equally late outcome is logged, but does not change an existing decision.
    """
    spark = records.sparkSession
    decoded = messages.decode(records, [*_TRANSACTION_KEY, "status"])
    payments = decoded.filter(isnotnull(*_TRANSACTION_KEY) & has_status(*STATUSES))

    def get_state_path(batch_id: int) -> str:
        return f"{destination.checkpoint}/undecided/{batch_id % 2}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def write_batch_partition(df: DataFrame, subdir: str = "") -> None:
            overwrite_table(df, f"{destination.table}/{subdir}batch={batch_id}")

        previous_state = read_table(
            spark, get_state_path(batch_id - 1), _MESSAGE_SCHEMA
        )
        is_late = (
            col("timestamp") < deadline.decided_before(previous_state)
        ).eqNullSafe(True)
        with persisted(batch):
            if late_count := batch.filter(is_late).count():
                log.warning(
                    "%s: batch %d has %d late messages",
                    destination.table,
                    batch_id,
                    late_count,
                )
                write_batch_partition(
                    batch.filter(is_late & has_status(PENDING)), _LATE_PENDING
                )
            write_batch_partition(batch.filter(~has_status(PENDING)), _OUTCOMES)

            events = previous_state.unionByName(batch.filter(~is_late))
            is_recent = col("timestamp") >= deadline.decided_before(events)
            write_batch_partition(
                resolve_payment_outcomes(
                    events.filter(~(has_status(PENDING) & is_recent)), deadline
                )
            )
            overwrite_table(events.filter(is_recent), get_state_path(batch_id))

    return start_foreach_batch_sink(
        payments.select(*_TRANSACTION_KEY, "status", "timestamp"),
        destination,
        process_batch,
    )


def read_settlements(
    spark: SparkSession, table: str, deadline: SettlementDeadline = SettlementDeadline()
) -> DataFrame:
    """Read resolved payments, keeping the first decision if an ID went pending again much later.

    Payments whose pending message arrived late are resolved on read, from all stored outcomes.
    """
    decisions = read_table(spark, table, f"{_DECISION_SCHEMA}, batch bigint")
    if files.exists(spark, f"{table}/{_LATE_PENDING}"):
        late_pending, outcomes = (
            read_table(spark, f"{table}/{subdir}", _MESSAGE_SCHEMA).drop("batch")
            for subdir in (_LATE_PENDING, _OUTCOMES)
        )
        late_decisions = resolve_payment_outcomes(
            late_pending.union(outcomes), deadline
        )
        decisions = decisions.unionByName(late_decisions, allowMissingColumns=True)
    order_by = ["pending_at", asc_nulls_last("batch")]
    return top_n_per_group(decisions, _TRANSACTION_KEY, order_by, 1).drop(
        "position", "batch"
    )


@query
def stream_pending_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the topic's pending payments as completed, failed, or overdue after ten minutes."""
    destination = Destination.scratch(spark, "settlement")
    await_termination(
        start_settlement(tables.topic(data_dir).stream(spark), destination)
    )
    return read_settlements(spark, destination.table)
