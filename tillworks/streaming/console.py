"""Console output for live category metrics, without writing an archive or a metrics table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators import messages
from tillworks.operators.windows import METRIC_FIELDS, TimeWindowSpec, category_metrics
from tillworks.registry import query
from tillworks.sources import deliveries, tables
from tillworks.sources.parquet import overwrite_table, read_table
from tillworks.sources.scratch import persisted, create_scratch_dir
from tillworks.sources.topics import Topic
from tillworks.streaming.dashboard import print_changes
from tillworks.streaming.sinks import (
    Destination,
    start_foreach_batch_sink,
    await_termination,
)

log = logging.getLogger(__name__)

_REPLAY_BATCH_COUNT = 3


@dataclass(frozen=True)
class ConsoleOptions:
    """Window and trigger options. Without a `checkpoint`, each run starts from scratch."""

    windows: TimeWindowSpec = TimeWindowSpec()
    interval: str | None = None
    until_drained: bool = False
    checkpoint: str | None = None

    def start(
        self,
        spark: SparkSession,
        topic: Topic,
        on_change: Callable[[DataFrame, int], None] | None = None,
    ) -> StreamingQuery:
        """Print up to ten changed groups at each trigger, until the stream is stopped.

        `on_change` receives all of a micro-batch's changes and its batch ID. Customers are counted
        with a sketch, so each group's state has a fixed size. It is evicted when its window closes.
        """

        def process_batch(changes: DataFrame, batch_id: int) -> None:
            with persisted(changes):
                # Printing evaluates only some partitions, but all must run to commit their state.
                if changes.count():
                    print_changes(changes)
                    if on_change:
                        on_change(changes, batch_id)

        try:
            checkpoint = self.checkpoint or create_scratch_dir(spark, "console")
            name = f"console {checkpoint}"
            destination = Destination(
                name, checkpoint, self.interval, self.until_drained
            )
            return start_foreach_batch_sink(
                self.metrics(topic.stream(spark)), destination, process_batch
            )
        except Exception:
            log.exception("The console could not start")
            raise

    def metrics(self, records: DataFrame) -> DataFrame:
        """Compute metrics per window and category from a batch or streaming DataFrame."""
        return category_metrics(
            messages.completed(records, METRIC_FIELDS), self.windows
        )


@query
def live_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in three deliveries and return every change the console stream emits."""
    scratch_dir = create_scratch_dir(spark, "console")
    console = ConsoleOptions(until_drained=True, checkpoint=f"{scratch_dir}/checkpoint")
    records = tables.topic(data_dir).replay(spark)

    def with_delivery_id(changes: DataFrame, delivery_id: int) -> DataFrame:
        return changes.select(lit(delivery_id).alias("delivery"), "*")

    def write_changes(delivery_id: int, changes: DataFrame, batch_id: int) -> None:
        overwrite_table(
            with_delivery_id(changes, delivery_id),
            f"{scratch_dir}/changes/batch={batch_id}",
        )

    for delivery_id, topic in enumerate(
        deliveries.replay_in_equal_ranges(records, _REPLAY_BATCH_COUNT)
    ):
        await_termination(
            console.start(spark, topic, partial(write_changes, delivery_id))
        )
    schema = with_delivery_id(console.metrics(records), 0).schema
    return read_table(spark, f"{scratch_dir}/changes", schema).drop("batch")
