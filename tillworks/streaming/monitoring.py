"""Logging for streaming query progress and late rows dropped by the watermark."""

import logging

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

log = logging.getLogger(__name__)


class ProgressLoggingListener(StreamingQueryListener):
    """Logs the progress of each micro-batch. Register it with `spark.streams.addListener`.

    Spark drops late rows silently, so this listener logs a warning for them. They are counted at
    the stateful operator, where one pre-aggregated row may represent several messages.
    """

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("%s: started as stream %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        log.info(
            "%s: batch %d read %d rows in %d ms, leaving %d rows of state at watermark %s",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            sum(operator.numRowsTotal for operator in progress.stateOperators),
            progress.eventTime.get("watermark"),
        )
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if dropped_count:
            log.warning(
                "%s: batch %d dropped %d late rows",
                progress.name,
                progress.batchId,
                dropped_count,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            log.error("Stream %s failed: %s", event.id, event.exception)
