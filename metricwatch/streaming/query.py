"""A wrapper for a flow's streaming queries that handles lazy startup, waiting and progress logging."""

import logging
from collections.abc import Callable
from concurrent import futures

from pyspark.sql.streaming import StreamingQuery

LATEST_ARRIVAL = "newest_landed"

_POLL_SECONDS = 0.5

log = logging.getLogger(__name__)


class QueryStopped(RuntimeError):
    """Raised when a query is stopped while its flow is waiting for it."""


class LiveQuery:
    """Tracks a query's micro-batch count and the latest file arrival time in its last batch."""

    def __init__(
        self, table: str, start: Callable[[], StreamingQuery], self_terminating: bool
    ):
        self._table = table
        self._start = start
        self._ends_by_itself = self_terminating
        self._query: StreamingQuery | None = None
        self._waiter = futures.ThreadPoolExecutor(1)
        self._last_batch, self._n_batches = -1, 0
        self.newest_landed = 0

    def start(self) -> None:
        """Start the query if it hasn't been started yet."""
        self._query = self._query or self._start()

    def wait(self, exit_condition: Callable[[int], bool]) -> None:
        """Block until the query has processed all available data or ``exit_condition`` returns true.

        ``exit_condition`` receives the number of batches completed since the wait began, and ends the wait
        for a query that is never idle. Re-raises the exception of a failed query.
        """
        self.start()
        if self._ends_by_itself:
            self._query.awaitTermination()
            self._take_progress()
            return
        n_batches_before = self._take_progress()
        idle_future = self._waiter.submit(self._query.processAllAvailable)
        while not futures.wait(
            [idle_future], _POLL_SECONDS
        ).done and not exit_condition(self._take_progress() - n_batches_before):
            pass
        if idle_future.done():
            idle_future.result()
        idle_future.cancel()
        self._take_progress()
        if error := self._query.exception():
            raise error
        if not self._query.isActive:
            raise QueryStopped(self._table)

    def stop(self) -> None:
        """Stop the query. A later run can resume from its checkpoint."""
        if self._query:
            self._query.stop()
        self._waiter.shutdown(wait=False, cancel_futures=True)

    def _take_progress(self) -> int:
        """Log the observed metrics of new micro-batches and return the total batch count."""

        def is_new_batch(progress) -> bool:
            return bool(progress) and progress.batchId > self._last_batch

        for progress in (
            self._query.recentProgress if is_new_batch(self._query.lastProgress) else ()
        ):
            if is_new_batch(progress) and "addBatch" in progress.durationMs:
                self._last_batch, self._n_batches, self.newest_landed = (
                    progress.batchId,
                    self._n_batches + 1,
                    0,
                )
                for metrics in (
                    row.asDict() for row in progress.observedMetrics.values()
                ):
                    self.newest_landed = (
                        metrics.pop(LATEST_ARRIVAL, None) or self.newest_landed
                    )
                    log.info("%s, batch %d: %s", self._table, progress.batchId, metrics)
        return self._n_batches
