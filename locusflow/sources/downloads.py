"""Resumable downloads with incremental commits and retries.

The persisted request log is the only state. Each pass reads the pending ids from the log, sends
them through a *transport* in batches, and appends each batch's responses atomically. Resuming an
interrupted download simply runs another pass.
"""

import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    current_timestamp,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from locusflow.operators.ranking import add_row_number
from locusflow.sources.responses import with_errors
from locusflow.sources.saved import SavedTable
from locusflow.sources.service import FetchPolicy
from locusflow.storage.scratch import stage

Transport = Callable[[DataFrame, FetchPolicy], DataFrame]
"""Maps a DataFrame of requests to a DataFrame of responses, which is evaluated once.

Each request has a unique ``cellid``, a 1-based ``attempt`` number, and a ``last_attempt`` up to
which the transport may retry while responses are unusable. Each response has the ``cellid``, its
own ``attempt``, ``fetched_at``, ``http_status``, ``body`` and, if the source assigns response ids,
``fetch_id``. Returning no response for a request means that none will ever be available.
"""

NO_ANSWER = "no_answer"

# A generated fetch_id holds the log version in its high bits and monotonically_increasing_id() in
# this many low bits. Spark uses 33 of those for the row number, leaving the rest for the task.
_SERIAL_BITS = 46
_MAX_TASKS = 2 ** (_SERIAL_BITS - 33)

_FIRST_REQUESTS_PER_CONNECTION = 4
# Consecutive attempts per pass grow by this factor, so even persistent failures need few passes.
_BURST_GROWTH = 4
_MAX_BURST_SIZE = 2**20


class _BatchSizer:
    """Adaptive batch sizing: start small and double until a batch takes ``commit_seconds``.

    An interruption loses at most about that much work, and never much more than half of the total.
    """

    def __init__(self, policy: FetchPolicy) -> None:
        self._seconds = policy.commit_seconds
        self._smallest = (
            _FIRST_REQUESTS_PER_CONNECTION * policy.tasks * policy.connections
        )
        self._size = self._smallest

    def instalments(self, total_rows: int) -> Iterator[tuple[int, int]]:
        """Yield inclusive, 1-based row ranges, sized by the caller's time on the previous batch."""
        offset = 0
        while offset < total_rows:
            start_time = time.monotonic()
            batch_size = min(self._size, total_rows - offset)
            yield offset + 1, offset + batch_size
            offset += batch_size
            target_size = batch_size * self._seconds / (time.monotonic() - start_time)
            self._size = max(int(min(target_size, 2 * self._size)), self._smallest)


def find_pending_ids(ids: DataFrame, log: SavedTable) -> DataFrame:
    """Return ids with no usable response or ``no_answer`` logged, with their next ``attempt``."""
    if not log.versions():
        return ids.withColumn("attempt", lit(1))
    progress = (
        log.read()
        .groupBy("cellid")
        .agg(
            (F.max("attempt") + 1).alias("attempt"),
            bool_or(coalesce("error", lit(NO_ANSWER)) == NO_ANSWER).alias("finished"),
        )
    )
    pending = ids.join(progress, "cellid", "left").filter("finished IS NOT TRUE")
    return pending.drop("finished").fillna(1, "attempt")


def _build_log_entries(
    requests: DataFrame, responses: DataFrame, version: int
) -> DataFrame:
    if "fetch_id" not in responses.columns:
        row_id = monotonically_increasing_id()
        responses = responses.withColumn("fetch_id", row_id + (version << _SERIAL_BITS))
    entries = with_errors(responses).join(requests, ["cellid", "attempt"], "full")
    return entries.select(
        "fetch_id",
        "cellid",
        "fetched_at",
        current_timestamp().alias("stored_at"),
        "http_status",
        "body",
        "attempt",
        when(isnull("fetch_id"), NO_ANSWER).otherwise(col("error")).alias("error"),
    )


def download_pending(
    ids: DataFrame, transport: Transport, log: SavedTable, policy: FetchPolicy
) -> DataFrame:
    """Fetch the distinct ``ids`` until each is finished or reaches this run's attempt limit.

    Returns the full log: the ``cell_responses`` columns plus each request's ``attempt`` and
    ``error`` (as set by ``flatten_responses``, or ``no_answer``). Requests whose responses were
    lost in an interruption do not count as attempts and are sent again.
    """
    if policy.tasks > _MAX_TASKS:
        raise ValueError(f"at most {_MAX_TASKS} tasks can fetch at once")
    attempt = col("attempt").cast("long")
    batch_sizer, burst_size = _BatchSizer(policy), 1

    def fetch_and_commit(batch: DataFrame) -> None:
        last_attempt = least(attempt + (burst_size - 1), "allowed").alias(
            "last_attempt"
        )
        requests = batch.select("cellid", "attempt", last_attempt)
        version = log.version() + 1
        log.append(
            _build_log_entries(requests, transport(requests, policy), version), version
        )

    pending = stage(
        find_pending_ids(ids, log).withColumn(
            "allowed", attempt + (policy.attempts - 1)
        )
    )
    while pending_count := pending.count():
        # The staged files are sorted by row number, so each batch skips other batches' row groups.
        numbered = stage(add_row_number(pending, ["cellid"], "number"))
        for first_row, last_row in batch_sizer.instalments(pending_count):
            fetch_and_commit(
                numbered.filter(col("number").between(first_row, last_row))
            )
        pending = stage(
            find_pending_ids(pending.drop("attempt"), log).filter("attempt <= allowed")
        )
        burst_size = min(burst_size * _BURST_GROWTH, _MAX_BURST_SIZE)
    if not log.versions():
        fetch_and_commit(pending)
    return log.read()
