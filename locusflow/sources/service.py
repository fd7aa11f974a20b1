"""Fetch records from a remote service in parallel.

This module is pickled by value, so the package need not be installed on executors.
"""

import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from locusflow.sources.responses import HTTP_OK

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetcher = Callable[[str], tuple[int, str]]
"""Takes a sample id and returns the HTTP status and the body. Raises ``OSError`` on a timeout."""

_TRANSIENT_STATUSES = frozenset({None, 408, 429, 500, 502, 503, 504})
_ANSWER_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


@dataclass(frozen=True)
class HttpFetcher:
    """Fetch the record at ``<base_url>/<id>``."""

    base_url: str
    timeout_seconds: float = 30.0

    def __call__(self, cellid: str) -> tuple[int, str]:
        url = f"{self.base_url.rstrip('/')}/{quote(cellid, safe='')}"
        try:
            response = urlopen(url, timeout=self.timeout_seconds)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status or HTTP_OK, response.read().decode(
                "utf-8", "replace"
            )


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, retry and commit settings for a download.

    Attributes:
        tasks: Number of Spark tasks that fetch concurrently.
        connections: Concurrent requests per task, for at most ``tasks * connections`` in total.
        tries: Maximum requests per attempt when the service times out or returns transient errors.
        pause_seconds: Backoff before the first retry. It doubles with each further retry.
        attempts: Maximum failed attempts logged per id before it is deferred to the next run.
        commit_seconds: Target interval between commits of fetched responses.
    """

    tasks: int = 8
    connections: int = 4
    tries: int = 3
    pause_seconds: float = 1.0
    attempts: int = 1
    commit_seconds: float = 120.0

    def __post_init__(self) -> None:
        if (
            min(
                self.tasks,
                self.connections,
                self.tries,
                self.attempts,
                self.commit_seconds,
            )
            <= 0
        ):
            raise ValueError("all of a policy but pause_seconds must be positive")


def _fetch_record(
    fetcher: Fetcher, policy: FetchPolicy, cellid: str
) -> dict[str, object]:
    for retry_count in range(policy.tries):
        if retry_count:
            time.sleep(policy.pause_seconds * 2 ** (retry_count - 1))
        try:
            status, body = fetcher(cellid)
        except (OSError, HTTPException):
            status, body = None, None
        if status not in _TRANSIENT_STATUSES:
            break
    return {"fetched_at": datetime.now(UTC), "http_status": status, "body": body}


def fetch_responses(ids: DataFrame, fetcher: Fetcher, policy: FetchPolicy) -> DataFrame:
    """Fetch each ``cellid`` and add its final response after retries. Timeouts have null status."""

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(policy.connections) as pool:
            for batch in batches:
                results = pool.map(
                    partial(_fetch_record, fetcher, policy), batch["cellid"].to_pylist()
                )
                responses = pa.RecordBatch.from_pylist(list(results), _ANSWER_SCHEMA)
                yield pa.record_batch(
                    [*batch.columns, *responses.columns], schema.names
                )

    schema = StructType([*ids.schema, *from_arrow_schema(_ANSWER_SCHEMA)])
    return ids.repartition(policy.tasks, "cellid").mapInArrow(fetch_batches, schema)


@dataclass(frozen=True)
class ServiceTransport:
    """Send download requests to a remote service, making one attempt per id per call."""

    fetcher: Fetcher

    def __call__(self, requests: DataFrame, policy: FetchPolicy) -> DataFrame:
        return fetch_responses(
            requests.select("cellid", "attempt"), self.fetcher, policy
        )
