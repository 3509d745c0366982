"""Calling a service once per row from the executors."""

import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.pages import GET_PAGE, RETRY_AFTER_PATTERN

TOO_MANY_REQUESTS = 429

# This module travels with the tasks, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ApiResponse(NamedTuple):
    """What the service answered, and for how many seconds it asked to be left alone, if it did."""

    http_status: int | None
    body: str | None
    retry_after: float | None = None


Client = Callable[[Mapping[str, Any]], ApiResponse]


def apply_capturing_errors(
    rows: DataFrame,
    connect: Callable[[], Callable[[Mapping[str, Any]], Sequence[Any]]],
    result_schema: str,
) -> DataFrame:
    """Call a function on every row and add the values it returns as the columns of ``result_schema``.

    ``connect`` makes the function, once in each task that has rows; if that fails, so does the task. If a
    call raises, the row gets null results and the error in ``failure``, and the task goes on. Every action
    on the returned frame calls again, so write it out before using it.
    """
    added = StructType.fromDDL(f"{result_schema}, failure string")
    added_arrow = to_arrow_schema(added)

    def call_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        call = None
        for batch in batches:
            results = []
            for row in batch.to_pylist():
                call = call or connect()
                try:
                    results.append(dict(zip(added_arrow.names, call(row))))
                except Exception as error:
                    results.append({"failure": f"{type(error).__name__}: {error}"})
            columns = (
                batch.columns + pa.RecordBatch.from_pylist(results, added_arrow).columns
            )
            yield pa.RecordBatch.from_arrays(
                columns, batch.schema.names + added_arrow.names
            )

    return rows.mapInArrow(call_all, StructType(rows.schema.fields + added.fields))


@dataclass(frozen=True)
class RateLimit:
    """What the service allows all workers together, and how long a refused worker holds back, in seconds."""

    per_second: float = 3.0
    workers: int = 3
    first_backoff: float = 1.0
    max_backoff: float = 60.0

    def backoff(self, failures: int) -> float:
        """The pause after this many failures in a row. It doubles with each."""
        return (
            min(self.first_backoff * 2 ** min(failures - 1, 64), self.max_backoff)
            if failures
            else 0.0
        )


class RateLimitedClient:
    """Holds one worker to its even share of a rate limit, so that the workers need not talk to each other.

    Each refusal in a row doubles the pause, unless the service names a longer one. A worker waits a full
    interval before its first call, so a restarted task cannot exceed the share, and a little more the higher
    its number, so that the workers take turns. One that makes a later ``attempt`` starts with a pause as well.
    """

    def __init__(
        self, client: Client, limit: RateLimit, attempt: int = 1, clock: Any = time
    ):
        task = TaskContext.get()
        turn = task.partitionId() % limit.workers if task else 0
        self._client = client
        self._limit = limit
        self._clock = clock
        self._interval = limit.workers / limit.per_second
        self._refusals = 0
        self._ready_at = (
            clock.monotonic()
            + limit.backoff(attempt - 1)
            + self._interval
            + turn / limit.per_second
        )

    def __call__(
        self, request: Mapping[str, Any]
    ) -> tuple[int | None, str | None, float, float | None]:
        """Send when it is this worker's turn; return status, body, the time of sending and the end of any pause."""
        wait = self._ready_at - self._clock.monotonic()
        if wait > 0:
            self._clock.sleep(wait)
        sent_at = self._clock.time()
        self._ready_at = self._clock.monotonic() + self._interval
        reply = self._client(request)
        self._refusals = (
            self._refusals + 1 if reply.http_status == TOO_MANY_REQUESTS else 0
        )
        if not self._refusals and not reply.retry_after:
            return reply.http_status, reply.body, sent_at, None
        pause = max(
            self._limit.backoff(self._refusals),
            reply.retry_after or 0.0,
            self._interval,
        )
        self._ready_at = self._clock.monotonic() + pause
        return reply.http_status, reply.body, sent_at, self._clock.time() + pause


@dataclass(frozen=True)
class HttpClient:
    """Sends an update with ``PATCH <pages_url>/<page id>``, a read-back with ``GET``. Credentials go in ``headers``."""

    pages_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 30.0

    def __call__(self, request: Mapping[str, Any]) -> ApiResponse:
        is_read = request.get("request") == GET_PAGE
        message = urllib.request.Request(
            f"{self.pages_url}/{urllib.parse.quote(request['page_id'], safe='')}",
            data=None if is_read else request["payload"].encode(),
            headers={"Content-Type": "application/json", **self.headers},
            method="GET" if is_read else "PATCH",
        )
        try:
            response = urllib.request.urlopen(message, timeout=self.timeout)
        except urllib.error.HTTPError as refusal:
            response = refusal
        with response:
            pause = re.fullmatch(
                RETRY_AFTER_PATTERN, response.headers.get("Retry-After", "")
            )
            body = response.read().decode(errors="replace")
            return ApiResponse(
                response.status, body, float(pause[1]) if pause else None
            )
