"""Transports that turn a DataFrame of requests into a DataFrame of responses."""

from collections.abc import Callable, Mapping
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyworks.operators.joins import skew_join
from tallyworks.operators.versions import top_n_per_key
from tallyworks.sources.pages import (
    GET_PAGE,
    RESPONSE_ORDER,
    SET_COVER,
    SET_TITLE,
    add_retry_after,
)
from tallyworks.writeback.calls import (
    Client,
    RateLimitedClient,
    RateLimit,
    ApiResponse,
    apply_capturing_errors,
)

SECONDS_PER_BATCH = 300


class Transport(Protocol):
    """Interface for sending requests to the page service.

    ``wave_size`` is the number of requests to send before storing their responses; ``None`` sends all at once.
    ``is_rehearsal`` marks a dry run: nothing reaches the service, so the attempts must not count as sent.
    """

    wave_size: int | None
    is_rehearsal: bool

    def send(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Return one row per ``(request, page_id, payload, listed)``, adding ``http_status`` and ``body``.

        The status is null if there was no response. ``listed`` orders a page's requests; ``attempt`` is 1-based.
        Extra columns are passed through. A row may add ``not_before``, the earliest time that sending may resume.
        """


class ReplayTransport:
    """Replays logged responses instead of sending: attempt k for a page gets that page's k-th logged response."""

    wave_size = None
    is_rehearsal = True

    def __init__(
        self,
        responses: DataFrame,
        response_columns: tuple[str, ...] = ("http_status", "body"),
    ):
        self._updates = responses.where(col("request").isin(SET_TITLE, SET_COVER))
        self._answer = response_columns

    def send(self, requests: DataFrame, attempt: int) -> DataFrame:
        keys = ["request", "page_id"]
        responses = top_n_per_key(
            self._updates, keys, RESPONSE_ORDER, attempt, "place"
        ).where(col("place") == attempt)
        return skew_join(requests, responses.select(*keys, *self._answer), keys, "left")


class ReadBackReplayTransport(ReplayTransport):
    """Also replays read-backs, using the first logged read of the page after the first response to its update.

    The ``payload`` of a read-back is the request type of the update that it follows.
    """

    def __init__(self, responses: DataFrame):
        super().__init__(responses)
        self._reads = responses.where(col("request") == GET_PAGE)

    def send(self, requests: DataFrame, attempt: int) -> DataFrame:
        keys = ["page_id", "payload"]
        sort_key = struct(*RESPONSE_ORDER)
        is_read = col("request") == GET_PAGE
        updates = self._updates.withColumnRenamed("request", "payload")
        first_responses = updates.groupBy(*keys).agg(F.min(sort_key).alias("replied"))
        later_reads = skew_join(
            self._reads, first_responses, "page_id", condition=sort_key > col("replied")
        )
        first_reads = top_n_per_key(later_reads, keys, RESPONSE_ORDER).select(
            *keys, *self._answer
        )
        read_responses = skew_join(requests.where(is_read), first_reads, keys, "left")
        return (
            super().send(requests.where(~is_read), attempt).unionByName(read_responses)
        )


class ClientTransport:
    """Sends from ``limit.workers`` parallel, rate-limited tasks, each with its own client from ``client_factory``.

    A client exception is treated as no response. A retried task resends its partition of the batch, which is
    idempotent because payloads set absolute values.
    """

    is_rehearsal = False

    def __init__(
        self, client_factory: Callable[[], Client], limit: RateLimit = RateLimit()
    ):
        self._connect = client_factory
        self._limit = limit
        self.wave_size = max(1, int(limit.per_second * SECONDS_PER_BATCH))

    def send(self, requests: DataFrame, attempt: int) -> DataFrame:
        if (
            requests.sparkSession.conf.get("spark.speculation", "false").lower()
            == "true"
        ):
            raise RuntimeError(
                "Turn spark.speculation off: duplicate tasks would break the rate limit"
            )
        client_factory, limit = self._connect, self._limit
        partitioned = (
            requests.repartition(limit.workers, "page_id")
            .sortWithinPartitions("listed")
            .drop("listed")
        )
        result_schema = (
            "http_status int, body string, sent_at double, not_before double"
        )
        return apply_capturing_errors(
            partitioned,
            lambda: RateLimitedClient(client_factory(), limit, attempt),
            result_schema,
        )


class RateLimitedReplayTransport(ClientTransport):
    """A dry-run transport that replays logged responses with the workers, rate limiting and backoff of a live run.

    ``Retry-After`` delays in the logged ``headers`` are capped at ``limit.max_backoff``, as no real service is called.
    """

    is_rehearsal = True

    def __init__(self, responses: DataFrame, headers: DataFrame, limit: RateLimit):
        def replay_response(request: Mapping[str, Any]) -> ApiResponse:
            retry_after = request["logged_pause"] and min(
                request["logged_pause"], limit.max_backoff
            )
            return ApiResponse(
                request["logged_status"], request["logged_body"], retry_after
            )

        super().__init__(lambda: replay_response, limit)
        self._log = ReplayTransport(
            add_retry_after(responses, headers), ApiResponse._fields
        )

    def send(self, requests: DataFrame, attempt: int) -> DataFrame:
        column_mapping = {
            "http_status": "logged_status",
            "body": "logged_body",
            "retry_after": "logged_pause",
        }
        replayed = self._log.send(requests, attempt).withColumnsRenamed(column_mapping)
        return super().send(replayed, attempt).drop(*column_mapping.values())
