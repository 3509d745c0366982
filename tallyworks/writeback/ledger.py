"""A ledger of request attempts that makes sending safe to interrupt and rerun."""

import math
import time
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    lit,
    max_by,
    pmod,
    rank,
    when,
    xxhash64,
    zeroifnull,
)

from tallyworks.operators.versions import latest_per_key
from tallyworks.sources.buckets import BucketedLog
from tallyworks.sources.pages import HTTP_OK
from tallyworks.sources.storage import (
    Location,
    create_empty_df,
    observe_metrics,
    scratch_folder,
    scratch_table,
)
from tallyworks.writeback.calls import TOO_MANY_REQUESTS
from tallyworks.writeback.transport import Transport

FIELD_KEY = ["request", "page_id"]
REQUEST_KEY = [*FIELD_KEY, "payload"]
ATTEMPT_SCHEMA = """
    request string, page_id string, payload string, attempt int, http_status int, body string,
    failure string, sent_at double, not_before double, delivery int, closing boolean"""

SERVER_ERROR = 500


def is_transient() -> Column:
    """Return whether an attempt is retryable: it got no response, was throttled, or hit a server error."""
    status = col("http_status")
    return status.isNull() | (status == TOO_MANY_REQUESTS) | (status >= SERVER_ERROR)


class RequestLedger:
    """An append-only table with one row per attempt of each distinct request.

    Sending is a side effect, and Spark recomputes a DataFrame on every action. Responses are therefore written
    directly to this table, downstream code reads them from it, and a recorded attempt is never repeated.
    Dry runs use a separate table, so they do not prevent a later live run from sending.

    The values that one run sends for a page field form a numbered ``delivery``, with the last flagged as ``closing``.
    A previously sent value is resent only if it is the closing value and the field would otherwise end up with a
    different one, from either this delivery or the previous one.
    """

    def __init__(self, job_folder: Location, transport: Transport):
        live_folder = job_folder / "attempts"
        if transport.is_rehearsal and live_folder.exists():
            raise ValueError(
                f"A rehearsal would overwrite the outcomes of the live run in {job_folder.path}"
            )
        self._folder = (
            job_folder / "rehearsed_attempts" if transport.is_rehearsal else live_folder
        )
        self._history = BucketedLog(self._folder, ["page_id"], ATTEMPT_SCHEMA)
        self._transport = transport
        self._not_before: float | None = None

    def attempts(self, batch: DataFrame | None = None) -> DataFrame:
        """Return the attempts of each request's latest delivery, for all pages or at least those in ``batch``."""
        history = (
            self._history.read() if batch is None else self._history.read_for(batch)
        )
        delivery_rank = rank().over(
            Window.partitionBy(*REQUEST_KEY).orderBy(desc("delivery"))
        )
        return (
            history.withColumn("_age", delivery_rank)
            .where(col("_age") == 1)
            .drop("_age")
        )

    def deliver(self, changes: DataFrame, max_attempts: int = 1) -> None:
        """Send each distinct request in ``changes``, retrying transient failures up to ``max_attempts`` in total."""
        valid_changes = changes.where(col("page_id").isNotNull())
        requests = valid_changes.groupBy(*REQUEST_KEY).agg(
            F.max("listed").alias("listed")
        )
        self._send(
            _get_pending_requests(requests, self._history.read_for(valid_changes)), 1
        )
        for attempt in range(2, max_attempts + 1):
            retryable = self._last_attempts().where(is_transient())
            if retryable.isEmpty():
                break
            to_retry = retryable.where(col("attempt") == attempt - 1).select(
                *REQUEST_KEY, "delivery", "closing"
            )
            self._send(requests.join(to_retry, REQUEST_KEY), attempt)

    def settlements(self) -> DataFrame:
        """Return each request's number of ``attempts``, latest ``http_status`` and resulting ``outcome``."""
        is_accepted = col("http_status") == HTTP_OK
        outcome = (
            when(is_accepted, "accepted")
            .when(is_transient(), "exhausted")
            .otherwise("rejected")
        )
        last_attempts = self._last_attempts()
        return last_attempts.select(
            *REQUEST_KEY,
            col("attempt").alias("attempts"),
            "http_status",
            outcome.alias("outcome"),
        )

    def _last_attempts(self) -> DataFrame:
        return latest_per_key(
            self._history.read(), REQUEST_KEY, ["delivery", "attempt"]
        )

    def _send(self, pending: DataFrame, attempt: int) -> None:
        """Send in batches, waiting before each until every worker's backoff from this or an earlier run has expired."""
        empty_df = create_empty_df(self._folder.spark, ATTEMPT_SCHEMA)
        if self._not_before is None:
            self._not_before = (
                self._folder.exists()
                and self._history.read().agg(F.max("not_before")).first()[0]
                or 0.0
            )
        for batch in _split_into_batches(pending, self._transport.wave_size):
            time.sleep(max(self._not_before - time.time(), 0))
            responses = self._transport.send(batch, attempt).withColumn(
                "attempt", lit(attempt)
            )
            attempts_df = responses.unionByName(
                empty_df, allowMissingColumns=True
            ).select(*empty_df.columns)
            attempts_df, metrics = observe_metrics(
                attempts_df, not_before=F.max("not_before")
            )
            self._history.append(attempts_df)
            self._not_before = max(self._not_before, metrics.get["not_before"] or 0.0)


def _get_pending_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the requests that need a first attempt, with their ``delivery`` number and ``closing`` flag."""
    field_window = Window.partitionBy(*FIELD_KEY)
    sent = history.select(*REQUEST_KEY, lit(True).alias("_sent")).distinct()
    last_delivery = history.where("closing").groupBy(*FIELD_KEY)
    last_delivery = last_delivery.agg(
        F.max("delivery").alias("_deliveries"),
        max_by("payload", "delivery").alias("_left"),
    )
    is_new = col("_sent").isNull()
    joined = (
        requests.join(sent, REQUEST_KEY, "left")
        .join(last_delivery, FIELD_KEY, "left")
        .withColumns(
            {
                "delivery": zeroifnull("_deliveries") + 1,
                "closing": col("listed") == F.max("listed").over(field_window),
                "_outdated": bool_or(is_new).over(field_window)
                | ~col("payload").eqNullSafe(col("_left")),
            }
        )
    )
    pending = joined.where(is_new | col("closing") & col("_outdated"))
    return pending.select(*requests.columns, "delivery", "closing")


def _split_into_batches(pending: DataFrame, size: int | None) -> Iterator[DataFrame]:
    """Hash-partition requests by page into batches of about ``size`` rows, each stored in its own files."""
    if size is None:
        yield pending
        return
    spark = pending.sparkSession
    folder = scratch_folder(pending.sparkSession, "waves")
    try:
        with scratch_table(pending) as staged:
            batch_id = pmod(
                xxhash64("page_id"), lit(math.ceil(staged.count() / size) or 1)
            )
            staged.withColumn("wave", batch_id).repartition("wave").write.parquet(
                folder.path, partitionBy="wave"
            )
        for name in folder.names():
            if name.startswith("wave="):
                yield spark.read.schema(pending.schema).parquet((folder / name).path)
    finally:
        folder.remove()
