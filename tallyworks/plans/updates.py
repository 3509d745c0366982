"""Write-back jobs that backfill blank book titles and set book covers in the page service.

Each job sends requests through its ``transport``. Without one, it performs a dry run that replays logged responses.
The job folder holds the ``outcomes`` (also exported as ``csv``) and the ``attempts`` ledger, so a rerun with the same
``output_dir`` sends only updates that have not been applied yet. The ``rehearsed`` column flags dry-run outcomes. If
``pages_dir`` is set, books are read from the ``pages`` table of ``scan_page_batches`` instead of the response log.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline_outer,
    left,
    lit,
    min_by,
    struct,
    when,
)

from tallyworks import defaults
from tallyworks.functions.json_values import PREVIEW_CHARACTERS, is_object
from tallyworks.functions.page_values import (
    cover_payload,
    rich_text_or_title,
    image_type,
    image_url,
    get_property_leaf,
    build_title_payload,
    title_text,
)
from tallyworks.functions.structs import record
from tallyworks.functions.text import has_text, quoted
from tallyworks.operators.documents import select_without_inlining
from tallyworks.operators.flatten import flatten, property_column_name
from tallyworks.operators.joins import skew_join
from tallyworks.operators.versions import top_n_per_key, latest_per_key
from tallyworks.session import run_concurrently
from tallyworks.sources.csv_files import write_csv
from tallyworks.sources.pages import (
    GET_PAGE,
    HTTP_OK,
    LISTING_ORDER,
    RESPONSE_ORDER,
    SET_COVER,
    SET_TITLE,
    parse_responses,
    get_parse_error,
    read_listed_pages,
)
from tallyworks.sources.storage import (
    Location,
    cached,
    get_job_folder,
    materialize,
    observe_metrics,
    scratch_folder,
    scratch_table,
)
from tallyworks.sources.tables import Tables
from tallyworks.writeback.calls import Client, RateLimit
from tallyworks.writeback.ledger import REQUEST_KEY, RequestLedger
from tallyworks.writeback.transport import (
    ClientTransport,
    ReplayTransport,
    RateLimitedReplayTransport,
    Transport,
)

OUTCOME_SCHEMA = """
    page_id string, listed struct<received_at: timestamp_ntz, response_id: bigint, position: int>, request string,
    old_value string, new_value string, success boolean, error string, http_status int, response_preview string,
    rehearsed boolean"""

# Use a high rate limit so dry runs of the throttled job can replay a large log quickly.
DRY_RUN_RATE_LIMIT = RateLimit(
    per_second=50_000, workers=8, first_backoff=0.001, max_backoff=0.004
)


def read_book_pages(tables: Tables, pages_dir: str | None = None) -> DataFrame:
    """Read all book page listings from the response log, or from the page table in ``pages_dir``."""
    return read_listed_pages(tables, defaults.BOOK_PAGES, pages_dir)


def needs_backfill(target: Column, source: Column) -> Column:
    """Check whether ``target`` is blank and ``source`` is not."""
    return ~has_text(target) & has_text(source)


def _build_candidate(request: str, old_value: Column, new_value: Column) -> Column:
    return record(request=request, old_value=old_value, new_value=new_value)


def _build_title_candidate(target: str, source: str) -> Column:
    return _build_candidate(SET_TITLE, title_text(target), rich_text_or_title(source))


def _build_cover_candidate(url_property: str) -> Column:
    return _build_candidate(
        SET_COVER, image_url("cover"), get_property_leaf(url_property, "url")
    )


def _build_updates(
    pages: DataFrame, candidates: Sequence[Column], target: str = defaults.NAME_PROPERTY
) -> DataFrame:
    """Return one row per listing and required update, with its ``payload``. Covers are always overwritten."""
    df = pages.withColumn("candidates", array(*candidates))
    df = df.select(
        "page_id", struct(*LISTING_ORDER).alias("listed"), inline_outer("candidates")
    )
    is_title = col("request") == SET_TITLE
    new_value = col("new_value")
    needs_update = when(
        is_title, needs_backfill(col("old_value"), new_value)
    ).otherwise(has_text(new_value))
    payload = when(is_title, build_title_payload(target, new_value)).otherwise(
        cover_payload(new_value)
    )
    return df.where(needs_update).withColumn("payload", payload)


def plan_book_updates(tables: Tables) -> DataFrame:
    """Plan title and cover updates for all book pages in a single scan of the listings."""
    title_candidate = _build_title_candidate(
        defaults.NAME_PROPERTY, defaults.BOOK_TITLE_PROPERTY
    )
    return _build_updates(
        read_book_pages(tables),
        [title_candidate, _build_cover_candidate(defaults.COVER_PROPERTY)],
    )


@dataclass(frozen=True)
class WriteBack:
    """A write-back definition: ``changes`` builds the updates and ``error`` validates the parsed ``reply`` column."""

    name: str
    changes: Callable[[DataFrame], DataFrame]
    error: Column

    def outcomes(self, updates: DataFrame, attempts: DataFrame) -> DataFrame:
        """Add ``success``, ``error`` and a response summary. Duplicate listings of a page share one response."""
        responses = parse_responses(
            attempts.where(col("attempt") == 1), "reply"
        ).select(
            *REQUEST_KEY,
            "http_status",
            "reply",
            left("body", lit(PREVIEW_CHARACTERS)).alias("preview"),
        )
        joined = skew_join(updates, responses, REQUEST_KEY, "left")
        return joined.withColumn("error", self.error).select(
            *updates.drop("payload").columns,
            col("error").isNull().alias("success"),
            "error",
            "http_status",
            when(col("error").isNotNull(), col("preview")).alias("response_preview"),
        )

    def run(
        self,
        tables: Tables,
        books: DataFrame,
        folder: Location,
        transport: Transport | None = None,
    ) -> DataFrame:
        """Send the required updates for ``books``, store the ``outcomes`` and report success and failure counts."""
        transport = transport or ReplayTransport(tables.read("page_responses"))
        ledger = RequestLedger(folder, transport)
        with scratch_table(self.changes(books)) as updates:
            ledger.deliver(updates)
            outcomes, metrics = observe_metrics(
                self.outcomes(updates, ledger.attempts()), **build_outcome_aggregates()
            )
            stored = (folder / "outcomes").store(
                outcomes.withColumn("rehearsed", lit(transport.is_rehearsal))
            )
        folder.report(**metrics.get)
        return stored


def build_outcome_aggregates() -> dict[str, Column]:
    """Build the outcome count expressions. Rows with a null ``success`` count only toward the total."""
    return {
        "total": count("*"),
        "successful": count_if("success"),
        "failed": count_if(~col("success")),
    }


def build_title_backfill(
    target: str = defaults.NAME_PROPERTY, source: str = defaults.BOOK_TITLE_PROPERTY
) -> WriteBack:
    """Build a write-back that fills the ``target`` title property from the ``source`` property where it is blank."""
    candidate = _build_title_candidate(target, source)
    is_set = title_text(target, "reply.properties").eqNullSafe(col("new_value"))
    error = get_parse_error("reply").when(~is_set, "Name not set in response")
    return WriteBack(
        "backfill_titles",
        lambda pages: _build_updates(pages, [candidate], target),
        error,
    )


def build_cover_update(url_property: str = defaults.COVER_PROPERTY) -> WriteBack:
    """Build a write-back that sets the cover from ``url_property``, even if the page already has that cover."""
    candidate = _build_cover_candidate(url_property)
    is_set = image_type("reply.cover").eqNullSafe("external")
    error = get_parse_error("reply").when(~is_set, "Cover not set in response")
    return WriteBack(
        "set_covers", lambda pages: _build_updates(pages, [candidate]), error
    )


def build_flat_cover_update(url_property: str = defaults.COVER_PROPERTY) -> WriteBack:
    """Build a variant of ``build_cover_update`` that uses the flattened table and skips response body validation."""
    columns = ["cover.external.url", property_column_name(url_property, "url")]
    candidate = _build_candidate(SET_COVER, *map(quoted, columns))
    error = when(~col("http_status").eqNullSafe(HTTP_OK), get_parse_error("reply"))
    return WriteBack(
        "set_covers_flat",
        lambda pages: _build_updates(flatten(pages, columns), [candidate]),
        error,
    )


def build_latest_book_updates() -> WriteBack:
    """Combine ``build_title_backfill`` and ``build_cover_update`` for the latest listing per non-null page id."""
    candidates = {
        "title": _build_title_candidate(
            defaults.NAME_PROPERTY, defaults.BOOK_TITLE_PROPERTY
        ),
        "image": _build_cover_candidate(defaults.COVER_PROPERTY),
    }

    def plan_updates(pages: DataFrame) -> DataFrame:
        listings = select_without_inlining(
            pages.withColumns(candidates), "page_id", *LISTING_ORDER, *candidates
        )
        latest = latest_per_key(
            listings.dropna(subset="page_id"), ["page_id"], LISTING_ORDER
        )
        return _build_updates(latest, [col(name) for name in candidates])

    error = when(col("request") == SET_TITLE, build_title_backfill().error).otherwise(
        build_cover_update().error
    )
    return WriteBack("sync_book_pages", plan_updates, error)


def _run_and_export(
    write_back: WriteBack,
    tables: Tables,
    pages_dir: str | None,
    output_dir: str | None,
    transport: Transport | None,
    *columns: Column | str,
) -> DataFrame:
    folder = get_job_folder(tables.spark, output_dir, write_back.name)
    results = write_back.run(
        tables, read_book_pages(tables, pages_dir), folder, transport
    ).select("page_id", *columns)
    write_csv(results, folder / "csv")
    return results


def backfill_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    target: str = defaults.NAME_PROPERTY,
    source: str = defaults.BOOK_TITLE_PROPERTY,
    pages_dir: str | None = None,
) -> DataFrame:
    """Backfill blank book page titles from another property and record the outcome of each update.

    An update succeeds only if the title in the response exactly matches the new title.
    """
    columns = (
        col("old_value").alias("current_name"),
        col("new_value").alias("book_title"),
        "success",
        "error",
    )
    tables = Tables(spark, data_dir)
    return _run_and_export(
        build_title_backfill(target, source),
        tables,
        pages_dir,
        output_dir,
        transport,
        *columns,
    )


def set_covers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    url_property: str = defaults.COVER_PROPERTY,
    pages_dir: str | None = None,
) -> DataFrame:
    """Set book page covers from a URL property and record the outcome of each update.

    An update succeeds if the page in the response has an external cover, regardless of its URL.
    """
    columns = col("new_value").alias("cover_url"), "success", "error"
    tables = Tables(spark, data_dir)
    return _run_and_export(
        build_cover_update(url_property),
        tables,
        pages_dir,
        output_dir,
        transport,
        *columns,
    )


def set_covers_flat(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    url_property: str = defaults.COVER_PROPERTY,
    pages_dir: str | None = None,
) -> DataFrame:
    """Set book page covers from a column of the flattened table. Any HTTP 200 response counts as a success."""
    columns = col("new_value").alias("cover_url"), "success"
    tables = Tables(spark, data_dir)
    return _run_and_export(
        build_flat_cover_update(url_property),
        tables,
        pages_dir,
        output_dir,
        transport,
        *columns,
    )


def read_outcomes(
    tables: Tables, output_dir: str | None, write_backs: Sequence[WriteBack]
) -> DataFrame:
    """Read the outcomes stored in ``output_dir``, adding each write-back's name as ``job``. No requests are sent.

    Without an ``output_dir``, outcomes come from a dry run against the logged responses. Raises ``FileNotFoundError``
    if none of the write-backs has outcomes in ``output_dir``, so missing output is not mistaken for zero failures.
    """
    spark = tables.spark
    if output_dir:
        folders = [
            get_job_folder(spark, output_dir, write_back.name) / "outcomes"
            for write_back in write_backs
        ]
        if not any(folder.exists() for folder in folders):
            raise FileNotFoundError(
                f"No write-back has stored outcomes in {output_dir}"
            )
        outcomes = [folder.load(OUTCOME_SCHEMA) for folder in folders]
    else:
        with cached(read_book_pages(tables)) as books:
            outcomes = run_concurrently(
                spark,
                lambda job: job.run(tables, books, scratch_folder(spark, job.name)),
                write_backs,
            )
    labeled_dfs = [
        df.withColumn("job", lit(write_back.name))
        for df, write_back in zip(outcomes, write_backs)
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def summarize_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each write-back's success and failure counts and its first successful page in listing order."""
    write_backs = [
        build_title_backfill(),
        build_flat_cover_update(),
        build_cover_update(),
    ]
    aggregates = build_outcome_aggregates()
    summaries = (
        read_outcomes(Tables(spark, data_dir), output_dir, write_backs)
        .groupBy("job")
        .agg(
            *[expr.alias(name) for name, expr in aggregates.items()],
            min_by("page_id", when(col("success"), col("listed"))).alias(
                "first_success_page_id"
            ),
        )
    )
    jobs = spark.range(1).select(
        explode(lit([write_back.name for write_back in write_backs])).alias("job")
    )
    return (
        jobs.join(summaries, "job", "left")
        .fillna(0, list(aggregates))
        .select(
            "job",
            *aggregates,
            (col("successful") > 0).alias("any_success"),
            "first_success_page_id",
        )
    )


def failed_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the failed title and cover updates with their error and a preview of the response body."""
    outcomes = read_outcomes(
        Tables(spark, data_dir),
        output_dir,
        [build_title_backfill(), build_cover_update()],
    )
    failed = outcomes.where(~col("success"))
    return failed.select(
        "request", "page_id", "new_value", "error", "http_status", "response_preview"
    )


def verify_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    read_backs: DataFrame | None = None,
) -> DataFrame:
    """Verify each successful update against the latest ``GET_PAGE`` response for its page.

    ``present`` indicates that the page has a title or cover, and ``matches`` that it equals the value written.
    A missing or failed response is treated as an empty page. Pass ``read_backs`` to use fresh responses instead of
    the response log; they must have the same schema.
    """
    tables = Tables(spark, data_dir)
    successful = read_outcomes(
        tables, output_dir, [build_title_backfill(), build_cover_update()]
    ).where("success")
    responses = (read_backs or tables.read("page_responses")).where(
        col("request") == GET_PAGE
    )
    pages = parse_responses(
        latest_per_key(responses, ["page_id"], RESPONSE_ORDER), "page"
    ).select(
        "page_id",
        title_text(defaults.NAME_PROPERTY, "page.properties").alias("title"),
        image_url("page.cover").alias("cover_url"),
        is_object("page.cover").alias("has_cover"),
    )
    is_title = col("request") == SET_TITLE
    observed = when(is_title, col("title")).otherwise(col("cover_url"))
    return skew_join(successful, pages, "page_id", "left").select(
        "request",
        "page_id",
        col("new_value").alias("expected"),
        observed.alias("observed"),
        when(is_title, observed.isNotNull())
        .otherwise(col("has_cover").eqNullSafe(True))
        .alias("present"),
        observed.eqNullSafe(col("new_value")).alias("matches"),
    )


def plan_page_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all title and cover requests to ``plan`` without sending them. ``changes`` is false for no-op updates."""
    is_changed = ~col("old_value").eqNullSafe(col("new_value"))
    plan = plan_book_updates(Tables(spark, data_dir))
    plan = plan.select(
        "request", "page_id", "new_value", "payload", is_changed.alias("changes")
    )
    return (get_job_folder(spark, output_dir, "plan_page_updates") / "plan").store(plan)


def preview_page_updates(
    spark: SparkSession, data_dir: str, titles: int = 5, covers: int = 3
) -> DataFrame:
    """Return the first few pending title and cover updates in listing order, with the pending count for each type."""
    plan = materialize(
        plan_book_updates(Tables(spark, data_dir)).select(
            "request", "page_id", "new_value", "listed"
        )
    )
    pending_counts = plan.groupBy("request").agg(count("*").alias("pending"))
    ranked = top_n_per_key(plan, ["request"], ["listed"], max(titles, covers), "place")
    preview = ranked.where(
        col("place") <= when(col("request") == SET_TITLE, titles).otherwise(covers)
    )
    return preview.join(pending_counts, "request").select(
        "request", "place", "page_id", "new_value", "pending"
    )


def _send_planned_updates(
    tables: Tables, folder: Location, transport: Transport, max_attempts: int
) -> DataFrame:
    """Send the latest planned title and cover update for each page and write failures to ``dead_letters``."""
    ledger = RequestLedger(folder, transport)
    counts = {
        outcome: count_if(col("outcome") == outcome)
        for outcome in ("accepted", "rejected", "exhausted")
    }
    with scratch_table(
        latest_per_key(plan_book_updates(tables), ["request", "page_id"], ["listed"])
    ) as updates:
        ledger.deliver(updates, max_attempts)
        outcomes, metrics = observe_metrics(
            ledger.settlements().join(updates, REQUEST_KEY, "left_semi"), **counts
        )
        outcomes = (folder / "outcomes").store(
            outcomes.withColumn("rehearsed", lit(transport.is_rehearsal))
        )
    (folder / "dead_letters").store(outcomes.where(col("outcome") != "accepted"))
    folder.report(**metrics.get)
    return outcomes.drop("payload", "rehearsed")


def retry_page_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
    max_attempts: int = 3,
) -> DataFrame:
    """Send all planned updates, retrying transient failures for up to ``max_attempts`` total attempts.

    Updates that are rejected or exhaust their retries are written to ``dead_letters`` with their payload.
    """
    tables = Tables(spark, data_dir)
    transport = transport or ReplayTransport(tables.read("page_responses"))
    return _send_planned_updates(
        tables,
        get_job_folder(spark, output_dir, "retry_page_updates"),
        transport,
        max_attempts,
    )


def throttled_write_back(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    connect: Callable[[], Client] | None = None,
    limit: RateLimit | None = None,
    max_attempts: int = 5,
) -> DataFrame:
    """Send all planned updates from parallel workers under a shared rate limit, backing off when throttled.

    ``connect`` creates a client for each worker, such as an ``HttpClient``. Throttled updates are retried later.
    """
    tables = Tables(spark, data_dir)
    if connect:
        transport = ClientTransport(connect, limit or RateLimit())
    else:
        headers = tables.read_if_present("response_headers")
        transport = RateLimitedReplayTransport(
            tables.read("page_responses"), headers, limit or DRY_RUN_RATE_LIMIT
        )
    return _send_planned_updates(
        tables,
        get_job_folder(spark, output_dir, "throttled_write_back"),
        transport,
        max_attempts,
    )
