"""Jobs that ingest, flatten and validate the pages listed by the page service."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    map_keys,
    max_by,
    posexplode_outer,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tallyworks import defaults
from tallyworks.functions.dates import parse_iso
from tallyworks.functions.json_values import (
    EMPTY_STRUCT_SCHEMA,
    is_non_empty,
    is_true,
    json_members,
    json_scalar,
)
from tallyworks.functions.numbers import total
from tallyworks.functions.page_values import (
    image_type,
    image_url,
    property_count,
    title_text,
)
from tallyworks.operators.documents import select_without_inlining
from tallyworks.operators.flatten import build_cell_map, filter_cells
from tallyworks.operators.hierarchy import compute_distances_from_start
from tallyworks.operators.joins import skew_join
from tallyworks.operators.versions import top_n_per_key, latest_per_key
from tallyworks.session import run_concurrently, scoped_settings
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.pages import (
    LISTING_ORDER,
    QUERY,
    RESPONSE_ORDER,
    SET_COVER,
    SET_TITLE,
    get_latest_listings,
    listed_pages,
    explode_pages,
    parse_responses,
    read_batches,
    read_response_files,
    read_listed_pages,
    unreadable,
)
from tallyworks.sources.storage import (
    Location,
    cached,
    get_job_folder,
    materialize,
    observe_metrics,
)
from tallyworks.sources.tables import Tables

HTTP_BAD_REQUEST = 400
BOOK_SNAPSHOT_SCHEMA = """
    page_id string, name string, cover_url string, listed_name string, listed_cover_url string,
    last_edited_time string, properties map<string, variant>, received_at timestamp_ntz, response_id bigint,
    position int"""


def ingest_pages(responses: DataFrame, job_dir: Location) -> DataFrame:
    """Parse the listings once, overwrite the ``pages`` and ``quarantine`` tables, and return ``pages``."""
    with cached(read_batches(responses)) as batches:
        pages = (job_dir / "pages").store(
            explode_pages(batches), partition_by=["page_set"]
        )
        rejected, observation = observe_metrics(
            unreadable(batches), unreadable=count("*")
        )
        (job_dir / "quarantine").store(rejected)
    job_dir.report(**observation.get)
    return pages


def scan_page_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_dir: str | None = None,
) -> DataFrame:
    """Load the listed pages into the ``pages`` table, partitioned by page set, and return an index of it.

    Responses come from the response log or, if ``json_dir`` is set, from ``<json_dir>/<page set>/*.json``.
    Unreadable responses are written to ``quarantine`` with the reason. Each run overwrites both tables.
    """
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, output_dir, "scan_page_batches")
    responses = (
        read_response_files(spark, json_dir)
        if json_dir
        else tables.read("page_responses")
    )
    pages = ingest_pages(responses, job_dir)
    # A partition directory name cannot encode an empty string, so an empty page set is read back as null.
    return pages.fillna({"page_set": ""}).select(
        "response_id",
        "position",
        "pull_id",
        "page_set",
        "page_id",
        parse_iso(col("last_edited_time")).alias("last_edited_time"),
        property_count().alias("property_count"),
        image_type("cover").alias("cover_type"),
    )


def flatten_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = (),
    pattern: str | None = None,
) -> DataFrame:
    """Write one wide table per page set, with a column per leaf property, and return the populated cells.

    ``columns`` and the regular expression ``pattern`` restrict the tables to the cells that match either one.
    """
    pages = read_listed_pages(Tables(spark, data_dir))
    cells = filter_cells(build_cell_map(), columns, pattern).alias("cells")
    flattened = pages.select("response_id", "position", "page_set", "page_id", cells)
    # Sort so that a scan filtered on one page set can skip the data of the others.
    flattened = materialize(flattened.sortWithinPartitions("page_set"))
    write_wide_tables(flattened, get_job_folder(spark, output_dir, "flatten_pages"))
    exploded = flattened.select("*", explode("cells").alias("column_name", "value"))
    return exploded.select(
        "response_id", "position", "column_name", "page_set", "page_id", "value"
    )


def write_wide_tables(flattened: DataFrame, job_dir: Location) -> None:
    """Write the ``cells`` maps of each page set to the table ``wide_<page set>``, with one column per map key.

    Only column names are collected to the driver. Property names may differ only by case; a table with such columns
    must be read with ``spark.sql.caseSensitive`` enabled.
    """
    column_names = flattened.select(
        "page_set", explode_outer(map_keys("cells")).alias("name")
    )
    columns_by_page_set = dict(
        column_names.groupBy("page_set").agg(collect_set("name")).collect()
    )

    def write_table(page_set: str) -> None:
        value_cols = [
            try_element_at("cells", lit(name)).alias(name)
            for name in sorted(columns_by_page_set[page_set])
        ]
        wide_df = flattened.where(col("page_set") == page_set).select(
            col("page_id").alias("id"), *value_cols
        )
        (job_dir / f"wide_{quote(page_set, safe='')}").store(wide_df)

    with scoped_settings(job_dir.spark, {"spark.sql.caseSensitive": "true"}):
        run_concurrently(job_dir.spark, write_table, columns_by_page_set)


def discover_page_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the properties of each page set, with their types and fill counts, to detect schema drift."""
    pages = read_listed_pages(Tables(spark, data_dir))
    properties = pages.select(
        "page_set", posexplode_outer("properties").alias("place", "property", "content")
    )
    property_type = json_scalar("content", "$.type")
    property_stats = properties.groupBy(
        "page_set", "property", property_type.alias("property_type")
    ).agg(
        count("*").alias("pages"),
        count_if(
            is_non_empty(try_element_at(json_members("content"), property_type))
        ).alias("filled"),
        count_if(zeroifnull("place") == 0).alias("first_on_page"),
    )
    property_stats = materialize(property_stats)
    set_sizes = property_stats.groupBy("page_set").agg(
        F.sum("first_on_page").alias("set_size")
    )
    return skew_join(
        property_stats.where(col("property").isNotNull()), set_sizes, "page_set"
    ).select(
        "page_set",
        "property",
        "property_type",
        "pages",
        "filled",
        (col("pages") / col("set_size")).alias("share"),
    )


def fetch_pages(pages: DataFrame, page_ids: DataFrame) -> DataFrame:
    """Return the page set, name and cover from the latest listing of each ``page_id`` in ``page_ids``."""
    summary_cols = {
        "page_set": col("page_set"),
        "name": title_text(defaults.NAME_PROPERTY),
        "cover_type": image_type("cover"),
        "cover_url": image_url("cover"),
    }
    listings = select_without_inlining(
        pages.withColumns(summary_cols), "page_id", *LISTING_ORDER, *summary_cols
    )
    return get_latest_listings(
        skew_join(listings, page_ids.select("page_id").distinct(), "page_id"),
        *summary_cols,
    )


def lookup_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing of each page for which an update request failed with an HTTP error."""
    tables = Tables(spark, data_dir)
    is_failed_update = col("request").isin(SET_TITLE, SET_COVER) & (
        col("http_status") >= HTTP_BAD_REQUEST
    )
    return fetch_pages(
        read_listed_pages(tables), tables.read("page_responses").where(is_failed_update)
    )


def upsert_listings(
    snapshot: KeyedTable,
    responses: DataFrame,
    processed_ids_dir: Location,
    reload: bool,
) -> None:
    """Upsert new and relisted books. Responses recorded in ``processed_ids_dir`` are only reparsed with ``reload``."""
    listings = responses.where(
        (col("request") == QUERY) & (col("page_set") == defaults.BOOK_PAGES)
    )
    unprocessed = listings.join(
        processed_ids_dir.load("response_id bigint"), "response_id", "left_anti"
    )
    name = title_text(defaults.NAME_PROPERTY)
    cover_url = image_url("cover")
    books = listed_pages(listings if reload else unprocessed).where(
        col("page_id").isNotNull()
    )
    book_cols = {
        "name": name,
        "cover_url": cover_url,
        "listed_name": name,
        "listed_cover_url": cover_url,
    }
    books = books.withColumns(book_cols).select(*snapshot.columns)
    latest = (
        latest_per_key(books, ["page_id"], LISTING_ORDER)
        if reload
        else snapshot.newer_rows(books, LISTING_ORDER)
    )
    snapshot.replace("listings", latest)
    unprocessed.select("response_id").write.parquet(
        processed_ids_dir.path, mode="append"
    )


def apply_page_updates(snapshot: KeyedTable, responses: DataFrame) -> None:
    """Apply the latest successful name and cover updates to the stored books. Only changed rows are written."""
    request_by_field = {"name": SET_TITLE, "cover_url": SET_COVER}
    request = col("request")
    title = title_text(defaults.NAME_PROPERTY, "page.properties")
    new_value = when(request == SET_TITLE, title).otherwise(image_url("page.cover"))
    latest_updates = (
        parse_responses(
            responses.where(request.isin(*request_by_field.values())), "page"
        )
        .where(col("page").isNotNull())
        .withColumn("update", struct(*RESPONSE_ORDER, new_value.alias("value")))
        .groupBy("page_id")
        .agg(
            *[
                F.max(when(request == kind, col("update"))).alias(kind)
                for kind in request_by_field.values()
            ]
        )
    )
    merged_cols = {
        field: when(col(kind).isNotNull(), col(kind)["value"]).otherwise(col(field))
        for field, kind in request_by_field.items()
    }
    has_changed = array(*merged_cols.values()) != array(*merged_cols)
    snapshot.replace(
        "updates",
        snapshot.read()
        .join(latest_updates, "page_id")
        .where(has_changed)
        .withColumns(merged_cols),
    )


def merge_page_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reload: bool = False,
) -> DataFrame:
    """Merge the successful title and cover updates into the stored ``snapshot`` of book pages.

    Listings are processed incrementally: each is read once, in the first run after it arrives, unless ``reload`` is
    set. The result flags the names and covers that now differ from the listing.
    """
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, output_dir, "merge_page_updates")
    snapshot = KeyedTable(job_dir / "snapshot", ["page_id"], BOOK_SNAPSHOT_SCHEMA)
    upsert_listings(
        snapshot, tables.read("page_responses"), job_dir / "merged_listings", reload
    )
    apply_page_updates(snapshot, tables.read("page_responses"))
    return snapshot.read().select(
        "page_id",
        "name",
        "cover_url",
        (~col("name").eqNullSafe(col("listed_name"))).alias("name_changed"),
        (~col("cover_url").eqNullSafe(col("listed_cover_url"))).alias("cover_changed"),
    )


def validate_cursor_chains(responses: DataFrame) -> DataFrame:
    """Compute the ``cursor_chain_check`` result for any DataFrame with the response log schema."""
    is_listing = (col("request") == QUERY) & col("pull_id").isNotNull()
    pagination_schema = f"struct<results: array<{EMPTY_STRUCT_SCHEMA}>, next_cursor: variant, has_more: variant>"
    responses = parse_responses(responses.where(is_listing), "batch", pagination_schema)
    responses = responses.select(
        "pull_id",
        *RESPONSE_ORDER,
        when(
            col("batch").isNotNull(),
            struct("pull_id", col("start_cursor").alias("cursor")),
        ).alias("node"),
        array_size(array_compact("batch.results")).alias("pages"),
        is_true("batch.has_more").alias("has_more"),
        json_scalar("batch.next_cursor").alias("cursor"),
    )
    # Unreadable responses have a null node. Keep one per pull so that pulls with no readable response still appear.
    batches = materialize(top_n_per_key(responses, ["pull_id", "node"], RESPONSE_ORDER))
    edges = batches.where(col("node").isNotNull()).select(
        "node",
        when(
            col("has_more") & col("cursor").isNotNull(), struct("pull_id", "cursor")
        ).alias("next"),
        col("node.cursor").isNull().alias("is_start"),
    )
    batches_with_distance = skew_join(
        batches, compute_distances_from_start(edges), "node", "left"
    )
    pulls = batches_with_distance.groupBy("pull_id").agg(
        count("steps").alias("batches"),
        total("pages", col("steps").isNotNull()).alias("pages"),
        (count("node") - count("steps")).alias("stranded_batches"),
        max_by(struct("has_more", "cursor"), "steps").alias("last"),
    )
    is_complete = col("last.has_more").eqNullSafe(False)
    resume_cursor = when(~is_complete, col("last.cursor")).alias("resume_cursor")
    return pulls.select(
        "pull_id",
        is_complete.alias("complete"),
        "batches",
        "pages",
        "stranded_batches",
        resume_cursor,
    )


def cursor_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the cursor chain of each paginated pull to check that it is complete.

    ``resume_cursor`` is the cursor from which to resume an incomplete pull. ``stranded_batches`` counts batches that
    were received but are unreachable from the first batch. Batches are deduplicated, keeping the earliest.
    """
    return validate_cursor_chains(Tables(spark, data_dir).read("page_responses"))
