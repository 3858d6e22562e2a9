"""Paginated downloads of forms and clients for the initial or incremental sync of a facility's tablet."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    format_string,
    lit,
    lower,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from carelens.codes import LocationTag
from carelens.documents.parsing import read_documents, version_number
from carelens.documents.uploads import UPLOAD_CHANNEL
from carelens.operators.joins import join_dimension, skew_join, sparse_join
from carelens.operators.numbering import number_rows
from carelens.operators.rows import latest_per_key, union_all
from carelens.sources.sinks import replace_tables
from carelens.sources.storage import materialize, resolve_output_dir, stage_scope
from carelens.sources.tables import read_tables

FOLDER = "sync_downloads"

_PAGE_KEYS = ["facility_id", "page"]
_ENTRY_COLUMNS = [*_PAGE_KEYS, "kind", "position", "doc_id", "server_version"]


def get_facility_locations(locations: DataFrame) -> DataFrame:
    """Map each facility id to the uuids (as `location_id`) of the facility and its direct child locations."""
    is_facility = array_contains("tag_ids", LocationTag.FACILITY)
    facilities = locations.filter(is_facility).select("location_id").toDF("facility_id")
    candidate_pairs = locations.select(
        explode(array("location_id", "parent_location")), "uuid"
    )
    return (
        candidate_pairs.toDF("facility_id", "location_id")
        .join(facilities, "facility_id", "left_semi")
        .distinct()
    )


def paginate_documents(
    documents: DataFrame, locations: DataFrame, last_version: int, page_size: int
) -> DataFrame:
    """Assign a page and position to each facility's events after `last_version`, and to the clients they reference.

    Events are numbered across all facilities using range partitioning, so that a large hospital does not skew the
    work onto a single task.
    """
    fields = [
        "doc_id",
        "type",
        "base_entity_id",
        "location_id",
        version_number().alias("server_version"),
    ]
    headers = materialize(documents.select(*fields))
    new_events = headers.filter(
        (col("type") == "Event") & (col("server_version") > last_version)
    )
    events = join_dimension(
        new_events,
        materialize(get_facility_locations(locations)),
        "location_id",
        "inner",
    )
    events = number_rows(
        events, ["facility_id"], "number", tie_break=["server_version", "doc_id"]
    )
    facility_offsets = materialize(
        events.groupBy("facility_id").agg(F.min("number").alias("first"))
    )
    events = join_dimension(
        events, facility_offsets, "facility_id", "inner"
    ).withColumns(
        {
            "page": expr(f"int((number - first) div {page_size}) + 1"),
            "position": expr(f"int((number - first) % {page_size}) + 1"),
        }
    )

    clients = headers.filter(col("type") == "Client").drop("location_id")
    latest_clients = latest_per_key(
        clients, ["base_entity_id"], ["server_version", "doc_id"]
    )
    clients = skew_join(
        events.select(*_PAGE_KEYS, "base_entity_id").distinct(),
        latest_clients,
        "base_entity_id",
        "inner",
    )
    clients = clients.withColumn(
        "position", row_number().over(Window.partitionBy(*_PAGE_KEYS).orderBy("doc_id"))
    )
    return (
        union_all([events, clients])
        .withColumn("kind", lower("type"))
        .select(*_ENTRY_COLUMNS)
    )


def build_page_envelopes(contents: DataFrame, doc_store: DataFrame) -> DataFrame:
    """Build one message per page whose `body` is an upload envelope. Stored documents are embedded verbatim."""

    def concat_documents(kind: str) -> Column:
        docs = collect_list(when(col("kind") == kind, struct("position", "doc")))
        return array_join(sort_array(docs)["doc"], ",")

    event_count = count_if(col("kind") == "event")
    template = '{"clients":[%s],"events":[%s],"no_of_events":%s}'
    body = format_string(
        template, concat_documents("client"), concat_documents("event"), event_count
    )
    pages = (
        sparse_join(doc_store, contents, "doc_id")
        .groupBy(*_PAGE_KEYS)
        .agg(body.alias("body"))
    )
    return pages.select(
        *_PAGE_KEYS,
        xxhash64(*_PAGE_KEYS).alias("message_id"),
        lit(UPLOAD_CHANNEL).alias("channel"),
        "body",
    )


@stage_scope()
def build_sync_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_version: int = 0,
    page_size: int = 500,
) -> DataFrame:
    """Build each facility's paginated download of the forms after a tablet's last version, with their clients.

    Writes two tables under `sync_downloads`: the tablets' `inbox`, which holds the pages in a format that
    `ingest_upload_batches` can read, and `contents`, which lists the documents on each page. Returns `contents`.
    """
    if page_size < 1:
        raise ValueError("A page holds at least one event.")
    doc_store, locations = read_tables(spark, data_dir, "doc_store", "locations")
    documents = read_documents(spark, data_dir, "Client", "Event", with_answers=False)
    contents = materialize(
        paginate_documents(documents, locations, last_version, page_size)
    )
    tables = {"inbox": build_page_envelopes(contents, doc_store), "contents": contents}
    return replace_tables(tables, f"{resolve_output_dir(spark, output_dir)}/{FOLDER}")[
        "contents"
    ]
