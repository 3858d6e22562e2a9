"""Search documents by JSON containment and extract arbitrary paths without defining a view.

Documents are parsed once and stored as shredded Parquet variants. Spark 4.1 still reads an entire variant column
regardless of the paths requested, so each common top-level field gets its own variant column, and one extra column
holds the remaining fields. A search reads only the columns referenced by its patterns and output path.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode_outer,
    lit,
    map_concat,
    map_filter,
    struct,
    to_variant_object,
    try_element_at,
    when,
)

from carelens.functions.containment import child_of, contains, parse_pattern
from carelens.functions.json import as_object, json_text, generate_marker, parse_variant
from carelens.operators.rows import repartition_if_small, with_column_once
from carelens.sources.catalog import find_published_table
from carelens.sources.sinks import replace_table
from carelens.sources.storage import resolve_output_dir, session_settings
from carelens.sources.tables import flatten_sources, read_table

TABLE = "searchable_documents"
COMMON_FIELDS = (
    "type",
    "eventType",
    "entityType",
    "baseEntityId",
    "providerId",
    "locationId",
    "eventDate",
    "serverVersion",
    "gender",
    "identifiers",
    "attributes",
    "relationships",
    "obs",
)

_OTHER_FIELDS_COLUMN = "other_fields"
# Metadata key on that column for the marker that tags numbers whose original formatting is preserved.
_NUMBER_MARKER_KEY = "carelens.number_mark"
_SHREDDING_CONF = {
    "spark.sql.variant.writeShredding.enabled": "true",
    "spark.sql.variant.inferShreddingSchema": "true",
}
_PATH_STEP_PATTERN = re.compile(
    r'(?:^|(?<=.)\.)([^.\[\]]+)|\[(\d{1,9})\]|\[("(?:[^"\\]|\\.)*")\]'
)


def parse_path(path: str) -> list[str | int]:
    """Split a path like `obs[1].values[0]` or `attributes["a.b"]` into keys and indices. An empty path gives `[]`."""
    if _PATH_STEP_PATTERN.sub("", path):
        raise ValueError(f"Malformed path {path!r}")
    return [
        key or (json.loads(quoted) if quoted else int(index))
        for key, index, quoted in _PATH_STEP_PATTERN.findall(path)
    ]


@dataclass(frozen=True)
class Search:
    """A named search for documents that contain any of the JSON `patterns`, returning the value at the path `show`.

    An empty path selects the whole document.
    """

    name: str
    patterns: Sequence[str]
    show: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.patterns, str) or not [
            parse_pattern(pattern) for pattern in self.patterns
        ]:
            raise ValueError(f"The search {self.name!r} needs a list of patterns.")
        parse_path(self.show or "")


DEFAULT_SEARCHES = (
    Search(
        "doses",
        [
            '{"eventType":"Vaccination"}',
            '{"eventType":"Out of Area Service - Vaccination"}',
        ],
        "obs[1].values[0]",
    ),
    Search(
        "exposed",
        [
            '{"type":"Event","obs":[{"formSubmissionField":"PMTCT_Status","values":["'
            + "703".ljust(36, "A")
            + '"]}]}'
        ],
        "baseEntityId",
    ),
    Search(
        "lost",
        ['{"type":"Client","attributes":{"lost_to_follow_up":true}}'],
        "identifiers.ZEIR_ID",
    ),
    Search("settings", ['{"entries":[{"ratio":0.250}]}'], "entries[1].ratio"),
)


def read_searches(path: str) -> list[Search]:
    """Load searches from a JSON file. Each entry has a `name`, `patterns` as strings, and an optional `show`."""
    return [
        Search(**search)
        for search in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


def make_searchable(
    doc_store: DataFrame, fields: Sequence[str] = COMMON_FIELDS
) -> DataFrame:
    """Return `doc_id` and variant columns holding all document fields. Null and malformed documents yield nulls."""
    marker = generate_marker()
    members = col("members")
    parsed_df = with_column_once(doc_store, "value", parse_variant(col("doc"), marker))
    parsed_df = with_column_once(parsed_df, "members", as_object(col("value")))
    other_fields = coalesce(
        to_variant_object(map_filter(members, lambda key, _: ~key.isin(*fields))),
        "value",
    )
    common_fields = [try_element_at(members, lit(name)).alias(name) for name in fields]
    return parsed_df.select(
        "doc_id",
        *common_fields,
        other_fields.alias(_OTHER_FIELDS_COLUMN, metadata={_NUMBER_MARKER_KEY: marker}),
    )


def find_documents(searchable_df: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Run all searches in a single scan and return one row per search and matching document.

    `value` is the `show` path as a string: numbers as written, objects and arrays as JSON, null if absent or JSON null.
    """
    marker = searchable_df.schema[_OTHER_FIELDS_COLUMN].metadata[_NUMBER_MARKER_KEY]
    common_fields = searchable_df.drop("doc_id", _OTHER_FIELDS_COLUMN).columns

    def extract_path(steps: Sequence[str | int]) -> Column:
        is_common = bool(steps) and steps[0] in common_fields
        return reduce(
            child_of,
            steps[is_common:],
            col(f"`{steps[0] if is_common else _OTHER_FIELDS_COLUMN}`"),
        )

    def matches_pattern(pattern: object) -> Column:
        if isinstance(pattern, dict) and pattern:
            return reduce(
                and_,
                [
                    contains(extract_path([key]), subpattern, marker)
                    for key, subpattern in pattern.items()
                ],
            )
        return contains(extract_path([]), pattern, marker)

    def rebuild_document() -> Column:
        common_map = create_map(
            *[
                arg
                for name in common_fields
                for arg in (lit(name), extract_path([name]))
            ]
        )
        members = map_concat(
            map_filter(common_map, lambda _, value: value.isNotNull()),
            as_object(extract_path([])),
        )
        return coalesce(to_variant_object(members), extract_path([]))

    def evaluate_search(search: Search) -> Column:
        value = lit(None).cast("string")
        if search.show is not None:
            value = json_text(
                (
                    extract_path(parse_path(search.show))
                    if search.show
                    else rebuild_document()
                ),
                mark=marker,
            )
        is_match = reduce(
            or_,
            [matches_pattern(parse_pattern(pattern)) for pattern in search.patterns],
        )
        return when(
            is_match, struct(lit(search.name).alias("search"), value.alias("value"))
        )

    if not searches:
        raise ValueError("There is nothing to search for.")
    results = searchable_df.select(
        "doc_id", explode_outer(array(*map(evaluate_search, searches))).alias("finding")
    )
    return results.filter(col("finding").isNotNull()).select(
        "finding.search", "doc_id", "finding.value"
    )


def store_searchable_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the document store once and write it as variant columns for reuse across searches."""
    documents = make_searchable(
        repartition_if_small(read_table(spark, data_dir, "doc_store"), "doc_id")
    )
    with session_settings(spark, _SHREDDING_CONF):
        return replace_table(documents, resolve_output_dir(spark, output_dir), TABLE)


def search_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    searches: Sequence[Search] = DEFAULT_SEARCHES,
) -> DataFrame:
    """Find documents that contain the given JSON patterns and extract the requested path from each.

    Uses `searchable_documents` from an input directory if available. Otherwise, builds it in the output directory.
    """
    candidates = (
        find_published_table(spark, source, TABLE)
        for source in flatten_sources(data_dir)
        if not source.startswith("jdbc:")
    )
    table = next(filter(None, candidates), None)
    return find_documents(
        (
            table.read()
            if table
            else store_searchable_documents(spark, data_dir, output_dir)
        ),
        searches,
    )
