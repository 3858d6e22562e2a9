"""Profile the JSON paths in the document store to detect schema drift and fields that masking misses."""

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    flatten,
    get,
    inline_outer,
    isnull,
    length,
    lit,
    map_entries,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    try_variant_get,
    when,
)

from carelens.functions.json import (
    BEYOND_LIMITS,
    as_array,
    as_object,
    is_object,
    json_text,
    json_type,
    parse_unmarked,
    parse_variant,
    parse_failure_reason,
)
from carelens.operators.rows import repartition_if_small, with_column_once
from carelens.sources.storage import materialize
from carelens.sources.tables import read_table

# Number of nesting levels unrolled in the query plan. Form and client documents have four.
MAX_JVM_DEPTH = 6

_GROUP_KEYS = ["doc_type", "path", "json_type"]
_COUNT_COLUMNS = ["occurrences", "documents"]
_ROWS_PER_BATCH = 1000


def profile_paths(doc_store: DataFrame) -> DataFrame:
    """Count values, and the documents that contain them, by document type, path and JSON type.

    Documents are traversed in the JVM and pre-aggregated before the shuffle. Spark expressions cannot recurse, so the
    rare documents deeper than `MAX_JVM_DEPTH` are traversed entirely in Python, with no depth limit.
    """
    root = col("root")
    doc = col("doc")
    label = col("label")
    parsed = _parse_documents(doc_store.select("doc").dropna())
    labels = sort_array(
        _nested_path_labels(map_entries(as_object(root)), [], MAX_JVM_DEPTH)
    )
    labelled = with_column_once(parsed, "labels", labels)
    starts_with_null = (size("labels") > 0) & get("labels", 0).isNull()
    is_too_deep = when(
        root.isNull(), parse_failure_reason(doc) == BEYOND_LIMITS
    ).otherwise(starts_with_null)
    labelled = with_column_once(labelled, "deep_doc", when(is_too_deep, doc))

    # Labels are sorted, so a label's first occurrence in a document is the one that differs from its predecessor.
    label_pairs = arrays_zip(
        col("labels").alias("label"),
        array_prepend("labels", lit(None)).alias("previous"),
    )
    value_type = substring_index(label, ".", 1)
    path_counts = materialize(
        with_column_once(
            labelled, "doc_type", coalesce(json_text(root, "$.type"), lit(""))
        )
        .select(
            "doc_type", "deep_doc", inline_outer(when(isnull("deep_doc"), label_pairs))
        )
        .groupBy("deep_doc", "doc_type", label)
        .agg(
            F.count("*").alias("occurrences"),
            count_if(~label.eqNullSafe(col("previous"))).alias("documents"),
        )
        .withColumns(
            {"path": substr(label, length(value_type) + 2), "json_type": value_type}
        )
        .select("deep_doc", *_GROUP_KEYS, *_COUNT_COLUMNS)
    )
    shallow_counts = path_counts.filter(col("path").isNotNull()).drop("deep_doc")
    deep_documents = path_counts.filter(col("deep_doc").isNotNull()).select(
        "deep_doc", "occurrences"
    )
    if deep_documents.isEmpty():
        return shallow_counts
    combined_counts = shallow_counts.union(
        _profile_deep_documents(deep_documents, shallow_counts)
    )
    return combined_counts.groupBy(*_GROUP_KEYS).agg(
        *[F.sum(column).alias(column) for column in _COUNT_COLUMNS]
    )


def _parse_documents(raw_documents: DataFrame) -> DataFrame:
    """Parse each `doc` into a variant column `root`, with `has_marks` flagging those parsed with markers.

    Markers require scanning the text and then inspecting every string. They are used only for documents that Spark
    cannot otherwise parse, and for those whose type may contain a number, which must be reported verbatim.
    """
    unmarked = col("unmarked")
    type_schema = coalesce(
        schema_of_variant(try_variant_get(unmarked, "$.type", "variant")), lit("VOID")
    )
    parsed = with_column_once(raw_documents, "unmarked", parse_unmarked(col("doc")))
    parsed = parsed.withColumn(
        "has_marks", unmarked.isNull() | ~type_schema.isin("STRING", "VOID")
    )
    return with_column_once(
        parsed,
        "root",
        when(col("has_marks"), parse_variant(col("doc"))).otherwise(unmarked),
    )


def _nested_path_labels(
    entries: Column, parent_path: list[Column], remaining_depth: int
) -> Column:
    """A label such as `string.obs[].values[]` for each value in a container, and a null where it goes too deep.

    A label is the value's JSON type, a dot and its path. Only scalars are asked for their `json_type`, since for a
    container Spark would work out the schema of everything in it. Strings are asked only if the document `has_marks`.
    """

    def build_subtree_labels(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        path = [
            *parent_path,
            when(key.isNull(), "[]").otherwise("."),
            coalesce(key, lit("")),
        ]
        children = _variant_entries(value)
        child_labels = (
            _nested_path_labels(children, path, remaining_depth - 1)
            if remaining_depth > 1
            else when(children.isNotNull(), array(lit(None)))
        )
        container_type = when(is_object(value), "object").otherwise("array")
        is_string = ~col("has_marks") & (schema_of_variant(value) == "STRING")
        scalar_type = when(is_string, "string").otherwise(json_type(value))
        container_labels = array_prepend(child_labels, concat(container_type, *path))
        return coalesce(container_labels, array(concat(scalar_type, *path)))

    return flatten(transform(entries, build_subtree_labels))


def _variant_entries(value: Column) -> Column:
    """Return the `(key, value)` pairs of an object or array, or null for a scalar. Array entries have null keys."""

    def build_array_entry(element: Column) -> Column:
        return struct(lit(None).cast("string").alias("key"), element.alias("value"))

    return coalesce(
        map_entries(as_object(value)), transform(as_array(value), build_array_entry)
    )


def _profile_deep_documents(deep: DataFrame, template_df: DataFrame) -> DataFrame:
    """Count the paths in `(text, num_copies)` rows. Helpers are nested so that executors do not need this package."""

    class RawNumber(str):
        """A JSON number preserved as its source text."""

    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        RawNumber: "number",
        bool: "boolean",
        type(None): "null",
    }

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    def decode(text: str) -> object:
        # Use the pure-Python scanner, which recurses on the heap rather than the C stack.
        decoder = json.JSONDecoder(
            parse_int=RawNumber, parse_float=RawNumber, parse_constant=reject_constant
        )
        decoder.scan_once, original_limit = (
            json.scanner.py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
        sys.setrecursionlimit(original_limit + 2 * (text.count("[") + text.count("{")))
        try:
            return decoder.decode(text)
        except ValueError:
            return None
        finally:
            sys.setrecursionlimit(original_limit)

    def count_values(document: dict) -> Counter:
        counts, stack = Counter(), list(document.items())
        while stack:
            path, value = stack.pop()
            counts[path, json_types[type(value)]] += 1
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", child) for key, child in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", child) for child in value]
        return counts

    def to_arrow_string(value: object) -> str:
        """Convert to a string (empty for null), replacing lone surrogates, which JSON allows but Arrow does not."""
        text = (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )
        return "" if value is None else text.encode(errors="replace").decode()

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, num_copies in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            if isinstance(document := decode(text), dict):
                doc_type, counts = to_arrow_string(document.get("type")), list(
                    count_values(document).items()
                )
                for start in range(0, len(counts), _ROWS_PER_BATCH):
                    rows = [
                        (
                            doc_type,
                            to_arrow_string(path),
                            value_type,
                            count * num_copies,
                            num_copies,
                        )
                        for (path, value_type), count in counts[
                            start : start + _ROWS_PER_BATCH
                        ]
                    ]
                    yield pa.record_batch(
                        [list(column) for column in zip(*rows)],
                        names=_GROUP_KEYS + _COUNT_COLUMNS,
                    )

    return deep.mapInArrow(count_paths, template_df.schema)


def document_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and type in the document store, including those not defined in any schema."""
    return profile_paths(
        repartition_if_small(read_table(spark, data_dir, "doc_store"), "doc_id")
    )
