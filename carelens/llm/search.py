"""Ranked lexical search with integer BM25 scores.

The corpus is indexed in size-bounded segments without a shuffle, so a very common term does not cause skew. A search
shuffles only the posting lists of its query terms, weights them using corpus-wide statistics, and runs
`interval_search` on each segment for one block of queries at a time. The results are exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
)

from carelens.llm.arrays import (
    binary_array,
    bounded_slices,
    flatten_bytes,
    lengths_to_offsets,
    release_memory,
    runs,
)
from carelens.llm.corpus import ascii_lower, configure_arrow_batch_size
from carelens.llm.interval_search import POSITION_BITS, PostingLists, search_top_k
from carelens.operators.joins import broadcast_if_small, skew_join
from carelens.operators.rows import shuffle_partitions, repartition_if_small, union_all
from carelens.sources.storage import materialize, staged

# A term is a run of any characters except ASCII control characters, spaces and punctuation.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
INDEX_SCHEMA = "segment bigint, term string, places array<int>, counts array<int>, doc_ids array<bigint>"

# Lookup table that maps each byte to its lowercase form, or to 0 if it is a delimiter.
_TERM_BYTES = np.uint8(
    [
        bytes([byte]).lower()[0] * (byte > 127 or bytes([byte]).isalnum())
        for byte in range(256)
    ]
)
_LISTS_PER_BATCH = 1 << 14
# One in this many segments is searched in a pilot pass, whose hits set the score threshold for the remaining segments.
_PILOT_SHARE = 8
_MERGE_FAN_IN = 1024


@dataclass(frozen=True)
class RankingConfig:
    """BM25 settings. `top` is the number of results per query, k1 is given in tenths and b in percent.

    A task processes one segment and about `block_queries` queries at a time, which does not affect the results.
    """

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 90
    block_queries: int = 256


def build_index(docs: DataFrame, segment_bytes: int = 16 << 20) -> DataFrame:
    """Build an inverted index of all rows, which can be stored as Parquet and reused across searches.

    A segment has one row per term, with document positions in `places` and term frequencies in `counts`. A metadata row
    with a null term holds the `doc_ids` by position and, in `counts`, the document lengths in terms. Rows are not
    deduplicated by id. Null and empty texts have no terms, and a very long text gets its own segment.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_number, segment in enumerate(_segments(batches, segment_bytes)):
            yield from _build_segment_index(
                segment, TaskContext.get().partitionId() << 32 | segment_number
            ).to_batches(_LISTS_PER_BATCH)
            release_memory()

    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return repartition_if_small(texts, "doc_id").mapInArrow(
        index_partition, INDEX_SCHEMA
    )


def build_incremental_index(
    index: DataFrame, docs: DataFrame, segment_bytes: int = 16 << 20
) -> DataFrame:
    """Build new segments for `docs` that can be appended to `index` without changing its existing segments.

    Term weights and average lengths are computed at query time, so the combined index ranks the same as a full rebuild.
    Edge cases are handled as in `build_index`, and either table may be empty.
    """
    first_segment = index.agg(F.max("segment") + 1).first()[0] or 0
    return build_index(docs, segment_bytes).withColumn(
        "segment", col("segment") + first_segment
    )


def _segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows into size-bounded segments. A minimum row size prevents document position overflow."""
    buffered = []
    buffered_bytes = 0
    min_row_bytes = math.ceil(segment_bytes / (1 << POSITION_BITS))
    for batch in batches:
        row_bytes = np.maximum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), min_row_bytes
        )
        for row_slice in bounded_slices(row_bytes, segment_bytes // 16):
            if buffered and buffered_bytes + row_bytes[row_slice].sum() > segment_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
            buffered.append(batch[row_slice])
            buffered_bytes += row_bytes[row_slice].sum()
    if buffered:
        yield pa.concat_batches(buffered)


def _split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenise the texts, returning all terms in order and the term count of each text."""
    data, offsets = flatten_bytes(texts)
    data = _TERM_BYTES[data]
    in_term = data != 0
    follows_boundary = np.concatenate([[True], ~in_term])
    follows_boundary[offsets] = True
    is_term_start = in_term & follows_boundary[:-1]
    term_bytes = data[in_term]
    terms = binary_array(
        term_bytes, np.append(np.flatnonzero(is_term_start[in_term]), len(term_bytes))
    )
    return terms.dictionary_encode(), np.diff(
        np.searchsorted(np.flatnonzero(is_term_start), offsets)
    )


def _build_segment_index(docs: pa.RecordBatch, segment: int) -> pa.Table:
    """Index one segment. Documents are sorted by id, nulls last, so that a search can break ties by position."""
    docs = docs.sort_by("doc_id")
    terms, doc_lengths = _split_terms(docs["text"])
    posting_keys = np.sort(
        terms.indices.to_numpy().astype(np.int64) << POSITION_BITS
        | np.repeat(np.arange(len(docs)), doc_lengths)
    )
    run_starts, term_freqs = runs(posting_keys)
    term_ids, positions = np.divmod(posting_keys[run_starts], 1 << POSITION_BITS)
    offsets = lengths_to_offsets(runs(term_ids)[1]).astype(np.int32)
    postings = {
        "term": terms.dictionary.view(pa.string()),
        "places": pa.ListArray.from_arrays(offsets, positions.astype(np.int32)),
        "counts": pa.ListArray.from_arrays(offsets, term_freqs.astype(np.int32)),
    }
    metadata = {
        "counts": [doc_lengths.astype(np.int32)],
        "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
    }
    rows = pa.concat_tables(
        [pa.table(postings), pa.table(metadata)], promote_options="default"
    )
    return rows.add_column(0, "segment", pa.array(np.full(len(rows), segment)))


@staged
def search_index(
    index: DataFrame, items: DataFrame, ranking: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return `item_id`, `rank`, `doc_id` and `score` of the top documents in a stored index for each item's `text`.

    Given N documents with at least one term and L terms in total, a term with document frequency df has weight
    `floor(1000 * ln((2N + 2) / (2df + 1)))`. A document of n terms has `m = 100 - b + (b * n * N) div L`. Each distinct
    query term with term frequency tf adds its weight times `(10**9 * tf) div (1000 * tf + k1 * m)` to the score.

    Only positive scores are returned. Ties are broken by ascending id, nulls last. Each row of `items` is a separate
    query of any length; null or empty texts return no hits. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    metadata = materialize(
        index.filter(col("term").isNull()).select("segment", "counts", "doc_ids")
    )
    doc_lengths = metadata.select(explode("counts").alias("n"))
    doc_count, total_terms = doc_lengths.agg(count_if(col("n") > 0), F.sum("n")).first()

    distinct_terms = array_distinct(
        regexp_extract_all(ascii_lower(col("text")), lit(TERM), 0)
    )
    queries = items.select(
        "item_id",
        distinct_terms.alias("terms"),
        monotonically_increasing_id().alias("query"),
    )
    queries = materialize(queries)
    block_count = max(math.ceil(queries.count() / ranking.block_queries), 1)
    query_terms = queries.select(
        "query",
        pmod(F.hash("query"), block_count).alias("block"),
        explode("terms").alias("term"),
    )

    query_vocabulary = broadcast_if_small(
        materialize(query_terms.select("term").distinct())
    )
    posting_lists = materialize(
        skew_join(index.drop("doc_ids"), query_vocabulary, "term", "left_semi")
    )
    idf = log(lit(2.0 * doc_count + 2) / (2 * F.sum(size("counts")) + 1))
    weights = (
        posting_lists.groupBy("term")
        .agg(floor(1000 * idf).alias("weight"))
        .filter(col("weight") > 0)
    )
    query_terms = materialize(skew_join(query_terms, weights, "term", "inner"))
    metadata = metadata.withColumn(
        "block", explode(sequence(lit(0), lit(block_count - 1)))
    )

    def search_group(rows: pa.Table) -> pa.Table:
        hits = _search_segment(rows, ranking, doc_count, total_terms)
        release_memory()
        return hits

    def run_search_pass(is_pilot: bool, terms_with_thresholds: DataFrame) -> DataFrame:
        in_pass = (pmod(F.hash("segment"), _PILOT_SHARE) == 0) == is_pilot
        query_struct = struct(
            "query", coalesce("floor", lit(1)).cast("bigint").alias("floor")
        )
        queries_by_term = materialize(
            terms_with_thresholds.groupBy("term", "weight", "block").agg(
                collect_list(query_struct).alias("askers")
            )
        )
        matched = skew_join(
            posting_lists.filter(in_pass),
            broadcast_if_small(queries_by_term),
            "term",
            "inner",
        )
        task_inputs = union_all([matched, metadata.filter(in_pass)]).repartition(
            shuffle_partitions(index), "segment", "block"
        )
        hits = task_inputs.groupBy("segment", "block").applyInArrow(
            search_group, "query bigint, doc_id bigint, score bigint"
        )
        return _top_k_hits(
            hits.withColumn("share", pmod(F.hash("doc_id"), _MERGE_FAN_IN)),
            ranking.top,
            "share",
        )

    pilot_hits = materialize(
        _top_k_hits(
            run_search_pass(True, query_terms.withColumn("floor", lit(None))),
            ranking.top,
        )
    )
    thresholds = pilot_hits.filter(col("rank") == ranking.top).select(
        "query", col("score").alias("floor")
    )
    top_hits = _top_k_hits(
        pilot_hits.unionByName(
            run_search_pass(False, skew_join(query_terms, thresholds, "query"))
        ),
        ranking.top,
    )
    return top_hits.join(queries, "query").select("item_id", "rank", "doc_id", "score")


@staged
def rank_documents(
    docs: DataFrame, items: DataFrame, ranking: RankingConfig = RankingConfig()
) -> DataFrame:
    """Build a temporary index of `docs` and run `search_index` on it."""
    return search_index(materialize(build_index(docs)), items, ranking)


def _top_k_hits(hits: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy("query", *partition_cols).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return (
        hits.withColumn("rank", row_number().over(window))
        .filter(col("rank") <= k)
        .drop(*partition_cols)
    )


def _search_segment(
    rows: pa.Table, ranking: RankingConfig, doc_count: int, total_terms: int
) -> pa.Table:
    """Return the top hits for a block of queries, given a segment's metadata row and the matching posting lists."""
    metadata, posting_lists = rows.filter(rows["term"].is_null()), rows.filter(
        rows["term"].is_valid()
    )
    if not len(posting_lists):
        return pa.table(
            dict.fromkeys(("query", "doc_id", "score"), pa.array([], pa.int64()))
        )
    sizes = pc.list_value_length(posting_lists["places"]).to_numpy().astype(np.int64)
    posting_lists, sizes = posting_lists.take(np.argsort(-sizes)), np.sort(sizes)[::-1]

    # Use Python integers, since the product can overflow int64 for a long document in a large corpus.
    doc_lengths = pc.list_flatten(metadata["counts"]).to_pylist()
    b = ranking.b_percent
    length_norms = ranking.k1_tenths * np.array(
        [100 - b + b * length * doc_count // total_terms for length in doc_lengths]
    )
    positions, term_freqs = (
        pc.list_flatten(posting_lists[name]).to_numpy().astype(np.int64)
        for name in ("places", "counts")
    )
    impacts = np.repeat(posting_lists["weight"].to_numpy(), sizes) * (
        10**9 * term_freqs // (1000 * term_freqs + length_norms[positions])
    )

    queries_by_term = posting_lists["askers"].combine_chunks()
    query_ids, thresholds = (
        field.to_numpy() for field in queries_by_term.flatten().flatten()
    )
    query_ids, first_indices, query_indices = np.unique(
        query_ids, return_index=True, return_inverse=True
    )
    query_order = np.argsort(query_indices)
    term_indices = queries_by_term.value_parent_indices().to_numpy()
    postings = PostingLists(sizes, positions, impacts)
    hits, _ = search_top_k(
        postings,
        query_indices[query_order],
        term_indices[query_order],
        thresholds[first_indices],
        ranking.top,
    )
    doc_ids = pc.list_flatten(metadata["doc_ids"]).take(hits.places)
    return pa.table(
        {"query": query_ids[hits.queries], "doc_id": doc_ids, "score": hits.scores}
    )
