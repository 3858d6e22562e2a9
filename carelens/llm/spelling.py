"""Group misspelt words under a more frequent canonical form at edit distance 1.

The vocabulary forms one frequency-vector trie, partitioned into ranges of roughly equal size. Each word is routed to
the ranges that its search can reach, and a task searches one range at a time. Pairs are counted, never materialised.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from carelens.llm.arrays import split_batches_by_key
from carelens.llm.corpus import ascii_lower
from carelens.llm.frequency_trie import (
    FrequencyTrie,
    EncodedWords,
    balance_letter_groups,
    find_overlapping_ranges,
    find_reachable_ranges,
)
from carelens.operators.joins import skew_join
from carelens.operators.rows import shuffle_partitions, repartition_if_small
from carelens.sources.storage import materialize, staged

LATIN_1_LETTERS = r"A-Za-zÀ-ÿ"

_SAMPLE_PER_RANGE, _SAMPLE_LETTERS = 32, 64
_NEIGHBOUR_STATS_SCHEMA = (
    "word string, n bigint, n_near bigint, best string, best_n bigint"
)


@dataclass(frozen=True)
class GroupingConfig:
    """Thresholds and partitioning settings for grouping spelling variants.

    A word is eligible with at least `min_length` code points and `min_count` occurrences. Its canonical form must be at
    least `min_ratio` times as frequent.

    The trie is partitioned into at most `max_ranges` ranges of about `range_words` words. A sample of 32 words per
    range sets the boundaries and balances the letter groups. Partitioning does not affect the results.
    """

    min_length: int = 6
    min_count: int = 5
    min_ratio: int = 5
    range_words: int = 1 << 15
    max_ranges: int = 1 << 15

    def __post_init__(self) -> None:
        if self.min_ratio <= 1:
            raise ValueError(
                "min_ratio must exceed 1, or two words could be each other's form."
            )


def word_occurrences(
    docs: DataFrame, letters: str = LATIN_1_LETTERS, min_length: int = 1
) -> DataFrame:
    """Return `doc_id` and `word` for every maximal run of at least `min_length` letters, lowercasing ASCII only.

    Texts are never truncated. Null and empty texts have no words, and duplicate rows are counted separately.
    """
    matches = regexp_extract_all(
        "text", lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    words = repartition_if_small(docs.select("doc_id", "text"), "doc_id").select(
        "doc_id", explode_outer(matches).alias("word")
    )
    return words.dropna(subset="word").withColumn("word", ascii_lower(col("word")))


@staged
def group_variants(
    occurrences: DataFrame, grouping: GroupingConfig = GroupingConfig()
) -> DataFrame:
    """Return one row per eligible `word`, with `form`, `root`, its occurrence count `n`, `n_near` and `form_n`.

    Words are neighbours if they differ by one code point insertion, deletion or substitution. `form` is the most
    frequent neighbour, with ties broken in code-point order, or null if it does not meet `min_ratio`. `root` is the end
    of the chain of forms, or the word itself. Words may be of any length. Null words and other columns are ignored, and
    empty input gives empty output.
    """
    counts = occurrences.select("word").groupBy("word").agg(count("*").alias("n"))
    is_eligible = when(
        col("n") >= grouping.min_count, length("word") >= grouping.min_length
    )
    words = materialize(counts.filter(is_eligible))
    vocab_size, max_count = words.agg(count("*"), F.max("n")).first()

    best_neighbour = F.min(
        when(col("n_near") > 0, struct((-col("best_n")).alias("rarity"), "best"))
    )
    neighbour_stats = _compute_neighbour_stats(words, vocab_size, grouping).groupBy(
        "word", "n"
    )
    neighbour_stats = neighbour_stats.agg(
        F.sum("n_near").alias("n_near"), best_neighbour.alias("near")
    )
    has_form = -col("near.rarity") >= grouping.min_ratio * col("n")
    form_columns = {
        "form": when(has_form, col("near.best")),
        "form_n": when(has_form, -col("near.rarity")),
    }
    word_forms = materialize(neighbour_stats.withColumns(form_columns).drop("near"))

    roots = _resolve_root_forms(
        word_forms, longest_chain=math.log(max_count or 1, grouping.min_ratio)
    )
    with_roots = word_forms.join(roots, "word", "left").withColumn(
        "root", coalesce("root", "word")
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def _resolve_root_forms(word_forms: DataFrame, longest_chain: float) -> DataFrame:
    """Resolve the `root` of each word that has a form, using pointer jumping.

    Counts grow geometrically along a chain, so only a few iterations are needed.
    """
    roots = word_forms.select("word", col("form").alias("root")).dropna()
    hops = 1
    while hops < longest_chain:
        joined = skew_join(roots, roots.toDF("root", "further"), "root")
        roots = materialize(
            joined.select("word", coalesce("further", "root").alias("root"))
        )
        hops = 2 * hops
    return roots


def _plan_trie(
    words: DataFrame, vocab_size: int, grouping: GroupingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the letter groups and the trie paths used as range boundaries. A skewed leaf spans several ranges."""
    range_count = max(
        math.ceil(vocab_size / grouping.range_words),
        min(shuffle_partitions(words), vocab_size // _SAMPLE_PER_RANGE),
        1,
    )
    range_count = min(range_count, grouping.max_ranges)
    sample_size = _SAMPLE_PER_RANGE * range_count
    sampled_words = words.filter(
        pmod(xxhash64("word"), max(vocab_size // sample_size, 1)) == 0
    ).limit(4 * sample_size)
    sample = (
        sampled_words.select(left("word", lit(_SAMPLE_LETTERS)))
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    letter_groups = balance_letter_groups(sample)
    paths = np.sort(EncodedWords(sample, letter_groups).paths())
    return (
        letter_groups,
        paths[
            np.arange(1, range_count if len(paths) else 0) * len(paths) // range_count
        ],
    )


def _compute_neighbour_stats(
    words: DataFrame, vocab_size: int, grouping: GroupingConfig
) -> DataFrame:
    """Return one or more partial aggregates per word, each with a neighbour count and the most frequent neighbour."""
    letter_groups, boundaries = _plan_trie(words, vocab_size, grouping)

    def route_to_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_words = EncodedWords(batch["word"], letter_groups)
            first_ranges, range_counts = find_overlapping_ranges(
                boundaries, *[encoded_words.paths()] * 2
            )
            owner_ranges = first_ranges + batch["salt"].to_numpy() % range_counts
            word_indices, target_ranges = find_reachable_ranges(
                encoded_words, boundaries
            )
            replicated = (
                batch.select(["word", "n"])
                .take(word_indices)
                .append_column("range", pa.array(target_ranges))
            )
            yield replicated.append_column(
                "is_visitor", pa.array(target_ranges != owner_ranges[word_indices])
            )

    def search_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_range = None
        for (range_id, is_probe_only), keyed_batches in groupby(
            split_batches_by_key(batches, "range", "is_visitor"), itemgetter(0)
        ):
            probe_batches = (batch for _, batch in keyed_batches)
            if not is_probe_only:
                indexed_range = range_id
                indexed_words = pa.concat_batches(list(probe_batches))
                trie = FrequencyTrie(EncodedWords(indexed_words["word"], letter_groups))
                probe_batches = [indexed_words]
            for batch in probe_batches if range_id == indexed_range else ():
                yield _build_stats_batch(
                    indexed_words,
                    batch,
                    trie.near_pairs(EncodedWords(batch["word"], letter_groups)),
                    not is_probe_only,
                )

    routed = repartition_if_small(words, "word").withColumn(
        "salt", xxhash64(lit(1), "word")
    )
    routed = routed.mapInArrow(
        route_to_ranges, "word string, n bigint, range bigint, is_visitor boolean"
    )
    partitioned = routed.repartition(
        shuffle_partitions(words), "range"
    ).sortWithinPartitions("range", "is_visitor")
    return partitioned.mapInArrow(search_ranges, _NEIGHBOUR_STATS_SCHEMA)


def _build_stats_batch(
    indexed_words: pa.RecordBatch,
    probe_words: pa.RecordBatch,
    pairs: Iterator,
    include_all_indexed: bool,
) -> pa.RecordBatch:
    """Build `_NEIGHBOUR_STATS_SCHEMA` rows for the words in `pairs`, and all indexed words if `include_all_indexed`."""
    all_words = pa.concat_batches([indexed_words, probe_words]).select(["word", "n"])
    frequency_order = pc.sort_indices(
        all_words, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(frequency_order)
    neighbour_counts = np.zeros(len(all_words), np.int64)
    best_ranks = np.full(len(all_words), len(all_words) - 1)
    for probe_rows, indexed_rows, same_leaf in pairs:
        probe_rows = probe_rows + len(indexed_words)
        for word_rows, neighbour_rows in (
            [(probe_rows, indexed_rows)]
            if same_leaf
            else [(probe_rows, indexed_rows), (indexed_rows, probe_rows)]
        ):
            np.add.at(neighbour_counts, word_rows, 1)
            np.minimum.at(best_ranks, word_rows, ranks[neighbour_rows])
    output_rows = np.flatnonzero(
        (neighbour_counts > 0)
        | (np.arange(len(all_words)) < len(indexed_words) * include_all_indexed)
    )
    columns = [
        *all_words.take(output_rows).columns,
        neighbour_counts[output_rows],
        *all_words.take(frequency_order[best_ranks[output_rows]]).columns,
    ]
    return pa.record_batch(columns, ["word", "n", "n_near", "best", "best_n"])
