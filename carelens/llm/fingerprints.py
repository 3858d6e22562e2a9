"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz et al., 2004).

Each text is reduced to its distinct mid-frequency terms, since the most common terms are uninformative and the rarest
are often noise. The sorted terms are then hashed. Changing a single term changes that hash, so random subsets of the
lexicon are hashed as well, each unaffected by terms outside the subset. Only built-in Spark functions are used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    inline,
    lit,
    ln,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from carelens.llm.corpus import KeyedDocuments, text_or_empty, unpack_row
from carelens.operators.joins import skew_join
from carelens.operators.rows import repartition_if_small, with_column_once
from carelens.sources.storage import materialize

_TERM = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SubsetConfig:
    """Lexicon sampling settings. Each of `draws` independent draws randomly halves the lexicon `halvings` times.

    Large subsets confirm near-duplicates, while small ones still match after heavy edits. A text with fewer than
    `min_terms` lexicon terms would collide with many others, so its main hash also includes the secondary lexicon: all
    terms outside the IDF range. The raw text is hashed only if it has no terms at all.
    """

    draws: int = 6
    halvings: int = 10
    min_terms: int = 5

    def __post_init__(self) -> None:
        if self.draws * self.halvings > 63:
            raise ValueError(
                "Each halving takes one bit of a term's hash, which leaves room for 63."
            )


def _term_hashes() -> Column:
    words = regexp_extract_all(lower(text_or_empty()), lit(_TERM), 0)
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def build_lexicon(
    docs: DataFrame,
    min_idf: float = 0.2,
    max_idf: float = 0.8,
    max_broadcast_terms: int = 4_000_000,
) -> DataFrame:
    """Return the `term` hashes of words whose normalised IDF, `ln(N / df) / ln(N)`, is between `min_idf` and `max_idf`.

    N counts all rows, including duplicates and rows without text. Fewer than two rows yield an empty lexicon. A lexicon
    of up to `max_broadcast_terms` terms gets a broadcast hint; a larger one uses a shuffle join.
    """
    num_docs = docs.count()
    terms = with_column_once(
        repartition_if_small(docs.select("text"), "text"), "terms", _term_hashes()
    )
    doc_frequencies = (
        terms.select(explode("terms").alias("term")).groupBy("term").count()
    )
    idf = try_divide(ln(num_docs / col("count")), lit(math.log(max(num_docs, 1))))
    lexicon = materialize(
        doc_frequencies.filter(idf.between(min_idf, max_idf)).select("term")
    )
    return broadcast(lexicon) if lexicon.count() <= max_broadcast_terms else lexicon


def compute_fingerprints(
    texts: DataFrame,
    keys: Sequence[str],
    lexicon: DataFrame,
    subsets: SubsetConfig = SubsetConfig(),
) -> DataFrame:
    """Replace `text` with `fingerprint`. `keys` must be unique per row; input partitioned by a key is not shuffled.

    A fingerprint is the main hash followed by one hash per subset, which is null if the text has no terms in it.
    """
    passthrough_cols = [name for name in texts.columns if name not in (*keys, "text")]
    fallback_hash = when(size("_terms") > 0, xxhash64(sort_array("_terms"))).otherwise(
        xxhash64(text_or_empty())
    )
    payload = struct(
        struct(*passthrough_cols, fallback_hash.alias("widened")).alias("rest"),
        col("_terms").alias("terms"),
    )
    prepared = with_column_once(texts, "_terms", _term_hashes()).select(
        *keys, inline(array(payload))
    )
    terms = prepared.select(
        *keys, "rest", posexplode_outer("terms").alias("place", "term")
    )
    # Only the row for each text's first term holds `rest`, so it is kept even if that term is not in the lexicon.
    terms = terms.select(
        *keys, "term", when(zeroifnull("place") == 0, col("rest")).alias("rest")
    )
    joined_terms = skew_join(terms, lexicon.withColumn("kept", col("term")), "term")
    term_lists = (
        joined_terms.filter(col("kept").isNotNull() | col("rest").isNotNull())
        .groupBy(*keys)
        .agg(
            sort_array(collect_list("kept")).alias("terms"),
            first("rest", ignorenulls=True).alias("rest"),
        )
    )

    def filter_by_bit(column: str, bit: int) -> Column:
        return F.filter(column, lambda term: term.bitwiseAND(1 << bit) == 0)

    subset_cols, parent_cols = [], ["terms"] * subsets.draws
    for _ in range(subsets.halvings):
        new_cols = {
            f"terms_{bit}": filter_by_bit(column, bit)
            for bit, column in enumerate(parent_cols, len(subset_cols))
        }
        term_lists, subset_cols, parent_cols = (
            term_lists.withColumns(new_cols),
            [*subset_cols, *new_cols],
            list(new_cols),
        )

    main_hash = when(size("terms") >= subsets.min_terms, xxhash64("terms")).otherwise(
        col("rest.widened")
    )
    subset_hashes = [when(size(name) > 0, xxhash64(name)) for name in subset_cols]
    return term_lists.select(
        *keys,
        *[f"rest.{name}" for name in passthrough_cols],
        array(main_hash, *subset_hashes).alias("fingerprint"),
    )


def add_fingerprints(
    docs: DataFrame, lexicon: DataFrame, subsets: SubsetConfig = SubsetConfig()
) -> DataFrame:
    """Add a `fingerprint` of each row's full `text`. See `compute_fingerprints` for the format.

    Identical texts have identical fingerprints, and null text is treated as empty. Duplicate rows and rows with null or
    duplicate ids are fingerprinted by their own text. Long texts are not truncated. Empty input returns an empty result.
    """
    keyed = KeyedDocuments.of(docs)
    fingerprints = materialize(
        compute_fingerprints(
            repartition_if_small(keyed.texts, "row_key"), ["row_key"], lexicon, subsets
        )
    )
    return unpack_row(keyed.joined(fingerprints), fingerprint=col("fingerprint"))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching hashes in two fingerprints, ignoring positions where both are null."""
    matches = zip_with(
        left, right, lambda a, b: when(coalesce(a, b).isNotNull(), a.eqNullSafe(b))
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as colon-separated hexadecimal hashes."""
    return array_join(transform(fingerprint, lambda value: F.hex(value)), ":", "")
