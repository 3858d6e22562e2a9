"""Detect benchmark items in documents, including variants with different numbers, names and units.

Documents and items are normalised to templates, in which those words become typed *slots*, and joined on hashes of
sliding windows (*seeds*). Each candidate is then compared with the full item. A reparameterised item has a one-to-one
mapping of slot values: wherever the item repeats a value the document does too, and vice versa. Text that only shares
the wording has no such mapping. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from carelens.llm.corpus import KeyedDocuments, text_or_empty, unpack_row
from carelens.operators.joins import join_dimension, skew_join
from carelens.operators.rows import repartition_if_small, with_column_once
from carelens.sources.storage import materialize, staged

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Units of length, mass, volume, time, money and proportion: first those with a plural in -s, then the others.
_COUNTABLE_UNITS = """
    millimetre millimeter centimetre centimeter metre meter kilometre kilometer yard mile acre hectare
    milligram gram kilogram tonne ton ounce pound millilitre milliliter litre liter cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso degree
""".split()
UNIT_WORDS = [
    *_COUNTABLE_UNITS,
    *(f"{unit}s" for unit in _COUNTABLE_UNITS),
    *"mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml l sec min hr hrs mph usd eur gbp yen percent".split(),
]

# Template symbols for slots. Any other word is represented by its 64-bit hash.
NUMBER, NAME, UNIT = 1, 2, 3

# Scripts without spaces between words are tokenised per character: Thai, Lao, Burmese, Khmer, kana and Han.
# The first range is only an optimisation that lets other letters skip the individual range checks.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\u0E00-\x{323AF}&&"
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}]]"
)
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+)*+"
_HIT_BATCH_SIZE = 1 << 16
_COMMON_PHRASE_THRESHOLD = 16


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds. Windows of `window` tokens must cover `min_tokens` of an item, or all of a shorter item.

    Some passages are too generic to match by template and require an exact word match: items shorter than
    `min_template_tokens`, and those with fewer fixed words than a third of a window, such as a list of numbers. An item
    shorter than `min_phrase_tokens` is treated as a common phrase and matches only if it is the entire document.

    Up to `max_broadcast_seeds` benchmark window hashes are broadcast to prefilter the document windows. Above that
    limit, all windows are shuffled.
    """

    window: int = 8
    min_tokens: int = 13
    min_template_tokens: int = 5
    min_phrase_tokens: int = 3
    max_broadcast_seeds: int = 8_000_000


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `contaminated`, `item_ids` (sorted), `matched_tokens` (the longest match) and `reparameterised` columns.

    `reparameterised` is true if any item matched with different slot values. Matching ignores case and punctuation.
    `benchmark` must have `item_id` and `text`; an item with a null id flags documents but is omitted from `item_ids`.
    Null and empty texts never match, on either side. Duplicate rows and rows with null or duplicate ids are evaluated
    on their own text. An empty benchmark flags nothing, and empty input returns an empty result. Long texts and items
    are not truncated.
    """
    keyed = KeyedDocuments.of(docs)
    return unpack_row(
        keyed.joined(_find_contaminated_docs(keyed.texts, benchmark, matching)),
        contaminated=col("matched_tokens").isNotNull(),
        item_ids=coalesce("item_ids", array()),
        matched_tokens=coalesce("matched_tokens", lit(0)),
        reparameterised=coalesce("reparameterised", lit(False)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag and return the rest unchanged."""
    keyed = KeyedDocuments.of(docs)
    contaminated_keys = _find_contaminated_docs(
        keyed.texts, benchmark, matching
    ).select("row_key")
    return unpack_row(skew_join(keyed.rows, contaminated_keys, "row_key", "left_anti"))


def _with_templates(texts: DataFrame) -> DataFrame:
    """Replace `text` with its lowercased `words` and two templates, each with one symbol per word.

    `template` treats capitalised words as names. `caseless` has no name slots, so it is case-insensitive.
    """
    text = replace(text_or_empty(), lit("ß"), lit("ss"))
    has_non_ascii = octet_length("text") > length("text")
    text = when(
        has_non_ascii, regexp_replace(text, _UNSPACED_SCRIPT_PATTERN, " $0 ")
    ).otherwise(text)

    def to_symbol(word: Column) -> Column:
        is_number = (F.ascii(word) <= ord("9")) | word.isin(NUMBER_WORDS)
        return (
            when(is_number, NUMBER)
            .when(word.isin(UNIT_WORDS), UNIT)
            .otherwise(xxhash64(word))
        )

    def tag_name(symbol: Column, place: Column) -> Column:
        token = get("tokens", place)
        is_name = (
            (token != get("words", place))
            & ~_is_slot(symbol)
            & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
        )
        return when(is_name, NAME).otherwise(symbol)

    df = with_column_once(
        texts, "tokens", regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    ).drop("text")
    df = with_column_once(df, "words", transform("tokens", lambda token: lower(token)))
    df = with_column_once(df, "caseless", transform("words", to_symbol))
    return with_column_once(df, "template", transform("caseless", tag_name)).drop(
        "tokens"
    )


def _is_slot(symbol: Column) -> Column:
    return symbol.isin(NUMBER, NAME, UNIT)


def _with_positions(templates: DataFrame, width: Column | int) -> DataFrame:
    """Explode each template into one row per window start `position`."""
    last_start = size("template") - width
    return templates.withColumn(
        "position", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )


def _seed_hashes(width: int, matching: MatchConfig) -> list[Column]:
    """Hash the window of `width` symbols starting at `position` in each template.

    A window containing only slots is hashed by its words. If its values were changed, it is found through the fixed
    words elsewhere in the passage.
    """
    words_hash = xxhash64(*[get("words", col("position") + i) for i in range(width)])
    if width < matching.min_phrase_tokens:
        return [when(size("words") == width, words_hash)]
    if width < matching.min_template_tokens:
        return [words_hash]
    windows = [
        [get(name, col("position") + i) for i in range(width)]
        for name in ("template", "caseless")
    ]
    return [
        when(reduce(and_, map(_is_slot, window)), words_hash).otherwise(
            xxhash64(*window)
        )
        for window in windows
    ]


def _required_tokens(matching: MatchConfig) -> Column:
    return least("item_tokens", lit(matching.min_tokens))


def _build_item_templates(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Build the templates and window `width` for each benchmark item."""
    items = _with_templates(
        benchmark.select(
            "item_id", xxhash64("text").alias("item_key"), "text"
        ).distinct()
    )
    items = items.withColumn("item_tokens", size("words")).filter(
        col("item_tokens") > 0
    )
    return materialize(
        items.withColumn("width", least("item_tokens", lit(matching.window)))
    )


def _build_item_seeds(
    items: DataFrame, widths: list[int], matching: MatchConfig
) -> DataFrame:
    """Return each item's seeds with their `item_position` and a `leads` flag for those used to generate candidates.

    A phrase shared by many items is not selective, so common seeds within an item's most widely shared span do not
    generate candidates. That span is too short to produce a match on its own.
    """
    seed_hashes = coalesce(
        *[
            when(col("width") == width, array(*_seed_hashes(width, matching)))
            for width in widths
        ]
    )
    reach = (_required_tokens(matching) - col("width")).alias("reach")
    seeds = _with_positions(items, col("width")).withColumn(
        "seed", explode(seed_hashes)
    )
    seeds = materialize(
        seeds.select("seed", "item_key", "item_tokens", "position", reach).distinct()
    )

    span_window = Window.partitionBy("item_key").orderBy("position")
    span_window = span_window.rangeBetween(
        0, max(matching.min_tokens - matching.window - 1, 0)
    )
    seeds = skew_join(seeds, seeds.groupBy("seed").count(), "seed").withColumn(
        "sharers", F.sum("count").over(span_window)
    )
    span_start = max_by("position", struct("sharers", -col("position"))).over(
        Window.partitionBy("item_key")
    )
    is_lead = (col("count") < _COMMON_PHRASE_THRESHOLD) | ~(
        col("position") - span_start
    ).between(0, col("reach") - 1)
    position = col("position").alias("item_position")
    return materialize(
        seeds.select(
            "seed", "item_key", "item_tokens", position, is_lead.alias("leads")
        )
    )


def _find_candidate_hits(
    texts: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Find candidate document-item pairs, with each item start `offset` implied by a shared window."""
    widths = sorted(items.agg(collect_set("width")).first()[0]) or [matching.window]
    seeds = _build_item_seeds(items, widths, matching)
    distinct_seeds = seeds.select("seed").distinct()
    distinct_seeds = (
        broadcast(distinct_seeds)
        if seeds.count() <= matching.max_broadcast_seeds
        else distinct_seeds
    )
    doc_seeds = explode(
        array(*[seed for width in widths for seed in _seed_hashes(width, matching)])
    )
    windows = _with_positions(_with_templates(texts), widths[0]).select(
        "row_key", "position", doc_seeds.alias("seed")
    )
    windows = materialize(skew_join(windows, distinct_seeds, "seed", "left_semi"))

    lead_hits = skew_join(windows, seeds.filter("leads"), "seed", "inner")
    common_seeds = skew_join(
        lead_hits.select("row_key", "item_key").distinct(),
        seeds.filter("NOT leads"),
        "item_key",
        "inner",
    )
    hits = lead_hits.unionByName(
        skew_join(common_seeds, windows, ["row_key", "seed"], "inner")
    )
    offset = (col("position") - col("item_position")).alias("offset")
    return materialize(
        hits.select("row_key", "item_key", "item_tokens", offset).distinct()
    )


def _extract_passages(
    texts: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """For each hit, return the full item with the aligned slices of the document's `template` and `words`."""
    texts = repartition_if_small(texts, "row_key")
    items = _build_item_templates(benchmark, matching)
    hits = _find_candidate_hits(texts, items, matching)
    hit = struct("item_key", "item_tokens", "offset")
    # Split each document's hits into batches of bounded size. The document is tokenised again once per batch.
    batch_counts = hits.groupBy("row_key").agg(
        ceil(count("*") / _HIT_BATCH_SIZE).alias("shares")
    )
    hits = skew_join(hits, batch_counts, "row_key", "inner").groupBy(
        "row_key", pmod(F.hash(hit), "shares")
    )
    hits = materialize(
        hits.agg(collect_list(hit).alias("hits")).select("row_key", "hits")
    )
    candidate_docs = _with_templates(join_dimension(texts, hits, "row_key", "inner"))
    left_padding = greatest(-col("offset"), lit(0))

    def align_to_item(column: str) -> Column:
        overlap = F.slice(
            column, col("offset") + left_padding + 1, col("item_tokens") - left_padding
        )
        return concat(array_repeat(lit(None), left_padding), overlap).alias(column)

    passages = candidate_docs.select("row_key", "template", "words", inline("hits"))
    passages = passages.select(
        "row_key",
        "item_key",
        "offset",
        align_to_item("template"),
        align_to_item("words"),
    )
    items = items.withColumnsRenamed(
        {"template": "item_template", "words": "item_words"}
    )
    return skew_join(passages, items, "item_key", "inner")


def _covered_positions(matches_at: Callable[[Column], Column]) -> Column:
    """Return the item positions that fall in a run of at least `width` consecutive matches with the passage."""
    mismatches = F.filter(
        sequence(lit(0), col("item_tokens") - 1), lambda place: ~matches_at(place)
    )
    runs = zip_with(
        concat(array(lit(-1)), mismatches),
        concat(mismatches, array("item_tokens")),
        lambda left, right: when(
            right - left > col("width"), sequence(left + 1, right - 1)
        ),
    )
    return flatten(array_compact(runs))


def _same_word(place: Column) -> Column:
    return get("item_words", place).eqNullSafe(get("words", place))


def _same_word_or_slot(place: Column) -> Column:
    return _same_word(place) | get("item_template", place).eqNullSafe(
        get("template", place)
    )


@staged
def _find_contaminated_docs(
    texts: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return one row per contaminated document.

    A word tagged as a name on only one side is treated as a fixed word that differs in case.
    """
    passages = with_column_once(
        _extract_passages(texts, benchmark, matching),
        "by_template",
        _covered_positions(_same_word_or_slot),
    )
    slots = transform(
        F.filter(
            "by_template",
            lambda i: _is_slot(get("item_template", i)) & _is_slot(get("template", i)),
        ),
        lambda place: struct(
            *[get(name, place).alias(name) for name in ("item_words", "words")]
        ),
    )
    passages = with_column_once(passages, "slots", slots)

    def has_unique_mapping(side: str) -> Column:
        return size(array_distinct(f"slots.{side}")) == size(array_distinct("slots"))

    num_fixed_words = size("by_template") - size("slots")
    fits_template = (
        has_unique_mapping("item_words")
        & has_unique_mapping("words")
        & (3 * num_fixed_words >= col("width"))
    )
    has_changed_slots = exists(
        "slots", lambda slot: slot["item_words"] != slot["words"]
    )
    # The collected arrays are runs of positions within one item, so they are bounded by the item's length.
    covered = collect_set(
        when(fits_template, col("by_template")).otherwise(
            _covered_positions(_same_word)
        )
    )
    item_matches = passages.groupBy(
        "row_key", "item_id", "item_key", "item_tokens"
    ).agg(
        size(array_distinct(flatten(covered))).alias("matched"),
        bool_or(fits_template & has_changed_slots).alias("reparameterised"),
    )
    return (
        item_matches.filter(col("matched") >= _required_tokens(matching))
        .groupBy("row_key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("matched").alias("matched_tokens"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
