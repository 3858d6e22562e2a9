"""Edit-distance similarity joins that avoid comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from carelens.operators.joins import join_dimension, skew_join
from carelens.operators.rows import shuffle_partitions, union_all
from carelens.sources.storage import materialize

# Maximum text length for indexing by deletion variants, since the number of variants grows as length ** edits.
SHORT_TEXT_LENGTH = 32

TILE_ROWS = 256


def deletion_variants(text: Column, max_edits: int) -> Column:
    """Return all variants of `text` with up to `max_edits` deletions. Texts within that edit distance share one."""

    def delete_one_char(variant: Column) -> Column:
        positions = sequence(lit(1), F.length(variant) + 1)
        return transform(
            positions, lambda position: overlay(variant, lit(""), position, lit(1))
        )

    variants = array(text)
    for _ in range(max_edits):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants


def _pieces(text: Column, length: Column, max_edits: int, max_shift: Column) -> Column:
    """Return the signature and remaining text for each of `max_edits + 1` segments, at every shift up to `max_shift`.

    Segment boundaries are those of a text of the given `length`. With at most `max_edits` edits, at least one segment
    is unchanged and shifts by at most `max_edits` positions, so all edits fall in that segment's remaining text.
    """

    def hash_segment(index: Column, shift: Column) -> Column:
        start, end = (
            floor(length * boundary / (max_edits + 1)).cast("int")
            for boundary in (index, index + 1)
        )
        pos = greatest(start + shift, lit(0)) + 1
        signature = xxhash64("_signature", length, index, text.substr(pos, end - start))
        return struct(
            signature.alias("_signature"),
            overlay(text, lit(""), pos, end - start).alias("_rest"),
        )

    shifts = sequence(-max_shift, max_shift)
    indices = sequence(lit(0), lit(max_edits))
    return flatten(
        transform(
            indices,
            lambda index: transform(shifts, lambda shift: hash_segment(index, shift)),
        )
    )


def _refine_signatures(max_edits: int) -> Column:
    """Derive more selective index or probe signatures from a row's `_rest` and its current `_signature`."""
    text = col("_rest")
    max_shift = col("_is_probe").cast("int") * max_edits
    length = F.length(text)

    def hash_variant(variant: Column) -> Column:
        return struct(
            xxhash64("_signature", variant).alias("_signature"),
            lit(None).cast("string").alias("_rest"),
        )

    variants = when(
        length - max_shift <= SHORT_TEXT_LENGTH,
        transform(deletion_variants(text, max_edits), hash_variant),
    )
    long_lengths = F.filter(
        sequence(length - max_shift, length + max_shift),
        lambda n: n > SHORT_TEXT_LENGTH,
    )
    segments = flatten(
        transform(long_lengths, lambda n: _pieces(text, n, max_edits, max_shift))
    )
    return concat(variants.otherwise(array()), array_distinct(segments))


def candidate_pairs(
    texts: DataFrame,
    block_keys: Sequence[str],
    text_col: str,
    max_edits: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `(*block_keys, text_a, text_b)`, with `text_a < text_b`, for each signature two texts in a block share.

    Texts within `max_edits` always share a signature. If more than `tile_rows` long texts share a segment, such as a
    common prefix, their signatures are refined using the remaining text. Groups that are still oversized contain texts
    that really are a few edits apart, and are salted into tiles for the join.
    """
    keys = [*block_keys, "_signature"]
    resolved_dfs = []
    is_probe = explode(lit([False, True])).alias("_is_probe")
    pending = texts.select(
        *block_keys,
        text_col,
        is_probe,
        lit(0).alias("_signature"),
        col(text_col).alias("_rest"),
    )
    while True:
        signatures = pending.select(
            *block_keys, text_col, "_is_probe", inline(_refine_signatures(max_edits))
        )
        sizes = signatures.filter("NOT _is_probe").groupBy(*keys)
        sizes = sizes.agg(
            ceil(count("*") / tile_rows).alias("_tiles"), count("_rest").alias("_rests")
        )
        hot_keys = materialize(sizes.filter(col("_tiles") > 1))
        with_sizes = join_dimension(signatures, hot_keys, keys).fillna(
            {"_tiles": 1, "_rests": 0}
        )
        resolved_dfs.append(with_sizes.filter(col("_rests") == 0))
        if hot_keys.filter(col("_rests") > 0).isEmpty():
            break
        pending = materialize(with_sizes.filter(col("_rests") > 0))

    signatures = union_all(resolved_dfs)
    indexed = signatures.filter("NOT _is_probe").withColumn(
        "_tile", pmod(xxhash64(text_col), "_tiles")
    )
    probes = signatures.filter("_is_probe").withColumn(
        "_tile", explode(sequence(lit(0), col("_tiles") - 1))
    )
    sides = [
        df.select(*keys, "_tile", col(text_col).alias(name))
        for df, name in ((indexed, "text_a"), (probes, "text_b"))
    ]
    return (
        sides[0]
        .join(sides[1], [*keys, "_tile"])
        .filter("text_a < text_b")
        .select(*block_keys, "text_a", "text_b")
    )


def similar_texts(
    texts: DataFrame,
    block_keys: Sequence[str],
    text_col: str,
    max_edits: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `(*block_keys, text_a, text_b, distance)` for distinct texts in a block at most `max_edits` apart.

    `texts` must have one row per block and text. Only pairs from `candidate_pairs` are compared.
    """
    multi_text_blocks = (
        texts.groupBy(*block_keys).count().filter(col("count") > 1).drop("count")
    )
    texts = skew_join(
        texts.select(*block_keys, text_col), multi_text_blocks, block_keys, "left_semi"
    )
    return (
        candidate_pairs(texts, block_keys, text_col, max_edits, tile_rows)
        .withColumn("distance", levenshtein("text_a", "text_b", max_edits))
        .filter(col("distance") >= 0)
        .distinct()
    )


def similar_pairs(
    df: DataFrame,
    id_col: str,
    block_keys: Sequence[str],
    text_col: str,
    max_edits: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `(a, b, distance)` once for each pair of rows in a block whose texts are at most `max_edits` apart.

    `a` and `b` are structs of the rows' other columns. Distinct texts are matched first, so only rows with matching
    texts are paired. Rows with a frequent text are salted into tiles of about `tile_rows` rows, and the probe side is
    replicated for each tile, which distributes that text's pairs across the cluster.
    """
    text_keys = [*block_keys, text_col]
    df = materialize(
        df.select(
            *text_keys,
            struct(*[c for c in df.columns if c not in text_keys]).alias("row"),
        )
    )
    distinct_texts = df.groupBy(*text_keys).agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    exact_matches = distinct_texts.select(
        *block_keys,
        col(text_col).alias("text_a"),
        col(text_col).alias("text_b"),
        lit(0).alias("distance"),
    )
    matches = exact_matches.unionByName(
        similar_texts(distinct_texts, block_keys, text_col, max_edits, tile_rows)
    )

    tile_counts = distinct_texts.withColumnRenamed(text_col, "text_b")
    tiled_matches = skew_join(
        matches, tile_counts, [*block_keys, "text_b"], "inner"
    ).select(
        *block_keys,
        "text_a",
        "text_b",
        "distance",
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
    )
    left = df.withColumnsRenamed({text_col: "text_a", "row": "a"})
    right = skew_join(
        df.withColumnsRenamed({text_col: "text_b", "row": "b"}),
        tile_counts,
        [*block_keys, "text_b"],
        "inner",
    )
    right = right.withColumn("tile", pmod(xxhash64(f"b.{id_col}"), "tiles"))

    probes = skew_join(left, tiled_matches, [*block_keys, "text_a"], "inner")
    join_keys = [*block_keys, "text_b", "tile"]
    # Without this repartition, a broadcast join would generate all of a text's pairs in the task that read it.
    return (
        probes.repartition(shuffle_partitions(probes), *join_keys)
        .join(right, join_keys)
        .filter((col("distance") > 0) | (col(f"a.{id_col}") < col(f"b.{id_col}")))
        .select("a", "b", "distance")
    )
