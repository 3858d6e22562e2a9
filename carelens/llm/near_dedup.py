"""Near-duplicate clustering with weighted MinHash and locality-sensitive hashing (LSH).

Documents whose signatures match in a band share a bucket. The member with the lowest `rarity` is the bucket's hub, and
buckets with the same hub form a *star*. Each task compares the members of a star by exact weighted Jaccard similarity
and returns only a spanning forest, so candidate pairs are never materialized as rows. Large stars are split into
blocks, with the hub replicated to each. Only members left outside the hub's connected component are then compared
across blocks, so large groups of duplicates take linear work while every candidate pair is still covered.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from carelens.llm.arrays import (
    binary_array,
    expand_ranges,
    flatten_bytes,
    group_ids,
    lengths_to_offsets,
)
from carelens.llm.corpus import KeyedDocuments, unpack_row
from carelens.llm.packets import ShardingConfig
from carelens.llm.shingles import ShingleVectors, WeightingConfig, map_vectors
from carelens.llm.weighted_minhash import WeightedSampler, band_keys
from carelens.operators.graph import connected_components
from carelens.operators.joins import skew_join
from carelens.sources.storage import materialize, staged

_SKETCH_SCHEMA = (
    "row_key bigint, total double, shared double, rarity double, size bigint, "
    "shingles binary, weights binary, bands array<bigint>"
)
# Allow for float32 rounding in the weights, so that a similarity exactly at the threshold still matches.
_FLOAT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """When two documents are near duplicates, and how they are looked for.

    With 24 bands of 5 samples, a pair at 0.8 shares no band once in 14,000 times, and one at 0.9 once in two billion.
    A task compares about `block_documents` documents or `block_shingles` shingles, whichever is less, and joins
    at most `task_links` links into classes.
    """

    threshold: float = 0.8
    weighting: WeightingConfig = WeightingConfig()
    bands: int = 24
    band_samples: int = 5
    block_documents: int = 512
    block_shingles: int = 1 << 20
    task_links: int = 500_000

    @property
    def overlap_share(self) -> float:
        """Minimum overlap needed to reach the threshold, as a fraction of two documents' combined weight."""
        return self.threshold / (1 + self.threshold) * (1 - _FLOAT_TOLERANCE)


def classify_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Add `class_id`, `class_size` and `is_duplicate`, where a class is a connected component of similar documents.

    `class_id` is the smallest `doc_id` in the class, and all other members are duplicates. Null ids sort last, and ties
    are broken by a hash of the text. Duplicate rows count as one member and get the same result. Identical texts always
    share a class, with null treated as empty; texts with no words match only identical texts. Long texts are shingled
    without truncation. Empty input returns an empty result.
    """
    keyed_docs = KeyedDocuments.of(docs)
    return unpack_row(
        keyed_docs.joined(
            _find_duplicate_classes(keyed_docs.texts, similarity, sharding)
        ),
        class_id=coalesce("class_id", col("row.doc_id").cast("bigint")),
        class_size=coalesce("class_size", lit(1)),
        is_duplicate=coalesce("is_duplicate", lit(False)),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Keep exactly one unmodified row per `classify_near_duplicates` class, even if that row is repeated."""
    keyed_docs = KeyedDocuments.of(docs)
    duplicates = (
        _find_duplicate_classes(keyed_docs.texts, similarity, sharding)
        .filter("is_duplicate")
        .select("row_key")
    )
    return unpack_row(keyed_docs.distinct.join(duplicates, "row_key", "left_anti"))


@staged
def _find_duplicate_classes(
    texts: DataFrame, similarity: SimilarityConfig, sharding: ShardingConfig
) -> DataFrame:
    """Return `row_key`, `class_id`, `class_size` and `is_duplicate` for classes with at least two members."""
    sketches = map_vectors(
        texts,
        lambda vectors: _build_sketches(vectors, similarity),
        _SKETCH_SCHEMA,
        similarity.threshold * (1 - _FLOAT_TOLERANCE),
        similarity.weighting,
        sharding,
    )
    exact_groups = _find_exact_duplicates(texts)
    canonical_keys = exact_groups.filter(col("row_key") == col("original")).select(
        "row_key"
    )
    stars = _build_stars(
        sketches.join(canonical_keys, "row_key", "left_semi"), similarity
    )

    members = stars.withColumns(
        {"component": col("row_key"), "is_probe": lit(True), "is_target": lit(True)}
    )
    edges = _link_tiles(members, sketches, ["hub", "block"], similarity)
    labelled = materialize(
        connected_components(
            exact_groups, edges, "original", similarity.task_links
        ).drop("original")
    )
    cross_block_edges = _link_across_blocks(stars, labelled, sketches, similarity)
    if cross_block_edges is not None:
        subcomponents = labelled.withColumnRenamed("component", "part")
        labelled = materialize(
            connected_components(
                subcomponents, cross_block_edges, "part", similarity.task_links
            )
        )

    sort_key = struct(isnull("doc_id"), "doc_id", "row_key")
    classes = labelled.groupBy("component").agg(
        F.min(sort_key).alias("first"), count("*").alias("class_size")
    )
    return skew_join(
        labelled, classes.filter(col("class_size") > 1), "component", "inner"
    ).select(
        "row_key",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("row_key") != col("first.row_key")).alias("is_duplicate"),
    )


def _build_sketches(
    vectors: ShingleVectors, similarity: SimilarityConfig
) -> pa.RecordBatch:
    num_samples = similarity.bands * similarity.band_samples
    offsets = vectors.offsets
    sampler = WeightedSampler(num_samples)
    signatures = np.empty((len(vectors.row_keys), num_samples), np.uint64)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        signatures[row] = sampler.sample(
            vectors.shingles[start:end], vectors.weights[start:end]
        )
    bucket_keys = band_keys(signatures, similarity.bands)
    return pa.record_batch(
        {
            "row_key": vectors.row_keys,
            "total": vectors.totals,
            "shared": np.add.reduceat(vectors.weights, offsets[:-1], dtype=np.float64),
            "rarity": vectors.totals / vectors.sizes,
            "size": np.diff(offsets),
            "shingles": binary_array(
                vectors.shingles, offsets * vectors.shingles.itemsize
            ),
            "weights": binary_array(
                vectors.weights, offsets * vectors.weights.itemsize
            ),
            "bands": pa.ListArray.from_arrays(
                np.arange(len(bucket_keys) + 1, dtype=np.int32) * similarity.bands,
                bucket_keys.ravel(),
            ),
        }
    )


@staged
def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return `row_key`, `doc_id` and `original`, the smallest row key with identical text."""
    digests = materialize(
        texts.select("row_key", "doc_id", unhex(sha2("text", 256)).alias("digest"))
    )
    canonical_keys = digests.groupBy("digest").agg(F.min("row_key").alias("original"))
    return skew_join(digests, canonical_keys, "digest", "inner").drop("digest")


def _required_block_count(similarity: SimilarityConfig) -> Column:
    return ceil(
        greatest(
            count("*") / similarity.block_documents,
            F.sum("size") / similarity.block_shingles,
        )
    )


def _hash_bucket(num_buckets_col: str) -> Column:
    return pmod(xxhash64("row_key"), num_buckets_col)


def _all_buckets(num_buckets_col: str) -> Column:
    return sequence(lit(0), col(num_buckets_col) - 1)


@staged
def _build_stars(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per star and member, with its assigned `block`. The hub is replicated to every block."""
    banded = sketches.select(
        "row_key", "rarity", "total", "shared", "size", explode("bands").alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min(struct("rarity", "row_key"))["row_key"].alias("hub"),
        count("*").alias("members"),
    )
    hubs = buckets.filter(col("members") > 1).select("bucket", "hub")
    members = materialize(
        skew_join(banded, hubs, "bucket", "inner").drop("bucket", "rarity").distinct()
    )
    star_stats = members.groupBy("hub").agg(
        _required_block_count(similarity).alias("blocks"),
        F.min("total").alias("lightest"),
    )

    # Prune members whose shared weight cannot reach the threshold even against the star's lowest-weight member.
    can_match = col("shared") >= similarity.overlap_share * (
        col("total") + col("lightest")
    )
    blocks = when(col("row_key") == col("hub"), _all_buckets("blocks")).otherwise(
        array(_hash_bucket("blocks"))
    )
    candidates = skew_join(members, star_stats, "hub", "inner").filter(can_match)
    return candidates.select(
        "hub", "row_key", "size", "blocks", explode(blocks).alias("block")
    )


def _link_across_blocks(
    stars: DataFrame,
    labelled: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame | None:
    """Return edges from members outside their hub's component to all blocks of the star; None if no star is split."""
    split_stars = stars.filter(col("blocks") > 1)
    if split_stars.isEmpty():
        return None
    components = labelled.select("row_key", "component")
    members = split_stars.join(components, "row_key")
    members = materialize(
        skew_join(members, components.toDF("hub", "hub_component"), "hub", "inner")
    )
    is_unmatched = col("component") != col("hub_component")
    group_counts = (
        members.filter(is_unmatched)
        .groupBy("hub")
        .agg(_required_block_count(similarity).alias("parties"))
    )
    members = skew_join(members, group_counts, "hub", "inner")

    unmatched = members.filter(is_unmatched).withColumn(
        "party", _hash_bucket("parties")
    )
    probes = unmatched.withColumn("block", explode(_all_buckets("blocks"))).withColumn(
        "is_probe", lit(True)
    )
    targets = members.withColumn("party", explode(_all_buckets("parties"))).withColumn(
        "is_probe", lit(False)
    )
    tiles = probes.unionByName(targets).withColumn("is_target", ~col("is_probe"))
    return _link_tiles(tiles, sketches, ["hub", "party", "block"], similarity)


def _link_tiles(
    members: DataFrame,
    sketches: DataFrame,
    tile_cols: list[str],
    similarity: SimilarityConfig,
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity.overlap_share)

    roles = members.select(*tile_cols, "row_key", "component", "is_probe", "is_target")
    with_sketches = skew_join(roles, sketches.drop("size", "bands"), "row_key", "inner")
    return with_sketches.groupBy(*tile_cols).applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _find_spanning_edges(members: pa.Table, min_overlap_ratio: float) -> pa.Table:
    """Compare each probe with later targets in other components and return edges between matching components."""
    members = members.sort_by(
        [("is_probe", "descending"), ("rarity", "ascending"), ("row_key", "ascending")]
    )
    shingle_bytes, offsets = flatten_bytes(members["shingles"].combine_chunks())
    feature_ids, num_features = group_ids(shingle_bytes.view(np.uint64))
    weights = flatten_bytes(members["weights"].combine_chunks())[0].view(np.float32)
    starts = offsets[:-1] // 8
    sizes = np.diff(offsets) // 8
    totals, shared, is_target = (
        members[name].to_numpy() for name in ("total", "shared", "is_target")
    )
    components = members["component"].to_numpy().copy()
    probe_weights = np.zeros(num_features, np.float32)
    edges = []

    for probe in np.flatnonzero(members["is_probe"].to_numpy()):
        min_overlap = min_overlap_ratio * (totals[probe] + totals)
        is_candidate = (
            is_target
            & (components != components[probe])
            & (np.minimum(shared[probe], shared) >= min_overlap)
        )
        targets = probe + np.flatnonzero(is_candidate[probe:])
        if not len(targets):
            continue
        probe_idx = slice(starts[probe], starts[probe] + sizes[probe])
        target_idx = expand_ranges(starts[targets], sizes[targets])
        probe_weights[feature_ids[probe_idx]] = weights[probe_idx]
        min_weights = np.minimum(
            probe_weights[feature_ids[target_idx]], weights[target_idx]
        )
        probe_weights[feature_ids[probe_idx]] = 0
        overlaps = np.add.reduceat(
            min_weights, lengths_to_offsets(sizes[targets])[:-1], dtype=np.float64
        )

        matched_components = np.unique(
            components[targets[overlaps >= min_overlap[targets]]]
        )
        edges += [(components[probe], component) for component in matched_components]
        components[np.isin(components, matched_components)] = components[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})
