import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from carelens.llm.arrays import mix64
from carelens.llm.near_dedup import (
    SimilarityConfig,
    classify_near_duplicates,
    drop_near_duplicates,
)
from carelens.llm.packets import ShardingConfig
from carelens.llm.weighted_minhash import WeightedSampler, band_keys
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TINY_SHARDS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)
from tests.support import make_df, read_rows, rows


def cluster_by_brute_force(texts: list[str | None]) -> list[int]:
    words_per_doc = [re.findall(r"[^\W_]+", (text or "").lower()) for text in texts]
    shingle_counts = [
        Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )
        for words in words_per_doc
    ]
    doc_freqs = Counter(shingle for counts in shingle_counts for shingle in counts)
    idf = {
        shingle: math.sqrt(1 + math.log((1 + len(texts)) / (1 + doc_freq)))
        for shingle, doc_freq in doc_freqs.items()
    }
    vectors = [
        {shingle: count * idf[shingle] for shingle, count in counts.items()}
        for counts in shingle_counts
    ]
    totals, cluster_ids = [sum(vector.values()) for vector in vectors], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = sum(
            min(vectors[a][shingle], vectors[b][shingle])
            for shingle in vectors[a].keys() & vectors[b].keys()
        )
        if (
            (texts[a] or "") == (texts[b] or "")
            or overlap
            and overlap >= 0.8 * (totals[a] + totals[b] - overlap)
        ):
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def make_near_duplicate_corpus() -> list[str | None]:
    """Generate incrementally edited variants near the similarity threshold, plus short, empty and repetitive texts."""
    rng = random.Random(3)
    variants = [generate_text(0, 150).split()]
    for seed in range(120):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"edit{seed}"
        variants.append(words)
    edge_cases = [
        None,
        "",
        "?!",
        "...",
        "Two words",
        "two, WORDS!",
        "two words more",
        "la " * 100,
        "la " * 110,
        "la " * 300,
    ]
    texts = [
        *map(" ".join, variants),
        *edge_cases,
        *(generate_text(seed, 40) for seed in range(1, 20)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "sharding"),
    [
        (SimilarityConfig(), ShardingConfig()),
        (SimilarityConfig(block_documents=12, task_links=10), TINY_SHARDS),
    ],
    ids=["whole", "cut"],
)
def test_near_duplicate_clusters_match_brute_force(spark, similarity, sharding):
    texts = make_near_duplicate_corpus()
    actual = collect_sorted_by_id(
        classify_near_duplicates(make_documents(spark, texts), similarity, sharding),
        "class_id",
    )
    assert actual == cluster_by_brute_force(texts)
    assert 30 < len(set(actual)) < 100


def test_sample_clusters_match_brute_force(spark, extracts):
    texts = [row["text"] for row in read_rows(extracts / "sf0.001", "documents")]
    assert collect_sorted_by_id(
        classify_near_duplicates(make_documents(spark, texts)), "class_id"
    ) == cluster_by_brute_force(texts)


def test_keeps_exactly_one_row_per_cluster(spark):
    first, second, third = (generate_text(seed, 200) for seed in range(3))
    docs = [
        (None, first),
        (7, first + " more"),
        (9, first),
        (5, second),
        (5, second),
        (5, third),
        (None, "alone"),
    ]
    deduplicated_df = drop_near_duplicates(make_df(spark, docs, DOCUMENTS_SCHEMA))
    assert (
        set(rows(deduplicated_df))
        == {(None, "alone"), (5, second), (5, third), (7, first + " more")}
        and deduplicated_df.count() == 4
    )


@pytest.mark.parametrize("features", [3, 700])
def test_minhash_match_rate_approximates_weighted_jaccard_similarity(features):
    rng = np.random.default_rng(features)
    sampler = WeightedSampler(4000)
    weights_a = rng.uniform(0.2, 9, features).astype(np.float32)
    weights_b = weights_a * rng.uniform(0.4, 1.6, features).astype(np.float32)
    hashes = mix64(np.arange(features))
    match_rate = np.mean(
        sampler.sample(hashes, weights_a)
        == sampler.sample(hashes[::-1], weights_b[::-1])
    )
    assert match_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.025,
    )


def test_samples_within_lsh_band_are_independent():
    sampler = WeightedSampler(120)
    weights = np.full(90, 3, np.float32)
    shared_bands = []
    for pair in range(200):
        hashes = mix64(np.arange(100) + 100 * pair)
        keys = band_keys(
            np.stack(
                [
                    sampler.sample(hashes[:90], weights),
                    sampler.sample(hashes[10:], weights),
                ]
            ),
            24,
        )
        shared_bands.append(np.sum(keys[0] == keys[1]))
    assert min(shared_bands) > 0 and np.mean(shared_bands) == pytest.approx(
        24 * 0.8**5, rel=0.06
    )
