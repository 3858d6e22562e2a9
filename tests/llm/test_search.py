"""Tests for ranked search, checked against brute-force scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from carelens.llm.crosscheck import BENCHMARK_MATCHES_SQL
from carelens.llm.interval_search import POSITION_BITS, PostingLists, search_top_k
from carelens.llm.queries import benchmark_matches
from carelens.llm.search import (
    TERM,
    RankingConfig,
    build_index,
    build_incremental_index,
    rank_documents,
    search_index,
)
from carelens.sources.storage import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    EDGE_CASE_SCHEMA,
    SHARED_TEXT,
    assert_equals_corpus_sql,
    generate_text,
)
from tests.support import make_df, get_physical_plan, rows

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_terms(text: str | None) -> list[bytes]:
    return [term.encode().lower() for term in re.findall(TERM, text or "")]


def score_by_brute_force(
    docs: list[tuple], items: list[tuple], top_k: int = 10
) -> Counter:
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text, *_ in docs
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    total_terms = sum(tf.total() for _, tf in doc_terms)

    def score_document(tf: Counter, query_terms: set) -> int:
        length_norm = 10 + 90 * tf.total() * len(doc_terms) // total_terms
        idf_ratios = {
            term: (2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1)
            for term in query_terms
        }
        weights = {
            term: math.floor(1000 * math.log(ratio))
            for term, ratio in idf_ratios.items()
        }
        return sum(
            weight * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term, weight in weights.items()
        )

    expected = Counter()
    for item_id, text in items:
        query_terms = set(extract_terms(text))
        ranked = sorted(
            (-score_document(tf, query_terms), doc_id is None, doc_id)
            for doc_id, tf in doc_terms
        )[:top_k]
        expected.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked, 1)
            if neg_score
        )
    return expected


def make_posting_lists(impacts: np.ndarray) -> PostingLists:
    """Build posting lists from a term-document matrix whose rows are sorted by descending document frequency."""
    terms, positions = np.nonzero(impacts)
    return PostingLists(np.bincount(terms), positions, impacts[terms, positions])


def random_impacts(
    rng: np.random.Generator, num_docs: int, max_impact: int
) -> np.ndarray:
    term_probs = 0.9 * 0.7 ** np.arange(16)[:, None]
    impacts = rng.integers(1, max_impact + 1, (16, num_docs)) * (
        rng.random((16, num_docs)) < term_probs
    )
    impacts = impacts[impacts.any(axis=1)]
    return impacts[np.argsort(-np.count_nonzero(impacts, axis=1))]


def test_sparse_table_returns_max_of_every_range():
    impacts = random_impacts(np.random.default_rng(0), 70, 1000)
    postings = make_posting_lists(impacts)
    flat_impacts = impacts[impacts > 0]
    spans = zip(postings.offsets, postings.offsets[1:])
    ranges = np.array(
        [
            (a, b)
            for start, end in spans
            for a in range(start, end)
            for b in range(a + 1, end + 1)
        ]
    )
    assert (postings.peaks(*ranges.T) >> POSITION_BITS).tolist() == [
        flat_impacts[a:b].max() for a, b in ranges
    ]


@pytest.mark.parametrize("seed", range(30))
def test_interval_search_finds_top_k_with_ties_and_min_scores(seed):
    rng = np.random.default_rng(seed)
    impacts = random_impacts(rng, rng.integers(5, 600), rng.choice([1, 3, 1000]))
    top_k = rng.integers(1, 12)
    query_term_mask = rng.random((6, len(impacts))) < 0.4
    scores = query_term_mask @ impacts
    min_scores = np.maximum(scores.max(axis=1) * rng.integers(0, 3, 6) // 2, 1)
    hits, _ = search_top_k(
        make_posting_lists(impacts), *np.nonzero(query_term_mask), min_scores, top_k
    )
    assert list(zip(*hits)) == [
        (query, position, scores[query, position])
        for query in range(6)
        for position in np.argsort(-scores[query], kind="stable")[:top_k]
        if scores[query, position] >= min_scores[query]
    ]


@pytest.mark.parametrize("has_rare_term", [True, False])
def test_scores_few_documents_despite_many_duplicates(has_rare_term):
    impacts = np.full((4, 60_000), 100)
    impacts[3] = (
        np.where(np.arange(60_000) % 1000 == 7, 5000, 0) if has_rare_term else 100
    )
    hits, num_scored = search_top_k(
        make_posting_lists(impacts), np.zeros(4, int), np.arange(4), np.ones(1, int), 10
    )
    assert hits.places.tolist() == (
        list(range(7, 10_000, 1000)) if has_rare_term else list(range(10))
    )
    assert num_scored < 300


def test_materialized_multi_segment_index_is_reusable_across_searches(spark):
    rng = random.Random(1)
    docs = [
        (doc_id, generate_text(rng.randrange(150), rng.choice([3, 30])))
        for doc_id in rng.sample(range(999), 400)
    ]
    lazy_index_df = build_index(
        make_df(spark, docs, DOCUMENTS_SCHEMA), segment_bytes=1500
    )
    index_df = materialize(lazy_index_df)
    assert (
        "Exchange" not in get_physical_plan(lazy_index_df)
        and index_df.select("segment").distinct().count() > 24
    )
    for top_k, num_words in ((2, 4), (10, 25)):
        items = [
            (item_id, generate_text(100 + item_id, num_words).upper())
            for item_id in range(20)
        ]
        result_df = search_index(
            index_df,
            make_df(spark, items, ITEMS_SCHEMA),
            RankingConfig(top=top_k, block_queries=7),
        )
        assert Counter(rows(result_df)) == score_by_brute_force(docs, items, top_k)


def test_incremental_index_ranks_the_same_as_full_build(spark, tmp_path):
    docs = [(doc_id * 37 % 90, generate_text(doc_id % 50, 20)) for doc_id in range(90)]
    index_dir = str(tmp_path / "index")
    build_index(make_df(spark, [], DOCUMENTS_SCHEMA)).write.parquet(index_dir)
    for batch in (docs[:30], [], docs[30:]):
        increment_df = build_incremental_index(
            spark.read.parquet(index_dir),
            make_df(spark, batch, DOCUMENTS_SCHEMA),
            segment_bytes=1500,
        )
        increment_df.write.parquet(index_dir, "append")
    items = [(item_id, generate_text(item_id, 6)) for item_id in range(10)]
    result_df = search_index(
        spark.read.parquet(index_dir), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert Counter(rows(result_df)) == score_by_brute_force(docs, items)


def test_segment_positions_do_not_overflow(spark):
    docs_df = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "string(if(id = 69999, 7, id % 2)) AS text"
    )
    result_df = rank_documents(
        docs_df, make_df(spark, [(0, "0 7")], ITEMS_SCHEMA), RankingConfig(top=3)
    )
    assert rows(result_df, "rank", "doc_id") == [(1, 69_999), (2, 0), (3, 2)]


def test_handles_edge_case_documents_and_items(spark):
    docs = [*EDGE_CASE_ROWS, (6, "É_x\0K😀 é-X"), (7, "!?")]
    items = [(1, SHARED_TEXT)] * 2 + [
        (None, "É k😀"),
        (2, None),
        (3, ""),
        (4, "unheard"),
        (5, generate_text(9, 9000)),
    ]
    result_df = rank_documents(
        make_df(spark, docs, EDGE_CASE_SCHEMA),
        make_df(spark, items, f"{ITEMS_SCHEMA}, query int, score int"),
    )
    assert Counter(rows(result_df)) == score_by_brute_force(docs, items)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_corpus_or_queries_return_no_rows(spark, docs, items):
    assert (
        rows(
            rank_documents(
                make_df(spark, docs, DOCUMENTS_SCHEMA),
                make_df(spark, items, ITEMS_SCHEMA),
            )
        )
        == []
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result_df = benchmark_matches(spark, sample_dir)
    assert_equals_corpus_sql(
        result_df, sample_dir, "documents benchmark", BENCHMARK_MATCHES_SQL
    )
