"""Tests for spelling groups, checked against an all-pairs comparison. All words and misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelens.llm.frequency_trie import (
    FrequencyTrie,
    EncodedWords,
    balance_letter_groups,
    find_overlapping_ranges,
)
from carelens.llm.spelling import (
    GroupingConfig,
    _plan_trie,
    group_variants,
    word_occurrences,
)
from tests.llm.support import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA, make_documents
from tests.support import make_df, rows


def one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def by_all_pairs(words) -> dict[str, set[str]]:
    return {
        word: {other for other in words if one_edit_apart(word, other)}
        for word in words
    }


def by_all_edits(words) -> dict[str, set[str]]:
    letters = ["", *set("".join(words))]
    return {
        word: {
            edited
            for pos in range(len(word) + 1)
            for letter in letters
            for edited in (
                word[:pos] + letter + word[pos:],
                word[:pos] + letter + word[pos + 1 :],
            )
            if edited in words and edited != word
        }
        for word in words
    }


def expected_groups(
    counts: Counter, config: GroupingConfig, find_neighbours=by_all_pairs
) -> list[tuple]:
    freqs = {
        word: count for word, count in counts.items() if len(word) >= config.min_length
    }
    freqs = {word: count for word, count in freqs.items() if count >= config.min_count}
    neighbours = find_neighbours(freqs)
    top_neighbour = {
        word: min(
            neighbours[word], key=lambda other: (-freqs[other], other), default=None
        )
        for word in freqs
    }
    parents = {
        word: parent
        for word, parent in top_neighbour.items()
        if freqs.get(parent, 0) >= config.min_ratio * freqs[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            freqs[w],
            len(neighbours[w]),
            freqs.get(parents.get(w)),
        )
        for w in freqs
    )


def occurrences(spark, counts: Counter):
    return make_df(spark, [(word,) for word in counts.elements()], "word string")


@settings(deadline=None, max_examples=150)
@given(
    st.sets(
        st.text("abcé😀", max_size=5) | st.text("ab", min_size=7, max_size=10),
        min_size=1,
        max_size=80,
    )
)
def test_trie_finds_each_near_pair_once_in_each_direction(words):
    words = sorted(words)
    encoded_words = EncodedWords(
        pa.array(words), balance_letter_groups(pa.array(words[::3])) % 3
    )
    pair_counts = Counter()
    for left_ids, right_ids, same_leaf in FrequencyTrie(encoded_words).near_pairs(
        encoded_words
    ):
        pair_counts.update(zip(left_ids, right_ids))
        pair_counts.update([] if same_leaf else zip(right_ids, left_ids))
    neighbours = by_all_pairs(words)
    assert pair_counts == Counter(
        (words.index(word), words.index(other))
        for word in words
        for other in neighbours[word]
    )


@pytest.mark.parametrize("range_words", [15, 1 << 15])
def test_groups_match_all_pairs_regardless_of_trie_partitioning(spark, range_words):
    rng = random.Random(range_words)
    words = {"".join(rng.choices("abcdé😀", k=rng.randint(0, 5))) for _ in range(900)}
    words |= {"".join(letters) for letters in permutations("abcdé")}
    counts = Counter(
        {word: rng.choice([1, 2, 2, 3, 10, 10, 50]) for word in sorted(words)}
    )
    config = GroupingConfig(min_length=2, min_count=2, range_words=range_words)
    assert rows(group_variants(occurrences(spark, counts), config)) == expected_groups(
        counts, config
    )


def test_resolves_long_chains_to_root_and_breaks_ties_lexicographically(spark):
    counts = Counter(
        {"w" * (10 - step): 2**step for step in range(8)}
        | {"tie": 1, "toe": 2, "tée": 2, "the": 2}
    )
    config = GroupingConfig(min_length=3, min_count=1, min_ratio=2)
    actual = rows(group_variants(occurrences(spark, counts), config))
    assert actual == expected_groups(counts, config)
    assert {("tie", "the", "the", 1, 3, 2), ("w" * 10, "w" * 9, "www", 1, 1, 2)} <= set(
        actual
    )


def test_oversized_leaf_spans_multiple_ranges(spark):
    anagrams = ["".join(letters) for letters in permutations("abcdefg")]
    letter_groups, boundaries = _plan_trie(
        occurrences(spark, Counter(anagrams)),
        len(anagrams),
        GroupingConfig(range_words=100),
    )
    path = EncodedWords(pa.array(anagrams[:1]), letter_groups).paths()
    assert np.array_equal(find_overlapping_ranges(boundaries, path, path), [[0], [51]])


def test_very_long_words_are_compared_without_truncation(spark):
    stem = "ab" * 150_000
    counts = Counter({stem + stem: 5, stem + "c" + stem: 1, stem + "dd" + stem: 1})
    actual = rows(
        group_variants(occurrences(spark, counts), GroupingConfig(min_count=1)),
        "n",
        "n_near",
        "form_n",
    )
    assert actual == [(1, 0, None), (1, 1, 5), (5, 1, None)]


def test_tokenizes_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs_df = make_documents(spark, ["ÉTÉ d'AVRIL, x2y œuf×", None, ""])
    assert sorted(word for (word,) in rows(word_occurrences(docs_df), "word")) == [
        "avril",
        "d",
        "uf×",
        "x",
        "y",
        "ÉtÉ",
    ]
    assert rows(word_occurrences(docs_df, min_length=4)) == [(0, "avril")]


def test_counts_all_edge_case_rows_and_handles_empty_input(spark):
    counts = Counter(
        word for row in EDGE_CASE_ROWS for word in re.findall("[a-zéñ]+", row[1] or "")
    )
    words = word_occurrences(
        make_df(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA)
    ).withColumnRenamed("doc_id", "n")
    words = words.union(make_df(spark, [(1, None)] * 9, "n bigint, word string"))
    assert rows(group_variants(words)) == expected_groups(
        counts, GroupingConfig(), by_all_edits
    )
    assert (
        rows(group_variants(word_occurrences(make_df(spark, [], EDGE_CASE_SCHEMA))))
        == []
    )


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError):
        GroupingConfig(min_ratio=1)
