"""Test the generic operators against brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, greatest, least, lit

from carelens.operators import graph, joins
from carelens.operators.asof import asof_join_max
from carelens.operators.checks import (
    KeyViolationError,
    find_duplicate_keys,
    require_primary_key,
)
from carelens.operators.numbering import number_rows
from carelens.operators.rows import latest_per_key, update_where
from carelens.operators.similarity import SHORT_TEXT_LENGTH, similar_pairs
from tests.support import make_df, rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def nulls_last(row: tuple) -> list:
    return [(value is None, value) for value in row]


def test_number_rows_matches_global_sort_when_key_spans_range_partitions(spark):
    choice = random.Random(0).choice
    values = [
        (choice([1, 5, 5, 5, 5, 9, None]), choice(["a", "b", "b", "b", None]), serial)
        for serial in range(600)
    ]
    with settings(spark, NO_COALESCE_CONF):
        df = make_df(spark, values, "day int, who string, serial int")
        numbered_df = number_rows(
            df, ["day", "who"], "number", dense_rank="rank", tie_break=["serial"]
        )
    sorted_keys = sorted({value[:2] for value in values}, key=nulls_last)
    ordered = enumerate(sorted(values, key=nulls_last), start=1)
    assert set(rows(numbered_df)) == {
        (*value, number, sorted_keys.index(value[:2]) + 1) for number, value in ordered
    }


@pytest.mark.parametrize("batch_rows", ["1", "7", "10000"])
def test_dense_ranking_does_not_run_separate_query_for_totals(
    spark, monkeypatch, batch_rows
):
    choice = random.Random(2).choice
    values = [
        (
            choice([1, 5, 5, 5, None]),
            choice(["a", "", None]),
            choice([None, *range(20)]),
        )
        for _ in range(300)
    ]
    df = make_df(spark, values, "day int, who string, serial int")
    arrow_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    with settings(
        spark, NO_COALESCE_CONF | arrow_batch_conf
    ), monkeypatch.context() as patch:
        patch.setattr(
            type(df),
            "collect",
            lambda _: pytest.fail("The totals took a query of their own."),
        )
        numbered_df = number_rows(
            df,
            ["day", "who"],
            "number",
            dense_rank="rank",
            tie_break=["serial"],
            distinct=True,
        )
    sorted_keys = sorted({value[:2] for value in values}, key=nulls_last)
    ordered = enumerate(sorted(set(values), key=nulls_last), start=1)
    expected = [
        (number, sorted_keys.index(value[:2]) + 1, *value) for number, value in ordered
    ]
    assert rows(numbered_df, "number", "rank", *df.columns) == expected


def test_number_rows_handles_empty_input(spark):
    assert (
        rows(
            number_rows(make_df(spark, [], "x int"), ["x"], "number", dense_rank="rank")
        )
        == []
    )


def test_asof_join_max_matches_correlated_subquery_semantics(spark):
    choice = random.Random(1).choice
    times = [None] + [
        datetime(2018, 1, 1) + timedelta(hours=hours) for hours in range(0, 200, 8)
    ]
    history = [
        (choice([1, 1, 2, None]), choice(times), choice([None, *range(500)]))
        for _ in range(80)
    ]
    probes = [(row_id, choice([1, 2, 3, None]), choice(times)) for row_id in range(150)]

    def get_max_before(key, time):
        prior_values = [
            v
            for k, t, v in history
            if None not in (key, time, t, v) and k == key and t < time
        ]
        return max(prior_values, default=None)

    joined_df = asof_join_max(
        make_df(spark, probes, "id int, k int, t timestamp_ntz"),
        make_df(spark, history, "k int, t timestamp_ntz, v int"),
        key="k",
        time="t",
        value="v",
    )
    assert rows(joined_df, "id", "v") == [
        (row_id, get_max_before(key, time)) for row_id, key, time in probes
    ]


@pytest.fixture(scope="module")
def parents() -> dict:
    """Map nodes to parents: a 40-node chain, an 8-node cycle with a tail, a self-loop, an orphan and random links."""
    parent_by_node = {node: node - 1 or None for node in range(1, 41)}
    parent_by_node |= {100 + step: 100 + (step + 1) % 8 for step in range(8)}
    parent_by_node |= {110: 100, 111: 110, 120: 120, 130: 999, 131: 130}
    choice = random.Random(2).choice
    return parent_by_node | {
        node: choice([None, 998, *range(200, 260)]) for node in range(200, 260)
    }


def get_ancestor_chain(parents: dict, node: int) -> list[int]:
    chain = [node]
    while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
        chain.append(parents[chain[-1]])
    return chain


def test_ancestor_paths(spark, parents):
    paths_df = graph.ancestor_paths(
        make_df(spark, list(parents.items()), "node int, parent int")
    )
    assert rows(paths_df) == sorted(
        (node, ancestor, depth)
        for node in parents
        for depth, ancestor in enumerate(get_ancestor_chain(parents, node))
    )


def test_chain_roots(spark, parents):
    def get_expected_row(node):
        chain = get_ancestor_chain(parents, node)
        next_parent = parents[chain[-1]]
        return (
            (node, None, None, None)
            if next_parent in chain
            else (node, chain[-1], len(chain) - 1, next_parent is not None)
        )

    roots_df = graph.chain_roots(
        make_df(spark, list(parents.items()), "node int, parent int")
    )
    assert rows(roots_df) == [get_expected_row(node) for node in sorted(parents)]


@pytest.mark.parametrize("task_edges", [0, 100])
def test_connected_components_on_chain_star_and_random_graph(spark, task_edges):
    randrange = random.Random(3).randrange
    edges = [(node, node + 1) for node in range(150)] + [
        (200, leaf) for leaf in range(200, 300)
    ]
    edges += [(randrange(300, 500), randrange(300, 500)) for _ in range(110)]
    expected_components = {node: frozenset([node]) for node in range(500)}
    for a, b in edges:
        merged = expected_components[a] | expected_components[b]
        expected_components |= dict.fromkeys(merged, merged)

    components_df = graph.connected_components(
        spark.range(500), make_df(spark, edges, "a bigint, b bigint"), "id", task_edges
    )
    actual_components = defaultdict(list)
    for node, component in rows(components_df):
        actual_components[component].append(node)
    assert sorted(actual_components.values()) == sorted(
        map(sorted, set(expected_components.values()))
    )


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        current = [row]
        for column, right_char in enumerate(right):
            current.append(
                min(
                    previous[column] + (left_char != right_char),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def test_similar_pairs_matches_brute_force_for_short_and_long_strings(spark):
    rng = random.Random(4)

    def misspell(word: str) -> str:
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(word) + 1)
            word = (
                word[:position]
                + rng.choice(["", "a", "é"])
                + word[position + rng.randrange(2) :]
            )
        return word

    lengths = [
        1,
        3,
        6,
        SHORT_TEXT_LENGTH - 1,
        SHORT_TEXT_LENGTH,
        SHORT_TEXT_LENGTH + 1,
        SHORT_TEXT_LENGTH + 2,
        45,
    ]
    words = ["".join(rng.choices("abcdé", k=length)) for length in lengths]
    input_rows = [
        (row_id, rng.randrange(2), misspell(rng.choice(words))) for row_id in range(260)
    ]
    pair_distances = [
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(input_rows, 2)
        if a[1] == b[1]
    ]

    pairs_df = similar_pairs(
        make_df(spark, input_rows, "id int, block int, name string"),
        "id",
        ["block"],
        "name",
        2,
        tile_rows=2,
    )
    actual_df = pairs_df.select(
        least("a.id", "b.id"), greatest("a.id", "b.id"), "distance"
    )
    assert rows(actual_df) == [pair for pair in pair_distances if pair[2] <= 2]


def test_latest_per_key_returns_whole_rows_and_ranks_null_lowest(spark):
    df = make_df(
        spark,
        [(1, None, "a"), (1, 2, None), (1, 1, "b"), (None, None, "c")],
        "k int, at int, v string",
    )
    assert rows(latest_per_key(df, ["k"], ["at"])) == [(None, None, "c"), (1, 2, None)]


def test_update_where_can_set_null_and_preserves_unmatched_rows(spark):
    df = make_df(spark, [(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    assert rows(update_where(df, col("k") == 1, {"v": lit(None)})) == [
        (None, "c"),
        (1, None),
        (2, "b"),
    ]


def test_null_keys_match_only_in_null_safe_joins(spark):
    left_df = make_df(spark, [(1,), (None,), (3,)], "k int")
    right_df = make_df(spark, [(1,), (1,), (None,)], "k int")
    assert rows(joins.mark_matches(left_df, right_df, ["k"], "found")) == [
        (None, False),
        (1, True),
        (3, False),
    ]
    assert rows(
        joins.skew_join(left_df, right_df, "k", "left_semi", null_safe=True)
    ) == [(None,), (1,)]


def test_find_duplicate_keys_ignores_keys_containing_null(spark):
    df = make_df(
        spark, [(1, "a"), (1, "a"), (1, None), (1, None), (2, "a")], "k int, f string"
    )
    assert rows(find_duplicate_keys(df, ["k", "f"])) == [(1, "a", 2)]


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_require_primary_key_rejects_duplicate_and_null_keys(spark, keys):
    with pytest.raises(KeyViolationError):
        require_primary_key(make_df(spark, [(key,) for key in keys], "k int"), "k")
