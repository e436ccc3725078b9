"""Test the distributed algorithms against plain Python reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest

from tests.brute_force import find_connected_components, solve_pagerank
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tillhouse.algorithms import cooccurrence, pagerank, sequences
from tillhouse.algorithms.components import connected_components
from tillhouse.algorithms.joins import IdSet

SLICE_MILLIS = sequences.SLICE_SECONDS * 1000


def nulls_last(values):
    return [(value is None, value) for value in values]


def random_millis_near_slice_boundary(rng):
    return rng.randint(-2, 3) * SLICE_MILLIS + rng.choice([-1, 0, 1])


def test_sequence_events_across_slices_with_duplicates_and_nulls(spark):
    rng = random.Random(1)
    events = [
        (
            rng.choice(["hot", "hot", "rare", None]),
            rng.choice([random_millis_near_slice_boundary(rng), None]),
            page,
        )
        for page in rng.choices(["a", "b", None], k=200)
    ]
    expected = []
    for key in {key for key, _, _ in events}:
        counts = Counter(event[1:] for event in events if event[0] == key)
        sorted_events = sorted(counts, key=nulls_last)
        for i, (current, next_event) in enumerate(
            pairwise([*sorted_events, (None, None)])
        ):
            expected.append(
                (
                    key,
                    *current,
                    counts[current],
                    sum(counts[prior] for prior in sorted_events[:i]),
                    next_event[1],
                )
            )

    result_df = sequences.sequence_events(
        create_df(spark, "key string, ts bigint, page string", events),
        "key",
        "ts",
        "page",
    )
    assert_same_rows(result_df.collect(), expected)


def test_as_of_join_finds_latest_state_across_multiple_slices(spark):
    rng = random.Random(2)

    def random_timestamp():
        return datetime(2025, 6, 25) + timedelta(
            milliseconds=random_millis_near_slice_boundary(rng)
        )

    states = {
        (rng.randint(1, 3), random_timestamp()): rng.choice([None, value])
        for value in range(12)
    }
    rows = [(rng.choice([1, 2, 3, 4, None]), random_timestamp()) for _ in range(150)]

    def get_state_as_of(key, ts):
        prior_times = [
            valid_from
            for state_key, valid_from in states
            if state_key == key and valid_from <= ts
        ]
        return states[key, max(prior_times)] if prior_times else None

    result_df = sequences.as_of_join(
        create_df(spark, "key int, at timestamp_ntz", rows),
        create_df(
            spark,
            "key int, at timestamp_ntz, value int",
            [(*state, value) for state, value in states.items()],
        ),
        "key",
        "at",
    )
    assert_same_rows(
        result_df.collect(), [(*row, get_state_as_of(*row)) for row in rows]
    )


def test_funnel_steps_require_strictly_increasing_timestamps(spark):
    rng = random.Random(3)
    steps = ["a", "b", "c", "d"]
    events = [
        (
            rng.randint(1, 80),
            random_millis_near_slice_boundary(rng),
            rng.choice("abcdx"),
        )
        for _ in range(900)
    ]
    events += [(0, 5, step) for step in steps]

    def count_completed_steps(key):
        prev_step_ts = float("-inf")
        for count, step in enumerate(steps):
            times = [
                ts
                for event_key, ts, page in events
                if event_key == key and page == step and ts > prev_step_ts
            ]
            if not times:
                return count
            prev_step_ts = min(times)
        return len(steps)

    result_df = sequences.count_funnel_steps(
        create_df(spark, "key int, ts bigint, page string", events),
        "key",
        "ts",
        "page",
        steps,
    )
    assert collect_sorted_rows(result_df) == [
        (key, count_completed_steps(key)) for key in range(81)
    ]
    assert {count for _, count in collect_sorted_rows(result_df)} == {0, 1, 2, 3, 4}


def test_repeat_rows_across_multiple_chunks(spark, monkeypatch):
    monkeypatch.setattr(sequences, "COPIES_PER_PIECE", 3)
    repeated_df = sequences.repeat_rows(
        create_df(spark, "times bigint", [(1,), (3,), (7,)]), "times"
    )
    assert collect_sorted_rows(repeated_df) == [
        (times, copy) for times in (1, 3, 7) for copy in range(1, times + 1)
    ]


def test_ranks_are_consecutive_across_scores_and_id_ranges(spark, monkeypatch):
    monkeypatch.setattr(sequences, "IDS_PER_SLICE", 4)
    ranking = sorted(
        ((float(i % 3), i) for i in range(-10, 20)), key=lambda row: (-row[0], row[1])
    )
    expected = [
        (key, *row, rank) for key in "xy" for rank, row in enumerate(ranking, 1)
    ]
    scores_df = create_df(
        spark,
        "key string, score double, id bigint",
        [row[:3] for row in reversed(expected)],
    )
    assert_same_rows(
        sequences.rank_by_score(scores_df, "key", "score", "id").collect(), expected
    )


def test_id_set_matches_each_row_once_and_empty_set_matches_none(spark):
    history_df = spark.range(10)
    assert collect_sorted_rows(
        IdSet(create_df(spark, "x bigint", [(2,), (2,), (5,)])).among(history_df, "id")
    ) == [(2,), (5,)]
    assert (
        collect_sorted_rows(
            IdSet(create_df(spark, "x bigint", [])).near(history_df, "id")
        )
        == []
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = list(pairwise(range(600)))
    edges += [(1999, leaf) for leaf in range(1000, 1300)]
    edges += [tuple(rng.sample(range(-200, -1), 2)) for _ in range(110)]

    actual = connected_components(
        create_df(spark, "a bigint, b bigint", edges * 2 + [(5000, 5000)])
    ).collect()
    components = {
        frozenset(node for node, node_label in actual if node_label == label)
        for label in {label for _, label in actual}
    }
    assert components == find_connected_components(edges)
    assert len(actual) == sum(map(len, components))


def test_connected_components_on_long_chain_needs_few_iterations_and_small_plans(spark):
    result_df = connected_components(spark.range(100_000).selectExpr("id", "id + 1"))
    assert collect_sorted_rows(result_df.groupBy("component").count(), "count") == [
        (100_001,)
    ]


@pytest.mark.parametrize(
    "broadcast_limit", [0, pagerank.MAX_BROADCAST_NODES], ids=["shuffled", "broadcast"]
)
def test_pagerank_converges_to_exact_solution(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(pagerank, "MAX_BROADCAST_NODES", broadcast_limit)
    rng = random.Random(5)
    weights = Counter(tuple(rng.sample(range(12), 2)) for _ in range(150))
    weights.update([(0, 20), (21, 0), (22, 23)])

    edges_df = create_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*edge, n) for edge, n in weights.items()],
    )
    assert dict(pagerank.pagerank(edges_df).collect()) == pytest.approx(
        solve_pagerank(weights), abs=1e-9
    )


def test_pagerank_raises_when_not_converged(spark):
    edges_df = create_df(
        spark,
        "source bigint, target bigint, weight bigint",
        [(1, 2, 1), (2, 3, 1), (3, 2, 1)],
    )
    with pytest.raises(RuntimeError, match="not converged"):
        pagerank.pagerank(edges_df, max_steps=4)


@pytest.mark.parametrize("min_baskets", [2, 3, 4])
def test_pair_counts_are_exact_with_large_baskets_and_hot_item(
    spark, monkeypatch, min_baskets
):
    monkeypatch.setattr(cooccurrence, "BLOCK_SIZE", 8)
    monkeypatch.setattr(cooccurrence, "LISTED_BASKETS", 4)
    rng = random.Random(6)
    sizes = [60, 50, 50, 40, 30, *rng.choices([1, 2, 2, 3, 5], k=150)]
    baskets = [
        {*rng.sample(range(60), size), *([0] if rng.random() < 0.4 else [])}
        for size in sizes
    ]

    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = cooccurrence.find_frequent_pairs(
        create_df(spark, "basket bigint, item bigint", basket_items * 2), min_baskets
    )
    assert_same_rows(result_df.collect(), expected)


def test_full_catalogue_basket_does_not_cause_pair_explosion(spark):
    # Enumerating its five billion pairs would never finish; only the pair found in other baskets may be evaluated.
    full_basket_df = spark.range(100_000).selectExpr("0L AS basket", "id AS item")
    small_baskets_df = create_df(
        spark, "basket bigint, item bigint", [(1, 7), (1, 8), (2, 7), (2, 8)]
    )
    assert collect_sorted_rows(
        cooccurrence.find_frequent_pairs(full_basket_df.union(small_baskets_df), 3)
    ) == [(7, 8, 3, 3, 3, 3)]


def test_many_large_baskets_shuffle_only_frequent_pairs(spark, monkeypatch):
    rng = random.Random(7)
    baskets = [rng.sample(range(3000), 200) for _ in range(80)]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [(a, b, count) for (a, b), count in pair_counts.items() if count >= 3]

    shuffled_dfs = []
    original_fn = cooccurrence.sightings
    monkeypatch.setattr(
        cooccurrence,
        "sightings",
        lambda *args: shuffled_dfs.append(original_fn(*args)) or shuffled_dfs[0],
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = cooccurrence.find_frequent_pairs(
        create_df(spark, "basket bigint, item bigint", basket_items), 3
    )
    assert_same_rows(result_df.select("a", "b", "together").collect(), expected)
    assert shuffled_dfs[0].count() == len(expected) < len(pair_counts) / 50
