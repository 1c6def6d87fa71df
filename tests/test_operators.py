"""Compare distributed operators with brute-force results, forcing small inputs through the large-scale code paths."""

import random
from datetime import timedelta
from itertools import accumulate, combinations, groupby

import pytest

from dimkeep import PrimaryKey, TableSpec, Validator
from dimkeep.operators.batches import batch_outcomes
from dimkeep.operators.components import connected_components
from dimkeep.operators.history import build_scd2_versions
from dimkeep.operators.ordering import with_running_total
from dimkeep.operators.similarity import MAX_DELETION_TEXT_LENGTH, find_similar_texts
from dimkeep.operators.skew import find_hot_keys, lookup_join, salted_join
from dimkeep.settings import IN_MEMORY_ROWS
from dimkeep.sources.small import create_small_dataframe
from tests.support import START, sort_rows, settings, tuples

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    # Covers hot keys on either or both sides, matched and unmatched keys, null keys and duplicate rows.
    left_keys = [1] * 20 + [2] + [3] * 9 + [4] * 12 + [None] * 10 + [6, 7]
    right_keys = [1] + [2] * 20 + [3] * 11 + [5] * 12 + [None] * 10 + [6]
    left_df = create_small_dataframe(
        spark, [(key, i % 7) for i, key in enumerate(left_keys)], "key int, a int"
    )
    right_df = create_small_dataframe(
        spark, [(key, i % 2) for i, key in enumerate(right_keys)], "key int, b int"
    )
    assert tuples(salted_join(left_df, right_df, ["key"], how)) == tuples(
        left_df.join(right_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, as_if_large, how):
    keys = [1] * 20 + [2] * 9 + [None] * 10 + [3, 4]
    df = create_small_dataframe(
        spark, [(key, i % 7) for i, key in enumerate(keys)], "key int, a int"
    )
    lookup_df = create_small_dataframe(
        spark,
        [(1, "x"), (1, "y"), (3, None), (5, "z"), (None, "n")],
        "key int, b string",
    )
    assert tuples(lookup_join(df, lookup_df, ["key"], how)) == tuples(
        df.join(lookup_df, "key", how)
    )


def test_hot_key_is_detected_and_spread_across_partitions(spark, as_if_large):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
    assert list(find_hot_keys(df, ["key"])) == [(-1,)]
    with settings(spark, NO_PARTITION_COALESCING):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        rows = tuples(joined_df.selectExpr("key", "count", "spark_partition_id()"))
    assert len(rows) == 3000
    assert (
        len(
            {
                partition_id
                for key, n_rows, partition_id in rows
                if (key, n_rows) == (-1, 1000)
            }
        )
        > 4
    )


def test_running_totals_continue_across_range_partitions(spark):
    rng = random.Random(1)
    rows = sort_rows(
        (group, value, rng.randrange(9))
        for group in (None, "a")
        for value in [None, *range(60)]
    )
    with settings(spark, NO_PARTITION_COALESCING):
        df = create_small_dataframe(
            spark, rng.sample(rows, len(rows)), "grp string, value int, weight int"
        )
        result = tuples(with_running_total(df, "total", "weight", ["value"], ["grp"]))
    groups = [list(group_rows) for _, group_rows in groupby(rows, lambda row: row[0])]
    totals = [
        total
        for group_rows in groups
        for total in accumulate(row[2] for row in group_rows)
    ]
    assert result == [(*row, total) for row, total in zip(rows, totals)]


@pytest.mark.parametrize("change_rate", [0.0, 0.05, 0.6])
def test_scd2_versions_of_hot_keys_are_merged_across_time_slices(
    spark, as_if_large, change_rate
):
    rng, rows, expected = random.Random(2), [], []
    for key, n_timestamps in ((1, 150), (2, 40), (3, 2)):
        state, starts = None, []
        for second in sorted(rng.sample(range(400), n_timestamps)):
            timestamp = START + timedelta(seconds=second)
            state = (
                rng.choice([None, "a", "b"]) if rng.random() < change_rate else state
            )
            rows += [
                (key, timestamp, 1, state),
                *[(key, timestamp, 0, "overtaken")] * rng.randrange(2),
            ]
            if not starts or starts[-1][0] != state:
                starts.append((state, timestamp))
        ends = [timestamp for _, timestamp in starts[1:]] + [None]
        expected += [
            (key, state, i + 1, timestamp, ends[i])
            for i, (state, timestamp) in enumerate(starts)
        ]
    snapshots_df = create_small_dataframe(
        spark, rows, "key int, moment timestamp, turn int, state string"
    )
    assert tuples(
        build_scd2_versions(snapshots_df, "key", "moment", "turn", ["state"])
    ) == sort_rows(expected)


@pytest.mark.parametrize("in_memory_rows", [0, 20, 1000])
def test_batch_outcomes_match_sequential_inserts(spark, in_memory_rows):
    rng = random.Random(3)
    batches = {batch_id: [batch_id, batch_id + 1] for batch_id in range(6)}
    batches |= {batch_id: rng.sample(range(10, 70), 3) for batch_id in range(6, 30)}
    loaded_keys, expected = set(), []
    for batch_id, keys in batches.items():
        outcome = (
            "stored_key"
            if 10 in keys
            else "accepted" if loaded_keys.isdisjoint(keys) else "loaded_key"
        )
        loaded_keys |= set(keys if outcome == "accepted" else ())
        expected.append((batch_id, len(keys), 0, outcome))
    spec = TableSpec.of_types("items", batch="bigint", id="bigint").add_constraint(
        PrimaryKey("PK", ["id"])
    )
    df = create_small_dataframe(
        spark,
        [(batch_id, key) for batch_id, keys in batches.items() for key in keys],
        spec.schema,
    )
    with settings(spark, {IN_MEMORY_ROWS.key: in_memory_rows}):
        assert (
            tuples(batch_outcomes(df, "batch", Validator(spec), spark.range(10, 11)))
            == expected
        )


def test_batch_outcomes_handle_long_conflict_chain_and_hot_key(spark):
    batches = {
        batch_id: [batch_id, batch_id + 1, batch_id + 2] for batch_id in range(1500)
    }
    batches |= {batch_id: [-1, batch_id + 5] for batch_id in range(1500, 3000)}
    spec = TableSpec.of_types("items", batch="bigint", id="bigint").add_constraint(
        PrimaryKey("PK", ["id"])
    )
    df = create_small_dataframe(
        spark,
        [(batch_id, key) for batch_id, keys in batches.items() for key in keys],
        spec.schema,
    )
    with settings(spark, {IN_MEMORY_ROWS.key: 2000}):
        outcomes_df = batch_outcomes(
            df, "batch", Validator(spec), stored=spark.range(0)
        )
    accepted = [
        batch_id for batch_id, *_ in tuples(outcomes_df.filter("outcome = 'accepted'"))
    ]
    assert accepted == [*range(0, 1500, 3), 1500]


@pytest.mark.parametrize("in_memory_rows", [0, 40])
def test_connected_components_of_chains_stars_and_cycles(spark, in_memory_rows):
    chain = list(range(200))
    shuffled = random.Random(4).sample(range(200, 260), 60)
    star = list(range(330, 300, -1))
    cycle = [-3, -1, -2]
    edges = [
        *zip(chain, chain[1:]),
        *zip(shuffled, shuffled[1:]),
        *combinations(cycle, 2),
        (-1, -3),
    ]
    edges += [(star[0], leaf) for leaf in star[1:]]
    with settings(spark, {IN_MEMORY_ROWS.key: in_memory_rows}):
        result = connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        )
    components = (chain, shuffled, star, cycle)
    assert tuples(result) == sorted(
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    )


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def add_typos(rng, word):
    """Apply up to three random character edits to a synthetic word."""
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(word) + 1)
        word = word[:pos] + rng.choice(["", *"abé😀"]) + word[pos + rng.randrange(2) :]
    return word


@pytest.mark.parametrize(
    ("max_edits", "crowded_block"), [(2, 1000), (2, 10), (1, 1000), (1, 10)]
)
def test_find_similar_texts_matches_brute_force_edit_distance(
    spark, max_edits, crowded_block
):
    rng = random.Random(5)
    lengths_by_block = {
        1: [0, 1, 2, 3, 4, 5, 7, 8, 13],
        2: [6, MAX_DELETION_TEXT_LENGTH],
    }
    blocks = {}
    for block, lengths in lengths_by_block.items():
        base_words = ["".join(rng.choices("aabé😀", k=length)) for length in lengths]
        blocks[block] = sorted(
            {add_typos(rng, base_word) for base_word in base_words for _ in range(20)}
        )
    pair_distances = [
        (block, left, right, edit_distance(left, right))
        for block, words in blocks.items()
        for left, right in combinations(words, 2)
    ]
    rows = [(block, word) for block, words in blocks.items() for word in words]
    result = find_similar_texts(
        create_small_dataframe(spark, rows, "block int, text string"),
        ["block"],
        max_edits,
        crowded_block,
    )
    assert tuples(result) == [pair for pair in pair_distances if pair[-1] <= max_edits]
