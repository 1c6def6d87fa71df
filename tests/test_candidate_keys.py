"""Test that candidate key profiling is exact even though it only counts pairs where both values are duplicated."""

import random
from itertools import combinations

import pytest

from dimkeep.operators.profiling import profile_candidate_keys
from dimkeep.sources.small import create_small_dataframe
from tests.support import LARGE_DATA_CONF, counting_rows, settings, tuples

COLUMNS = ["email", "id", "name", "note", "phone", "zone"]
SCHEMA = "email string, id bigint, name string, note string, phone string, zone int"


def generate_contacts():
    """Yield synthetic contacts. Most emails and phones are unique; the rest are null, empty or placeholders."""
    rng = random.Random(2)
    placeholders = [None, "", " ", "none", "None", "none "]
    for contact_id in range(300):
        email, phone = (
            rng.choice(placeholders) if rng.random() < 0.25 else f"{prefix}{contact_id}"
            for prefix in "ep"
        )
        yield email, contact_id, rng.choice(
            [*placeholders, "email,id", "e1"]
        ), None, phone, rng.choice([None, 1, 2])


def expected_key_counts(rows):
    for key_columns in [*combinations(COLUMNS, 1), *combinations(COLUMNS, 2)]:
        keys = [tuple(row[COLUMNS.index(name)] for name in key_columns) for row in rows]
        non_null_keys = [key for key in keys if None not in key]
        n_distinct = len(set(non_null_keys))
        yield ",".join(key_columns), len(rows) - len(non_null_keys), n_distinct, len(
            non_null_keys
        ) - n_distinct, n_distinct == len(rows)


TABLES = {
    "unique ids": [*generate_contacts()],
    "some copies and null rows": [
        *generate_contacts(),
        *[*generate_contacts()][:15],
        *[(None,) * 6] * 2,
    ],
    "every row twice": [*generate_contacts()] * 2,
    "one row": [*generate_contacts()][:1],
    "empty": [],
}


@pytest.mark.parametrize(
    "strategy", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize("table", TABLES)
def test_key_counts_match_brute_force(spark, table, strategy):
    with settings(spark, strategy):
        profile_df = profile_candidate_keys(
            create_small_dataframe(spark, TABLES[table], SCHEMA), COLUMNS[::-1]
        )
        assert tuples(profile_df) == sorted(expected_key_counts(TABLES[table]))
    assert [dtype for _, dtype in profile_df.dtypes] == [
        "string",
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]


def test_pairs_containing_unique_value_are_not_shuffled(spark, tmp_path):
    nearly_unique_exprs = (
        f"IF(id % 100 = 0, -1, id) AS {name}" for name in ("email", "phone")
    )
    df = spark.range(20_000).selectExpr(
        "id", *nearly_unique_exprs, "id % 7 AS name", "id % 11 AS zone"
    )
    with counting_rows(spark, tmp_path) as row_counts:
        profile_candidate_keys(df, df.columns).collect()
    # The three high-cardinality columns are counted individually, not again in each of their nine pairs.
    assert 2 * 20_000 < row_counts["shuffled"] < 4 * 20_000
