"""Tests for the ML jobs: held-out accuracy, label leakage, and valid output with little training data."""

import math
import statistics
from collections import Counter
from decimal import Decimal

import pytest

from dimkeep.jobs import models
from tests.support import customer, query, read_target_rows, tuples, write_sources


@pytest.fixture(scope="module")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture
def customers(sample_dir):
    return query(sample_dir, "FROM stored_customers").to_pylist()


def test_matcher_is_accurate_and_symmetric(
    spark, sample_dir, customers, tmp_path, target
):
    result = tuples(models.learn_duplicate_matcher(spark, sample_dir, target))
    assert all(
        0 <= score <= 1 and is_match == (score >= 0.5)
        for _, _, score, is_match in result
    )
    is_correct = [
        is_match == label for _, label, _, is_match in result if label is not None
    ]
    assert statistics.mean(is_correct) >= 0.9
    assert read_target_rows(spark, target, "match_scores_quality") == [
        (len(is_correct), pytest.approx(statistics.mean(is_correct)))
    ]

    swap_sql = "SELECT * REPLACE (right_cust_id AS left_cust_id, left_cust_id AS right_cust_id) FROM match_reviews"
    reviews = query(sample_dir, swap_sql).to_pylist()
    swapped_sources = write_sources(
        tmp_path, stored_customers=customers[::-1], match_reviews=reviews[::-1]
    )
    assert tuples(models.learn_duplicate_matcher(spark, swapped_sources)) == result


def test_pair_labels_do_not_leak_into_own_score(spark, tmp_path):
    pairs = [(1, 1, 2, 1), (2, 2, 1, 1), (3, 1, 404, 0), (4, 2, 3, 7)]
    reviews = [
        dict(zip(("pair_id", "left_cust_id", "right_cust_id", "same_person"), pair))
        for pair in pairs
    ]
    sources = write_sources(
        tmp_path, stored_customers=map(customer, (1, 2, 3)), match_reviews=reviews
    )
    *same_pair_rows, (pair_id, label, score, _) = tuples(
        models.learn_duplicate_matcher(spark, sources)
    )
    assert same_pair_rows == [(1, 1, 0.5, True), (2, 1, 0.5, True)]
    assert (pair_id, label) == (4, 7) and score > 0.5


def test_income_band_imputation_beats_majority_class_baseline(
    spark, sample_dir, customers
):
    result = tuples(models.impute_income_band(spark, sample_dir))
    band_counts = Counter(band for _, band, _, _ in result if band)
    assert len(result) == len(customers)
    assert all(
        predicted in band_counts and filled == (band or predicted)
        for _, band, predicted, filled in result
    )
    n_correct = sum(band == predicted for _, band, predicted, _ in result)
    assert (
        n_correct / band_counts.total()
        >= max(band_counts.values()) / band_counts.total() + 0.15
    )


@pytest.mark.parametrize(
    ("levels", "predicted"),
    [
        ([None, "n/a"], [None, None]),
        (["K: 1 - 2", None], [None, "K"]),
        (["C", "Z"], ["Z", "C"]),
    ],
)
def test_income_band_is_predicted_from_other_customers_only(
    spark, tmp_path, levels, predicted
):
    rows = [customer(key, cust_income_level=level) for key, level in enumerate(levels)]
    result = tuples(
        models.impute_income_band(spark, write_sources(tmp_path, stored_customers=rows))
    )
    assert [row[2] for row in result] == predicted


def test_credit_limit_in_cents_is_flagged_without_affecting_own_prediction(
    spark, sample_dir, customers, tmp_path
):
    result = {
        row.cust_id: row
        for row in models.credit_limit_outliers(spark, sample_dir).collect()
    }
    median = statistics.median(row.cust_credit_limit for row in result.values())
    error = statistics.mean(abs(math.log(row.ratio)) for row in result.values())
    assert error <= 0.6 * statistics.mean(
        abs(math.log(row.cust_credit_limit / median)) for row in result.values()
    )

    outlier = next(row for row in customers if row["cust_id"] in result)
    outlier["cust_credit_limit"] *= 100
    rescored_df = models.credit_limit_outliers(
        spark, write_sources(tmp_path, stored_customers=customers)
    )
    before = result[outlier["cust_id"]]
    after = rescored_df.filter(f"cust_id = {outlier['cust_id']}").first()
    assert (before.is_outlier, after.is_outlier) == (False, True)
    assert after.expected_limit == before.expected_limit


def test_expected_limit_defaults_to_one_without_other_valid_limits(spark, tmp_path):
    rows = [
        customer(key, cust_credit_limit=limit)
        for key, limit in enumerate([None, Decimal(0), Decimal(5)])
    ]
    result = models.credit_limit_outliers(
        spark, write_sources(tmp_path, stored_customers=rows)
    )
    assert tuples(result) == [(2, Decimal(5), 1.0, 5.0, False)]


@pytest.mark.parametrize(
    ("job", "is_sane"),
    [
        (models.learn_duplicate_matcher, "score BETWEEN 0 AND 1"),
        (models.impute_income_band, "predicted_band RLIKE '^[A-Z]$'"),
        (
            models.credit_limit_outliers,
            "expected_limit > 0 AND expected_limit < double('inf')",
        ),
        (models.learn_label_mapping, "(category IS NULL) = (relation = 'blank')"),
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, job, is_sane
):
    assert tuples(job(spark, awkward_dir).selectExpr(is_sane).distinct()) == [(True,)]
    assert job(spark, empty_dir).isEmpty()


def test_label_mapping_distinguishes_typos_from_new_categories(spark, tmp_path):
    # Synthetic labels with deliberate typos: label -> (row count, category, relation to the category).
    statuses = {
        "married": (40, "married", "canonical"),
        " MARRIED": (3, "married", "formatting"),
        "maried": (3, "married", "misspelling"),
        "marreid": (1, "married", "misspelling"),
        "Mar.": (2, "married", "abbreviation"),
        "married; see note": (1, "married", "annotation"),
        "unmarried": (2, "unmarried", "canonical"),
        "cohabiting": (12, "cohabiting", "canonical"),
        "coabiting": (1, "cohabiting", "misspelling"),
        "wiow": (1, "widow", "misspelling"),
        " ": (1, None, "blank"),
    }
    classes = {
        "Direct": (30, "Direct", "canonical"),
        "Indirect": (1, "Indirect", "canonical"),
    }
    sources = write_sources(
        tmp_path,
        customers_ext=[
            {"cust_marital_status": label}
            for label, (n, *_) in statuses.items()
            for _ in range(n)
        ],
        channel_source=[
            {"channel_class": label}
            for label, (n, *_) in classes.items()
            for _ in range(n)
        ],
    )
    result = models.learn_label_mapping(spark, sources).collect()
    assert {
        row.label: (row.n_rows, row.category, row.relation) for row in result
    } == statuses | classes
    assert {row.category for row in result if row.is_new_category} == {
        "unmarried",
        "cohabiting",
    }
