"""Machine learning jobs for data quality problems that fixed rules cannot cover.

All predictions are out-of-fold, so the labelled rows also serve as a held-out test set. Each job
saves its predictions to a table, and its metrics on those rows to a table of the same name with a
``_quality`` suffix.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession

from dimkeep.functions.customers import extract_income_band, normalize_phone
from dimkeep.functions.text import normalize_text
from dimkeep.jobs.run import JobRun
from dimkeep.operators.cross_fit import CategoricalFeature, cross_predict
from dimkeep.operators.grouping import value_counts
from dimkeep.operators.labels import map_labels
from dimkeep.operators.skew import lookup_join
from dimkeep.plans.dimensions import (
    CHANNEL_CLASSES,
    EARLIEST_BIRTH_YEAR,
    MARITAL_STATUSES,
)
from dimkeep.sources.inputs import (
    CHANNEL_SOURCE,
    CUSTOMERS_EXT,
    MATCH_REVIEWS,
    STORED_CUSTOMERS,
)
from dimkeep.sources.scratch import materialize
from dimkeep.sources.small import create_small_dataframe

log = logging.getLogger(__name__)

OUTLIER_FACTOR = 10

# Fields for comparing two customers: fuzzy matching for typo-prone text, exact matching for the rest.
_FUZZY_MATCH_FIELDS = {
    "first_name": normalize_text("cust_first_name"),
    "last_name": normalize_text("cust_last_name"),
    "street": normalize_text("cust_street_address"),
}
_EXACT_MATCH_FIELDS = {
    "email": normalize_text("cust_email"),
    "phone": normalize_phone("cust_main_phone_number"),
    "postal_code": normalize_text("cust_postal_code"),
    "city": normalize_text("cust_city"),
    "country": "country_id",
    "gender": f"nullif({normalize_text('cust_gender')}, 'u')",
    "birth_year": "cust_year_of_birth",
    "marital_status": normalize_text("cust_marital_status"),
    "income_band": extract_income_band("cust_income_level"),
    "credit_limit": "cust_credit_limit",
}

_INCOME_BAND_INDEX = f"ascii({extract_income_band('cust_income_level')}) - ascii('A')"
_DEMOGRAPHIC_FEATURES = {
    "birth_decade": CategoricalFeature.binned(
        "cust_year_of_birth", start=EARLIEST_BIRTH_YEAR, step=10, n_levels=14
    ),
    "marital_status": CategoricalFeature.hashed(
        normalize_text("cust_marital_status"), n_levels=31
    ),
}
_INCOME_BAND_FEATURES = {
    "credit_limit": CategoricalFeature.binned(
        "log1p(cust_credit_limit)", start=0, step=0.2, n_levels=100
    ),
    **_DEMOGRAPHIC_FEATURES,
}
_CREDIT_LIMIT_FEATURES = {
    "income_band": CategoricalFeature(_INCOME_BAND_INDEX, n_levels=26),
    **_DEMOGRAPHIC_FEATURES,
    "country": CategoricalFeature.hashed("country_id", n_levels=127),
}


def learn_duplicate_matcher(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Train a duplicate-customer classifier on manually reviewed pairs, and score all pairs.

    A logistic regression uses one comparison feature per column: match, near match, mismatch or
    missing. The features are symmetric, so pair order does not matter. Pairs with an unknown id are
    dropped. Returns the table ``match_scores``.
    """
    run = JobRun(spark, source_dir, target_dir)
    match_fields = _FUZZY_MATCH_FIELDS | _EXACT_MATCH_FIELDS
    reviews = pairs = run.read(MATCH_REVIEWS)
    for side in ("left", "right"):
        customer_fields = run.read(STORED_CUSTOMERS).selectExpr(
            f"cust_id AS {side}_cust_id",
            *(f"{expr} AS {side}_{name}" for name, expr in match_fields.items()),
        )
        pairs = lookup_join(
            pairs, customer_fields, [f"{side}_cust_id"], "inner", skew_of=reviews
        )
    comparisons = pairs.selectExpr(
        *reviews.columns,
        *(f"{_compare_field(name)} AS {name}" for name in match_fields),
    )
    predictions = cross_predict(
        materialize(comparisons, "agreements"),
        # Keep repeated and reversed pairs of the same two customers in one fold to avoid leakage.
        unit="array_sort(array(left_cust_id, right_cust_id))",
        label="IF(same_person IN (0, 1), same_person, NULL)",
        features={
            name: CategoricalFeature(name, 3 if name in _FUZZY_MATCH_FIELDS else 2)
            for name in match_fields
        },
        learner=lambda n_rows: GeneralizedLinearRegression(
            family="binomial", regParam=10 / n_rows, maxIter=6
        ),
    )
    scored = predictions.selectExpr(
        "pair_id", "same_person", "coalesce(round(prediction, 6), 0.5D) AS score"
    )
    return _publish(
        run,
        "match_scores",
        scored.selectExpr("*", "score >= 0.5 AS is_match"),
        held_out="same_person IN (0, 1)",
        accuracy="avg(CAST(is_match = (same_person = 1) AS int))",
    )


def impute_income_band(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Predict each stored customer's income band and impute the missing ones.

    Uses Naive Bayes with credit limit, birth decade and marital status as features. Returns the table
    ``imputed_bands``.
    """
    run = JobRun(spark, source_dir, target_dir)
    predictions = cross_predict(
        run.read(STORED_CUSTOMERS),
        unit="cust_id",
        label=_INCOME_BAND_INDEX,
        features=_INCOME_BAND_FEATURES,
        learner=lambda n_rows: NaiveBayes(
            smoothing=0.2, probabilityCol="", rawPredictionCol=""
        ),
        nominal_label=True,
    )
    bands = predictions.selectExpr(
        "cust_id",
        f"{extract_income_band('cust_income_level')} AS band",
        "chr(CAST(prediction AS int) + ascii('A')) AS predicted_band",
    )
    return _publish(
        run,
        "imputed_bands",
        bands.selectExpr("*", "coalesce(band, predicted_band) AS filled_band"),
        held_out="band IS NOT NULL",
        accuracy="avg(CAST(band <=> predicted_band AS int))",
    )


def credit_limit_outliers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Flag positive credit limits that are over ten times, or under a tenth of, the predicted limit.

    A ridge regression predicts the log credit limit from income band, birth decade, marital status
    and country. On the log scale, a few limits entered in cents barely affect the fit. Returns the
    table ``expected_limits``.
    """
    run = JobRun(spark, source_dir, target_dir)
    predictions = cross_predict(
        run.read(STORED_CUSTOMERS).filter("cust_credit_limit > 0"),
        unit="cust_id",
        label="round(ln(cust_credit_limit), 2)",
        features=_CREDIT_LIMIT_FEATURES,
        learner=lambda n_rows: LinearRegression(
            solver="normal", regParam=1 / n_rows, standardization=False
        ),
    )
    expected_limit_expr = "coalesce(exp(round(prediction, 4)), 1D) AS expected_limit"
    limits = (
        predictions.selectExpr("cust_id", "cust_credit_limit", expected_limit_expr)
        .selectExpr("*", "cust_credit_limit / expected_limit AS ratio")
        .selectExpr(
            "*",
            f"ratio > {OUTLIER_FACTOR} OR ratio < 1 / {OUTLIER_FACTOR} AS is_outlier",
        )
    )
    return _publish(
        run,
        "expected_limits",
        limits,
        held_out="true",
        mean_abs_log_error="avg(abs(ln(ratio)))",
    )


def learn_label_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map every marital status and channel class label in the sources to its canonical category.

    Returns each label with its row count, its ``category``, its ``relation`` to that category
    (canonical, formatting, abbreviation, misspelling, annotation or blank), and whether the category
    is missing from the tables' initial allowed values.
    """
    run = JobRun(spark, source_dir)
    marital_col = "cust_marital_status"
    statuses = (
        run.read(CUSTOMERS_EXT)
        .select(marital_col)
        .union(run.messages([marital_col]).drop("feed_id"))
    )
    counts = value_counts(statuses, [marital_col]).union(
        value_counts(run.read(CHANNEL_SOURCE), ["channel_class"])
    )
    allowed_values = {marital_col: MARITAL_STATUSES, "channel_class": CHANNEL_CLASSES}
    declared_labels = [
        (column, label) for column, labels in allowed_values.items() for label in labels
    ]
    return map_labels(
        counts.filter("value IS NOT NULL").withColumnRenamed("value", "label"),
        create_small_dataframe(
            spark, declared_labels, "column_name string, label string"
        ),
    )


def _compare_field(name: str) -> str:
    """Build SQL comparing a field within a pair: 0 = match, 1 = mismatch, 2 = fuzzy match, null if either is null."""
    left, right = f"left_{name}", f"right_{name}"
    is_fuzzy_match = (
        f"levenshtein({left}, {right}, 2) >= 0"
        if name in _FUZZY_MATCH_FIELDS
        else "false"
    )
    return f"CASE WHEN {left} = {right} THEN 0 WHEN {is_fuzzy_match} THEN 2 WHEN {left} != {right} THEN 1 END"


def _publish(
    run: JobRun, name: str, predictions: DataFrame, held_out: str, **metrics: str
) -> DataFrame:
    """Save the predictions and their metrics on the ``held_out`` rows, and return the saved predictions."""
    saved = run.warehouse.save(name, predictions)
    metric_exprs = [
        "count(*) AS n_held_out",
        *(f"{expr} AS {metric}" for metric, expr in metrics.items()),
    ]
    quality = run.warehouse.save(
        f"{name}_quality", saved.filter(held_out).selectExpr(*metric_exprs)
    )
    log.info("%s on held-out rows: %s", name, quality.first().asDict())
    return saved
