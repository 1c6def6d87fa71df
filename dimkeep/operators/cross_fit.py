"""Out-of-fold prediction with MLlib: no row is ever scored by a model that was trained on it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame

from dimkeep.concurrency import run_concurrently
from dimkeep.operators.grouping import aggregate, with_sql_columns
from dimkeep.sources.scratch import materialize

N_FOLDS = 3
# Unlabelled rows are never used for training, so their fold's model is trained on all labelled rows.
_UNLABELLED_FOLD = N_FOLDS


@dataclass(frozen=True)
class CategoricalFeature:
    """A feature defined by a SQL expression for a level from 0 to ``n_levels`` - 1. Null is a separate level."""

    level: str
    n_levels: int

    @classmethod
    def hashed(cls, value_expr: str, n_levels: int) -> CategoricalFeature:
        """Hash a value into a fixed number of levels to bound the model size."""
        return cls(
            f"IF({value_expr} IS NULL, NULL, pmod(xxhash64({value_expr}), {n_levels}))",
            n_levels,
        )

    @classmethod
    def binned(
        cls, value_expr: str, start: float, step: float, n_levels: int
    ) -> CategoricalFeature:
        """Assign a number to equal-width bins, clamping out-of-range values to the first or last bin."""
        bin_index = f"floor((CAST({value_expr} AS double) - {start}) / {step})"
        level = f"least(greatest({bin_index}, 0), {n_levels - 1})"
        return cls(f"IF({value_expr} IS NULL, NULL, {level})", n_levels)


@dataclass(frozen=True)
class _FoldSplit:
    """A dataset split into folds."""

    rows: DataFrame
    examples: DataFrame
    """One weighted row per fold, label and combination of levels."""
    sizes: dict[tuple[int, float], int]
    """The number of rows per fold and label."""

    @property
    def folds(self) -> list[int]:
        return sorted({fold for fold, _ in self.sizes})


def cross_predict(
    df: DataFrame,
    *,
    unit: str,
    label: str,
    features: Mapping[str, CategoricalFeature],
    learner: Callable[[int], Estimator],
    nominal_label: bool = False,
) -> DataFrame:
    """Add an out-of-fold ``prediction`` of the numeric ``label``, or null if there is no training data.

    Labelled rows are split into folds by a hash of ``unit``, and each fold is scored by a model
    trained on the others. Training data is aggregated to one weighted row per distinct combination
    of levels, so the label must have bounded cardinality. ``learner`` builds the MLlib estimator
    for a given number of training rows. With ``nominal_label``, labels are indexed in sorted order
    for training, and predicted indices are mapped back to labels.
    """
    level_exprs = {
        f"_{name}": f"coalesce({feature.level} + 1D, 0D)"
        for name, feature in features.items()
    }
    indexed_df = with_sql_columns(
        df, {**level_exprs, "_label": f"CAST({label} AS double)"}
    )
    split = _assign_folds(indexed_df, unit, list(level_exprs))
    encoder = _fit_one_hot_encoder(split.examples, features)
    encoded_df = (
        encoder.transform(split.examples)
        .select("features", "weight", "_fold", "_label")
        .persist()
    )

    def train_fold_model(fold: int) -> tuple[Model | None, str]:
        """Return a model trained with ``fold`` held out, and the SQL expression for its prediction."""
        train_sizes = {
            key: n_rows for key, n_rows in split.sizes.items() if key[0] != fold
        }
        if not train_sizes:
            return None, "NULL"
        label_expr = "_label"
        prediction_expr = f"_guess{fold}"
        estimator = (
            learner(sum(train_sizes.values()))
            .setWeightCol("weight")
            .setPredictionCol(prediction_expr)
        )
        if nominal_label:
            classes_sql = ", ".join(
                f"{value}D" for value in sorted({value for _, value in train_sizes})
            )
            label_expr = f"array_position(array({classes_sql}), _label) - 1D"
            prediction_expr = f"array({classes_sql})[CAST({prediction_expr} AS int)]"
        train_df = encoded_df.filter(f"_fold != {fold}").selectExpr(
            "features", "weight", f"{label_expr} AS label"
        )
        return estimator.fit(train_df), prediction_expr

    folds = [*split.folds, _UNLABELLED_FOLD]
    try:
        fold_results = run_concurrently(
            df.sparkSession, *(partial(train_fold_model, fold) for fold in folds)
        )
    finally:
        encoded_df.unpersist()
    models = [model for model, _ in fold_results if model is not None]
    when_clauses = " ".join(
        f"WHEN {fold} THEN {expr}" for fold, (_, expr) in zip(folds, fold_results)
    )
    scored_df = PipelineModel([encoder, *models]).transform(split.rows)
    return scored_df.selectExpr(
        *df.columns, f"CAST(CASE _fold {when_clauses} END AS double) AS prediction"
    )


def _assign_folds(
    indexed_df: DataFrame, unit: str, level_cols: list[str], seed: int = 0
) -> _FoldSplit:
    """Assign rows to folds, retrying with the next seed if there are multiple units and all hash to one fold."""
    fold_expr = f"IF(_label IS NULL, {_UNLABELLED_FOLD}, pmod(xxhash64({unit}, {seed}), {N_FOLDS}))"
    assigned_df = indexed_df.selectExpr("*", f"{fold_expr} AS _fold")
    labelled_df = assigned_df.filter("_label IS NOT NULL")
    examples = aggregate(
        labelled_df, ["_fold", "_label", *level_cols], weight="count(*)"
    )
    # Sort so that floating-point sums do not depend on input order.
    examples = materialize(examples.sortWithinPartitions(*examples.columns), "examples")
    sizes = aggregate(examples, ["_fold", "_label"], n_rows="sum(weight)").collect()
    split = _FoldSplit(
        assigned_df, examples, {(fold, label): n_rows for fold, label, n_rows in sizes}
    )
    if (
        len(split.folds) == 1
        and len(labelled_df.selectExpr(unit).distinct().take(2)) == 2
    ):
        return _assign_folds(indexed_df, unit, level_cols, seed + 1)
    return split


def _fit_one_hot_encoder(
    examples: DataFrame, features: Mapping[str, CategoricalFeature]
) -> PipelineModel:
    """Fit a one-hot encoding pipeline. Level counts are set in column metadata to avoid a data scan."""
    features_df = examples.selectExpr(*(f"_{name}" for name in features))
    for name, feature in features.items():
        nominal_attr = {"type": "nominal", "num_vals": feature.n_levels + 1}
        features_df = features_df.withMetadata(f"_{name}", {"ml_attr": nominal_attr})
    vector_cols = [f"{name}_vector" for name in features_df.columns]
    encoder = OneHotEncoder(
        inputCols=features_df.columns, outputCols=vector_cols, dropLast=False
    )
    assembler = VectorAssembler(inputCols=vector_cols, outputCol="features")
    return PipelineModel([encoder.fit(features_df), assembler])
