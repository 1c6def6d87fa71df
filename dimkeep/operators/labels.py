"""Map the free-text labels of a categorical column to categories based on spelling and frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimkeep.functions.logic import explode_records
from dimkeep.functions.text import lower_case
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.similarity import find_similar_texts
from dimkeep.sources.scratch import materialize

# An undeclared canonical label must be at least this many times as frequent as its variant.
MIN_FREQUENCY_RATIO = 3
# Shorter terms are too similar to each other to distinguish a typo from a different term.
MIN_LENGTH_PER_EDIT = 4
MIN_ABBREVIATION_LENGTH = 3
MAX_ABBREVIATION_LENGTH = 20

VARIANT_TYPES = ("abbreviation", "misspelling", "annotation")


def map_labels(label_counts: DataFrame, declared: DataFrame) -> DataFrame:
    """Map each (``column_name``, ``label``, ``n_rows``) row to a ``category`` and its ``relation`` to it.

    ``declared`` lists the known valid (``column_name``, ``label``) pairs; any other category has
    ``is_new_category`` set to true. Labels that differ only in case, whitespace or a trailing
    period normalize to the same *term*. A term is a variant of a declared or much more frequent
    term if it is

    * an ``abbreviation``: a prefix, such as "mar." for "married";
    * a ``misspelling``: one or two edits away, such as "sigle" for "single"; or
    * an ``annotation``: that term followed by a comment, such as "married; to be confirmed".

    The other relations are ``canonical`` for the spelling used as the category name, ``formatting``
    for other spellings of that term, and ``blank``, which has no category.
    """
    combined_df = label_counts.selectExpr(
        "column_name", "label", "n_rows", "false AS is_declared"
    ).union(declared.selectExpr("column_name", "label", "0L", "true"))
    labels = aggregate(
        combined_df,
        ["column_name", "label"],
        n_rows="sum(n_rows)",
        is_declared="bool_or(is_declared)",
    )
    normalized_expr = lower_case(r"btrim(regexp_replace(label, r'(?U)\s+', ' '), ' .')")
    labels = materialize(labels.selectExpr("*", f"{normalized_expr} AS text"), "labels")
    terms = aggregate(
        labels.filter("text != ''"),
        ["column_name", "text"],
        n="sum(n_rows)",
        declared="bool_or(is_declared)",
        name="trim(min(struct(NOT is_declared, -n_rows, label)).label)",
    )
    terms = materialize(terms, "words")
    categories = terms.selectExpr("column_name", "text AS meant", "name", "declared")
    relation_expr = """CASE WHEN text = '' THEN 'blank'
                       WHEN slip IS NOT NULL THEN slip
                       WHEN label = name THEN 'canonical'
                       ELSE 'formatting' END"""
    return (
        labels.filter("n_rows > 0")
        .join(_resolve_variants(terms), ["column_name", "text"], "left")
        .selectExpr("* EXCEPT (meant)", "coalesce(meant, text) AS meant")
        .join(categories, ["column_name", "meant"], "left")
        .selectExpr(
            "column_name",
            "label",
            "n_rows",
            "name AS category",
            f"{relation_expr} AS relation",
            "coalesce(NOT declared, false) AS is_new_category",
        )
    )


def _resolve_variants(terms: DataFrame) -> DataFrame:
    """Return the canonical term (``meant``) and variant type (``slip``) for each variant."""
    targets = terms.selectExpr(
        "column_name", "text AS meant", "n AS n_meant", "declared AS is_known"
    )
    candidates = (
        _find_variant_candidates(terms)
        .join(terms.filter("NOT declared"), ["column_name", "text"])
        .join(targets, ["column_name", "meant"])
        .filter(f"is_known OR n_meant >= {MIN_FREQUENCY_RATIO} * n")
    )
    candidates = materialize(candidates, "slips")
    # The target must be a category, so exclude targets that are themselves variants.
    variant_terms = candidates.selectExpr("column_name", "text AS meant")
    best_matches = aggregate(
        candidates.join(variant_terms, ["column_name", "meant"], "left_anti"),
        ["column_name", "text"],
        best="min(struct(cost, -n_meant, meant, slip))",
    )
    return best_matches.selectExpr("column_name", "text", "best.meant", "best.slip")


def _find_variant_candidates(terms: DataFrame) -> DataFrame:
    """Return (``column_name``, ``text``, ``meant``, ``slip``, ``cost``) candidates based on spelling alone."""
    both_directions = [
        {"text": "left_text", "meant": "right_text"},
        {"text": "right_text", "meant": "left_text"},
    ]
    # A transposition has edit distance 2 but counts as a single typo.
    is_transposition = (
        "array_sort(split(left_text, '')) = array_sort(split(right_text, ''))"
    )
    cost_expr = f"IF({is_transposition}, 1, distance) AS cost"
    misspellings = (
        find_similar_texts(terms, ["column_name"], max_edits=2)
        .selectExpr(
            "column_name",
            explode_records(both_directions),
            "'misspelling' AS slip",
            cost_expr,
        )
        .filter(f"length(meant) >= {MIN_LENGTH_PER_EDIT} * cost")
        # A two-letter prefix forms a different word, as in "unmarried" and "indirect".
        .filter("cost = 1 OR NOT (endswith(text, meant) OR endswith(meant, text))")
    )
    abbreviations = (
        terms.selectExpr(
            "*",
            f"explode(sequence({MIN_ABBREVIATION_LENGTH}, {MAX_ABBREVIATION_LENGTH})) AS kept",
        )
        .filter("kept <= length(text) - 2")
        .selectExpr("column_name", "left(text, kept)", "text", "'abbreviation'", "1")
    )
    base_term_expr = r"rtrim(regexp_extract(text, r'\A([^;,:(]++)[;,:(]', 1))"
    annotations = terms.selectExpr(
        "column_name", "text", f"{base_term_expr} AS meant", "'annotation'", "0"
    )
    return misspellings.union(abbreviations).union(annotations.filter("meant != ''"))
