"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py SOURCE TARGET``.

The source directory contains the tables ``documents``, ``labels`` and ``benchmark``. Each stage consumes
the output of the previous one. Stage outputs are materialized as Parquet, so losing an executor never
triggers recomputation of an earlier stage. Every stage except the last preserves its input columns,
regardless of their names, and every stage returns empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from dimkeep.llm.jaccard import find_near_duplicates
from dimkeep.llm.packing import pack_chunks
from dimkeep.llm.queries import (
    MAX_SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    read_table,
    build_toxicity_model,
    build_training_chunks,
)
from dimkeep.llm.repeats import remove_repeats
from dimkeep.llm.tiling import find_contamination
from dimkeep.operators.grouping import aggregate
from dimkeep.operators.skew import lookup_join
from dimkeep.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Null and empty texts get the classifier's minimum score."""
    return docs.filter(
        build_toxicity_model(docs, sf_dir).score(docs) < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Rows with no words or a null ID belong to no cluster and are retained. Rows that share an ID
    are deduplicated by keeping the one whose text sorts last.
    """
    decisions = aggregate(
        find_near_duplicates(docs),
        ["doc_id"],
        stays="min(component_id) = doc_id",
        n_rows="count(*)",
    )
    decisions = materialize(decisions.filter("NOT stays OR n_rows > 1"), "duplicates")
    duplicate_id_docs = _filter_by_doc_ids(docs, decisions.filter("stays"), "left_semi")
    retained_docs = _filter_by_doc_ids(docs, decisions, "left_anti")
    if not decisions.filter("stays").isEmpty():
        retained_docs = retained_docs.union(
            aggregate(
                duplicate_id_docs, ["doc_id"], row="max_by(row, coalesce(row.text, ''))"
            )
        )
    return retained_docs.select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte passage and drop rows that become blank as a result.

    Rows without duplicated passages are unchanged, even if their text is null or empty.
    ``n_chars`` is recomputed for modified rows.
    """
    cleaned_docs = remove_repeats(docs).filter(r"size(spans) = 0 OR text RLIKE '\\S'")
    column_exprs = {
        name: col("text") if name.lower() == "text" else col("row")[name]
        for name in docs.columns
    }
    if "n_chars" in column_exprs:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        column_exprs["n_chars"] = when(size("spans") > 0, n_chars).otherwise(
            column_exprs["n_chars"]
        )
    return cleaned_docs.select(
        *(expr.alias(name) for name, expr in column_exprs.items())
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows with the ID of a document that contains half of a benchmark item, in any order.

    Null IDs are treated as a single ID. Null and empty texts never match a benchmark item.
    """
    matches = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    contaminated_ids = materialize(matches.select("doc_id").distinct(), "leaks")
    clean_docs = _filter_by_doc_ids(docs, contaminated_ids, "left_anti")
    if not contaminated_ids.filter("doc_id IS NULL").isEmpty():
        clean_docs = clean_docs.filter("doc_id IS NOT NULL")
    return clean_docs.select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ``ids`` and position in a 4,096-token sequence. Null text is treated as empty."""
    packed = pack_chunks(build_training_chunks(docs), MAX_SEQUENCE_TOKENS)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _filter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id``, wrapping each document in a ``row`` struct to avoid name collisions."""
    keyed_docs = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), struct("*").alias("row")
    )
    return lookup_join(keyed_docs, doc_ids.select("doc_id"), ["doc_id"], how)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "source",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("target", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), arguments.source
    ).write.parquet(arguments.target)
