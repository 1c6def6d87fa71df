"""Job entry points that run each operator on a full source table with production settings.

Each job takes a SparkSession and a source directory containing one ``<table>.parquet`` per table.
Tokenizer files are loaded from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable).
Output files are written to ``target_dir`` (default: scratch space that lasts until the application ends).
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, xxhash64

from dimkeep.llm.backoff import score_documents
from dimkeep.llm.cross_polytope import CrossPolytopeIndex
from dimkeep.llm.jaccard import find_near_duplicates
from dimkeep.llm.packing import chunk_documents, pack_chunks
from dimkeep.llm.repeats import remove_repeats
from dimkeep.llm.tiling import find_contamination
from dimkeep.llm.token_counts import count_tokens
from dimkeep.llm.token_store import TokenStore
from dimkeep.llm.toxicity import ToxicityModel, train_on_labels
from dimkeep.llm.warc import read_archive, resolve_revisits, write_archive
from dimkeep.operators.grouping import aggregate
from dimkeep.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

MAX_SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3

# Hold out a quarter of the documents from training to evaluate the classifier.
HOLDOUT_CONDITION = "coalesce(crc32(CAST(doc_id AS string)) % 4 = 2, false)"

_N_NEIGHBOURS = 20
_N_RECALL_QUERIES = 100


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored_tokens(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as directly addressable codes, then read them back and checksum each document."""
    store = TokenStore.write(
        read_table(spark, source_dir, "documents"),
        target_dir or new_scratch_path(spark, "tokens"),
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"),
        end_id=2,
    )
    return store.documents().selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each ``vec_id`` divisible by 20, and log recall."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    index = CrossPolytopeIndex(vectors)
    queries = vectors.filter("vec_id % 20 = 0")
    neighbours = materialize(index.search(queries, _N_NEIGHBOURS), "neighbours")
    recall_queries = queries.orderBy(xxhash64("vec_id")).limit(_N_RECALL_QUERIES)
    log.info(
        "recall against brute force: %.3f",
        index.measure_recall(recall_queries, neighbours, _N_NEIGHBOURS),
    )
    return neighbours


def build_training_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, and add an ``ids_crc32`` checksum."""
    tokenizer_file = _resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    chunks = chunk_documents(
        documents, tokenizer_file, end_id=1, capacity=MAX_SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packed_documents(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's placement."""
    chunks = build_training_chunks(
        read_table(spark, source_dir, "documents"), tokenizer_dir
    )
    return pack_chunks(chunks.drop("ids"), MAX_SEQUENCE_TOKENS)


def archived_pages(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write pages to a deduplicated WARC archive, then read back the record for each page."""
    archive_dir = target_dir or new_scratch_path(spark, "archive")
    write_archive(read_table(spark, source_dir, "pages"), archive_dir)
    records = resolve_revisits(read_archive(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched item count and highest-coverage benchmark item."""
    documents = read_table(spark, source_dir, "documents")
    matches = find_contamination(documents, read_table(spark, source_dir, "benchmark"))
    top_matches = aggregate(
        matches,
        ["doc_id"],
        n_items="count(*)",
        item_id="min_by(item_id, (-coverage, item_id))",
        coverage="max(coverage)",
    )
    joined = documents.select("doc_id").join(top_matches, "doc_id", "left")
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coverage",
    )


def document_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the maximum sequence length."""
    model_file = _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, source_dir, "documents"), model_file)
    return counts.withColumn("over_limit", col("n_tokens") > MAX_SEQUENCE_TOKENS)


def build_toxicity_model(documents: DataFrame, source_dir: str) -> ToxicityModel:
    """Train the toxicity classifier, excluding the holdout documents and their labels."""
    labels = read_table(documents.sparkSession, source_dir, "labels")
    return train_on_labels(
        documents.filter(f"NOT {HOLDOUT_CONDITION}"),
        labels.filter(f"NOT {HOLDOUT_CONDITION}"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    documents = read_table(spark, source_dir, "documents")
    scores = documents.select(
        "doc_id",
        build_toxicity_model(documents, source_dir).score(documents).alias("score"),
    )
    return scores.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document counts and a digest of the remaining bytes."""
    return remove_repeats(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return find_near_duplicates(read_table(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return score_documents(read_table(spark, source_dir, "documents"))


def _resolve_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(resolved_dir, name)
