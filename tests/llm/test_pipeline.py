from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from dimkeep.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text
from tests.support import tuples

RNG = random.Random(12)
ITEM = generate_text(RNG, 20)
PASSAGE = generate_text(RNG, 60)
ORIGINAL = generate_text(RNG, 200)

CLEAN_DOCS = [
    *((doc_id, generate_text(RNG, 40)) for doc_id in range(300)),
    (300, None),
    (301, ""),
    (302, generate_text(RNG, 9000)),
]
CLEAN_DOCS += [(None, generate_text(RNG, 40))]
# "grumbl" is a synthetic placeholder for a toxic term.
TOXIC_DOCS = [
    (doc_id, f"{generate_text(RNG, 30)} grumbl") for doc_id in range(1000, 1050)
]
DUPLICATE_DOCS = [
    (2000, ORIGINAL),
    (2001, ORIGINAL),
    (2002, f"{ORIGINAL} more"),
    CLEAN_DOCS[0],
]
SHARED_PASSAGE_DOCS = [
    (3000, f"First words<{PASSAGE}>{generate_text(RNG, 60)}"),
    (3001, f"{generate_text(RNG, 60)}[{PASSAGE}]"),
    (3002, PASSAGE),
]
CONTAMINATED_DOCS = [
    (4000, f"{generate_text(RNG, 50)} {ITEM} {generate_text(RNG, 50)}")
]


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        {"doc_id": row[0], "toxic": int(row in TOXIC_DOCS)}
        for row in (CLEAN_DOCS + TOXIC_DOCS)[::2]
    ]
    pq.write_table(pa.Table.from_pylist(labels), corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def collect_stage_results(spark, rows, source_dir):
    docs_df = documents(spark, rows).withColumns(
        {"n_chars": length("text"), "lang": lit(None).cast("string")}
    )
    input_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        results[name] = docs_df = materialize(stage(spark, docs_df, source_dir), name)
    return results


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(
    spark, source_dir, tokenizer_dir
):
    rows = (
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + CONTAMINATED_DOCS
    )
    results = collect_stage_results(spark, rows, source_dir)
    remaining_ids = {doc_id for doc_id, _ in rows}
    for name, removed_ids in zip(
        results, [range(1000, 1050), [2001, 2002], [3002], [4000], []]
    ):
        remaining_ids -= set(removed_ids)
        assert {
            row.doc_id for row in results[name].select("doc_id").collect()
        } == remaining_ids, name

    retained_rows = tuples(
        results["decontamination"].select("doc_id", "text", "n_chars")
    )
    text_by_doc = {doc_id: text for doc_id, text, _ in retained_rows}
    assert len(retained_rows) == len(remaining_ids) and all(
        n_chars == len(text) for _, text, n_chars in retained_rows if text
    )
    assert all(
        text_by_doc[doc_id] == text for doc_id, text in [*CLEAN_DOCS, DUPLICATE_DOCS[0]]
    )
    assert text_by_doc[3000].startswith("First words<>") and text_by_doc[3001].endswith(
        "[]"
    )

    token_ids_by_doc = dict.fromkeys(text_by_doc, b"")
    for doc_id, _, ids in tuples(results["packing"].select("doc_id", "piece", "ids")):
        token_ids_by_doc[doc_id] += ids
    expected = brute_force.token_ids(
        tokenizer_dir / "word_bpe_49k.json", list(text_by_doc.values()), 1
    )
    assert list(token_ids_by_doc.values()) == list(map(brute_force.as_bytes, expected))


def test_all_stages_handle_empty_input(spark, source_dir):
    assert all(
        result_df.isEmpty()
        for result_df in collect_stage_results(spark, [], source_dir).values()
    )


def test_run_packs_most_sample_documents(spark, sample_dir):
    packed_df = corpus_pipeline.run(spark, sample_dir)
    n_documents, max_sequence_length = packed_df.selectExpr(
        "count(DISTINCT doc_id)", "max(offset + length)"
    ).first()
    assert 120 < n_documents < 190 and max_sequence_length <= 4096
