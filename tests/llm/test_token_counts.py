from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor

from dimkeep.llm.queries import document_token_counts
from dimkeep.llm.token_counts import count_tokens
from tests.llm.corpora import documents, build_edge_case_corpus, read_table_rows
from tests.support import sort_rows, tuples


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return str(tokenizer_dir / "piece_bpe_32k.model")


def expected_counts(model_file, rows):
    tokenizer = SentencePieceProcessor(model_file=model_file)
    return sort_rows(
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    )


@pytest.mark.parametrize("n_common", [0, 50, 250_000])
def test_counts_match_sentencepiece_for_any_pre_token_broadcast_size(
    spark, model_file, n_common
):
    rng = random.Random(7)
    fragments = [
        *" \n\t\r.,;)'\"▁aZ1é́ 日本🙂\x00",
        " ",
        "  ",
        " " * 17,
        "the",
        "ing",
        "<s>",
        "<0x0A>",
        "--",
        "ст",
    ]
    rows = build_edge_case_corpus() + [
        (1000 + i, "".join(rng.choices(fragments, k=14))) for i in range(3000)
    ]
    assert tuples(
        count_tokens(documents(spark, rows), model_file, n_common, 500)
    ) == expected_counts(model_file, rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_table_without_text_has_no_tokens(spark, model_file, rows):
    assert tuples(count_tokens(documents(spark, rows), model_file)) == [
        (doc_id, 0, 0) for doc_id, _ in rows
    ]


def test_job_counts_tokens_in_sample_documents(spark, sample_dir, model_file):
    expected = expected_counts(
        model_file, read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert tuples(document_token_counts(spark, sample_dir)) == [
        (*row, row[2] > 4096) for row in expected
    ]
