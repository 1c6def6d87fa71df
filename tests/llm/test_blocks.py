from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from dimkeep.llm.backoff import score_documents
from dimkeep.llm.blocks import FAN_OUT, Blocks, KeyCounts, ranges_per_level
from dimkeep.llm.repeats import remove_repeats
from dimkeep.sources.small import create_small_dataframe
from tests.llm.corpora import documents, build_edge_case_corpus
from tests.support import sort_rows, settings, tuples


@pytest.mark.parametrize("n_blocks", [1, 2, 85, 8192, 8193, 17_000_000, 8192**2 + 1])
def test_uses_minimum_levels_within_fan_out_limit(n_blocks):
    levels = ranges_per_level(n_blocks, 8192)
    assert all(
        finer % coarser == 0 and finer // coarser <= 8192
        for coarser, finer in pairwise([1, *levels])
    )
    assert n_blocks <= levels[-1] <= 1.02 * n_blocks
    assert len(levels) == 1 or 8192 ** (len(levels) - 1) < n_blocks


@pytest.mark.parametrize("fan_out", [3, 5, 23])
def test_totals_are_exact_for_any_number_of_shuffle_levels(spark, fan_out):
    rng, n_blocks = random.Random(4), 23
    hot_key, *regular_keys = [
        0,
        -1,
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(400)),
    ]
    rows = [
        (block, key)
        for block in range(2, n_blocks)
        for key in [hot_key, *rng.choices(regular_keys, k=30)]
    ]
    rows += [(2, key) for key in regular_keys[:3]]

    def count_keys(block):
        keys, counts = np.unique(
            np.asarray(block["key"].drop_null()).view(np.uint64), return_counts=True
        )
        return KeyCounts(keys, counts, np.full(len(keys), block["block"][0].as_py()))

    def emit_totals(block, totals):
        keys, _, block_ids = count_keys(block)
        yield {
            "block": block_ids,
            "key": keys.view(np.int64),
            "total": totals.counts,
            "label": totals.labels,
        }

    # Block 0 has no rows, and block 1 has no keys.
    blocks = Blocks(
        create_small_dataframe(spark, [(1, None), *rows], "block int, key bigint"),
        n_blocks,
    )
    with settings(spark, {FAN_OUT.key: fan_out}):
        actual = tuples(
            blocks.join_counts(
                count_keys,
                emit_totals,
                "block int, key bigint, total bigint, label bigint",
            )
        )
    totals = Counter(key for _, key in rows)
    min_block_by_key = {key: block for block, key in sorted(rows, reverse=True)}
    assert actual == sort_rows(
        (block, key, totals[key], min_block_by_key[key] * (totals[key] > 1))
        for block, key in set(rows)
    )


@pytest.mark.usefixtures("many_blocks")
@pytest.mark.parametrize(
    ("operator", "column"), [(score_documents, "log10_score"), (remove_repeats, "kept")]
)
def test_multi_level_shuffle_preserves_operator_results(spark, operator, column):
    corpus_df = documents(spark, build_edge_case_corpus())
    expected = tuples(operator(corpus_df).select("doc_id", column))
    with settings(spark, {FAN_OUT.key: 6}):
        assert tuples(operator(corpus_df).select("doc_id", column)) == expected
