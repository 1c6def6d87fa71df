from __future__ import annotations

import itertools
import json
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimkeep.llm.addressable_codes import CHUNK_BITS, CodeReader, CodeWriter
from dimkeep.llm.arrays import unpack_binary_column
from dimkeep.llm.queries import stored_tokens
from dimkeep.llm.token_store import TokenStore
from dimkeep.llm.tokenizing import Encoder
from dimkeep.llm.word_table import WordTable
from dimkeep.sources.small import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    build_edge_case_corpus,
    read_table_rows,
)
from tests.support import sort_rows, tuples


def encode_parts(parts, chunk_bits=CHUNK_BITS):
    writer = CodeWriter(chunk_bits)
    for part in parts:
        writer.extend(np.array(part, np.uint32))
    return b"".join(writer.sections())


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1))),
    st.sampled_from([CHUNK_BITS, (8,) * 4, (1, 2, 4, 1, 8, 8, 8)]),
)
def test_addressable_codes_round_trip(parts, chunk_bits):
    reader = CodeReader(pa.BufferReader(encode_parts(parts, chunk_bits)).read_at)
    values = list(itertools.chain(*parts))
    assert reader.read(0, len(reader)).tolist() == values
    assert [reader[index] for index in range(len(values))] == values
    with pytest.raises(IndexError):
        reader[len(values)]


def test_random_access_reads_few_bytes_and_small_values_encode_compactly():
    values = np.minimum(np.random.default_rng(0).zipf(1.2, 200_000), 50_000)
    encoded, read_sizes = encode_parts([values]), []

    def read_at(n_bytes, position):
        read_sizes.append(n_bytes)
        return encoded[position : position + n_bytes]

    reader = CodeReader(read_at)
    for index in (0, 511, 512, 513, *range(1000, 200_000, 997), 199_999):
        read_sizes.clear()
        assert reader[index] == values[index]
        assert sum(read_sizes) <= 150
    assert len(encoded) < 1.5 * len(values)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("changed", [False, True])
def test_per_word_encoding_matches_reference_tokenizer(
    tokenizer_dir, tmp_path, name, changed
):
    config = json.loads((tokenizer_dir / name).read_text())
    if changed:
        config["pre_tokenizer"] = {
            "type": "ByteLevel",
            "add_prefix_space": True,
            "trim_offsets": True,
        }
    (tmp_path / name).write_text(json.dumps(config))
    rng = random.Random(2)
    fragments = [
        *" \n\t\r.,!?'aZ1é×÷ſ́ \u0085 　日Σ\x1c",
        " ",
        "\n",
        "'s",
        "'ll",
        "<|endoftext|>",
        "ing",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(fragments, k=12)) for _ in range(5000)
    ]

    ids, offsets = Encoder(json.dumps(config)).encode(pa.array(texts), end_id=2)
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == brute_force.token_ids(tmp_path / name, texts, 2)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("added", [[], ["aQ"], ["a_b"], ["b é"]])
def test_characters_within_and_around_words_match_reference_tokenizer(
    tokenizer_dir, tmp_path, name, added
):
    config = json.loads((tokenizer_dir / name).read_text())
    last_token = config["added_tokens"][-1]
    config["added_tokens"] += [
        last_token | {"id": last_token["id"] + 1, "content": content}
        for content in added
    ]
    (tmp_path / name).write_text(json.dumps(config))
    texts = [
        "{0}a a{0}b é{0}s {0} Z{0}{0} it's{0}<|endoftext|>{0}".format(chr(code_point))
        for code_point in range(0x600)
    ]

    encoder = Encoder(json.dumps(config))
    expected = brute_force.token_ids(tmp_path / name, texts, 2)
    for _ in ("new", "remembered"):
        ids, offsets = encoder.encode(pa.array(texts), end_id=2)
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None)
@given(
    st.lists(st.lists(st.from_regex("(x{30})?[\0aÿ]{1,4}", fullmatch=True))),
    st.sampled_from([1, 3, 16, 1000]),
)
def test_word_table_distinguishes_similar_words_at_any_load_factor(batches, capacity):
    table = WordTable(lambda words: (list(word.encode()) for word in words), capacity)
    for words in batches:
        actual = table.ids_of(
            *unpack_binary_column(pa.array(words, pa.string()))
        ).to_pylist()
        assert actual == [brute_force.as_bytes(list(word.encode())) for word in words]


def test_word_table_encodes_each_word_once():
    encoded_words = []
    words = [f"w{i}" for i in range(1000)]
    table = WordTable(
        lambda new_words: encoded_words.extend(new_words) or [[]] * len(new_words),
        capacity=1024,
    )
    for batch in (words[:600] * 2, words, words[::-1]):
        assert table.ids_of(*unpack_binary_column(pa.array(batch))).to_pylist() == [
            b""
        ] * len(batch)
    assert encoded_words == words


def expected_documents(tokenizer_dir, rows):
    rows = sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    ids = brute_force.token_ids(
        tokenizer_dir / "byte_bpe_50k.json", [text for _, text in rows], 2
    )
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            itertools.accumulate(map(len, ids), initial=0),
            ids,
        )
    )


def test_store_round_trips_edge_case_documents_and_looks_up_tokens(
    spark, tokenizer_dir, tmp_path
):
    rows = build_edge_case_corpus()
    store_dir = tmp_path / "with space"
    TokenStore.write(
        documents(spark, rows),
        str(store_dir),
        str(tokenizer_dir / "byte_bpe_50k.json"),
        2,
        shard_tokens=900,
    )
    # Simulate an orphan file left by a failed task attempt.
    (store_dir / "tokens-000000-0000-lost.dac").write_bytes(b"half a shard")
    store = TokenStore(spark, str(store_dir))
    expected = expected_documents(tokenizer_dir, rows)

    assert store.shards.count() > 5
    assert tuples(store.documents()) == [
        (doc_id, start, brute_force.as_bytes(ids)) for doc_id, start, ids in expected
    ]
    all_ids = [token for _, _, ids in expected for token in ids]
    valid_positions = [0, 0, *range(1, len(all_ids), 211), len(all_ids) - 1]
    positions_df = create_small_dataframe(
        spark,
        [[position] for position in [*valid_positions, -1, None, len(all_ids)]],
        "position bigint",
    )
    assert tuples(store.tokens_at(positions_df)) == sort_rows(
        (position, all_ids[position]) for position in valid_positions
    )


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, tokenizer_dir, target
):
    args = documents(spark, []), target, str(tokenizer_dir / "byte_bpe_50k.json"), 2
    assert TokenStore.write(*args).documents().isEmpty()
    with pytest.raises(FileExistsError):
        TokenStore.write(*args)


def test_job_returns_token_ranges_and_checksums_for_sample_documents(
    spark, sample_dir, tokenizer_dir
):
    expected = expected_documents(
        tokenizer_dir, read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert tuples(stored_tokens(spark, sample_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(brute_force.as_bytes(ids)))
        for doc_id, start, ids in expected
    ]
