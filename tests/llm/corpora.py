"""Small test corpora. All text in this directory is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dimkeep.sources.small import create_small_dataframe

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "digest",
    "row",
    "serial",
    "score",
    "start",
    "n_bytes",
    "spans",
    "kept",
    "length",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    " \t\n\r\v\f ",
    "one",
    "ONE",
    "two  words",
    " leading and trailing  ",
    "Ünïcödé café, naïve. Straße! ÉCOLE; Łódź? 3×, 4÷. é, ΟΔΟΣ İstanbul",
    "日本語のテキスト、句読点。 🙂🙂 한국어",
    "it's we'll 'tis don't\n\n\nnew\n paragraph \n nbsp  em　 x\u0085y \x1c z",
    "<|endoftext|> a<|startoftext|>b <s> </s><unk> <0x41> ▁under▁▁ score",
    "nul\x00byte 12345 1,000.50 a.b,c;d:e!f?g ...",
    "a" * 700,
    "ab " * 300,
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random pseudo-words with mixed case, accents and punctuation."""
    syllables = ["ka", "lo", "mi", "ne", "su", "ré", "Ta", "vo", "zi", "ß", "dor", "em"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", ".", ".\nAn"]) for word in words
    )


def build_edge_case_corpus() -> list[Document]:
    """Build a corpus with edge-case, very long and duplicate texts, a duplicate row, and negative, large and null IDs."""
    rng = random.Random(1)
    typical_texts = [generate_text(rng, rng.randint(1, 200)) for _ in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *typical_texts,
        typical_texts[0],
        typical_texts[0],
        generate_text(rng, 20_000),
    ]
    rows = [(index * 7 - 20, text) for index, text in enumerate(texts)]
    rows += [rows[20], (2**40, generate_text(rng, 60)), (None, generate_text(rng, 60))]
    return rng.sample(rows, len(rows))


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with extra columns to test for name collisions."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    return df.select(
        "*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table_rows(source_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{source_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
