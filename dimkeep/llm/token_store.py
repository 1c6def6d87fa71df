"""On-disk storage for a tokenized corpus, with random access to individual tokens.

A store is a directory of shard files plus a Parquet manifest, ``shards``. The manifest is written
last, and files missing from it are not part of the store. The shard file layout is::

    8 bytes           "DIMKDAC1"
    uint64            number of documents, n
    int64[n]          document ids, ascending
    int64[n + 1]      each document's token offset within the shard, then the end offset
    token ids         encoded as in :mod:`dimkeep.llm.addressable_codes`
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from dimkeep.llm.addressable_codes import CHUNK_BITS, CodeReader, CodeWriter
from dimkeep.llm.arrays import build_binary_column, lengths_to_offsets, run_starts
from dimkeep.llm.runtime import (
    Columns,
    VocabularyFile,
    select_corpus_texts,
    create_file,
    map_partitions,
    create_output_dir,
    open_file,
    iter_text_slices,
)
from dimkeep.llm.tokenizing import encoder_for
from dimkeep.operators.ordering import with_running_total
from dimkeep.sources.files import HadoopFileSystem
from dimkeep.sources.scratch import materialize

_MAGIC = b"DIMKDAC1"
_SHARD_SCHEMA = "file string, task int, number int, n_documents bigint, n_tokens bigint"
_READ_BATCH_TOKENS = 1 << 18
_POSITIONS_PER_JOIN_KEY = 1 << 20


class TokenStore:
    """A sharded, tokenized corpus stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = HadoopFileSystem(spark, folder).resolve(folder)
        self.shards = spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
            f"{self.folder}/shards"
        )

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = 1 << 25,
        chunk_bits: Sequence[int] = CHUNK_BITS,
    ) -> TokenStore:
        """Tokenize each text, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

        A shard is closed once it reaches ``shard_tokens`` tokens, and documents never span shards.
        Null or empty text is stored as just ``end_id``. Rows with duplicate ids are all stored,
        ordered by text. Rows with a null id are dropped. Other columns are ignored, and empty input
        produces an empty store. ``folder`` must be new or empty.
        """
        spark = documents.sparkSession
        folder = create_output_dir(spark, folder)
        texts = select_corpus_texts(documents).filter("doc_id IS NOT NULL")
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        write_partition = partial(
            _write_shards,
            folder=folder,
            vocabulary=VocabularyFile(spark, tokenizer_file),
            end_id=end_id,
            shard_tokens=shard_tokens,
            chunk_bits=chunk_bits,
        )
        shards = materialize(
            map_partitions(sorted_texts, write_partition, _SHARD_SCHEMA).withColumn(
                "store", lit(0)
            ),
            "shards",
        )
        shards = with_running_total(
            shards, "stop", "n_tokens", ["task", "number"], ["store"]
        )
        shards.withColumn("start", expr("stop - n_tokens")).drop(
            "stop", "store"
        ).write.parquet(f"{folder}/shards")
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset) and ``ids`` (little-endian uint32)."""
        n_partitions = int(
            self.shards.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shards = self.shards.select("file", "start").repartition(n_partitions, "file")
        return map_partitions(
            shards,
            partial(_read_shards, folder=self.folder),
            "doc_id bigint, start bigint, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position`` and ``token_id`` for each row whose ``position`` is within the store's bounds."""
        bucket_size = _POSITIONS_PER_JOIN_KEY
        join_key_expr = f"explode(sequence(start DIV {bucket_size}, (start + n_tokens - 1) DIV {bucket_size})) AS key"
        requested = positions.selectExpr(
            "CAST(position AS bigint) AS position", f"position DIV {bucket_size} AS key"
        )
        matched = requested.join(
            self.shards.selectExpr("file", "start", "n_tokens", join_key_expr), "key"
        )
        matched = matched.filter(
            "position >= start AND position < start + n_tokens"
        ).sortWithinPartitions("position")
        return map_partitions(
            matched,
            partial(_read_tokens, folder=self.folder),
            "position bigint, token_id bigint",
        )


class Shard:
    """Reader for an open shard file, e.g. in a training loop. ``shard.tokens[i]`` is the i-th token id."""

    def __init__(self, file: pa.NativeFile) -> None:
        if file.read_at(8, 0) != _MAGIC:
            raise ValueError("this is not a shard of a token store")
        self._file = file
        self._n_documents = int.from_bytes(file.read_at(8, 8), "little")
        self.tokens = CodeReader(file.read_at, 24 + 16 * self._n_documents)

    def index(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document ids and their token offsets."""
        index = np.frombuffer(self._file.read_at(16 * self._n_documents + 8, 16), "<i8")
        return index[: self._n_documents], index[self._n_documents :]


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: VocabularyFile,
    end_id: int,
    shard_tokens: int,
    chunk_bits: Sequence[int],
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    slices = (
        rows
        for batch in batches
        for rows in iter_text_slices(batch, min(shard_tokens, 2 << 20))
    )
    for shard_number, first_slice in enumerate(slices):
        writer = CodeWriter(chunk_bits)
        doc_ids = []
        lengths = []
        for rows in itertools.chain([first_slice], slices):
            token_ids, offsets = encoder_for(vocabulary).encode(rows["text"], end_id)
            writer.extend(token_ids)
            doc_ids.append(np.array(rows["doc_id"]))
            lengths.append(np.diff(offsets))
            if len(writer) >= shard_tokens:
                break
        doc_ids = np.concatenate(doc_ids)
        index = np.concatenate(
            [[len(doc_ids)], doc_ids, lengths_to_offsets(np.concatenate(lengths))]
        )
        # File names are unique per task attempt, so a straggler cannot overwrite a file in the manifest.
        file_name = (
            f"tokens-{partition_id:06d}-{shard_number:04d}-{uuid.uuid4().hex[:12]}.dac"
        )
        with create_file(f"{folder}/{file_name}") as file:
            file.writelines(
                itertools.chain(
                    [_MAGIC, index.astype("<i8").tobytes()], writer.sections()
                )
            )
        manifest_entry = {
            "file": file_name,
            "task": partition_id,
            "number": shard_number,
            "n_documents": len(doc_ids),
            "n_tokens": len(writer),
        }
        yield {column: [value] for column, value in manifest_entry.items()}


def _read_shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{folder}/{manifest_entry['file']}") as file:
            shard = Shard(file)
            doc_ids, offsets = shard.index()
            batch_boundaries = [
                *run_starts(offsets[:-1] // _READ_BATCH_TOKENS),
                len(doc_ids),
            ]
            for start, stop in itertools.pairwise(batch_boundaries):
                token_ids = shard.tokens.read(
                    int(offsets[start]), int(offsets[stop] - offsets[start])
                )
                yield {
                    "doc_id": doc_ids[start:stop],
                    "start": manifest_entry["start"] + offsets[start:stop],
                    "ids": build_binary_column(
                        token_ids.astype("<u4", copy=False),
                        offsets[start : stop + 1] - offsets[start],
                    ),
                }


def _read_tokens(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    for batch in batches:
        for (file_name, start), rows in itertools.groupby(
            batch.to_pylist(), lambda row: (row["file"], row["start"])
        ):
            positions = [row["position"] for row in rows]
            with open_file(f"{folder}/{file_name}") as file:
                tokens = Shard(file).tokens
                yield {
                    "position": positions,
                    "token_id": [tokens[position - start] for position in positions],
                }
