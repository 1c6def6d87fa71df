"""Shared consumer logic: exactly-once micro-batch processing and deduplication of redelivered messages."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from dimkeep.operators.grouping import deduplicate_by_id
from dimkeep.operators.keys import exclude_written_messages
from dimkeep.plans.spec import TableSpec
from dimkeep.sources.files import enable_timestamp_statistics
from dimkeep.sources.inputs import CUSTOMER_FEED
from dimkeep.sources.scratch import short_lived_scratch
from dimkeep.sources.warehouse import TimeRanges, Table, Warehouse

_TIME_COLUMNS = ("changed_at", "received_at")


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. It has the same rows and label when replayed after a restart."""

    rows: DataFrame
    label: str
    _observed: dict[str, Sequence[int]] = field(
        default_factory=dict, init=False, compare=False
    )

    @cached_property
    def spans(self) -> TimeRanges:
        """The min/max of each timestamp column, saved with the batch's loads so later batches can prune them."""
        return self._observed or self.rows.selectExpr(*self._bounds()).first().asDict()

    @contextmanager
    def measuring_spans(self) -> Iterator[DataFrame]:
        """Yield the rows, observing :attr:`spans` to avoid a separate scan. The block must evaluate every row."""
        observation = Observation()
        yield self.rows.observe(observation, *map(expr, self._bounds()))
        # Spark drops the observation when a stage is empty, which makes ``get`` fail.
        if observation._jo.getRow().length():
            self._observed.update(observation.get)

    def around(self, column: str, before: int = 0, after: int = 0) -> TimeRanges:
        """Return the batch's time range for a column, padded by ``before`` and ``after`` microseconds."""
        start, end = self.spans[column]
        return {column: (start - before, end + after)}

    def unseen(self, id_column: str, tables: Sequence[Table]) -> DataFrame:
        """Deduplicate the messages and exclude those that an earlier batch wrote to any of ``tables``.

        Duplicates share the original's ``received_at``, so only loads in that time range are scanned.
        """
        deduped_df = deduplicate_by_id(
            self.rows.filter(f"{id_column} IS NOT NULL"), id_column
        )
        existing_dfs = (
            table.read(without=self.label, within=self.around("received_at"))
            for table in tables
        )
        return exclude_written_messages(deduped_df, id_column, *existing_dfs)

    def _bounds(self) -> list[str]:
        # An empty batch gets an empty range (start > end).
        return [
            f"array(coalesce(unix_micros(min({name})), 1), coalesce(unix_micros(max({name})), 0)) AS {name}"
            for name in _TIME_COLUMNS
            if name in self.rows.columns
        ]


class Consumer(ABC):
    """Base class for streaming jobs that write to the tables of one warehouse.

    Each micro-batch's writes are committed atomically under its label, so a batch replayed after a
    restart writes either everything or nothing.
    """

    name: str
    feeds: Sequence[TableSpec] = (CUSTOMER_FEED,)
    """The input streams, each with its required columns."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @abstractmethod
    def handle(self, batch: MicroBatch) -> None:
        """Process one micro-batch and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the cumulative result of all processed micro-batches from the tables."""

    def settle(self) -> None:
        """Run deferred writes that are too costly for every micro-batch. Call while the query is stopped."""

    def start(
        self, *streams: DataFrame, every: str | None = None, progress: str = "live"
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with an available-now trigger if it is unset.

        The query resumes from the checkpoint named ``progress``. Different sources need a different checkpoint.
        """
        projected_streams = (
            stream.selectExpr(*feed.column_names)
            for stream, feed in zip(streams, self.feeds, strict=True)
        )
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            projected_streams,
        )
        writer = combined_df.writeStream.foreachBatch(self._handle_batch)
        writer = writer.option(
            "checkpointLocation",
            f"{self.warehouse.root}/_streams/{self.name}/{progress}",
        )
        trigger_options = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger_options).start()

    def catch_up(self, *streams: DataFrame, progress: str = "live") -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, progress=progress).awaitTermination()

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query runs in a cloned session, so this does not affect the caller's config.
        enable_timestamp_statistics(batch_df.sparkSession)
        # Batch IDs reset when a checkpoint is lost, but the query ID changes too, so labels stay unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_scratch(self.warehouse.spark), self.warehouse.all_or_none():
            self.handle(MicroBatch(batch_df, f"{self.name}-{query_id}-{batch_id}"))
