"""Tuning settings read from the Spark session. They affect the execution strategy, never the result."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A key with more rows than this, or more row pairs in a join, is salted across several tasks.
HOT_KEY_ROWS = Setting("spark.dimkeep.hotKeyRows", 20_000)

# Lookup tables up to this size are broadcast; larger ones use a shuffle join.
BROADCAST_BYTES = Setting("spark.dimkeep.broadcastBytes", 2 * 1024 * 1024)

# An iterative computation finishes in memory once at most this many rows remain.
IN_MEMORY_ROWS = Setting("spark.dimkeep.inMemoryRows", 50_000)

# Approximate maximum number of bytes that a stream reads from a feed's files per trigger.
TRIGGER_BYTES = Setting("spark.dimkeep.triggerBytes", 16 * 1024**3)

# A table that a stream fully scans on every trigger is compacted once it has more small loads than this.
MAX_UNCOMPACTED_LOADS = Setting("spark.dimkeep.looseLoads", 16)
