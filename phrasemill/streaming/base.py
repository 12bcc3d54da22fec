"""Shared streaming infrastructure: checkpointing, idempotent sinks and message deduplication.

After a restart, Spark replays an uncommitted micro-batch with the same batch ID and rows. Every sink here writes each
batch ID only once, so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phrasemill.sources.outputs import NumberedFolders, read_results
from phrasemill.sources.scratch import scratch_path, scratch_scope

# Number of parts in one tier that are compacted into a single part of the next tier.
TIER_SIZE = 4

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class MergedTable:
    """A keyed table with streaming upserts and tiered compaction. ``merge`` reduces its input to one row per key.

    Every batch writes one part. Every fourth batch compacts the previous three parts into its own, every sixteenth
    also includes the three compacted parts before those, and so on. Each row is therefore rewritten once per tier.
    The active parts (at most three per tier) are derived from the batch ID alone, so no directory listing is needed
    however long the stream has run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, merge: Callable[[DataFrame], DataFrame]
    ):
        self.spark = spark
        self.folder = folder
        self.merge = merge
        self.parts = NumberedFolders(spark, folder, "part")

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch into the table. ``df`` must have one row per key."""
        ids_to_compact = sorted(
            set(get_active_parts(batch_id - 1)) - set(get_active_parts(batch_id))
        )
        self.parts.write(
            batch_id,
            (
                self.merge(df.unionByName(self._read(ids_to_compact)))
                if ids_to_compact
                else df
            ),
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest complete batch."""
        active_parts = get_active_parts(self.parts.latest())
        return (
            self.merge(self._read(active_parts))
            if len(active_parts) > 1
            else self._read(active_parts)
        )

    def read_unmerged(self, batch_id: int) -> DataFrame:
        """Read the rows as of a stored batch, possibly several per key, for callers that aggregate them anyway."""
        return self._read(get_active_parts(batch_id))

    def _read(self, part_ids: list[int]) -> DataFrame:
        return read_results(
            self.spark, self.folder, [self.parts.path(part_id) for part_id in part_ids]
        )


def get_active_parts(batch_id: int) -> list[int]:
    """Return the IDs of the ``MergedTable`` parts that cover every batch through ``batch_id`` exactly once."""
    part_ids = []
    n_batches = batch_id + 1
    batches_per_part = 1
    while n_batches:
        while n_batches % (batches_per_part * TIER_SIZE) == 0:
            batches_per_part *= TIER_SIZE
        part_ids.append(n_batches - 1)
        n_batches -= batches_per_part
    return part_ids


def make_sum_merger(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``merge`` function that groups by ``keys`` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder``. Restart with the same path to resume."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``.

        Without an interval, the query processes all available data and stops. ``partitions`` sets the number of state
        store partitions (one per core by default) and is fixed after the first run.
        """
        writer = self.prepare(stream_df).writeStream.foreachBatch(self._run_batch)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # A query copies the session config when it starts, so the caller's value can be restored immediately.
        conf = stream_df.sparkSession.conf
        original_partitions = stream_df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY)
        conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            partitions or self.spark.sparkContext.defaultParallelism,
        )
        try:
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede the sink."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process(batch_df, batch_id)


class ChatJob(StreamJob, ABC):
    """A streaming job that deduplicates chat messages by ``utterance_id``.

    There is no watermark, because duplicates can arrive arbitrarily late and late messages must still be counted.
    The state store holds only the IDs, eight bytes each.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "utterance_id", "sent_at", "utterance_text"
        ).dropDuplicates(["utterance_id"])

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch: IDs only enter the state store when it is consumed, which sinks skip on a replay.
        # Reading it back in the job's own session also restores adaptive execution, which stateful queries disable.
        with scratch_scope(self.spark):
            path = scratch_path(self.spark, "messages")
            batch_df.write.parquet(path)
            self.process(
                self.spark.read.schema(batch_df.schema).parquet(path), batch_id
            )
