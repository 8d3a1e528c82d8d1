"""Helpers for streaming file sources and persisting micro-batch state across restarts."""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from matchframe.runtime import scratch_scope
from matchframe.sources.files import Location
from matchframe.sources.stored import StoredTable

# Number of batches to retain replaced files before deleting them, so active readers have time to finish.
RETAINED_VERSIONS = 32

_CHECKPOINT_DIR = "_checkpoint"

# Bucket matches into ranges of one million ids. The modulus caps the bucket count when ids are sparse.
MATCH_BUCKET_SQL = "pmod(match_id DIV 1000000, 16384)"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: process the available data and stop, or run indefinitely at the interval ``every``."""

    files_per_batch: int | None = None
    every: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` new files per micro-batch, if set."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.options(**options)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory of Parquet files, or a single Parquet file, as a stream."""
        if Location(spark, path).is_file():
            # The file source only accepts directories and glob patterns.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        return self.reader(spark).schema(schema).parquet(path)

    def writer(self, stream_df: DataFrame, folder: str) -> DataStreamWriter:
        """Return a stream writer that uses this trigger and checkpoints under the job's ``folder``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", f"{folder}/{_CHECKPOINT_DIR}"
        ).trigger(**trigger)

    def start_updates(
        self,
        stream_df: DataFrame,
        folder: str,
        update: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that passes each batch's new or changed rows to ``update``, then cleans up scratch data."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                update(batch_df, batch_id)

        return (
            self.writer(stream_df, folder)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


AVAILABLE_NOW = TriggerConfig()


def list_batch_files(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Return the ``path`` of each input file in a batch, without listing the source directory.

    The job must have a single file source. The checkpoint records each batch's end offset in the source log,
    and the log lists the files at each offset.
    """
    checkpoint_dir = f"{folder}/{_CHECKPOINT_DIR}"

    def read_end_offset(batch: int) -> int:
        return json.loads(
            Location(spark, f"{checkpoint_dir}/offsets/{batch}")
            .read_text()
            .splitlines()[-1]
        )["logOffset"]

    offsets = range(
        read_end_offset(batch_id - 1) + 1 if batch_id else 0,
        read_end_offset(batch_id) + 1,
    )
    log_paths = [
        f"{checkpoint_dir}/sources/0/{{{offset},{offset}.compact}}"
        for offset in offsets
    ]
    entries = spark.read.json(log_paths, "path string, batchId bigint").filter(
        col("batchId").isin(*offsets)
    )
    return entries.selectExpr(
        "regexp_replace(url_decode(replace(path, '+', '%2B')), ':///', ':/') AS path"
    ).distinct()


def open_live_table(
    spark: SparkSession, path: str, partition_by: str | None = None
) -> StoredTable:
    """Open a table that a stream updates on every micro-batch."""
    return StoredTable(spark, path, partition_by, RETAINED_VERSIONS)


@dataclass(frozen=True)
class BatchLog:
    """A log of partial aggregates per micro-batch. ``summarise`` must be able to re-aggregate its own output."""

    table: StoredTable
    summarise: Callable[[DataFrame], DataFrame]

    def record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's aggregates, unless it is a replay, and return them as stored."""

        def aggregate_batch(df: DataFrame, batch: int) -> DataFrame:
            return self.summarise(df.drop("batch")).withColumn(
                "batch", lit(batch).cast("bigint")
            )

        self.table.append(
            aggregate_batch(batch_df, batch_id),
            batch_id,
            merge=lambda previous_df: aggregate_batch(previous_df, batch_id - 1),
        )
        return self.table.added_in(batch_id).drop("batch")

    def through(self, batch_id: int, partitions: Collection | None = None) -> DataFrame:
        """Return the aggregates up to and including ``batch_id``, which must be the latest or previous batch."""
        return self.table.read(partitions).filter(f"batch <= {batch_id}").drop("batch")


class MatchLookup:
    """Looks up a batch's matches in much larger tables partitioned by MATCH_BUCKET_SQL."""

    def __init__(self, batch_df: DataFrame):
        self.ids = batch_df.select("match_id")
        stats_df = self.ids.selectExpr(
            f"collect_set({MATCH_BUCKET_SQL})", "min(match_id)", "max(match_id)"
        )
        self.buckets, *self.span = stats_df.first()

    def in_table(self, table: StoredTable) -> DataFrame:
        """Return the table's rows for these matches, reading only the relevant buckets."""
        return self._among(table.read(self.buckets))

    def in_log(self, log: BatchLog, batch_id: int) -> DataFrame:
        """Return the log's rows for these matches through ``batch_id``, reading only the relevant buckets."""
        return self._among(log.through(batch_id, self.buckets))

    def _among(self, df: DataFrame) -> DataFrame:
        return df.filter(col("match_id").between(*self.span)).join(
            self.ids, "match_id", "semi"
        )
