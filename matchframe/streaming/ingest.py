"""Streaming jobs that ingest delivered files and clean the result feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from matchframe.functions.outcomes import PointScheme
from matchframe.operators.cleaning import validate_rows, select_typed_matches
from matchframe.operators.corrections import USABLE, typed_events
from matchframe.runtime import materialize, run_concurrently, spread
from matchframe.schemas import (
    RAW_FIELDS,
    RESULT_FEED_SCHEMA,
    RESULT_FILES_SCHEMA,
    TYPED_EVENTS_SCHEMA,
)
from matchframe.sources import deliveries
from matchframe.sources.files import Location
from matchframe.sources.manifest import FileManifest, Store
from matchframe.sources.pieces import LINES_BEFORE, read_in_chunks
from matchframe.sources.schemes import fix_scheme
from matchframe.sources.tables import is_parquet
from matchframe.streaming.batches import AVAILABLE_NOW, TriggerConfig, list_batch_files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class FileLoader:
    """Loads result files as they arrive, cleans their records and tracks each file's outcome in a ledger.

    The Parquet tables ``cleaned``, ``rejected_records``, ``rejected_files`` and ``ledger`` are
    partitioned by batch. A replayed batch overwrites its own partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(
        self,
        source: str,
        trigger: TriggerConfig = AVAILABLE_NOW,
        scheme: PointScheme | None = None,
    ) -> StreamingQuery:
        """Start streaming from a directory of ``*.csv`` files, or a Parquet table of their contents."""
        update = partial(self.update, fix_scheme(self.spark, self.folder, scheme))
        if is_parquet(self.spark, source):
            contents = trigger.read(self.spark, source, RESULT_FILES_SCHEMA)
            return trigger.start_updates(
                contents,
                self.folder,
                lambda batch_df, batch_id: update(spread(batch_df), batch_id),
            )
        reader = (
            trigger.reader(self.spark)
            .format("binaryFile")
            .options(**deliveries.get_folder_read_options())
        )
        files = reader.schema(_BINARY_FILE_SCHEMA).load(source)
        store = Store.of(Location(self.spark, source).address())
        # If tasks can open the files directly, stream only their metadata so large files can be read in chunks.
        stream_df = files.drop("content") if store else files
        return trigger.start_updates(
            stream_df,
            self.folder,
            lambda batch_df, batch_id: update(
                self._delivered(batch_df, batch_id, store), batch_id
            ),
        )

    def read(self, table: str = "ledger") -> DataFrame:
        """Read an output table. The ledger holds each file's status and total, accepted and rejected record counts."""
        return self.spark.read.parquet(f"{self.folder}/{table}").drop("batch")

    def update(self, scheme: PointScheme, files: DataFrame, batch_id: int) -> None:
        """Load one micro-batch. The ledger is written last, so it only lists fully loaded files."""

        def write_partition(table: str, df: DataFrame) -> None:
            df.write.mode("overwrite").parquet(
                f"{self.folder}/{table}/batch={batch_id}"
            )

        parsed_files = deliveries.parse_and_materialize(files)
        records = materialize(
            validate_rows(deliveries.extract_loaded_records(parsed_files))
        )
        key_cols = ["file_id", "record_no"]
        outputs = {
            "cleaned": select_typed_matches(
                records.filter("fault IS NULL"), key_cols, scheme=scheme
            ),
            "rejected_records": records.filter("fault IS NOT NULL").select(
                *key_cols, *RAW_FIELDS, "fault"
            ),
            "rejected_files": deliveries.get_rejected_files(parsed_files),
        }
        run_concurrently(
            self.spark,
            [partial(write_partition, table, df) for table, df in outputs.items()],
        )
        count_exprs = [
            "count(*) AS records",
            "count_if(fault IS NULL) AS accepted",
            "count(fault) AS rejected",
        ]
        counts = records.groupBy("file_id").agg(*map(expr, count_exprs))
        file_statuses = parsed_files.filter(f"nvl({LINES_BEFORE}, 0) = 0").select(
            "file_id", "file_name", "status"
        )
        write_partition(
            "ledger", file_statuses.join(counts, "file_id", "left").fillna(0)
        )

    def _delivered(
        self, batch_df: DataFrame, batch_id: int, store: Store | None
    ) -> DataFrame:
        """Return a batch's files with their contents.

        Spark emits no row for zero-byte files, so they are recovered from the checkpoint's source log.
        """
        if store:
            files = deliveries.to_deliveries(
                read_in_chunks(FileManifest.of_listing(store, batch_df)), LINES_BEFORE
            )
        else:
            files = spread(deliveries.to_deliveries(batch_df))
        empty_files = list_batch_files(
            batch_df.sparkSession, self.folder, batch_id
        ).join(batch_df.select("path"), "path", "anti")
        return files.unionByName(
            deliveries.create_empty_deliveries(materialize(empty_files)),
            allowMissingColumns=True,
        )


class FeedCleaner:
    """Cleans the result feed into a typed event table, deduplicated by ``event_id``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(
        self,
        source: str,
        trigger: TriggerConfig = AVAILABLE_NOW,
        scheme: PointScheme | None = None,
    ) -> StreamingQuery:
        """Start streaming the feed. Spark's state store tracks event ids for deduplication."""
        feed = trigger.read(self.spark, source, RESULT_FEED_SCHEMA).dropDuplicates(
            ["event_id"]
        )
        events = self._sorted_out(feed, fix_scheme(self.spark, self.folder, scheme))
        return (
            trigger.writer(events, self.folder)
            .partitionBy("usable")
            .format("parquet")
            .start(f"{self.folder}/events")
        )

    def read(self) -> DataFrame:
        """Return the cleaned events."""
        return self._stored().filter("usable").select(*TYPED_EVENTS_SCHEMA.names)

    def malformed(self) -> DataFrame:
        """Return the events that failed validation, in their original form."""
        return self._stored().filter("NOT usable").select("original.*")

    @staticmethod
    def _sorted_out(feed: DataFrame, scheme: PointScheme) -> DataFrame:
        validated_df = validate_rows(feed).selectExpr("*", f"{USABLE} AS usable")
        with_original_df = validated_df.selectExpr(
            "*", f"IF(usable, NULL, struct({', '.join(feed.columns)})) AS original"
        )
        return typed_events(with_original_df, "original", "usable", scheme=scheme)

    def _stored(self) -> DataFrame:
        schema = StructType(
            [
                *TYPED_EVENTS_SCHEMA,
                StructField("original", RESULT_FEED_SCHEMA),
                StructField("usable", BooleanType()),
            ]
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/events")
