"""List, read and write files on the executors, without collecting the full listing on a single node.

Spark's built-in file sources plan from a complete listing and skip zero-byte files. Here the listing is a
DataFrame that tasks build by traversing directories with Arrow file systems. Its columns and path format
match Spark's ``binaryFile`` source.
"""

import math
import re
import uuid
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from matchframe.runtime import materialize_with_metrics, measure, small_table
from matchframe.sources.files import STAGING_PREFIX, Location

_ENTRIES = pa.schema(
    {
        "path": pa.string(),
        "modificationTime": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
# Maximum directories listed per task. Any remaining ones are redistributed across tasks in the next pass.
_FOLDERS_PER_TASK = 64
# Size read partitions as Spark does: a target number of bytes per task, plus a fixed cost per file opened.
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 64 << 10
_BATCH_BYTES = 8 << 20
MAX_FILE_BYTES = 256 << 20
# Names that Spark's file readers ignore.
_HIDDEN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3"}
_FIGURES = {
    "count": "count(length)",
    "size": "nvl(sum(length), 0)",
    "largest": "nvl(max(length), 0)",
}


@dataclass(frozen=True)
class Store:
    """A file system that tasks can open without the JVM, identified by its ``origin`` (URI scheme and authority)."""

    origin: str

    @classmethod
    def of(cls, address: str) -> "Store | None":
        """Return the store for a directory URI, or None if the directory is missing or Arrow cannot access it."""
        store = cls(re.match(r"[^:]+:(?://[^/]*)?", address)[0])
        try:
            fs, root = store.open()
            return (
                store
                if fs.get_file_info(root + store.inner(address)).type
                == FileType.Directory
                else None
            )
        except (OSError, pa.ArrowException):
            return None

    def open(self) -> tuple[FileSystem, str]:
        """Return the Arrow file system and the root prefix to prepend to :meth:`inner` paths."""
        scheme, _, authority = self.origin.partition(":")
        fs, root = FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}/"
        )
        return fs, root.rstrip("/")

    def inner(self, address: str) -> str:
        """Strip the scheme and authority from a URI."""
        return address.removeprefix(self.origin)


def matches(name: str, pattern: str) -> bool:
    """Return whether a name matches a Hadoop-style glob pattern, including ``{a,b}`` and ``[^a]``."""
    if brace_match := re.fullmatch(r"(.*)\{([^{}]*)\}(.*)", pattern):
        return any(
            matches(name, brace_match[1] + choice + brace_match[3])
            for choice in brace_match[2].split(",")
        )
    return fnmatchcase(name, pattern.replace("[^", "[!"))


def _walk_folders(
    batches: Iterator[pa.RecordBatch], store: Store, pattern: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Traverse up to ``budget`` directories breadth-first, yielding matching files and then unvisited directories."""
    fs, root = store.open()
    pending_dirs = deque(
        path for batch in batches for path in batch["path"].to_pylist()
    )
    while pending_dirs and (budget := budget - 1) >= 0:
        matched_files = []
        for entry in fs.get_file_info(
            FileSelector(root + store.inner(pending_dirs.popleft()))
        ):
            name, path = entry.base_name, store.origin + entry.path.removeprefix(root)
            if _HIDDEN.fullmatch(name):
                continue
            if entry.type == FileType.Directory:
                pending_dirs.append(path)
            elif entry.is_file and matches(name, pattern):
                matched_files.append(
                    {
                        "path": path,
                        "modificationTime": entry.mtime,
                        "length": entry.size,
                        "is_folder": False,
                    }
                )
        yield pa.RecordBatch.from_pylist(matched_files, _ENTRIES)
    yield pa.RecordBatch.from_pylist(
        [{"path": path, "is_folder": True} for path in pending_dirs], _ENTRIES
    )


def _read_file_batches(
    batches: Iterator[pa.RecordBatch], store: Store
) -> Iterator[pa.RecordBatch]:
    fs, root = store.open()
    for batch in batches:
        contents, size = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), start=1):
            with fs.open_input_file(root + store.inner(path)) as file:
                contents.append(file.read())
            size += len(contents[-1])
            if size >= _BATCH_BYTES or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, size = [], 0


def _write_file_batches(
    batches: Iterator[pa.RecordBatch], store: Store, folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = store.open()
    created_dirs = set()
    staging_name = STAGING_PREFIX + uuid.uuid4().hex
    for batch in batches:
        for name, content in zip(
            batch["name"].to_pylist(), batch["content"].to_pylist(), strict=True
        ):
            path = f"{root}{store.inner(folder)}/{name}"
            if (parent := path.rpartition("/")[0]) not in created_dirs:
                fs.create_dir(parent)
                created_dirs.add(parent)
            with fs.open_output_stream(
                f"{parent}/{staging_name}", compression=None
            ) as file:
                file.write(content or b"")
            fs.move(f"{parent}/{staging_name}", path)
        yield pa.record_batch({"files": [len(batch)]})


@dataclass(frozen=True)
class FileManifest:
    """A materialized listing of ``files`` (``path``, ``modificationTime``, ``length``) with summary metrics."""

    store: Store
    files: DataFrame
    count: int
    size: int
    largest: int

    @classmethod
    def of(
        cls, spark: SparkSession, folder: str, pattern: str = "*"
    ) -> "FileManifest | None":
        """Recursively list files whose names match a glob ``pattern``. Return None if ``folder`` has no Store."""
        address = Location(spark, folder).address()
        if (store := Store.of(address)) is None:
            return None
        walk = partial(
            _walk_folders, store=store, pattern=pattern, budget=_FOLDERS_PER_TASK
        )
        pending_dirs = small_table(spark, [(address,)], "path string").coalesce(1)
        listings = []
        count = size = largest = 0
        while True:
            entries, metrics = materialize_with_metrics(
                pending_dirs.mapInArrow(walk, from_arrow_schema(_ENTRIES)),
                folders="count_if(is_folder)",
                **_FIGURES,
            )
            listings.append(entries.where("NOT is_folder").drop("is_folder"))
            count = count + metrics["count"]
            size = size + metrics["size"]
            largest = max(largest, metrics["largest"])
            if not metrics["folders"]:
                return cls(
                    store, reduce(DataFrame.union, listings), count, size, largest
                )
            pending_dirs = _repartition_entries(
                entries.where("is_folder"),
                metrics["folders"],
                2 * metrics["folders"] / _FOLDERS_PER_TASK,
            )

    @classmethod
    def of_listing(cls, store: Store, files: DataFrame) -> "FileManifest":
        """Build a manifest from an existing listing of ``files``, such as a streaming micro-batch."""
        materialized_df, metrics = materialize_with_metrics(files, **_FIGURES)
        return cls(store, materialized_df, **metrics)

    @classmethod
    def of_file(
        cls, spark: SparkSession, path: str, pattern: str = "*"
    ) -> "FileManifest | None":
        """Build a manifest for a single file, which is listed only if its name matches ``pattern``.

        Return None for a directory, an empty file or a file without a Store.
        """
        file = Location(spark, path)
        folder = file.address().rpartition("/")[0]
        if not (file.is_file() and file.size() and (store := Store.of(f"{folder}/"))):
            return None
        return cls.of_listing(
            store,
            spark.read.load(path, "binaryFile", pathGlobFilter=pattern).drop("content"),
        )

    def split_by_length(self, limit: int) -> tuple["FileManifest", "FileManifest"]:
        """Split into two manifests: files of at most ``limit`` bytes, and larger files."""
        if self.largest <= limit:
            return self, FileManifest(
                self.store, self.files.limit(0), count=0, size=0, largest=0
            )
        subsets = self.files.where(col("length") <= limit), self.files.where(
            col("length") > limit
        )
        small, large = (
            FileManifest(self.store, files, **measure(files, **_FIGURES))
            for files in subsets
        )
        return small, large

    def with_contents(self) -> DataFrame:
        """Return the files with their full binary ``content``, read after repartitioning so it is never shuffled.

        Raise ValueError before reading anything if a file exceeds MAX_FILE_BYTES.
        """
        if self.largest > MAX_FILE_BYTES:
            path = self.files.where(col("length") == self.largest).first().path
            raise ValueError(f"{path} is too large to be read whole; read it in pieces")
        repartitioned_df = dealt_for_reading(self.files, self.count, self.size)
        return repartitioned_df.mapInArrow(
            partial(_read_file_batches, store=self.store),
            f"{self.files.schema.toDDL()}, content binary",
        )


def _repartition_entries(entries: DataFrame, count: int, tasks: float) -> DataFrame:
    """Repartition ``count`` entries into at least ``tasks`` partitions, using every core if there are enough entries."""
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    return entries.repartition(max(math.ceil(tasks), min(count, parallelism), 1))


def dealt_for_reading(entries: DataFrame, count: int, size: int) -> DataFrame:
    """Repartition ``count`` files or byte ranges, totalling ``size`` bytes, across read tasks."""
    return _repartition_entries(
        entries, count, (size + count * _OPEN_COST_BYTES) / _TASK_BYTES
    )


def write_files(files: DataFrame, folder: str, store: Store) -> None:
    """Write each row's ``content`` to its relative ``name``. Each file appears atomically, and retries overwrite it."""
    address = Location(files.sparkSession, folder).address()
    df = files.select("name", col("content").cast("binary"))
    df.mapInArrow(
        partial(_write_file_batches, store=store, folder=address), "files bigint"
    ).write.save(None, "noop", "append")
