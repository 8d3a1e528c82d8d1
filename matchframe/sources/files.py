"""Small-file utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import permutations, product

from pyspark.sql import SparkSession

# Name prefix for staging files that have not yet been renamed to their final path.
STAGING_PREFIX = ".draft-"
_REPLACED_PREFIX = "replaced-"


class Location:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def address(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path exists and is a file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        return bool(self._fs.globStatus(self._new_path(self._path, pattern)))

    def holds_only(self, pattern: str) -> bool:
        """Return whether every entry in this directory matches a glob pattern. The directory must exist."""
        matching = self._fs.listStatus(
            self._path, getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        )
        return len(matching) == len(self._fs.listStatus(self._path))

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this path or a descendant of it, comparing fully qualified URIs."""
        base_uri, other_uri = (
            location.address().rstrip("/") + "/" for location in (self, other)
        )
        return other_uri.startswith(base_uri)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file by renaming a staging file, so readers never see a partial write."""
        staging_path = self._new_path(
            self._path.getParent(), f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        )
        stream = self._fs.create(staging_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(staging_path, self._path):
            raise FileExistsError(self._path.toString())

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def move_to(self, destination: "Location") -> None:
        """Move this directory within the same file system. The destination must not exist."""
        self._fs.mkdirs(destination._path.getParent())
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise OSError(f"Cannot move {self.address()} to {destination.address()}")

    def remove(self) -> None:
        """Delete this directory recursively. Only used for scratch and staging data created by the same run."""
        self._fs.delete(self._path, True)


def _get_versions_folder(spark: SparkSession, path: str) -> str:
    parent, _, name = Location(spark, path).address().rpartition("/")
    return f"{parent}/.{name}.versions"


def list_replaced_outputs(spark: SparkSession, path: str) -> list[str]:
    """List the outputs at ``path`` replaced by :func:`staged` writes, oldest first. Cleanup is up to the caller."""
    versions_dir = _get_versions_folder(spark, path)
    return [
        f"{versions_dir}/{name}"
        for name in Location(spark, versions_dir).children()
        if name.startswith(_REPLACED_PREFIX)
    ]


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` only if the block succeeds.

    The previous output stays readable in place until then, and is listed by :func:`list_replaced_outputs`
    afterwards. If there is no previous output, ``path`` itself is yielded.
    """
    target = Location(spark, path)
    if not target.exists() or target.holds_only("_*"):
        yield path
        return
    versions_dir = _get_versions_folder(spark, path)
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    staging, backup = (
        Location(spark, f"{versions_dir}/{prefix}{version}")
        for prefix in ("draft-", _REPLACED_PREFIX)
    )
    try:
        yield staging.address()
        target.move_to(backup)
        try:
            staging.move_to(target)
        except BaseException:
            backup.move_to(target)
            raise
    finally:
        staging.remove()


def check_safe_to_overwrite(
    spark: SparkSession, path: str, *allowed_patterns: str
) -> None:
    """Raise if ``path`` is a file, or contains anything other than ``allowed_patterns`` and Spark's markers."""
    target = Location(spark, path)
    pattern = "{" + ",".join([*allowed_patterns, "_SUCCESS", "_temporary"]) + "}"
    if target.exists() and (target.is_file() or not target.holds_only(pattern)):
        raise FileExistsError(
            f"{path} holds something other than earlier output and is not overwritten"
        )


def check_no_path_overlap(
    spark: SparkSession, inputs: Sequence[str], outputs: Sequence[str | None]
) -> None:
    """Raise if an output would overwrite an input or another output. Outputs set to None are ignored."""
    output_paths = [path for path in outputs if path is not None]
    for output, other in [
        *product(output_paths, inputs),
        *permutations(output_paths, 2),
    ]:
        if Location(spark, output).contains(Location(spark, other)):
            raise ValueError(f"Writing to {output} would replace {other}")
