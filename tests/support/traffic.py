"""Measure the disk usage of Spark shuffle files."""

import time
from contextlib import suppress
from pathlib import Path


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle file in the local session, keyed by path."""
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ):
        for path in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def collect_with_shuffle_bytes(spark, query, timeout_seconds=0):
    """Return the rows of ``query()`` and its remaining shuffle bytes, waiting up to ``timeout_seconds`` for cleanup."""
    existing_files = get_shuffle_file_sizes(spark)
    result_df = query()
    rows = result_df.toArrow()
    deadline = time.monotonic() + timeout_seconds
    while remaining_bytes := sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in existing_files
    ):
        if time.monotonic() >= deadline:
            break
        time.sleep(0.1)
    return rows, remaining_bytes
