"""Files that tasks write and read in the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from pactum.session import run_dir


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3, ...) and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def write_new(folder: str, suffix: str, parts: list) -> str:
    """Write buffers one after another to a new file in ``folder`` and return its path.

    The name is new for every call: a task that is run twice leaves a file
    that no list of results names, and never touches another's.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    store, inner = file_system(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    with store.open_output_stream(inner, compression=None) as out:
        for part in parts:
            out.write(part)
    return path


def read_range(path: str, start: int = 0, size: int | None = None) -> bytes:
    """``size`` bytes of a file from ``start``, or all that follow."""
    store, inner = file_system(path)
    with store.open_input_file(inner) as f:
        return f.read_at((f.size() - start) if size is None else size, start)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read from there.

    Cuts the lineage of a table that feeds several steps: lost executors
    repeat reads, not the work, and the table's size is known to the planner.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(files: DataFrame) -> DataFrame:
    """A list of files or file parts, dealt out over the cluster's tasks.

    The rows are few bytes but much work each, so the number of tasks is
    given: adaptive execution would leave them all to one.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(1, min(files.count(), 8 * cores)))
