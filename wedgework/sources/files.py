"""Helpers for Hadoop-compatible file systems, including atomic folder commits by rename or marker file."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.types import StructType

_FINISHED_MARKER = "_FINISHED"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _touch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


class PrivateFolder:
    """A uniquely named folder owned by this process. The library never deletes any other folders."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_folders(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet folders, escaping the paths so that Spark does not interpret them as globs."""
    return spark.read.schema(schema).parquet(*map(_escape_glob, paths))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every machine."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def fingerprint(spark: SparkSession, source: str) -> str:
    """Hash the paths, sizes and modification times of the files at ``source`` (a file, folder or glob)."""
    files_df = spark.read.format("binaryFile").load(source, recursiveFileLookup=True)
    stats_df = files_df.agg(
        count("*"),
        F.sum(xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")),
    )
    return hashlib.sha256(repr((source, *stats_df.first())).encode()).hexdigest()[:16]


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"Output folder {path} exists already")


@contextmanager
def published_folder(
    spark: SparkSession, path: str, mark: str | None = None
) -> Iterator[str]:
    """Yield a hidden staging folder and rename it to ``path`` only if the block succeeds.

    If ``mark`` is given, an empty marker file with that name is included so later runs can identify the folder.
    """
    require_absent(spark, path)
    file_system, target_path = _resolve_hadoop_path(spark, path)
    staging_folder = PrivateFolder(
        spark, file_system.makeQualified(target_path).getParent().toString(), "_draft"
    )
    try:
        yield staging_folder.path
        if mark:
            _touch(spark, f"{staging_folder.path}/{mark}")
        require_absent(spark, path)
        if not file_system.rename(
            _resolve_hadoop_path(spark, staging_folder.path)[1], target_path
        ):
            raise OSError(f"Could not publish {path}")
    except Exception:
        staging_folder.remove()
        raise


@contextmanager
def attempt_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique folder under ``parent`` and write a completion marker if the block succeeds.

    Nothing is renamed, so this is also safe on object stores. A folder left by a killed process has
    no marker, so readers ignore it and it does not block retries.
    """
    attempt = PrivateFolder(spark, parent, label)
    try:
        yield attempt.path
    except Exception:
        attempt.remove()
        raise
    _touch(spark, f"{attempt.path}/{_FINISHED_MARKER}")


def finished_attempts(spark: SparkSession, parent: str) -> dict[str, str]:
    """Return the paths of completed attempt folders under ``parent``, keyed by label."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{_escape_glob(parent)}/*/{_FINISHED_MARKER}"
    )
    folders = sorted(
        marker.getPath().getParent().toString()
        for marker in file_system.globStatus(pattern) or ()
    )
    return {folder.rpartition("/")[2].rpartition("-")[0]: folder for folder in folders}
