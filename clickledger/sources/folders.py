"""File system helpers and directory layout for job outputs and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from clickledger.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives their loss.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickledger-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory, grouped by application id."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/clickledger/{app_id}/{uuid.uuid4().hex}"


class ListedFile(NamedTuple):
    """A file's ``location`` (as passed to Spark), ``uri`` (as reported by Spark) and byte size."""

    location: str
    uri: str
    size: int


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. Works on any Hadoop-compatible file system."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_files(spark: SparkSession, path: str) -> Iterator[ListedFile]:
    """Recursively list all files at or under ``path``, including hidden and empty ones."""
    fs, hadoop_path = _locate(spark, path)
    pending_paths = [hadoop_path]
    while pending_paths:
        for status in fs.listStatus(pending_paths.pop()):
            entry_path = status.getPath()
            if status.isDirectory():
                pending_paths.append(entry_path)
            else:
                yield ListedFile(
                    entry_path.toString(),
                    entry_path.toUri().toString(),
                    status.getLen(),
                )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    copy_args = (*_locate(spark, source), *_locate(spark, target))
    file_util.copy(*copy_args, False, spark._jsc.hadoopConfiguration())


def _locate(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@dataclass(frozen=True)
class OutputFolder:
    """The layout of a job's output directory."""

    root: str

    @classmethod
    def of(cls, spark: SparkSession, output_dir: str | None) -> OutputFolder:
        """Use ``output_dir`` as the root, defaulting to a new shared scratch directory."""
        return cls(
            str(output_dir).rstrip("/") if output_dir else new_scratch_folder(spark)
        )

    def table(self, name: str) -> str:
        """Return the path for a typed Parquet table."""
        return f"{self.root}/tables/{name}"

    def csv(self, name: str) -> str:
        """Return the path for a CSV export intended for spreadsheets."""
        return f"{self.root}/csv/{name}"

    def html(self, name: str) -> str:
        """Return the path for an HTML email body."""
        return f"{self.root}/html/{name}"

    def unencodable(self, name: str) -> str:
        """Return the path for rows with characters that the named CSV export could not encode."""
        return f"{self.root}/unencodable/{name}"

    def quarantine(self, name: str) -> str:
        """Return the path for rejected input and its rejection reasons."""
        return f"{self.root}/quarantine/{name}"

    def progress(self, name: str) -> str:
        """Return the path for the checkpoint state of an incremental or streaming job."""
        return f"{self.root}/progress/{name}"
