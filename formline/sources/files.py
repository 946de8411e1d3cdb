"""Helpers for the cluster's file system, built on the Hadoop client that Spark itself uses."""

import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's immediate children."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


class TemporaryFolder:
    """A new, uniquely named folder in `parent`. It is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Remove the folder now."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or folder to its final path, which must not already exist."""
    file_system, target = _get_filesystem_and_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(path)
    if not file_system.rename(_get_filesystem_and_path(spark, staging_path)[1], target):
        raise OSError(f"Could not rename {staging_path} to {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so that readers never see a partial write."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
