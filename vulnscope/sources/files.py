"""File utilities for any Hadoop-compatible file system that Spark is configured to access."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, such as `file:/data/audit`."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    # Join the paths in the JVM to avoid several Py4J round trips per name.
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return [
        entry.rpartition("/")[2]
        for entry in path_seq.mkString("\0").split("\0")
        if entry
    ]


def remove_on_exit(spark: SparkSession, folder: str) -> None:
    """Mark a temporary directory created by this application for deletion on exit."""
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small UTF-8 file without overwriting an existing one."""
    fs, path = _resolve_hadoop_path(spark, location)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)
