"""File listing and small-file I/O via the Hadoop FileSystem API, consistent across local disk, HDFS and object stores."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted file and directory paths that match the glob ``pattern``."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def get_file_fingerprints(spark: SparkSession, pattern: str) -> list[str]:
    """Return the path, size and modification time of each file Spark reads for ``pattern``, without opening it."""
    files = spark.read.format("binaryFile").load(pattern)
    return [
        row[0]
        for row in files.selectExpr(
            "concat_ws(' ', path, length, unix_millis(modificationTime))"
        ).collect()
    ]


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Resolve ``location`` to a fully qualified URI using Spark's default file system and working directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write ``content`` to a small file, overwriting it if it exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write ``text`` to a UTF-8 file, overwriting it if it exists."""
    write_bytes(spark, location, text.encode())


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Write a temporary UTF-8 file and rename it to ``location``, so readers never see a partial write."""
    write_text(spark, f"{location}.draft", text)
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.rename(path.suffix(".draft"), path):
        raise OSError(f"Could not create {location}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
