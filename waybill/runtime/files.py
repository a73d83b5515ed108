"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

# Write options that force a _SUCCESS marker, even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for ``path``, as required by non-JVM readers."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    return exists(spark, f"{directory}/_SUCCESS")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Fetch the listing as a single string to avoid a JVM round trip per entry.
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return sorted(line.rpartition("/")[2] for line in listing.splitlines())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_lines_atomically(
    spark: SparkSession, path: str, lines: Sequence[str]
) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = resolve_hadoop_path(spark, f"{path}.draft")
    with closing(fs.create(temp_path, False)) as file:
        file.write("\n".join(lines).encode())
    if not fs.rename(temp_path, resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"Could not create {path}")


def read_lines(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode().splitlines()
