"""Helpers for small files and output paths, built on the Hadoop FileSystem API."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(base_path: str, *segments: str) -> str:
    """Append path segments to a base path or URI."""
    if not base_path:
        raise ValueError(f"No folder is set for {'/'.join(segments)}")
    return "/".join([str(base_path).rstrip("/"), *segments])


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a small folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, returning an empty string if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def register_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Ensure that ``<folder>/<name>`` has an ownership marker, and return the output path.

    Every overwrite of an output goes through this check, so unrelated data is never overwritten.

    Raises:
        FileExistsError: The path already exists and was not written by this library.
    """
    path = join(folder, name)
    marker_path = join(folder, "_outputs", name)
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by hoopframe and is left as it is"
            )
        write_text(spark, marker_path, "")
    return path
