"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, in sorted order."""
    fs, path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def is_single_file(spark: SparkSession, name: str) -> bool:
    fs, path = _resolve(spark, name)
    return fs.isFile(path)


def exists(spark: SparkSession, name: str) -> bool:
    fs, path = _resolve(spark, name)
    return fs.exists(path)


def read_text(spark: SparkSession, name: str) -> str:
    fs, path = _resolve(spark, name)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, name: str, text: str) -> None:
    """Write text to a new file. Fails if the file already exists."""
    fs, path = _resolve(spark, name)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, name: str, new_name: str) -> None:
    """Rename a file. Fails if the destination already exists."""
    (fs, path), (_, new_path) = _resolve(spark, name), _resolve(spark, new_name)
    if fs.exists(new_path) or not fs.rename(path, new_path):
        raise FileExistsError(f"could not rename {name} to {new_name}")


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on folders that the caller created during this run."""
    fs, path = _resolve(spark, folder)
    fs.delete(path, True)


def _resolve(spark: SparkSession, name: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(name)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
