"""Small-file I/O through the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_visible_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names in ``directory`` that Spark would read, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM: one Py4J call per entry would take seconds for a day of micro-batches.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        .genericWrapArray(paths)
        .mkString("\0")
    )
    names = (entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry)
    return sorted(
        name
        for name in names
        if not name.startswith(".") and ("=" in name or not name.startswith("_"))
    )


def count_data_files(spark: SparkSession, path: str) -> int:
    """Count the files Spark would read in a flat directory (1 for a file) without fetching their names from the JVM."""
    if not is_folder(spark, path):
        return 1
    fs, glob_path = resolve_hadoop_path(spark, f"{path}/[^_.]*")
    return len(fs.globStatus(glob_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = _without_checksums(fs).open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, *, overwrite: bool = False
) -> None:
    write_bytes(spark, path, text.encode("utf-8"), overwrite=overwrite)


def write_bytes(
    spark: SparkSession, path: str, content: bytes, *, overwrite: bool = False
) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not overwrite and fs.exists(hadoop_path):
        raise FileExistsError(path)
    stream = _without_checksums(fs).create(hadoop_path, overwrite)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority that Spark would use."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _without_checksums(fs: Any) -> Any:
    """Use the raw file system for local paths, since manual edits would invalidate Hadoop's checksum files."""
    return fs.getRawFileSystem() if fs.getScheme() == "file" else fs
