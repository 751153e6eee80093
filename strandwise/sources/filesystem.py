"""Directory listings and completion markers for any Hadoop-compatible file system."""

import json

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_finished.json"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. Fails if ``target`` already exists."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a dataset. Callers should only delete datasets they wrote."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def write_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write ``metadata`` to a single small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Return the JSON metadata at ``path``, or None if the file is missing or truncated."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def mark_finished(spark: SparkSession, folder: str, **metadata) -> None:
    """Write a dataset's completion marker. Overwriting the dataset also removes the marker."""
    write_metadata(spark, f"{folder}/{COMPLETION_MARKER}", metadata)


def read_completion_metadata(spark: SparkSession, folder: str) -> dict | None:
    """Return the completion marker's metadata, or None if the dataset is not marked complete."""
    return read_metadata(spark, f"{folder}/{COMPLETION_MARKER}")


def list_finished_datasets(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the completed datasets directly under ``folder``."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/*/{COMPLETION_MARKER}")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    )
