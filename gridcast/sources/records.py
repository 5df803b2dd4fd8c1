"""Small write-once JSON records on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

_SUFFIX = ".json"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Use only on directories that the caller created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


class RecordFolder:
    """A directory of immutable, atomically written records, keyed by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}{_SUFFIX}"

    def __contains__(self, name: str) -> bool:
        return path_exists(self._spark, self._path(name))

    def names(self) -> list[str]:
        filenames = list_names(self._spark, self._folder)
        return [
            name.removesuffix(_SUFFIX) for name in filenames if name.endswith(_SUFFIX)
        ]

    def get(self, name: str) -> dict[str, Any]:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path(name))
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def put(self, name: str, record: dict[str, Any]) -> None:
        """Write a record, raising ``FileExistsError`` if the name already exists.

        Not safe as a lock: on file systems where rename overwrites the target, two concurrent
        writers can both succeed.
        """
        fs, target_path = _resolve_hadoop_path(self._spark, self._path(name))
        _, tmp_path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/_{uuid.uuid4().hex}.draft"
        )
        stream = fs.create(tmp_path, False)
        try:
            stream.write(bytearray(json.dumps(record), "utf-8"))
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(tmp_path, target_path):
            raise FileExistsError(self._path(name))
