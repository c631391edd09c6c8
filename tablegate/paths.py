"""File and folder utilities for any file system that Spark can access."""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession


def folder_name(name: str) -> str:
    """Encode a table name as one path segment that prevents path traversal and that Spark does not treat as hidden."""
    if not name:
        raise ValueError("A table needs a name.")
    encoded = quote(name, safe="")
    return f"%{ord(name[0]):02X}{encoded[1:]}" if name[0] in "._" else encoded


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, location = hadoop_path(spark, path)
    return file_system.exists(location)


def create_output_folder(spark: SparkSession, path: str) -> None:
    """Create an output folder. Raises if it exists, to avoid overwriting old files or mixing them with new ones."""
    file_system, location = hadoop_path(spark, path)
    if file_system.exists(location):
        raise FileExistsError(f"The folder {path} exists already.")
    file_system.mkdirs(location)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI. Paths without a scheme resolve to the cluster's default file system."""
    file_system, location = hadoop_path(spark, path)
    return file_system.makeQualified(location).toUri().toASCIIString()


def matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a folder that match a glob. The full directory listing stays in the JVM."""
    escaped_folder = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder)
    file_system, location = hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(location) or ()
    ]


def visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names in a folder that Spark does not treat as hidden. A missing folder yields an empty list."""
    file_system, location = hadoop_path(spark, folder)
    statuses = file_system.listStatus(location) if file_system.exists(location) else ()
    return sorted(
        name
        for status in statuses
        if (name := status.getPath().getName())[0] not in "._"
    )


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the JSON saved by :func:`write_metadata`, or return an empty dict if the file does not exist."""
    file_system, location = hadoop_path(spark, path)
    if not file_system.exists(location):
        return {}
    with closing(file_system.open(location)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_metadata(spark: SparkSession, path: str, metadata: dict[str, Any]) -> None:
    """Write a small JSON metadata file atomically, so readers see either the old or the new version."""
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    file_system, location = hadoop_path(spark, temp_path)
    with closing(file_system.create(location)) as stream:
        stream.write(json.dumps(metadata).encode())
    put_in_place(spark, temp_path, path)


def listed_files(scan: DataFrame) -> DataFrame:
    """Return a scan's input file URIs as a ``path`` column, without copying them into Python or a query plan."""
    spark = scan.sparkSession
    paths = scan._jdf.inputFiles()
    # Py4J does not accept a String[] where an Object[] is expected.
    objects = spark.sparkContext._gateway.new_array(
        _jvm_class(spark, "java.lang.Object"), len(paths)
    )
    _jvm_class(spark, "java.lang.System").arraycopy(paths, 0, objects, 0, len(paths))
    paths_rdd = spark._jsc.parallelize(
        _jvm_class(spark, "java.util.Arrays").asList(objects)
    ).rdd()
    dataset = spark._jsparkSession.createDataset(
        paths_rdd, _jvm_class(spark, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("path")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new folder hidden from readers of ``parent``. It is deleted on success and kept on failure."""
    folder = f"{parent}/.draft-{uuid.uuid4().hex}"
    create_output_folder(spark, folder)
    yield folder
    file_system, location = hadoop_path(spark, folder)
    file_system.delete(location, True)


def put_in_place(
    spark: SparkSession, source_path: str, path: str, keep_source: bool = False
) -> None:
    """Move a fully written file to ``path`` with one overwriting rename, so readers never see a partial write."""
    file_system, target = hadoop_path(spark, path)
    _, source = hadoop_path(spark, source_path)
    if keep_source:
        original, source = source, source.suffix(".copy")
        file_util = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            file_system, original, file_system, source, False, file_system.getConf()
        )
    file_system.mkdirs(target.getParent())
    # A plain rename only overwrites an existing file on the local file system.
    if file_system.getScheme() == "file" and file_system.rename(source, target):
        return
    rename_enum = _jvm_class(spark, "org.apache.hadoop.fs.Options").Rename
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _jvm_class(spark, "org.apache.hadoop.fs.FileContext")
    context.getFileContext(file_system.getUri(), file_system.getConf()).rename(
        source, target, options
    )


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    location = _jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def _jvm_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, name)
