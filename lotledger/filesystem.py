"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import json
import re
import uuid
from typing import Any
from urllib.parse import quote

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark reports it for input files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that tasks can open with Arrow's file systems."""
    return re.sub(r"^s3[an]:", "s3:", quote(qualify_path(spark, path), safe=":/@"))


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names of a folder's direct children that match a glob pattern."""
    return [status.getPath().getName() for status in _glob(spark, folder, pattern)]


def write_file_listing(
    spark: SparkSession, folder: str, pattern: str, path: str
) -> None:
    """Recursively find names matching ``pattern`` and write their NUL-terminated paths to ``path``.

    Hidden and empty files are included. The listing stays in the JVM.
    """
    jvm = spark._jvm
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        glob_prefix = ""
        while len(_glob(spark, folder, f"{glob_prefix}*")):
            statuses = _glob(spark, folder, glob_prefix + pattern)
            path_array = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
            path_seq = jvm.scala.runtime.ScalaRunTime.genericWrapArray(path_array)
            paths = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(
                path_seq
            )
            jvm.org.apache.commons.io.IOUtils.writeLines(paths, "\0", stream, "UTF-8")
            glob_prefix += "*/"
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under a path, or 0 if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    (fs, source), (_, destination) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"cannot move {path} to {target}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_file(spark: SparkSession, path: str) -> bytes | None:
    """Read a small file into memory, or return ``None`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = _get_raw_filesystem(spark, fs).open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file via a temporary file and rename, so readers never see a partial write."""
    folder, _, name = qualify_path(spark, path).rpartition("/")
    fs, temp_path = resolve_hadoop_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    fs = _get_raw_filesystem(spark, fs)
    target = resolve_hadoop_path(spark, f"{folder}/{name}")[1]
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.getUri().getScheme() == "file":
        if not fs.rename(temp_path, target):
            raise OSError(f"cannot write {path}")
        return
    # On non-local file systems, replacing an existing file requires a FileContext rename.
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    file_context = hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, target, options)


def read_json_file(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, or return ``None`` if it is missing or incomplete."""
    try:
        return json.loads(read_file(spark, path) or b"null")
    except json.JSONDecodeError:
        return None


def write_note(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small JSON file. A crash leaves either the old value or the new one."""
    write_file(spark, path, json.dumps(value).encode())


def _glob(spark: SparkSession, folder: str, pattern: str) -> Any:
    escaped_folder = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder)
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(hadoop_path)


def _get_raw_filesystem(spark: SparkSession, files: Any) -> Any:
    """Bypass checksums, since a local file and its checksum sidecar can't be renamed atomically."""
    checksum_fs_class = "org.apache.hadoop.fs.ChecksumFileSystem"
    has_checksums = is_instance_of(
        spark.sparkContext._gateway, files, checksum_fs_class
    )
    return files.getRawFileSystem() if has_checksums else files
