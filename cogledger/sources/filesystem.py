"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI that PyArrow can open on an executor."""
    fs, hadoop_path = resolve(spark, path)
    return (
        fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def make_folders(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def make_task_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory and return its PyArrow URI. Raise if it already exists."""
    if exists(spark, folder):
        raise FileExistsError(folder)
    make_folders(spark, folder)
    return to_pyarrow_uri(spark, folder)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as a single string, since each Py4J round trip is slow.
    statuses = fs.listStatus(hadoop_path)
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def claim(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically store ``text`` at ``path`` if absent, and return whether the stored text matches.

    The text is written to a file in a temporary directory, which is then renamed into place.
    Renaming just a file is unsafe, since a local file system would overwrite an existing one.
    """
    fs, target = resolve(spark, path)
    _, temp_file = resolve(spark, f"{path}.{uuid.uuid4().hex}/text")
    stream = fs.create(temp_file, False)
    stream.write(text.encode())
    stream.close()
    if fs.getScheme() == "file":
        # If the rename failed, Hadoop would copy the directory into the concurrent writer's.
        java_file = _java_class(spark, "java.io.File")
        java_file(temp_file.getParent().toUri().getPath()).renameTo(
            java_file(target.toUri().getPath())
        )
    else:
        fs.rename(temp_file.getParent(), target)
    return read_text(spark, path) == text


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the text stored at a path by ``claim``, or None if it is unclaimed."""
    fs, hadoop_path = resolve(spark, f"{path}/text")
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def apply_pending_moves(
    spark: SparkSession, root: str, moves: Sequence[Sequence[str]]
) -> None:
    """Apply renames relative to ``root`` in order, skipping those already completed."""
    if moves and exists(spark, f"{root}/{moves[-1][0]}"):
        for path, new_path in moves:
            if exists(spark, f"{root}/{path}"):
                move(spark, f"{root}/{path}", f"{root}/{new_path}")


def move(spark: SparkSession, path: str, new_path: str) -> None:
    fs, source = resolve(spark, path)
    _, target = resolve(spark, new_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target) and fs.exists(source):
        raise OSError(f"could not move {path} to {new_path}")


def resolve(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
