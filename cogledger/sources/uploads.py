"""Stage uploads that arrive as ``(path, content)`` rows rather than as files."""

import codecs
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cogledger.operators.sizing import checkpoint_rows
from cogledger.sources import filesystem
from cogledger.sources.text import LandingZone


def line_count(content: Column) -> Column:
    """Count the lines in a file's content. A trailing line terminator does not add a line."""
    is_unterminated = (
        (content != "") & ~content.endswith("\n") & ~content.endswith("\r")
    )
    return F.regexp_count(content, F.lit("\r\n|\r|\n")) + is_unterminated.cast("long")


def stage_uploads(uploads: DataFrame, staging_dir: str) -> LandingZone:
    """Write each upload to its own text file in a new directory on shared storage.

    Files are named by a hash of their path, which prevents path traversal and name collisions,
    and are sharded into subdirectories by hash prefix. Executors write them directly, because
    Spark's partitioned writer would create one directory per file. Each file is written under a
    temporary name and renamed once complete, so failed or duplicate task attempts are safe.
    """
    spark = uploads.sparkSession
    staging_uri = filesystem.make_task_folder(spark, staging_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(staging_uri)
        for batch in batches:
            sizes = []
            for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                temp_path = f"{base_path}/_{uuid.uuid4().hex}"
                data = content.as_py()
                with fs.open_output_stream(temp_path) as stream:
                    # Readers strip one leading BOM, so add another if the content starts with one.
                    stream.write(
                        codecs.BOM_UTF8 if data.startswith(codecs.BOM_UTF8) else b""
                    )
                    stream.write(data)
                    sizes.append(stream.tell())
                fs.create_dir(posixpath.dirname(f"{base_path}/{name}"))
                fs.move(temp_path, f"{base_path}/{name}")
            yield batch.select(["path", "file"]).append_column(
                "size", pa.array(sizes, pa.int64())
            )

    file_name = F.regexp_replace(F.sha2("path", 256), "^(..)", "$1/").alias("file")
    files = uploads.select("path", file_name, F.col("content").cast("binary"))
    manifest = files.mapInArrow(write_files, "path string, file string, size long")
    return LandingZone(spark, staging_dir, checkpoint_rows(manifest))
