"""Read UTF-8 history logs and tech files into numbered lines.

Lines are terminated by LF, CRLF or CR. An unterminated final line is read in full.
"""

import codecs
import io
import posixpath
from collections.abc import Iterator
from datetime import datetime
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cogledger.operators.ordered import add_running_aggregates, sum_before
from cogledger.operators.sizing import lookup, checkpoint_rows, repartition_fixed
from cogledger.session import register_pickle_by_value
from cogledger.sources import filesystem

register_pickle_by_value(__name__)

_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst", ".lz4")
_UNSAFE_PATH_PATTERN = r"(^|/)\.{0,2}(/|\z)|\x00"
_LINES_PER_BATCH = 4096


def read_lines(
    spark: SparkSession, path: str, game_name: str, date: datetime
) -> DataFrame:
    """Read one file as the staged lines of an import, with a 1-based ``line_pos``.

    IDs increase monotonically within a split, and only per-split line counts are combined, so no
    single task has to process the whole file.
    """
    if posixpath.basename(path).startswith(("_", ".")):
        raise ValueError(
            f"Spark does not read files whose name starts with '_' or '.': {path}"
        )
    lines = spark.read.text(filesystem.literal(path)).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    return add_running_aggregates(
        lines, ["file"], ["split_start", "id"], (1,), before=sum_before(F.lit(1))
    ).select(
        F.lit(game_name).alias("game_name"),
        F.lit(date.isoformat()).cast("timestamp_ntz").alias("date"),
        (F.col("before") + 1).alias("line_pos"),
        "line",
    )


class LandingZone:
    """A directory of text files that import requests reference by path.

    The directory is never listed: tasks use PyArrow to stat and open only the requested files.
    Paths are resolved relative to the directory, unless a ``manifest`` of ``(path, file, size)``
    maps each path to the relative file name it is stored under.
    """

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        manifest: DataFrame | None = None,
        split_bytes: int = 128 * 2**20,
    ):
        self._uri = filesystem.to_pyarrow_uri(spark, directory)
        self._manifest = manifest
        self._split_bytes = split_bytes

    def files(self, requested_paths: DataFrame) -> DataFrame:
        """Return ``path``, ``file`` and ``size`` for each requested path that exists as a file."""
        paths = requested_paths.select("path").distinct()
        uri = self._uri
        if self._manifest is not None:
            return self._manifest.join(paths, "path", "left_semi")

        def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base_path = FileSystem.from_uri(uri)
            for batch in batches:
                file_infos = fs.get_file_info(
                    [f"{base_path}/{path}" for path in batch["path"]]
                )
                sizes = [info.size if info.is_file else None for info in file_infos]
                yield batch.append_column(
                    "size", pa.array(sizes, pa.int64())
                ).drop_null()

        safe_paths = paths.filter(~F.col("path").rlike(_UNSAFE_PATH_PATTERN))
        file_sizes = safe_paths.mapInArrow(stat_files, "path string, size long")
        return file_sizes.select("path", F.col("path").alias("file"), "size")

    def lines(self, files: DataFrame) -> DataFrame:
        """Expand each ``file`` to one row per line, replacing ``size`` with ``line_no`` and ``line``.

        Large files are read in splits. A first pass counts the lines in each split, so lines can
        be numbered without shuffling them.
        """
        uri = self._uri
        split_bytes = self._split_bytes
        files = checkpoint_rows(files)
        base_schema = files.drop("size").schema

        def count_split_lines(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = [
                    sum(1 for _ in lines)
                    for lines in _read_splits(uri, batch, split_bytes)
                ]
                yield batch.append_column("lines", pa.array(counts, pa.int64()))

        def read_split_lines(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                numbered_lines = (
                    (row_index, line_no, line)
                    for row_index, lines in enumerate(
                        _read_splits(uri, batch, split_bytes)
                    )
                    for line_no, line in enumerate(
                        lines, batch["before"][row_index].as_py() + 1
                    )
                )
                for chunk in batched(numbered_lines, _LINES_PER_BATCH):
                    row_indices, line_nos, lines = map(pa.array, zip(*chunk))
                    file_rows = batch.select(base_schema.names).take(row_indices)
                    yield file_rows.append_column("line_no", line_nos).append_column(
                        "line", lines
                    )

        suffix = F.concat(F.lit("."), F.substring_index("file", ".", -1))
        max_offset = F.when(suffix.isin(*_COMPRESSED_SUFFIXES), 0).otherwise(
            F.col("size") - 1
        )
        split_starts = F.explode(F.sequence(F.lit(0), max_offset, F.lit(split_bytes)))
        splits = files.filter("size > 0").withColumns(
            {"start": split_starts, "before": F.lit(0)}
        )
        if not files.filter(max_offset >= split_bytes).isEmpty():
            non_final_splits = splits.filter(
                F.col("start") + split_bytes <= max_offset
            ).select("file", "start")
            counts = repartition_fixed(non_final_splits.distinct(), "file", "start")
            counts = counts.mapInArrow(
                count_split_lines, "file string, start long, lines long"
            )
            running_total = F.sum("lines").over(
                Window.partitionBy("file").orderBy("start")
            )
            counts = counts.select("file", F.col("start") + split_bytes, running_total)
            counts, join_keys = counts.toDF("file", "start", "before"), [
                "file",
                "start",
            ]
            splits = lookup(
                splits.drop("before"),
                counts,
                join_keys,
                "left",
                spread_by=base_schema.names,
            )
        splits = repartition_fixed(
            splits.fillna(0, "before"), *base_schema.names, "start"
        )
        schema = StructType([*base_schema]).add("line_no", "long").add("line", "binary")
        return splits.mapInArrow(read_split_lines, schema).withColumn(
            "line", F.col("line").cast("string")
        )


def _read_splits(
    uri: str, splits: pa.RecordBatch, split_bytes: int
) -> Iterator[Iterator[bytes]]:
    fs, base_path = FileSystem.from_uri(uri)
    for file, start in zip(splits["file"].to_pylist(), splits["start"].to_pylist()):
        if file.endswith(_COMPRESSED_SUFFIXES):
            yield _read_lines_in_range(
                fs.open_input_stream(f"{base_path}/{file}"), 0, float("inf")
            )
        else:
            stream = fs.open_input_file(f"{base_path}/{file}")
            stream.seek(start)
            yield _read_lines_in_range(stream, start, start + split_bytes)


def _read_lines_in_range(
    stream: pa.NativeFile, start: int, end: float
) -> Iterator[bytes]:
    """Yield lines that begin in the byte range ``(start, end]``, plus the first if ``start`` is 0."""
    offset = start
    # Latin-1 maps each byte to one character, so lengths are byte counts and decoding is lossless.
    with io.TextIOWrapper(
        io.BufferedReader(stream, 2**20), "latin-1", newline=""
    ) as reader:
        for line in reader:
            if offset > end:
                break
            data = line.rstrip("\r\n").encode("latin-1")
            if offset > start:
                yield data
            elif offset == 0:
                yield data.removeprefix(codecs.BOM_UTF8)
            offset += len(line)
