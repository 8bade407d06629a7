"""The raw literal feed as a Spark data source, for batch and stream reads.

    spark.dataSource.register(LiteralFeed)
    spark.read.format("literal_feed").load("/data/feed")
    spark.readStream.format("literal_feed").load("/data/feed")

The path is one feed file or a folder of them, gzipped or plain, on any file system
that a URI names.  Each file is read line by line in a task of its own, as gzip
cannot be split; only a line feed ends a line.  Lines that are not one Python dict
literal are skipped, or end the job with ``option("on_error", "fail")``.

A stream's offset is the list of file names in the folder, so each file is read once
whenever it arrives and whatever its time stamp.  Files should be moved into the folder
whole; names that start with ``_`` or ``.`` are passed over until they are renamed.
Old files may be moved away, which also keeps the offset short.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hourglass.schema import REVIEW_RECORD_SCHEMA
from hourglass.sources.literals import decode_line

FEED_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        *REVIEW_RECORD_SCHEMA.fields,
    ]
)
_BATCH_LINES = 5_000
_BATCH_BYTES = 8 << 20


@dataclass
class FeedFile(InputPartition):
    """One feed file, read by one task."""

    folder: str
    name: str


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _feed_files(path: str) -> list[FeedFile]:
    """The feed files at ``path``, by name."""
    fs, inner = _file_system(path.rstrip("/"))
    info = fs.get_file_info(inner)
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(path)
    if info.type == pafs.FileType.File:
        folder, _, name = path.rpartition("/")
        return [FeedFile(folder or ".", name)]
    found = fs.get_file_info(pafs.FileSelector(inner))
    names = sorted(f.base_name for f in found if f.type == pafs.FileType.File)
    return [FeedFile(path.rstrip("/"), name) for name in names if name[0] not in "_."]


def _lines(file: FeedFile) -> Iterator[bytes]:
    fs, folder = _file_system(file.folder)
    with fs.open_input_stream(f"{folder}/{file.name}", compression=None) as raw:
        source = io.BufferedReader(raw)
        if source.peek(2)[:2] == b"\x1f\x8b":
            source = gzip.GzipFile(fileobj=source)
        yield from source


def read_feed_file(file: FeedFile, fail: bool = False) -> Iterator[pa.RecordBatch]:
    """The records of one file; with ``fail``, its first bad line raises an error."""
    schema = to_arrow_schema(FEED_SCHEMA)
    rows, size = [], 0
    for line_no, line in enumerate(_lines(file)):
        record = decode_line(line.decode("utf-8", "replace"))
        if record["is_dict"]:
            rows.append({**record, "source_file": file.name, "line_no": line_no})
            size += len(line)
        elif fail:
            reason = record["reason"] or "not a dict"
            raise ValueError(f"{file.name}, line {line_no} does not decode: {reason}")
        if len(rows) >= _BATCH_LINES or size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


class _Options:
    def __init__(self, options):
        if "path" not in options:
            raise ValueError("literal_feed needs the path of a feed file or folder")
        on_error = options.get("on_error", "skip")
        if on_error not in ("skip", "fail"):
            raise ValueError("on_error must be 'skip' or 'fail'")
        self.path = options["path"]
        self.fail = on_error == "fail"

    def read(self, partition: FeedFile) -> Iterator[pa.RecordBatch]:
        return read_feed_file(partition, self.fail)


class LiteralFeedReader(_Options, DataSourceReader):
    def partitions(self) -> list[FeedFile]:
        return _feed_files(self.path)

    def read(self, partition: FeedFile | None) -> Iterator[pa.RecordBatch]:
        # An empty folder has no files; Spark then asks once for no partition.
        return super().read(partition) if partition else iter(())


class LiteralFeedStreamReader(_Options, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return {file.name: True for file in _feed_files(self.path)}

    def partitions(self, start: dict, end: dict) -> list[FeedFile]:
        folder = self.path.rstrip("/")
        return [FeedFile(folder, name) for name in end if name not in start]


class LiteralFeed(DataSource):
    """``literal_feed``: typed review records with their file and line number."""

    @classmethod
    def name(cls) -> str:
        return "literal_feed"

    def schema(self) -> StructType:
        return FEED_SCHEMA

    def reader(self, schema: StructType) -> LiteralFeedReader:
        return LiteralFeedReader(self.options)

    def streamReader(self, schema: StructType) -> LiteralFeedStreamReader:
        return LiteralFeedStreamReader(self.options)
