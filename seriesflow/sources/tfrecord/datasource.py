"""The ``tfrecord`` format for ``spark.read`` and ``DataFrame.write``.

Reading needs a declared schema (see ``examples`` for the type mapping)::

    spark.read.format("tfrecord").schema("Close float, asset string")
         .option("compression", "gzip").load(folder_or_file)

Options: ``compression`` (``gzip`` or ``none``; the file name is never
consulted), ``paths`` (a JSON list of files read in that order instead of
``path``), ``allow_null`` (read numbers stored as empty bytes as null),
``positions`` (add ``file_index`` and ``record_index`` columns, which must
then be declared as bigint). One input partition per file, read in bounded
batches; a damaged file fails the read.

Writing encodes every row as one ``Example`` (column order kept)::

    df.write.format("tfrecord").option("compression", "gzip").mode("append").save(folder)

Each task writes ``part-<partition, zero-padded>-<job>`` under a hidden
temporary folder; the job commit moves the parts into place and then writes
``_committed-<job>``, the list of their names. In a folder that this sink has written to, readers open listed
files only, so a job that stops at any point adds nothing. An abort removes the parts.
Options: ``compression``, ``suffix`` (file ending, default none),
``arrays`` (``native`` for multi-value list features, else text).

Paths go through ``pyarrow.fs``, so local, HDFS and object-store URIs work.
"""

from __future__ import annotations

import gzip
import json
import uuid
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from seriesflow.session import ship_package
from seriesflow.sources.tfrecord import codec, examples

POSITION_COLUMNS = ("file_index", "record_index")


def _truthy(v) -> bool:
    return str(v).strip().lower() in ("1", "true", "yes", "on")


def _fs(path: str):
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def list_files(path: str) -> list[str]:
    """Data files of a folder in name order, or the file itself.

    Where commits have listed their files, only those count; other folders give all files but hidden and ``_`` ones.
    """
    fs, p = _fs(path)
    info = fs.get_file_info(p)
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(path)
    if info.type != pafs.FileType.Directory:
        return [path]
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=False))
    commits = [i.path for i in infos if i.base_name.startswith("_committed-")]
    if commits or any(i.base_name.startswith("_temporary-") for i in infos):
        names = [f"{p.rstrip('/')}/{name}" for c in commits for name in json.loads(fs.open_input_stream(c).read())]
    else:
        names = [i.path for i in infos if i.type == pafs.FileType.File and not i.base_name.startswith(("_", "."))]
    prefix = path[: len(path) - len(p)] if "://" in path else ""
    return [prefix + n for n in sorted(names)]


def write_file(path: str, data: bytes) -> None:
    """Write one small file, and the folders above it."""
    fs, p = _fs(path)
    fs.create_dir(p.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(p) as out:
        out.write(data)


@dataclass
class FilePartition(InputPartition):
    index: int
    path: str


class TFRecordReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict):
        self.schema = schema
        self.options = options
        self.gzip = str(options.get("compression", "none")).lower() == "gzip"
        self.allow_null = _truthy(options.get("allow_null", "false"))
        self.positions = _truthy(options.get("positions", "false"))
        features = [f for f in schema.fields if not (self.positions and f.name in POSITION_COLUMNS)]
        self.feature_schema = T.StructType(features)
        examples.feature_spec(self.feature_schema)

    def partitions(self):
        if "paths" in self.options:
            files = json.loads(self.options["paths"])
        else:
            files = list_files(self.options["path"])
        if not files:
            raise ValueError("no record files to read")
        return [FilePartition(i, p) for i, p in enumerate(files)]

    def read(self, partition: FilePartition):
        fs, p = _fs(partition.path)
        done = 0
        with fs.open_input_stream(p) as stream:
            try:
                for records in codec.records(stream, self.gzip):
                    yield self._batch(records, partition.index, done)
                    done += len(records)
            except codec.Damaged as damage:
                hint = "" if done else " (is the compression option right?)"
                raise ValueError(f"{partition.path}: {damage.status} after {done} records{hint}") from damage

    def _batch(self, records: list[bytes], file_index: int, first: int) -> pa.RecordBatch:
        cols = examples.parse_records(records, self.feature_schema, self.allow_null)
        n = len(records)
        if self.positions:
            cols = {"file_index": [file_index] * n, "record_index": range(first, first + n)} | cols
        return pa.RecordBatch.from_arrays([pa.array(cols[f.name], examples.arrow_type(f.dataType)) for f in self.schema.fields], names=self.schema.names)


@dataclass
class PartCommit(WriterCommitMessage):
    temp: str
    final: str


class TFRecordWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"].rstrip("/")
        self.gzip = str(options.get("compression", "none")).lower() == "gzip"
        self.suffix = options.get("suffix", "")
        self.arrays_native = str(options.get("arrays", "text")).lower() == "native"
        self.job = uuid.uuid4().hex[:12]

    def _temp_dir(self) -> str:
        return f"{self.path}/_temporary-{self.job}"

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        temp = f"{self._temp_dir()}/part-{part:05d}-{uuid.uuid4().hex[:8]}"
        fs, p = _fs(temp)
        fs.create_dir(p.rsplit("/", 1)[0], recursive=True)
        with fs.open_output_stream(p) as raw:
            out = gzip.GzipFile(fileobj=raw, mode="wb") if self.gzip else raw
            try:
                for batch in iterator:
                    out.write(codec.frame(examples.encode_batch(batch, self.arrays_native)))
            finally:
                if self.gzip:
                    out.close()
        return PartCommit(temp=temp, final=f"{self.path}/part-{part:05d}-{self.job}{self.suffix}")

    def commit(self, messages):
        fs, _ = _fs(self.path)
        parts = [m for m in messages if m is not None]
        for m in parts:
            fs.move(_fs(m.temp)[1], _fs(m.final)[1])
        listed = f"{self._temp_dir()}/list"
        fs.create_dir(_fs(self._temp_dir())[1], recursive=True)
        with fs.open_output_stream(_fs(listed)[1]) as out:
            out.write(json.dumps([m.final.rsplit("/", 1)[1] for m in parts]).encode())
        fs.move(_fs(listed)[1], _fs(f"{self.path}/_committed-{self.job}")[1])  # from now on the files can be read
        fs.delete_dir(_fs(self._temp_dir())[1])
        with fs.open_output_stream(_fs(f"{self.path}/_SUCCESS")[1]):
            pass

    def abort(self, messages):
        fs, _ = _fs(self.path)
        tmp = _fs(self._temp_dir())[1]
        if fs.get_file_info(tmp).type == pafs.FileType.Directory:
            fs.delete_dir(tmp)


class TFRecordDataSource(DataSource):
    @classmethod
    def name(cls):
        return "tfrecord"

    def schema(self):
        raise ValueError("tfrecord needs a declared schema: spark.read.format('tfrecord').schema(...)")

    def reader(self, schema: T.StructType):
        return TFRecordReader(schema, self.options)

    def writer(self, schema: T.StructType, overwrite: bool):
        if overwrite:
            raise ValueError("tfrecord writes never replace existing files; write to a new folder")
        return TFRecordWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("tfrecord")`` available in this session."""
    ship_package(spark)
    spark.dataSource.register(TFRecordDataSource)
