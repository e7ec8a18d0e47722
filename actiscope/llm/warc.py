"""Web archives as a Spark data source: ``format("warc")`` reads and writes folders of WARC files.

A record has a head of named fields and a block, here an HTTP response. Writing packs each
record on its own (``.warc.gz``) and notes its packed length in the gzip header. Reading
plans partitions of whole files, unpacks the head of a record first, tests the pushed
filters on it, and jumps over the payload if the record or the payload isn't wanted. Plain
``.warc`` files and archives of other tools are read too.

:func:`register` makes the format known to a session. Paths are those of Spark: local or
shared folders, ``hdfs:``, ``s3a:`` and what else Arrow's file systems open.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringContains,
    StringEndsWith,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from actiscope.operators.joins import broadcast_budget, materialize
from actiscope.sources.tables import scratch_folder

#: Fields of the head that have a column of their own.
HEAD = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "warc_date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
}
RECORD = ", ".join(f"{c} string" for c in HEAD) + ", payload_bytes long, payload binary, headers map<string,string>"
_KINDS = dict.fromkeys(HEAD, pa.string()) | {"payload_bytes": pa.int64(), "payload": pa.binary(), "headers": pa.map_(pa.string(), pa.string())}
#: A partition holds files of about so many bytes, and a batch of rows about so many bytes of payload.
PARTITION_BYTES, BATCH_BYTES = 128 << 20, 8 << 20
#: A gzip header with one extra subfield of 8 bytes, the length of the whole packed record.
_MARK = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0WL\x08\0"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_TESTS: dict[type[Filter], Callable[[str, Any], bool]] = {
    EqualTo: str.__eq__, In: lambda value, some: value in some, IsNotNull: lambda value, _: True,
    StringStartsWith: str.startswith, StringEndsWith: str.endswith, StringContains: str.__contains__,
}


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    path = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", path))
    return fs.FileSystem.from_uri(path)


def _fields(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """The named fields up to an empty line, by names in lower case; None at the end of the stream."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):  # what is left of the record before
        line = stream.readline()
    if not line:
        return None
    found: dict[str, str] = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _records(file: io.BufferedReader) -> Iterator[tuple[dict[str, str], io.BufferedIOBase]]:
    """Each record's head, and the stream at the start of its block; the block may be left unread."""
    while mark := file.peek(len(_MARK) + 8)[: len(_MARK) + 8]:
        at = file.tell()
        if mark.startswith(_MARK):
            stream = gzip.GzipFile(fileobj=file)
            if (head := _fields(stream)) is not None:
                yield head, stream
            file.seek(at + struct.unpack("<Q", mark[len(_MARK) :])[0])
            continue
        stream = gzip.GzipFile(fileobj=file) if mark.startswith(b"\x1f\x8b") else file
        while (head := _fields(stream)) is not None:
            block = stream.tell()
            yield head, stream
            stream.seek(block + int(head["content-length"]))
        return


class WarcReader(DataSourceReader):
    """Reads the columns of ``schema``; a payload that isn't among them is never unpacked."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.tests: list[tuple[str, type[Filter], Any]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = ".".join(getattr(f, "attribute", ()))
            if type(f) in _TESTS and column in HEAD:
                self.tests.append((HEAD[column].lower(), type(f), getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        files, root = _open(self.path)
        found = files.get_file_info(root)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        if found.type == fs.FileType.Directory:
            infos = files.get_file_info(fs.FileSelector(root, recursive=True))
            hidden = lambda info: any(part[0] in "._" for part in info.path[len(root) :].split("/") if part)
            infos = [x for x in infos if x.is_file and re.search(r"\.warc(\.gz)?$", x.path) and not hidden(x)]
        else:
            infos = [found]
        parts, room = [], 0
        for info in sorted(infos, key=lambda x: x.path):
            if info.size > room:
                parts.append([])
                room = PARTITION_BYTES
            parts[-1].append(info.path)
            room -= info.size
        return [InputPartition(part) for part in parts]

    def _row(self, head: dict[str, str], stream: io.BufferedIOBase) -> tuple:
        payload, size = None, None
        if {"payload", "payload_bytes"} & set(self.columns):
            size, start = int(head["content-length"]), stream.tell()
            if head.get("content-type", "").startswith("application/http"):
                http = _fields(stream) or {}
                size -= stream.tell() - start
            if "payload" in self.columns:
                payload = stream.read(size)
            if head.get("warc-type") == "revisit":  # the payload is elsewhere, and its length in the HTTP fields
                payload, size = None, int(http["content-length"]) if "content-length" in http else None
        cells = {c: head.get(name.lower()) for c, name in HEAD.items()}
        cells |= {"payload": payload, "payload_bytes": size, "headers": list(head.items())}
        return tuple(cells[c] for c in self.columns)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files, _ = _open(self.path)
        kinds = pa.schema([(c, _KINDS[c]) for c in self.columns])
        batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], schema=kinds)
        rows, held = [], 0
        for path in partition.value:
            with files.open_input_file(path) as raw, io.BufferedReader(raw, 1 << 18) as file:
                for head, stream in _records(file):
                    if all(head.get(name) is not None and _TESTS[kind](head[name], value) for name, kind, value in self.tests):
                        rows.append(self._row(head, stream))
                        held += 1000 + int(head["content-length"])
                        if held > BATCH_BYTES:
                            yield batch(rows)
                            rows, held = [], 0
        if rows:
            yield batch(rows)


class Written(WriterCommitMessage):
    def __init__(self, path: str):
        self.path = path


def _record(row: dict[str, Any], date: str) -> bytes:
    """One packed record: an HTTP response with its payload, or a revisit without."""
    payload, revisit = row.get("payload") or b"", row.get("record_type") == "revisit"
    size = row.get("payload_bytes") if revisit else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size or 0}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {name: row.get(c) for c, name in HEAD.items()}
    fields["WARC-Record-ID"] = fields["WARC-Record-ID"] or f"<urn:uuid:{uuid.uuid4()}>"
    fields["WARC-Date"] = fields["WARC-Date"] or date
    fields |= {"WARC-Profile": PROFILE if revisit else None, "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    # A line break in a value would end the field, so control characters are written as URLs write them.
    plain = {k: re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", v) if k.endswith("URI") else v for k, v in fields.items() if v is not None}
    data = b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in plain.items()).encode() + b"\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(wbits=-15)
    packed = packer.compress(data) + packer.flush()
    end = struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    return _MARK + struct.pack("<Q", len(_MARK) + 8 + len(packed) + len(end)) + packed + end


class WarcWriter(DataSourceArrowWriter):
    """One archive for each task. An archive gets its name when all are written, so a repeated task leaves no second one."""

    def __init__(self, path: str, overwrite: bool):
        if overwrite:
            raise ValueError("archives are only added to; use mode('append')")
        self.path, self.job = path, uuid.uuid4().hex
        self.date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = _open(self.path)
        files.create_dir(root)
        path = f"{root}/_{self.job}-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        try:
            with files.open_output_stream(path, compression=None) as out:
                for batch in iterator:
                    for at in range(batch.num_rows):
                        out.write(_record(batch.slice(at, 1).to_pylist()[0], self.date))
        except Exception:
            files.delete_file(path)  # a repeated task writes its own
            raise
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        files, _ = _open(self.path)
        for message in filter(None, messages):
            folder, name = message.path.rsplit("/", 1)
            files.move(message.path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        files, _ = _open(self.path)
        for message in filter(None, messages):
            files.delete_file(message.path)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; a schema with fewer columns reads less."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, the form that archives use."""
    digest = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> DataFrame:
    """Records to be written for web pages, with each payload once.

    Of pages whose payload has the same digest and at least ``least_bytes`` bytes, the one
    with the smallest id is a response, the others revisits that refer to it and carry no
    payload. A null page has an empty payload. Rows that repeat an id and its payload are
    written each time, and so are pages without an id, under an id of their own.
    """
    payload = F.coalesce(F.col(f"`{html}`").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(f"`{page_id}`").alias("page_id"), F.col(f"`{url}`").cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumns({"payload_digest": payload_digest(F.col("payload")), "payload_bytes": F.octet_length("payload").cast("long")})
    shared = rows.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
    first = materialize(shared.agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    if first.count() * 64 <= broadcast_budget(pages.sparkSession):
        first = F.broadcast(first)
    urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    again = F.coalesce((F.col("payload_bytes") >= least_bytes) & (F.col("first") != F.col("page_id")), F.lit(False))
    rows = rows.join(first, "payload_digest", "left").withColumn("again", again)
    return rows.select(
        F.when(F.col("again"), "revisit").otherwise("response").alias("record_type"),
        urn(F.col("page_id")).alias("record_id"),
        "target_uri",
        F.concat(F.lit("sha1:"), "payload_digest").alias("payload_digest"),
        F.when(F.col("again"), urn(F.col("first"))).alias("refers_to"),
        "payload_bytes",
        F.when(~F.col("again"), F.col("payload")).alias("payload"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and read them back: what each record holds, digests taken from the payloads read."""
    register(spark)
    folder = scratch_folder(spark, "warc")
    page_records(spark.read.parquet(f"{tables_dir}/pages.parquet")).write.format("warc").mode("append").save(folder)
    wanted = "record_type string, record_id string, payload_digest string, refers_to string, payload_bytes long, payload binary"
    records = spark.read.format("warc").schema(wanted).load(folder).where(F.col("record_type").isin("response", "revisit"))
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(payload_digest(F.col("payload")), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
