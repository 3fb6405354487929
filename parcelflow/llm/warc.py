"""WARC archives as a Spark data source.

``df.write.format("warc")`` writes records of RECORD_SCHEMA, each compressed on
its own. ``spark.read.format("warc")`` reads such archives, and any others with
or without compression, a file in each partition. Filters on the columns that
come from record headers are applied when only the header has been unpacked.
Records that fail them, and payloads if the schema given to the reader has no
``payload`` column, are skipped: over the length that the header of the
compressed record tells, where it tells it, and without unpacking.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary")
#: An archive that has reached this size is followed by another.
FILE_BYTES = 1 << 30
BATCH_BYTES = 8 << 20
_READ = 1 << 16
_HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date",
            "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32, as archives have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict) -> bytes:
    """One record. A revisit has the response's HTTP header but not its payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    body = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>",
             f"WARC-Date: {row['date'] or '1970-01-01T00:00:00Z'}"]
    if row["target_uri"] is not None:
        lines.append("WARC-Target-URI: " + "".join(row["target_uri"].splitlines()))
    if revisit:
        lines += [f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: <{row['refers_to']}>"]
    lines += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(lines).encode() + body + b"\r\n\r\n"


def _packed(record: bytes) -> bytes:
    """A gzip member whose header tells its own length, so that readers can skip it."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    data = packer.compress(record) + packer.flush()
    size = 24 + len(data) + 8
    if max(size, len(record)) >> 32:
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        return packer.compress(record) + packer.flush()
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x04\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(record))
    return head + data + struct.pack("<II", zlib.crc32(record), len(record))


class _Source:
    """A file read from front to back, with a look ahead."""

    def __init__(self, file):
        self.file, self.size, self.at, self.data = file, file.size(), 0, b""

    def peek(self, n: int) -> bytes:
        while len(self.data) < n and (more := self.file.read(max(_READ, n - len(self.data)))):
            self.data += more
        return self.data[:n]

    def skip(self, n: int) -> None:
        self.at += n
        if n <= len(self.data):
            self.data = self.data[n:]
        else:
            self.data = b""
            self.file.seek(min(self.at, self.size))


class _Member:
    """The unpacked bytes of one record, unpacked no further than they are asked for."""

    def __init__(self, source: _Source):
        self.source, self.data = source, bytearray()
        head = source.peek(24)
        self.packed = head[:2] == b"\x1f\x8b"
        self.length = struct.unpack("<I", head[16:20])[0] if self.packed and head[3:4] == b"\x04" and head[10:16] == b"\x0c\x00sl\x08\x00" else None
        self.unpacker, self.used = zlib.decompressobj(31), 0

    def fill(self, size: int) -> None:
        """Unpack at least ``size`` bytes."""
        while len(self.data) < size:
            more = self._more()
            if not more:
                raise ValueError("the archive ends within a record")
            self.data += more

    def header_end(self, begin: int) -> int:
        """Unpack up to the empty line after ``begin`` and tell where it ends."""
        while (at := self.data.find(b"\r\n\r\n", begin)) < 0:
            self.fill(len(self.data) + 1)
        return at + 4

    def _more(self) -> bytes:
        if not self.packed:
            data = self.source.peek(_READ)
            self.source.skip(len(data))
            return data
        while not self.unpacker.eof:
            data = self.source.peek(_READ)
            if not data:
                return b""
            out = self.unpacker.decompress(data)
            taken = len(data) - len(self.unpacker.unused_data)
            self.source.skip(taken)
            self.used += taken
            if out:
                return out
        return b""

    def end(self, size: int) -> None:
        """Go to the next record; ``size`` is the length of this one without its closing line ends."""
        if not self.packed:
            unread = bytes(self.data[size:])
            self.source.at -= len(unread)
            self.source.data = unread + self.source.data
            if not unread:
                self.source.skip(size - len(self.data))
            while self.source.peek(2) == b"\r\n":
                self.source.skip(2)
        elif self.length:
            self.source.skip(self.length - self.used)
        else:
            while self._more():
                pass


def _fields(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if value}


def read_records(file, wanted: dict[str, set], with_payload: bool) -> Iterator[dict]:
    """The records of an open archive whose header columns have one of the wanted values."""
    source = _Source(file)
    while source.peek(1):
        member = _Member(source)
        head = member.header_end(0)
        fields = _fields(member.data[:head])
        row = {name: fields.get(header) for name, header in _HEADERS.items()}
        for name in ("record_id", "refers_to"):
            row[name] = row[name] and row[name].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        size = head + int(fields["content-length"])
        if all(row[name] in values for name, values in wanted.items()):
            begin, told = head, None
            if "application/http" in fields.get("content-type", ""):
                begin = member.header_end(head)
                told = _fields(member.data[head:begin]).get("content-length")
            revisit = row["record_type"] == "revisit"
            row["payload_bytes"] = int(told) if revisit and told else size - begin
            row["payload"] = None
            if with_payload and not revisit:
                member.fill(size)
                row["payload"] = bytes(member.data[begin:size])
            yield row
        member.end(size)


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes a task's records to files of its own, which get their final names when all tasks are done."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(f"{root}/_unfinished")
        names, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size >= FILE_BYTES:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{root}/_unfinished/{names[-1]}", compression=None), 0
                data = _packed(_record(row))
                out.write(data)
                size += len(data)
        if out:
            out.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root)
        for name in (n for m in messages if m for n in m.names):
            store.move(f"{root}/_unfinished/{name}", f"{root}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            store.delete_file(f"{root}/_unfinished/{name}")


class Archive(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.wanted = path, schema, {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take the filters that ask a header column for certain values."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[Archive]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, allow_not_found=True))
        names = sorted(f.path for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz")))
        return [Archive(name) for name in names] or [Archive("")]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        names = self.schema.fieldNames()
        schema = pa.schema([(n, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(n, pa.string())) for n in names])
        rows, size = [], 0
        with store.open_input_file(partition.path) as file:
            for row in read_records(file, self.wanted, "payload" in names):
                rows.append({n: row[n] for n in names})
                size += 1000 + len(row["payload"] or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added; write to a new folder instead")
        return WarcWriter(self.options["path"])


def page_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Records for rows of page_id (an integer), url and html; other columns are ignored.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the
    smallest page_id becomes a response and the others revisit it. Shorter ones
    are all responses. A NULL html is an empty payload. Pages without an id are
    responses and are never revisited.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("long_enough", F.length("payload") >= min_bytes)
    first = rows.where("long_enough AND page_id IS NOT NULL").groupBy("digest").agg(F.min("page_id").alias("first_id"))
    again = F.col("long_enough") & (F.col("page_id") > F.col("first_id"))
    name = lambda column: F.concat(F.lit("urn:page:"), column.cast("string"))
    return rows.join(first, "digest", "left").select(
        F.coalesce(name(F.col("page_id")), F.lit("urn:page:")).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.lit(None).cast("string").alias("date"), F.when(again, name(F.col("first_id"))).alias("refers_to"),
        F.lit(None).cast("string").alias("payload_digest"), F.length("payload").cast("long").alias("payload_bytes"), "payload")


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as archives into a new folder, or add them to one."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, schema: str = RECORD_SCHEMA) -> DataFrame:
    """The records of all archives in a folder. A schema without ``payload`` leaves payloads packed."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(schema).load(path)


def page_id(column: str) -> F.Column:
    """The page_id in a record's name."""
    return F.regexp_extract(column, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
