"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Every record is a gzip member that states its compressed length, so a reader can step over it.
The reader unpacks a record's headers first, tests the filters pushed down to it, and unpacks
the payload only of records that pass, and only if the schema asks for it.  Archives written
elsewhere, whose members state no length or which are not compressed, are read as well.  A path
may be a folder of archives or one archive; each archive is read by one task.
"""

from __future__ import annotations

import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from roamlytics.llm.storage import new_folder
from roamlytics.sources.tables import read_table

SCHEMA = ("record_type string, record_id string, refers_to string, target_uri string, date string, "
          "payload_digest string, payload_length long, payload binary")
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest"}
FILE_BYTES = 256 << 20
BATCH_BYTES = 4 << 20
READ_BYTES = 1 << 16
_LENGTHS = "<10sH2sHII"  # gzip header with one extra field: compressed length and length of the member


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, -15)
    packed = packer.compress(data) + packer.flush()
    head = struct.pack(_LENGTHS, b"\x1f\x8b\x08\x04\0\0\0\0\0\xff", 12, b"sl", 8, len(packed) + struct.calcsize(_LENGTHS) + 8, len(data))
    return head + packed + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _record(row: dict) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n".encode()
    block = http + (row["payload"] or b"")
    lines = [f"{name}: {row[column]}\r\n" for column, name in HEADERS.items() if row[column] is not None]
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
    return ("WARC/1.1\r\n" + "".join(lines) + f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in data.decode("utf-8", "replace").split("\r\n")[1:])}


class _Member:
    """One gzip member of an open archive, unpacked as far as asked for."""

    def __init__(self, file: io.BufferedReader) -> None:
        self.file, self.start, self.data = file, file.tell(), b""
        head = file.read(struct.calcsize(_LENGTHS))
        own = len(head) == struct.calcsize(_LENGTHS) and head[3] & 4 and head[12:14] == b"sl"
        self.length = struct.unpack(_LENGTHS, head)[4] if own else None
        file.seek(self.start)
        self.unpacker = zlib.decompressobj(31)

    def more(self) -> bool:
        packed = b"" if self.unpacker.eof else self.file.read(READ_BYTES)
        self.data += self.unpacker.decompress(packed)
        return bool(packed) and not self.unpacker.eof

    def until(self, end: bytes, start: int = 0) -> int:
        """The place after the first ``end`` from ``start`` on, or the end of the data."""
        going = True
        while (at := self.data.find(end, start)) < 0 and going:
            going = self.more()
        return at + len(end) if at >= 0 else len(self.data)

    def skip(self, end: int) -> None:
        """Go to the next member; only one without a stated length has to be unpacked for that."""
        if self.length is not None:
            self.file.seek(self.start + self.length)
            return
        while not self.unpacker.eof and self.more():
            self.data = b""
        self.file.seek(self.file.tell() - len(self.unpacker.unused_data))


class _Plain(_Member):
    """One record of an open archive that isn't compressed."""

    def __init__(self, file: io.BufferedReader) -> None:
        self.file, self.start, self.data = file, file.tell(), b""

    def more(self) -> bool:
        part = self.file.read(READ_BYTES)
        self.data += part
        return bool(part)

    def skip(self, end: int) -> None:
        self.file.seek(self.start + end + len(b"\r\n\r\n"))


def records(file: io.BufferedReader, columns: list[str], wanted) -> Iterator[dict]:
    """Records of an archive whose headers pass ``wanted``; the payload is unpacked only if it is among ``columns``."""
    while head := file.peek(1):
        member = _Member(file) if head[:1] == b"\x1f" else _Plain(file)
        body = member.until(b"\r\n\r\n")
        headers = _headers(member.data[:body])
        end = body + int(headers.get("content-length", 0))
        row = {c: headers.get(name.lower()) for c, name in HEADERS.items()}
        if wanted(row):
            if "payload" in columns or "payload_length" in columns:
                is_http = headers.get("content-type", "").startswith("application/http")
                start = member.until(b"\r\n\r\n", body) if is_http else body
                http = _headers(member.data[body:start]) if is_http else {}
                row["payload_length"] = int(http.get("content-length", end - start))
                if "payload" in columns:
                    parts, have = [member.data], len(member.data)
                    member.data = b""
                    while have < end and member.more():
                        parts.append(member.data)
                        have += len(member.data)
                        member.data = b""
                    parts.append(member.data)
                    row["payload"] = None if row["record_type"] == "revisit" else b"".join(parts)[start:end]
            yield row
        member.skip(end)


@dataclass
class _File(InputPartition):
    path: str


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


def _test(which: Filter):
    """A test of a record's headers that says the same as ``which``, or None if headers can't tell."""
    column = which.attribute[0] if len(getattr(which, "attribute", ())) == 1 else None
    if column not in HEADERS:
        return None
    if isinstance(which, EqualTo):
        return lambda row: row[column] == which.value
    if isinstance(which, In):
        return lambda row: row[column] in which.value
    if isinstance(which, StringStartsWith):
        return lambda row: (row[column] or "").startswith(which.value)
    return None


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.schema, self.tests = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for which in filters:
            if (test := _test(which)) is None:
                yield which
            else:
                self.tests.append(test)

    def partitions(self) -> list[InputPartition]:
        system, path = _open(self.path)
        given = system.get_file_info(path)
        found = [given] if given.is_file else system.get_file_info(fs.FileSelector(path))
        return [_File(f.path) for f in sorted(found, key=lambda f: f.path) if f.base_name.endswith((".warc.gz", ".warc"))] or [_File("")]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        system, _ = _open(self.path)
        columns = self.schema.names
        kinds = pa.schema([(c, pa.binary() if c == "payload" else pa.int64() if c == "payload_length" else pa.string()) for c in columns])
        rows, size = [], 0
        with io.BufferedReader(system.open_input_file(partition.path), 1 << 20) as file:
            for row in records(file, columns, lambda r: all(t(r) for t in self.tests)):
                rows.append(row)
                size += 500 + len(row.get("payload") or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kinds)


class WarcWriter(DataSourceArrowWriter):
    """Tasks write to a folder of attempts; the files of those that count move to the archive at the end."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, path = _open(self.path)
        system.create_dir(f"{path}/_attempts")
        names, file = [], None
        for batch in iterator:
            for at in range(batch.num_rows):
                if file is None or file.tell() > FILE_BYTES:
                    if file is not None:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file = system.open_output_stream(f"{path}/_attempts/{names[-1]}", compression=None)
                file.write(_member(_record(batch.slice(at, 1).to_pylist()[0])))
        if file is not None:
            file.close()
        return _Written(names)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, path = _open(self.path)
        for name in (n for m in messages if m for n in m.names):
            system.move(f"{path}/_attempts/{name}", f"{path}/{name}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let Spark push filters down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """A WARC record for each row of ``pages`` (page_id, url, html).

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest page_id is
    a response and the others revisit it; rows that repeat that page_id are responses too.  A null
    html is an empty payload; a null page_id is a response only if no equal page has an id.
    """
    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    rows = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha2("payload", 256), "payload_length": F.octet_length("payload").cast("long")})
    firsts = (rows.where(F.col("payload_length") >= least_bytes).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return rows.join(firsts, "payload_digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), name("page_id").alias("record_id"),
        F.when(revisit, name("first")).alias("refers_to"), F.col("url").alias("target_uri"),
        F.date_format(F.lit("2000-01-01").cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(F.lit("sha256:"), "payload_digest").alias("payload_digest"), "payload_length", F.when(~revisit, F.col("payload")).alias("payload"))


def run_page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all stored pages and say what the archives hold; digests of responses are taken from what was read."""
    register(spark)
    archive = new_folder(spark, "archive")
    page_records(read_table(spark, folder, "pages")).write.format("warc").mode("append").save(archive)
    read = spark.read.format("warc").load(archive)
    page = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).try_cast("long")
    return read.select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "target_uri")
