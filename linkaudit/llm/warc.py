"""Web archives (WARC 1.1) as a Spark data source.

Writing gives every record of a DataFrame its own gzip member, as archive tools
expect, whose ``sl`` field says how long it is.  Files get their names when all
tasks are done, so a lost or repeated task leaves no half archive behind.

Reading plans tasks of whole files, several small ones to a task.  Filters on
record type, ids, address and digest are handed to the reader, which decides by
a record's headers.  It jumps over records that nobody wants, without unpacking
their payload where the ``sl`` field is present; archives of other tools, gzip
or plain, are read as well.

Archives lie where pyarrow can open them: local or mounted folders, HDFS, S3 or
Google Cloud Storage.
"""

from __future__ import annotations

import io
import posixpath
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from linkaudit.sources.stored import StoredTables
from linkaudit.sources.tables import read_table

#: A task starts a new archive beyond this number of bytes, and reads about as many.
ARCHIVE_BYTES = 256 << 20
#: Payload bytes that leave the reader at once.
_BATCH_BYTES = 8 << 20
_CHUNK = 1 << 16

#: Columns that are WARC headers.
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "uri": "WARC-Target-URI", "date": "WARC-Date",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
COLUMNS = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
_SCHEMA = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _locate(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe="/:@") if re.match(r"\w+:", path) else path)


# ---------------------------------------------------------------- records

def _member(data: bytes) -> bytes:
    """One gzip member with its packed and unpacked length in the ``sl`` field."""
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    packed = packer.compress(data) + packer.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sH", 12, b"sl", 8)
    size = len(head) + 8 + len(packed) + 8
    return head + struct.pack("<II", size & 0xFFFFFFFF, len(data) & 0xFFFFFFFF) + packed + struct.pack(
        "<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    # Line breaks, blanks and other control characters can't stand in a header.
    lines = [f"{name}: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)
             for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return _member(head.encode() + block + b"\r\n\r\n")


class _Content:
    """The content of an archive, read in order; gzip members are unpacked."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.held, self.packer, self.left, self.end = file, b"", None, 0, None
        self.packed = file.read(2) == b"\x1f\x8b"
        file.seek(0)

    def _more(self, n: int) -> bool:
        """Hold up to ``n`` more bytes; false at the end of the file."""
        if not self.packed:
            data = self.file.read(max(n, _CHUNK))
            self.held += data
            return bool(data)
        if self.packer is None:
            start, head = self.file.tell(), self.file.read(24)
            if not head:
                return False
            self.end = None
            if len(head) == 24 and head[3] == 4 and head[10:16] == struct.pack("<H2sH", 12, b"sl", 8)[:6]:
                size, self.left = struct.unpack("<II", head[16:])
                self.end = start + size
            self.file.seek(start)
            self.packer = zlib.decompressobj(31)
        data = self.packer.unconsumed_tail or self.file.read(_CHUNK)
        if not data:
            raise EOFError("the archive ends within a record")
        new = self.packer.decompress(data, max(n, _CHUNK))
        self.held += new
        self.left -= len(new)
        if self.packer.eof:
            self.file.seek(-len(self.packer.unused_data), 1)
            self.packer = None
        return True

    def line(self) -> bytes | None:
        while (at := self.held.find(b"\n")) < 0:
            if not self._more(_CHUNK):
                if self.held:
                    raise EOFError("the archive ends within a header")
                return None
        line, self.held = self.held[:at], self.held[at + 1:]
        return line.rstrip(b"\r")

    def take(self, n: int) -> bytes:
        parts, missing = [self.held[:n]], n - len(self.held)
        self.held = self.held[n:]
        while missing > 0:
            if not self._more(missing):
                raise EOFError("the archive ends within a record")
            parts.append(self.held[:missing])
            self.held, missing = self.held[missing:], missing - len(self.held)
        return b"".join(parts)

    def skip(self, n: int) -> None:
        """Pass over ``n`` bytes; what fills the rest of a member is never unpacked."""
        while n > 0:
            if self.packer and self.end is not None and n >= len(self.held) + self.left:
                n -= len(self.held) + self.left
                self.file.seek(self.end)
                self.held, self.packer = b"", None
            elif self.held:
                n, self.held = n - len(self.held[:n]), self.held[n:]
            elif not self.packed:
                self.file.seek(n, 1)
                n = 0
            elif not self._more(min(n, _CHUNK)):
                raise EOFError("the archive ends within a record")


def _fields(content: _Content) -> dict[str, str]:
    """Named fields up to an empty line, by lower-case name."""
    found, name = {}, ""
    while line := content.line():
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:
            found[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            found[name] = value.strip()
    return found


def records(file: io.BufferedReader, filters: list[Filter], payloads: bool = True) -> Iterator[tuple]:
    """The records of an archive that all filters accept, as values of COLUMNS."""
    content = _Content(file)
    while (version := content.line()) is not None:
        if not version:
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {version[:40]!r}")
        fields = _fields(content)
        values = {column: fields.get(header.lower()) for column, header in HEADERS.items()}
        size = int(fields["content-length"])
        if not all(_accepts(f, values[f.attribute[0]]) for f in filters):
            content.skip(size + 4)
            continue
        payload_bytes = size
        if fields.get("content-type", "").startswith("application/http"):
            before = content.take(min(size, _CHUNK))
            head, _, start = before.partition(b"\r\n\r\n")
            told = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            size -= len(before)
            # A revisit keeps the headers of the answer, which still say how long it was.
            payload_bytes = int(told[1]) if told and values["record_type"] == "revisit" else len(start) + size
        else:
            start = b""
        payload = None
        if payloads and values["record_type"] != "revisit":
            payload = start + content.take(size)
            size = 0
        content.skip(size + 4)
        yield *values.values(), payload_bytes, payload


def _accepts(wanted: Filter, value: str | None) -> bool:
    if value is None:
        return False
    match wanted:
        case In():
            return value in wanted.value
        case StringStartsWith():
            return value.startswith(wanted.value)
        case _:
            return value == wanted.value


# ---------------------------------------------------------------- data source

@dataclass
class _Files(InputPartition):
    paths: list[str]


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.filters = path, payloads, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for wanted in filters:
            if isinstance(wanted, (EqualTo, In, StringStartsWith)) and wanted.attribute[0] in HEADERS:
                self.filters.append(wanted)
            else:
                yield wanted

    def partitions(self) -> list[_Files]:
        system, path = _locate(self.path)
        found: list[FileInfo] = [info for info in system.get_file_info(FileSelector(path, allow_not_found=True))
                                 if info.is_file and re.match(r"[^_.].*\.warc(\.gz)?$", info.base_name)]
        tasks, size = [_Files([])], 0
        for info in sorted(found, key=lambda info: info.path):
            if tasks[-1].paths and size + info.size > ARCHIVE_BYTES:
                tasks.append(_Files([]))
                size = 0
            tasks[-1].paths.append(info.path)
            size += info.size
        return tasks

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        system, _ = _locate(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with io.BufferedReader(system.open_input_file(path), 1 << 20) as file:
                for row in records(file, self.filters, self.payloads):
                    rows.append(row)
                    size += len(row[-1] or b"") + 1024
                    if size > _BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _SCHEMA]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path, self.run = path, uuid.uuid4().hex
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        system, folder = _locate(path)
        system.create_dir(folder)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        system, folder = _locate(self.path)
        names, file = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None:
                    names.append(f"{self.run}-{uuid.uuid4().hex}.warc.gz")
                    file = system.open_output_stream(posixpath.join(folder, f"_{names[-1]}"), compression=None)
                    file.write(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": self.date,
                                        "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                file.write(self._packed(row))
                if file.tell() > ARCHIVE_BYTES:
                    file.close()
                    file = None
        if file:
            file.close()
        return _Written(names)

    def _packed(self, row: dict) -> bytes:
        payload = b"" if row["record_type"] == "revisit" else row["payload"] or b""
        size = row["payload_bytes"] if row["record_type"] == "revisit" else len(payload)
        headers = {header: row[column] for column, header in HEADERS.items()}
        headers["WARC-Date"] = headers["WARC-Date"] or self.date
        headers["Content-Type"] = "application/http;msgtype=response"
        if row["record_type"] == "revisit":
            headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
        return _record(headers, answer.encode() + payload)

    def commit(self, messages: list[_Written | None]) -> None:
        system, folder = _locate(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.move(posixpath.join(folder, f"_{name}"), posixpath.join(folder, name))

    def abort(self, messages: list[_Written | None]) -> None:
        system, folder = _locate(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.delete_file(posixpath.join(folder, f"_{name}"))


class WarcSource(DataSource):
    """Format ``warc``; the option ``payloads`` set to false leaves them out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() != "false")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, path: str, where: str = "true", payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder that meet ``where``, a SQL
    condition on the columns of COLUMNS.

    Of this condition, comparisons of header columns with constants (=, in,
    like 'start%') are left to the reader, and the session's setting that hands
    them over is turned on.  Spark keeps such filters with the scan, where they
    would also hold for other queries on the same DataFrame; so later filters
    never get there.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    found = spark.read.format("warc").option("payloads", str(payloads)).load(path).where(where)
    # Spark hands no filter on an expression to a source.
    return found.withColumns({column: F.concat(column) for column in HEADERS})


def write_archives(records: DataFrame, path: str) -> None:
    """Add ``records`` to the archives in a folder.  Columns of COLUMNS that
    they lack are left out of the archives; others are ignored."""
    records.sparkSession.dataSource.register(WarcSource)
    fields = StructType.fromDDL(COLUMNS)
    records.select(*((F.col(f.name) if f.name in records.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields)) \
        .write.format("warc").mode("append").save(path)


# ---------------------------------------------------------------- pages

#: Equal payloads of fewer bytes are all kept.
MIN_REVISIT_BYTES = 100


def page_records(pages: DataFrame) -> DataFrame:
    """Archive records of ``pages`` (page_id, url, html).  Of equal payloads
    the page with the smallest id is a response, and the others revisit it.

    A null page is an empty payload.  Rows with a null id refer to nothing and
    are never referred to; rows that repeat the smallest id are responses too.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("uri"), payload.alias("payload")) \
        .withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.length("payload").cast("long")})
    # Only digests that stand more than once: few rows, whatever the corpus.
    first = rows.where((F.col("payload_bytes") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull()).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last")
    revisits = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))
    name = lambda column: F.concat(F.lit("<urn:page:"), column, F.lit(">"))
    return rows.join(first, "digest", "left").select(
        F.when(revisits, "revisit").otherwise("response").alias("record_type"), name("page_id").alias("record_id"), "uri",
        F.when(revisits, name("first")).alias("refers_to"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        "payload_bytes", F.when(~revisits, F.col("payload")).alias("payload"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as archives and read back: size, digest and kind of each."""
    path = f"{StoredTables(spark, 'archives').root}/pages"
    write_archives(page_records(read_table(spark, folder, "pages")), path)
    found = read_archives(spark, path, "record_type in ('response', 'revisit')")
    number = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return found.select(number("record_id").alias("page_id"), "payload_bytes",
                        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
                        "record_type", number("refers_to").alias("refers_to"))
