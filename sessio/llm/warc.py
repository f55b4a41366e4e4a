"""WARC archives as a Spark data source, with pages of equal content stored once.

Writing gives every record a gzip member of its own, as crawlers do, with the member's length in its header.
Reading plans files into partitions, parses a record's headers first, and tests pushed-down filters on
them. The payload of a record that fails, or whose payload nobody asked for, is jumped over without being
decompressed where the member tells its length.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import posixpath
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..sources.storage import fresh_path

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: Header of each column that is one.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
#: Tests of pushed-down filters on a value that is there.
TESTS = {
    ds.EqualTo: lambda value, asked: value == asked, ds.In: lambda value, asked: value in asked,
    ds.StringStartsWith: str.startswith, ds.StringEndsWith: str.endswith, ds.StringContains: str.__contains__,
    ds.GreaterThan: lambda value, asked: value > asked, ds.GreaterThanOrEqual: lambda value, asked: value >= asked,
    ds.LessThan: lambda value, asked: value < asked, ds.LessThanOrEqual: lambda value, asked: value <= asked,
}
BLANK_LINE = b"\r\n\r\n"
CHUNK = 1 << 16
#: Header of a gzip member with one extra field: its name, compressed and uncompressed length of the member.
MEMBER = struct.Struct("<4sIBBH2sHII")
EXTRA = (b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8)


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(record: bytes, level: int = 4) -> bytes:
    """``record`` as a gzip member that tells its own length, unless that takes more than 32 bits."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(record) + packer.flush()
    size = MEMBER.size + len(body) + 8
    told = (size, len(record)) if max(size, len(record)) < 1 << 32 else (0, 0)
    return MEMBER.pack(*EXTRA, *told) + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record_bytes(row: dict, now: str) -> bytes:
    """A row as a WARC record. A revisit keeps the length and digest of its payload but not the payload.

    Control characters in ids and addresses are written as percent codes, since they would end the header.
    """
    payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": now, "WARC-Target-URI": row["target_uri"],
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>", "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    escape = lambda text: re.sub(r"[\x00-\x1f\x7f]", lambda found: f"%{ord(found[0]):02X}", text)
    head = "".join(f"{name}: {escape(value)}\r\n" for name, value in lines.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + BLANK_LINE


class Archive:
    """Records of an open WARC file, compressed or not, read from its beginning to its end."""

    def __init__(self, file: pa.NativeFile, packed: bool):
        self.file, self.packed, self.at, self.held = file, packed, 0, b""
        self.unpacker, self.told = None, (0, 0)

    def more(self) -> bool:
        """Hold more bytes of the content; false at the end of the file."""
        raw = self.file.read_at(CHUNK, self.at) if self.at < self.file.size() else b""
        if not raw:
            return False
        if not self.packed:
            self.at, self.held = self.at + len(raw), self.held + raw
            return True
        if self.unpacker is None:
            self.unpacker = zlib.decompressobj(zlib.MAX_WBITS | 16)
            fields = MEMBER.unpack(raw[: MEMBER.size]) if raw.startswith(EXTRA[0]) and len(raw) > MEMBER.size else ()
            size, length = fields[-2:] if fields[4:7] == EXTRA[4:] and not self.held else (0, 0)
            self.told = (self.at + size, length) if size else (0, 0)
        self.held += self.unpacker.decompress(raw)
        self.at += len(raw) - len(self.unpacker.unused_data)
        if self.unpacker.eof:
            self.unpacker = None
        return True

    def head(self, at: int = 0) -> int:
        """Where the header lines that begin at ``at`` end; -1 if the file ends first."""
        searched = at
        while (end := self.held.find(BLANK_LINE, searched)) < 0:
            searched = max(at, len(self.held) - 3)
            if not self.more():
                return -1
        return end + 4

    def take(self, n: int) -> bytes:
        parts, missing = [self.held], n - len(self.held)
        while missing > 0:
            self.held = b""
            if not self.more():
                raise EOFError("an archive ends inside a record")
            parts.append(self.held)
            missing -= len(self.held)
        whole = b"".join(parts)
        self.held = whole[n:]
        return whole[:n]

    def skip(self, n: int) -> None:
        """Pass ``n`` bytes, without reading them where the place of what follows is known."""
        member_end, length = self.told
        if n > len(self.held) and not self.packed:
            self.at, self.held = self.at + n - len(self.held), b""
        elif n > len(self.held) and length == n:
            self.at, self.held, self.unpacker = member_end, b"", None
        else:
            while n > len(self.held):
                n, self.held = n - len(self.held), b""
                if not self.more():
                    raise EOFError("an archive ends inside a record")
            self.held = self.held[n:]

    def records(self, wanted, with_payload: bool) -> Iterator[dict]:
        """Records whose headers are ``wanted``, as rows."""
        while True:
            self.told = (0, 0)
            if (start := self.head()) < 0:
                if self.held.strip():
                    raise EOFError("an archive ends inside a record")
                return
            fields = headers(self.held[:start])
            size = int(fields["content-length"])
            row = {column: fields.get(name) for column, name in HEADERS.items()}
            row |= {name: row[name] and row[name].strip("<>") for name in ("record_id", "refers_to")}
            row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
            body = start
            if fields.get("content-type", "").startswith("application/http") and size:
                body = self.head(start)
                http = headers(self.held[start:body])
            row["payload_bytes"] = start + size - body
            if row["record_type"] == "revisit":
                row["payload_bytes"] = int(http["content-length"]) if body > start and "content-length" in http else None
            if not wanted(row):
                self.skip(start + size + 4)
                continue
            if with_payload and row["record_type"] != "revisit":
                row["payload"] = self.take(start + size + 4)[body:-4]
                if fields.get("warc-payload-digest", "").startswith("sha1:") and digest_of(row["payload"]) != row["payload_digest"]:
                    raise ValueError(f"record {row['record_id']} does not match its digest")
            else:
                self.skip(start + size + 4)
            yield row


def headers(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; the first line has none."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


@dataclass
class Files(ds.InputPartition):
    """Archives that one task reads."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    def __init__(self, path: str, schema: StructType, bytes_per_task: int):
        self.path, self.schema, self.bytes_per_task = path, schema, bytes_per_task
        self.tests: list[tuple] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        for one in filters:
            name = one.attribute[0] if len(getattr(one, "attribute", ())) == 1 else None
            if isinstance(one, ds.IsNotNull) and name in HEADERS:
                self.tests.append((name, None, None))
            elif type(one) in TESTS and name in (*HEADERS, "payload_bytes"):
                self.tests.append((name, type(one), one.value))
            else:
                yield one

    def partitions(self) -> list[Files]:
        store, folder = fs.FileSystem.from_uri(self.path)
        info = store.get_file_info(folder)
        found = [info] if info.type == fs.FileType.File else store.get_file_info(fs.FileSelector(folder))
        plan, room = [], 0
        for file in sorted(found, key=lambda f: f.path):
            if file.type == fs.FileType.File and not file.base_name.startswith(("_", ".")):
                if not plan or file.size > room:
                    plan.append(Files([]))
                    room = self.bytes_per_task
                plan[-1].paths.append(file.path)
                room -= file.size
        return plan or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        arrow = to_arrow_schema(self.schema)

        def wanted(row: dict) -> bool:
            return all(row[name] is not None and (kind is None or TESTS[kind](row[name], asked)) for name, kind, asked in self.tests)

        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for row in Archive(file, path.endswith(".gz")).records(wanted, "payload" in arrow.names):
                    rows.append(row)
                    size += len(row.get("payload") or b"")
                    if len(rows) == 1000 or size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow)


@dataclass
class Written(ds.WriterCommitMessage):
    paths: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes to a folder of this job; on success its files move to the target, so a lost task leaves none."""

    def __init__(self, path: str, bytes_per_file: int):
        self.path, self.bytes_per_file, self.job = path, bytes_per_file, uuid.uuid4().hex

    def _folders(self) -> tuple[fs.FileSystem, str, str]:
        store, folder = fs.FileSystem.from_uri(self.path)
        return store, folder, posixpath.join(folder, f"_writing-{self.job}")

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, _, folder = self._folders()
        store.create_dir(folder, recursive=True)
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        paths, file = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if file is None:
                    paths.append(posixpath.join(folder, f"{uuid.uuid4().hex}.warc.gz"))
                    file = store.open_output_stream(paths[-1], compression=None)
                file.write(member(record_bytes(row, now)))
                if file.tell() > self.bytes_per_file:
                    file.close()
                    file = None
        if file is not None:
            file.close()
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        store, target, folder = self._folders()
        for number, path in enumerate(path for message in messages if message for path in message.paths):
            store.move(path, posixpath.join(target, f"{self.job}-{number:06d}.warc.gz"))
        self._clear(store, folder)

    def abort(self, messages: list[Written | None]) -> None:
        store, _, folder = self._folders()
        self._clear(store, folder)

    def _clear(self, store: fs.FileSystem, folder: str) -> None:
        if store.get_file_info(folder).type == fs.FileType.Directory:
            store.delete_dir(folder)


class WarcDataSource(ds.DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc").mode("append")`` for a file or folder.

    Columns are those of SCHEMA, or fewer if a schema without some of them is given. Options: bytesPerTask
    for small files read together, bytesPerFile for when a new file is begun.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, int(self.options.get("bytesPerTask", 128 << 20)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; write to a new folder")
        return WarcWriter(self.options["path"], int(self.options.get("bytesPerFile", 1 << 30)))


def write_warc(records: DataFrame, path: str) -> None:
    """Add ``records`` (record_id, record_type, target_uri, refers_to, payload) to the folder ``path``.

    Null payloads are empty and null addresses left out. Every row becomes a record, repeated ones too, and
    no rows leave the folder as it is.
    """
    records.sparkSession.dataSource.register(WarcDataSource)
    records.select("record_id", "record_type", "target_uri", "refers_to", "payload").write.format("warc").mode("append").save(path)


def read_warc(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame:
    """Records of the archives at ``path``; without payload in ``schema`` only headers are read.

    A revisit has no payload, but the length and digest of the one it stands for.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(schema).load(path)


def mark_revisits(pages: DataFrame, key: str, payload: str, least: int = 0) -> DataFrame:
    """Add record_type and refers_to: of pages with equal payloads, the one with the largest key is the response.

    The others are revisits that refer to it. Payloads under ``least`` bytes are responses each, and so are
    repeated rows of the largest key. Only keys and digests are grouped; a null payload equals a null one.
    """
    marked = pages.withColumn("_digest", F.sha2(F.coalesce(payload, F.lit(b"")), 256))
    keyed = marked.where(F.coalesce(F.octet_length(payload), F.lit(0)) >= least).select(F.col(key).alias("_key"), F.col("_digest").alias("_same"))
    shared = keyed.groupBy("_same").agg(F.max("_key").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keyed.join(shared, "_same").where("_key < refers_to").distinct()
    kind = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type")
    return marked.join(revisits, (F.col(key) == F.col("_key")) & (F.col("_digest") == F.col("_same")), "left").select(*pages.columns, kind, "refers_to")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to new archives, equal ones once, and return what the archives say about each."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    name = lambda key: F.concat(F.lit("urn:page:"), F.col(key).cast("string"))
    number = lambda name: F.substring_index(name, ":", -1).cast("long")
    path = fresh_path(spark, "pages-warc")
    write_warc(mark_revisits(pages, "page_id", "payload").select(
        name("page_id").alias("record_id"), "record_type", F.col("url").alias("target_uri"), name("refers_to").alias("refers_to"), "payload"), path)
    return read_warc(spark, path).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
