"""Web archives with one gzip member per record and an offset index.

Many archives arrive as one gzip stream over the whole file, so reading one
record means inflating all before it.  The normaliser inflates such a stream
once, writes every record as a gzip member of its own and puts an index of
offsets beside the archive.  Records can then be read one by one.

Files are opened by URI, so archives may lie in any store that the tasks
reach.  Streams are copied in pieces: memory does not grow with records.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.membership import maybe_in
from dabba.llm.scratch import settle
from dabba.session import scratch_path

#: Shorter payloads are always stored, as a reference would not be smaller.
LEAST_SHARED = 100
PIECE = 1 << 18
END = b"\r\n\r\n"


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or plain path."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path if parts.scheme else uri
    return fs.FileSystem.from_uri(uri)


class Inflater:
    """Reads a gzip file of one or many members as one stream of bytes."""

    def __init__(self, source) -> None:
        self.source, self.gzip, self.ready = source, zlib.decompressobj(31), bytearray()

    def more(self) -> bool:
        """Inflate another piece; false at the end."""
        data = self.gzip.unused_data if self.gzip.eof else b""
        if self.gzip.eof:
            self.gzip = zlib.decompressobj(31)
        data = data or self.source.read(PIECE)
        if not data:
            return False
        self.ready += self.gzip.decompress(data)
        return True

    def until(self, mark: bytes) -> bytes:
        """Bytes up to and with the mark; empty when the stream has ended."""
        seen = 0
        while (at := self.ready.find(mark, seen)) < 0:
            seen = max(0, len(self.ready) - len(mark) + 1)
            if not self.more():
                return b""
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out

    def pieces(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.ready and not self.more():
                raise ValueError("the archive ends inside a record")
            piece = self.take(min(size, len(self.ready)))
            size -= len(piece)
            if piece:
                yield piece


def fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {k.decode().strip().lower(): v.decode().strip() for k, _, v in pairs if k}


def normalise_archive(source: str, target: str) -> int:
    """Rewrite one archive as members and write ``<target>.idx``; returns the number of records.

    Both files appear under their names only when complete, so a task that is
    repeated or runs twice leaves the same whole files.  What a lost task leaves behind
    has other endings, which readers of the index pass over.
    """
    (from_fs, from_path), (to_fs, to_path) = locate(source), locate(target)
    draft = f"{to_path}.{uuid.uuid4().hex}"
    index, offset = [], 0
    with from_fs.open_input_stream(from_path, compression=None) as raw, to_fs.open_output_stream(draft, compression=None) as out:
        stream = Inflater(raw)
        while head := stream.until(END):
            known, gzip, start = fields(head), zlib.compressobj(6, zlib.DEFLATED, 31), offset
            offset += out.write(gzip.compress(head)) or 0
            for piece in stream.pieces(int(known["content-length"])):
                out.write(gzip.compress(piece))
            stream.until(END)
            out.write(gzip.compress(END) + gzip.flush())
            offset = out.tell()
            index.append(json.dumps({"archive": target, "offset": start, "length": offset - start,
                                     "record": known["warc-record-id"], "type": known["warc-type"]}))
    with to_fs.open_output_stream(f"{draft}.lines", compression=None) as out:
        out.write("\n".join(index).encode())
    to_fs.move(f"{draft}.lines", f"{to_path}.idx")
    to_fs.move(draft, to_path)
    return len(index)


def write_streams(pages: DataFrame, folder: str) -> None:
    """Write pages as archives of one gzip stream each.

    Of pages with equal payloads of at least 100 bytes the one with the smallest
    id is stored; the others become ``revisit`` records that name it.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"), F.octet_length(payload).alias("size"),
                        F.sha2(payload, 256).alias("digest"))
    narrow = rows.drop("html").where(F.col("size") >= LEAST_SHARED)
    first = narrow.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    again = settle(narrow.join(first, "digest").where("page_id != refers_to"), "revisits")
    may_repeat = maybe_in("page_id", again.select("page_id"))
    stored = rows.where(~may_repeat).unionByName(
        rows.where(may_repeat).join(again.select("page_id", "digest"), ["page_id", "digest"], "left_anti"))

    line = lambda name, value: F.concat(F.lit(f"{name}: "), F.col(value) if isinstance(value, str) else value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))

    def record(kind: str, size, *more):
        name = lambda value: F.concat(F.lit("<urn:page:"), F.col(value).cast("string"), F.lit(">"))
        return F.concat(
            F.lit("WARC/1.1\r\n"), line("WARC-Type", F.lit(kind)), line("WARC-Record-ID", name("page_id")),
            line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            line("WARC-Target-URI", "url"), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            *([line("WARC-Refers-To", name("refers_to"))] if kind == "revisit" else []),
            line("Content-Type", F.lit("application/http; msgtype=response")),
            line("Content-Length", size.cast("string")), F.lit("\r\n"), http, *more).alias("value")

    records = (stored.select(record("response", F.octet_length(http) + F.col("size"), F.col("html")))
               .union(again.select(record("revisit", F.octet_length(http)))))
    records.write.option("lineSep", END.decode()).option("compression", "gzip").text(folder)


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Normalise every archive of a folder; returns the offset index of all records."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                name = path.rsplit("/", 1)[1].split(".")[0]
                count = normalise_archive(path, f"{target}/{name}.warc.gz")
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())], ["archive", "records"])

    to_fs, to_path = locate(target)
    to_fs.create_dir(to_path, recursive=True)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    settle(files.mapInArrow(run, "archive string, records long"), "archives")
    return (spark.read.schema("archive string, offset long, length long, record string, type string")
            .option("pathGlobFilter", "*.idx").json(target))


def read_records(index: DataFrame) -> DataFrame:
    """Read every indexed record by its offset and digest its payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``.  A revisit's size and digest are those that it records
    of the full payload.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda name: int(name[10:-1]) if name and name[10:-1].lstrip("-").isdigit() else None
        for batch in batches:
            rows, opened, name = [], None, None
            for entry in batch.to_pylist():
                if entry["archive"] != name:
                    name = entry["archive"]
                    where, path = locate(name)
                    opened = where.open_input_file(path)
                opened.seek(entry["offset"])
                stream = Inflater(pa.BufferReader(opened.read(entry["length"])))
                known = fields(stream.until(END))
                http = stream.until(END)
                size, digest = int(fields(http)["content-length"]), known["warc-payload-digest"].removeprefix("sha256:")
                if known["warc-type"] == "response":
                    size, total = 0, hashlib.sha256()
                    for piece in stream.pieces(int(known["content-length"]) - len(http)):
                        total.update(piece)
                        size += len(piece)
                    digest = total.hexdigest()
                rows.append((number(known["warc-record-id"]), size, digest, known["warc-type"],
                             number(known.get("warc-refers-to"))))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            columns = zip(*rows, strict=True) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return (index.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
            .mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages as whole-file streams, normalise the archives and read all records back.

    One row per page.  A null ``html`` is an empty payload; null URLs are
    written empty; repeated rows get a record each; other columns are ignored.
    """
    spark = pages.sparkSession
    streams, members = scratch_path(spark, "warc-streams"), scratch_path(spark, "warc-members")
    write_streams(pages, streams)
    return read_records(normalise_archives(spark, streams, members))


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive records of all pages."""
    return archive_pages(spark.read.parquet(f"{folder}/pages.parquet"))
