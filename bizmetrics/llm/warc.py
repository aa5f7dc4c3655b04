"""Web archives (WARC 1.1) as a Spark data source.

``register(spark)`` makes the format ``warc`` known.  Reading plans one
partition for each file, reads a record's headers first, and skips the content
of records that the query's filters rule out.  Filters on ``record_type`` and
the other header columns are pushed down.  With the option ``payload=false`` no
content is decoded at all.

Files are plain or compressed record by record.  Compressed files written here
carry the standard's skip lengths, so unwanted records are passed over without
inflating them; archives without these are read too.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage,
)

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, payload_digest string, "
    "refers_to string, payload_length bigint, payload binary"
)
#: The header behind each column.
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
}
#: Bytes read at once.
CHUNK = 1 << 16
_GAP = b"\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _headers(block: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line has none."""
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def records(file, wanted, payload: bool = True) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers and content of the records of an open archive for which ``wanted(headers)`` holds."""
    at, size = 0, file.size()
    while at < size:
        raw = file.read_at(CHUNK, at)
        if raw[:2] == b"\x1f\x8b":
            skip = int.from_bytes(raw[16:20], "little") if raw[3] & 4 and raw[12:14] == b"sl" else 0
            stream, read, text = zlib.decompressobj(31), at + len(raw), b""
            text = stream.decompress(raw, CHUNK)

            def more() -> bytes:
                nonlocal read
                rest = stream.unconsumed_tail
                if not rest:
                    rest = file.read_at(CHUNK, read)
                    read += len(rest)
                    if not rest:
                        raise EOFError("the archive ends within a record")
                return stream.decompress(rest, 16 * CHUNK)

            while _GAP not in text and not stream.eof:
                text += more()
            head, _, body = text.partition(_GAP)
            fields = _headers(head)
            use = wanted(fields)
            if not (use and payload) and skip:
                at += skip
            else:
                parts = [body]
                while not stream.eof:
                    parts.append(more())
                body = b"".join(parts)
                at = read - len(stream.unused_data)
            content = body[: int(fields.get("content-length", 0))]
        else:
            while _GAP not in raw:
                new = file.read_at(CHUNK, at + len(raw))
                if not new:
                    return
                raw += new
            head = raw.partition(_GAP)[0]
            fields = _headers(head)
            use, length = wanted(fields), int(fields.get("content-length", 0))
            content = file.read_at(length, at + len(head) + 4) if use and payload else b""
            at += len(head) + 4 + length + 4
        if use:
            yield fields, content if payload else None


def record(fields: dict[str, str], content: bytes) -> bytes:
    """One compressed record with its skip lengths."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items()), f"Content-Length: {len(content)}"]
    plain = "\r\n".join(lines).encode() + _GAP + content + _GAP
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = deflate.compress(plain) + deflate.flush()
    # gzip header of 10 bytes, extra field of 2 + 12, trailer of 8
    size = 24 + len(packed) + 8
    extra = b"sl" + (8).to_bytes(2, "little") + size.to_bytes(4, "little") + (len(plain) % 2**32).to_bytes(4, "little")
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + len(extra).to_bytes(2, "little") + extra
    return head + packed + zlib.crc32(plain).to_bytes(4, "little") + (len(plain) % 2**32).to_bytes(4, "little")


@dataclass
class _File(InputPartition):
    path: str


@dataclass
class _Written(WriterCommitMessage):
    path: str | None


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.filters = path, payload, []

    def pushFilters(self, filters):
        for f in filters:
            known = isinstance(f, (EqualTo, In, StringStartsWith, IsNotNull)) and f.attribute[0] in HEADERS
            if known:
                self.filters.append(f)
            else:
                yield f

    def partitions(self):
        store, name = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(name)
        if found.type == fs.FileType.Directory:
            files = store.get_file_info(fs.FileSelector(name, recursive=True))
            inside = [f.path for f in files if f.is_file and f.path.endswith((".warc", ".warc.gz"))]
            return [_File(self.path.rstrip("/") + path.removeprefix(name.rstrip("/"))) for path in sorted(inside)]
        return [_File(self.path)] if found.is_file else []

    def wanted(self, fields: dict[str, str]) -> bool:
        for f in self.filters:
            value = fields.get(HEADERS[f.attribute[0]])
            if value is None:
                return False
            if isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value:
                return False
            if isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def read(self, partition):
        if partition is None:
            return
        store, name = fs.FileSystem.from_uri(partition.path)
        with store.open_input_file(name) as file:
            for fields, content in records(file, self.wanted, self.payload):
                length = payload = None
                if content is not None:
                    payload = content
                    if fields.get("content-type", "").startswith("application/http"):
                        head, _, payload = content.partition(_GAP)
                        length = _headers(head).get("content-length")
                    length = int(length) if length else len(payload)
                    payload = None if fields.get("warc-type") == "revisit" else payload
                yield (*(fields.get(h) for h in HEADERS.values()), length, payload)


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str, names: list[str]):
        self.path, self.names = path, names

    def write(self, iterator):
        file = target = None
        for row in iterator:
            if file is None:
                store, name = fs.FileSystem.from_uri(self.path)
                store.create_dir(name, recursive=True)
                target = f"part-{uuid.uuid4().hex}.warc.gz"
                # the name counts as an archive only once the task has finished
                file = store.open_output_stream(f"{name}/{target}.open", compression=None)
            row = dict(zip(self.names, row))
            payload = bytes(row["payload"] or b"")
            length = row.get("payload_length") if row["record_type"] == "revisit" else len(payload)
            http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}".encode() + _GAP
            fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": row.get("date") or "1970-01-01T00:00:00Z"}
            if row.get("target_uri"):
                fields["WARC-Target-URI"] = "".join(row["target_uri"].splitlines())
            fields["WARC-Payload-Digest"] = row["payload_digest"]
            if row["record_type"] == "revisit":
                fields |= {"WARC-Refers-To": row["refers_to"], "WARC-Profile": _REVISIT}
            fields["Content-Type"] = "application/http; msgtype=response"
            file.write(record(fields, http if row["record_type"] == "revisit" else http + payload))
        if file is not None:
            file.close()
        return _Written(target)

    def commit(self, messages):
        store, name = fs.FileSystem.from_uri(self.path)
        for message in messages:
            if message and message.path:
                store.move(f"{name}/{message.path}.open", f"{name}/{message.path}")


class WarcSource(DataSource):
    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("an archive can only be appended to")
        return WarcWriter(self.options["path"], schema.fieldNames())


def register(spark: SparkSession) -> None:
    """Make ``warc`` known to the session and let Spark push filters to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archive records of pages, ready to be written in the format ``warc``.

    Of pages with equal content the one with the smallest key is a response and
    the others are revisits that refer to it.  Null content is empty.  Pages
    without a key are responses with a random record id, and rows that repeat
    the smallest key are responses as well.
    """
    content = F.coalesce(F.encode(F.col(html), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("target_uri"), content.alias("payload")).withColumn("sha1", F.sha1("payload"))
    # many pages may have equal content, so they are compared without it
    heads = rows.select("key", "sha1")
    first = heads.groupBy("sha1").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = heads.join(first, "sha1").where("key != first").distinct()
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    again = F.col("first").isNotNull()
    return rows.join(revisits, ["key", "sha1"], "left").select(
        F.coalesce(name(F.col("key")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.concat(F.lit("sha1:"), _base32(F.col("sha1"))).alias("payload_digest"),
        F.when(again, name(F.col("first"))).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_length"),
        F.when(again, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )


def _base32(digest):
    """Base32 of a hexadecimal digest."""

    @F.pandas_udf("string")
    def encode(values):
        return values.map(lambda v: base64.b32encode(bytes.fromhex(v)).decode())

    return encode(digest)


def page_key(record_id):
    """The page's key in a record id that ``page_records`` made, else null."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")
