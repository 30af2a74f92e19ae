"""Web archives: write pages as Zstandard-compressed WARC files and read such files.

An archive is a series of Zstandard frames, one per record.  A skippable frame in
front holds the dictionary that all records were compressed with, trained on the
archive's first pages.  Pages with the same payload are stored once: the others
are ``revisit`` records, which carry the response headers and point to it.

Every task writes archives of its own and reports their names.  The reports are
committed as a table, and readers open only the files it lists, so a task that ran
twice leaves at most a file nobody reads.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import urllib.parse
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import pages, stored
from ledgerloom.workspace import run_folder

#: Frame type that holds a dictionary, per the WARC Zstandard convention.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
#: Pages and bytes that a dictionary is trained on, at most.
SAMPLE_PAGES, SAMPLE_BYTES = 400, 4 << 20
#: An archive is closed once it is this long.
ARCHIVE_BYTES = 1 << 30
CAPTURED = "2025-01-01T00:00:00Z"
_CHUNK = 1 << 20


class ArchiveError(ValueError):
    """A file that is not a valid archive."""


@dataclass
class Record:
    """One WARC record: its header fields by lower-case name, and its block."""

    fields: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: object, url: str | None, payload: bytes, refers_to: object = None) -> bytes:
    """The bytes of a response record, or of a revisit record if ``refers_to`` names a page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {CAPTURED}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> Record:
    """Read one record and check its version line, required fields, lengths and digest."""
    head, mark, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not mark or not lines[0].startswith("WARC/1."):
        raise ArchiveError("a record doesn't start with a WARC version line")
    fields = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ArchiveError(f"a header line has no colon: {line[:80]!r}")
        fields[name.strip().lower()] = value.strip()
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in fields:
            raise ArchiveError(f"a record has no {name} field")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"{fields['warc-record-id']}: {len(rest) - 4} bytes follow, {length} were announced")
    block = rest[:length]
    expected = fields.get("warc-block-digest", "")
    if expected.startswith("sha1:") and expected[5:] != payload_digest(block):
        raise ArchiveError(f"{fields['warc-record-id']}: the block doesn't match its digest")
    return Record(fields, block)


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for these records, or none if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3)
    except zstandard.ZstdError:
        return None


def write_archive(out, records: Iterator[bytes], dictionary: zstandard.ZstdCompressionDict | None, limit: int = ARCHIVE_BYTES) -> int:
    """Write records to ``out`` until it is ``limit`` bytes long; their number."""
    written = count = 0
    if dictionary:
        content = dictionary.as_bytes()
        written += out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content) or 0
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    for record in records:
        frame = compressor.compress(record)
        out.write(frame)
        written += len(frame)
        count += 1
        if written >= limit:
            break
    return count


def read_archive(source) -> Iterator[Record]:
    """The records of an archive, decoded one frame at a time."""
    start = source.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        content = source.read(struct.unpack("<I", start[4:])[0])
        if content[:4] == b"\x28\xb5\x2f\xfd":  # the dictionary may itself be compressed
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary, start = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    waiting = start
    while waiting or (waiting := source.read(_CHUNK)):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not waiting and not (waiting := source.read(_CHUNK)):
                raise ArchiveError("the archive ends inside a record")
            try:
                parts.append(frame.decompress(waiting))
            except zstandard.ZstdError as error:
                raise ArchiveError(f"a frame can't be decoded: {error}") from error
            waiting = frame.unused_data if frame.eof else b""
        yield parse_record(b"".join(parts))


def _write_archives(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                columns = [batch.column(name) for name in ("page_id", "url", "html", "refers_to")]
                for i in range(batch.num_rows):
                    page_id, url, html, refers_to = (column[i].as_py() for column in columns)
                    yield page_record(page_id, url, (html or "").encode("utf-8"), refers_to)

        store, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder.removeprefix("file:"))
        store.create_dir(root, recursive=True)
        waiting = records()
        while True:
            first, held = [], 0
            for record in waiting:
                first.append(record)
                held += len(record)
                if len(first) >= SAMPLE_PAGES or held >= SAMPLE_BYTES:
                    break
            if not first:
                return

            def all_records(first: list[bytes] = first) -> Iterator[bytes]:
                yield from first
                yield from waiting

            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}") as out:
                count = write_archive(out, all_records(), train_dictionary(first))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count], pa.int64())], names=["archive", "records"])

    return run


def write_pages(web_pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``web_pages`` (``page_id, url, html``) to archives below ``folder``; ``archive, records``.

    Of pages with the same payload the one with the largest id is the response.
    Null html is an empty payload.  Rows without an id are responses.
    """
    content = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    keyed = web_pages.select("page_id", content.alias("content"))
    repeated = stored(keyed.groupBy("content").agg(F.max("page_id").alias("latest"), F.count("page_id").alias("pages")).where("pages > 1").drop("pages"), "repeated-pages")
    refers_to = F.when(F.col("page_id") < F.col("latest"), F.col("latest"))
    rows = web_pages.select("page_id", "url", "html", content.alias("content")).join(repeated, "content", "left")
    report = rows.select("page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(_write_archives(folder), "archive string, records bigint")
    return stored(report, "archives")


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "record_type", "refers_to", "payload_digest", "http_length", "payload"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

    for batch in batches:
        for uri in batch.column("archive").to_pylist():
            store, path = fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri.removeprefix("file:"))
            with store.open_input_stream(path) as source:
                rows, held = [], 0
                for record in read_archive(source):
                    head, _, payload = record.block.partition(b"\r\n\r\n")
                    http = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
                    fields, length = record.fields, int(http[b"content-length"])
                    if fields["warc-type"] == "response" and (len(payload) != length or f"sha1:{payload_digest(payload)}" != fields["warc-payload-digest"]):
                        raise ArchiveError(f"{fields['warc-record-id']}: the payload doesn't match its length and digest")
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"), fields["warc-payload-digest"].removeprefix("sha1:"), length, payload))
                    held += len(payload)
                    if held >= 8 * _CHUNK:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)


def read_pages(archives: DataFrame) -> DataFrame:
    """The records of the archives listed in column ``archive``, one task per file if there are cores for it.

    ``record_id, record_type, refers_to, payload_digest, http_length, payload``;
    revisits have an empty payload, and ``http_length`` is the full one's.
    A damaged archive fails the job with an :class:`ArchiveError`.
    """
    schema = "record_id string, record_type string, refers_to string, payload_digest string, http_length bigint, payload binary"
    return archives.select("archive").repartition(max(archives.count(), 1)).mapInArrow(_read_archives, schema)


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every crawled page, read the archives back and list their records."""

    def page_id(column: str) -> Column:
        return F.regexp_extract(column, "^<urn:page:(.*)>$", 1).try_cast("bigint")

    return read_pages(write_pages(pages(spark, tables), run_folder(spark, "warc"))).select(
        page_id("record_id").alias("page_id"),
        F.col("http_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )
