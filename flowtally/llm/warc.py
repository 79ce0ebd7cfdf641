"""Web archives: writing pages as WARC records, and making archives readable record by record.

An archive compressed as one gzip stream can only be read from its start. The normaliser inflates
such a stream once, writes every record as a gzip member of its own and notes where each member
lies, so any record can be read alone. On the way, a page whose content is kept elsewhere becomes a
revisit record that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.session import fresh_folder

REVISIT_BYTES = 1000  # smaller payloads are stored again each time
CHUNK_BYTES = 1 << 20
_DATE = "2024-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _sha1(payload: bytes) -> str:
    return hashlib.sha1(payload, usedforsecurity=False).hexdigest()


def _headers(first: str, fields: dict[str, str | int]) -> bytes:
    return "".join([f"{first}\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode("utf-8")


def _address(url: str | None, page_id: int) -> str:
    """The page's address; control characters and spaces, which would break the header, are escaped."""
    return "".join(f"%{ord(c):02X}" if c <= " " or c == "\x7f" else c for c in url) if url else f"urn:page:{page_id}"


def response_record(page_id: int, url: str | None, payload: bytes) -> bytes:
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": _address(url, page_id),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(_sha1(payload))).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    return b"".join([_headers("WARC/1.1", fields), http, payload, b"\r\n\r\n"])


def parse_fields(head: bytes) -> dict[str, str]:
    """The named fields of a record's or a response's header."""
    return {k: v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8").split("\r\n")[1:]) if k}


def as_revisit(record: bytes, refers_to: int) -> bytes:
    """The response record without its payload, referring to the page that holds the same one."""
    head, _, block = record.partition(b"\r\n\r\n")
    http = block.partition(b"\r\n\r\n")[0] + b"\r\n\r\n"
    fields = parse_fields(head) | {
        "WARC-Type": "revisit", "WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>", "Content-Length": str(len(http))
    }
    return _headers("WARC/1.1", fields) + http + b"\r\n\r\n"


def inflate(file: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file, however many members it has, a piece at a time."""
    member = zlib.decompressobj(31)
    while data := file.read(CHUNK_BYTES):
        while data:
            yield member.decompress(data, CHUNK_BYTES)
            data = member.unconsumed_tail
            if member.eof:
                data, member = member.unused_data, zlib.decompressobj(31)


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an inflated archive, each with the two line ends that close it."""
    held = bytearray()
    size = 0  # of the record at the front, once its header is there
    for piece in pieces:
        held += piece
        while True:
            if not size and (end := held.find(b"\r\n\r\n")) >= 0:
                size = end + 4 + int(parse_fields(bytes(held[:end]))["Content-Length"]) + 4
            if not size or len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
            size = 0
    if held:
        raise ValueError(f"archive ends within a record: {len(held)} bytes left")


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes each input partition as one archive, a single gzip stream; a row for each record.

    A null html is an empty payload. Archives have names of their own for each attempt of a task,
    so a repeated task leaves the files of the first alone and only its own are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        name, stream, packer = f"{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(1, wbits=31)
        for batch in batches:
            digests, sizes = [], []
            for page_id, url, html in zip(*(batch.column(c) for c in ("page_id", "url", "html"))):
                payload = (html.as_py() or "").encode("utf-8")
                stream = stream or files.open_output_stream(f"{root}/{name}", compression=None)
                stream.write(packer.compress(response_record(page_id.as_py(), url.as_py(), payload)))
                digests.append(_sha1(payload))
                sizes.append(len(payload))
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(sizes), pa.string()), batch.column("page_id"), pa.array(digests, pa.string()), pa.array(sizes, pa.int64())],
                names=["archive", "page_id", "digest", "bytes"],
            )
        if stream:
            stream.write(packer.flush())
            stream.close()

    return pages.select("page_id", "url", "html").mapInArrow(write, "archive string, page_id long, digest string, bytes long")


def find_revisits(records: DataFrame) -> DataFrame:
    """archive, page_id and refers_to of the records whose payload a page with a larger id also has."""
    large = records.where(F.col("bytes") >= REVISIT_BYTES)
    kept = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    return large.join(kept, "digest").where("page_id <> refers_to").select("archive", "page_id", "refers_to")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites archives with a gzip member for each record; returns the index of the members.

    `archives` has a row for each archive in `folder`: its name and, for the records to turn into
    revisits, a list of page_id and refers_to. An index row has a member's file, offset and length.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                revisits = {r["page_id"]: r["refers_to"] for r in row["revisits"] or ()}
                name, offset, members = f"{uuid.uuid4().hex}-records.warc.gz", 0, []
                with files.open_input_stream(f"{root}/{row['archive']}", compression=None) as old, files.open_output_stream(f"{root}/{name}", compression=None) as new:
                    for record in split_records(inflate(old)):
                        page_id = int(parse_fields(record[: record.index(b"\r\n\r\n")])["WARC-Record-ID"][10:-1])
                        if page_id in revisits:
                            record = as_revisit(record, revisits[page_id])
                        packer = zlib.compressobj(6, wbits=31)
                        member = packer.compress(record) + packer.flush()
                        new.write(member)
                        members.append((offset, len(member)))
                        offset += len(member)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(members), pa.string()), *(pa.array([m[i] for m in members], pa.int64()) for i in range(2))],
                    names=["archive", "offset", "length"],
                )

    return archives.select("archive", "revisits").mapInArrow(rewrite, "archive string, offset long, length long")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Reads each indexed member alone: the page's id, payload size and digest, type and reference.

    A response whose payload doesn't have the digest of its header fails the read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        name, file = None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["archive"] != name:
                    if file:
                        file.close()
                    name, file = row["archive"], files.open_input_file(f"{root}/{row['archive']}")
                head, _, block = zlib.decompress(file.read_at(row["length"], row["offset"]), 31).partition(b"\r\n\r\n")
                http, _, payload = block[:-4].partition(b"\r\n\r\n")
                fields, size = parse_fields(head), int(parse_fields(http)["Content-Length"])
                digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
                refers_to = int(fields["WARC-Refers-To"][10:-1]) if "WARC-Refers-To" in fields else None
                if refers_to is None and (len(payload) != size or _sha1(payload) != digest):
                    raise ValueError(f"{name}, offset {row['offset']}: the payload differs from its digest")
                rows.append((int(fields["WARC-Record-ID"][10:-1]), size, digest, fields["WARC-Type"], refers_to))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)
        if file:
            file.close()

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return index.select("archive", "offset", "length").mapInArrow(read, schema)


def _saved(table: DataFrame, path: str) -> DataFrame:
    """Written once, so that no later step makes a task's files again."""
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archives every page, normalises the archives and reads them back: one row for each page.

    Of pages with equal payloads of at least REVISIT_BYTES bytes, the one with the largest page_id
    is stored and the others refer to it. Files lie in a new folder under the shared checkpoint folder.
    """
    folder = fresh_folder(pages.sparkSession, "warc")
    archives = (folder if ":" in folder else f"file://{folder}") + "/archives"
    files, root = _open(archives)
    files.create_dir(root)
    records = _saved(write_archives(pages, archives), f"{folder}/records")
    revisits = find_revisits(records).groupBy("archive").agg(F.collect_list(F.struct("page_id", "refers_to")).alias("revisits"))
    names = records.select("archive").distinct()
    # A task for each archive: left to itself, Spark would put so short a table into one task.
    spread = names.join(revisits, "archive", "left").repartition(max(1, names.count()))
    index = _saved(normalise_archives(spread, archives), f"{folder}/index")
    return read_records(index, archives)


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every row of `pages` and reads the records back."""
    return archive_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
