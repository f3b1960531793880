"""Web archives packed in ZIP files: written as WARC, read without unpacking.

Each ZIP file stores, uncompressed, one archive of separately compressed WARC
records and an index of their places.  The reader finds the members through the
ZIP file's central directory and then reads single records by their byte range.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlayers.llm.storage import corpus_table, new_folder, staged

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Bytes of html in one ZIP file, about; and records that one task reads.
ARCHIVE_BYTES, RECORDS_TOGETHER = 256 << 20, 2_000
READ_BYTES = 4 << 20
#: Tasks that archives are read by at most; beyond that each reads several runs.
MOST_TASKS = 10_000
ID = "<urn:page:%s>"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# --- writing ---------------------------------------------------------------


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit has the response's headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {ID % page_id}",
        f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if revisit:
        head += [f"WARC-Refers-To: {ID % original}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """One ZIP file in the making."""

    def __init__(self, folder: str):
        # A name of its own for each attempt: a task that runs again leaves
        # the first file unlisted instead of writing over it.
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        self.path, self.index, self.at, self.payload = f"{folder}/{name}", [], 0, 0
        self.out = store.open_output_stream(f"{root}/{name}")
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(ARCHIVE, "w", force_zip64=True)

    def add(self, page_id, url, payload: bytes, original, revisit: bool) -> None:
        packer = zlib.compressobj(1, wbits=31)
        data = packer.compress(record(page_id, url, payload, original, revisit)) + packer.flush()
        self.member.write(data)
        self.index.append(json.dumps({"id": page_id, "offset": self.at, "length": len(data)}))
        self.at += len(data)
        self.payload += len(payload)

    def close(self) -> tuple[str, int]:
        self.member.close()
        with self.zip.open(INDEX, "w", force_zip64=True) as member:
            member.write("\n".join(self.index).encode())
        self.zip.close()
        self.out.close()
        return self.path, len(self.index)


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record.

    Of rows with equal payloads of at least ``least_revisit_bytes``, those with
    the largest page_id are responses and the others revisit them.  Null html
    is an empty payload.  Returns the written files (path, records).
    """
    payload = F.coalesce(F.encode("html", "utf-8"), F.encode(F.lit(""), "utf-8"))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumn("same", F.unhex(F.sha1("payload")))
    # Only payloads that occur twice need the join; a hot one is split by it.
    repeated = pages.where(F.length("payload") >= least_revisit_bytes).groupBy("same").agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    marked = pages.join(repeated, "same", "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, out = [], None
        for batch in batches:
            for page_id, url, data, original in batch.itertuples(index=False):
                out = out or ArchiveWriter(folder)
                page_id = None if pd.isna(page_id) else int(page_id)
                original = None if pd.isna(original) else int(original)
                out.add(page_id, url, bytes(data), original, original is not None and page_id != original)
                if out.payload >= ARCHIVE_BYTES:
                    files.append(out.close())
                    out = None
        if out:
            files.append(out.close())
        yield pd.DataFrame(files, columns=["path", "records"])

    return staged(marked.select("page_id", "url", "payload", "original").mapInPandas(write, "path string, records long"),
                  "archive-list")


# --- reading ---------------------------------------------------------------


class StoredZip:
    """Members of a ZIP file by their place, read from its central directory."""

    def __init__(self, path: str):
        store, inner = open_store(path)
        self.file = store.open_input_file(inner)
        size = self.file.size()
        tail_at = max(0, size - 65_557)
        tail = self.file.read_at(size - tail_at, tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError(f"{path} has no central directory")
        entries, length, start = struct.unpack_from("<HII", tail, end + 10)
        if tail[end - 20:end - 16] == b"PK\x06\x07":  # ZIP64: larger fields lie elsewhere
            at, = struct.unpack_from("<Q", tail, end - 12)
            entries, length, start = struct.unpack_from("<QQQ", self.file.read_at(56, at), 32)
        directory = self.file.read_at(length, start)
        self.members: dict[str, tuple[int, int]] = {}
        at = 0
        for _ in range(entries):
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, unpacked, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
            header, = struct.unpack_from("<I", directory, at + 42)
            title = directory[at + 46:at + 46 + name].decode("utf-8")
            fields = directory[at + 46 + name:at + 46 + name + extra]
            packed, header = self._wide(fields, unpacked, packed, header)
            if method == 0:
                name_length, extra_length = struct.unpack("<HH", self.file.read_at(4, header + 26))
                self.members[title] = header + 30 + name_length + extra_length, packed
            at += 46 + name + extra + comment

    @staticmethod
    def _wide(fields: bytes, unpacked: int, packed: int, header: int) -> tuple[int, int]:
        """Size and place from the ZIP64 field, which holds those that
        overflowed, in this order."""
        at = 0
        while at + 4 <= len(fields):
            kind, length = struct.unpack_from("<HH", fields, at)
            at += 4
            if kind == 1:
                wide = list(struct.unpack_from(f"<{length // 8}Q", fields, at))
                if unpacked == 0xFFFFFFFF:
                    wide.pop(0)
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            at += length
        return packed, header

    def read(self, name: str) -> bytes:
        at, length = self.members[name]
        return self.file.read_at(length, at)


def _locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of records that lie next to each other: (path, offset, lengths)."""
    for batch in batches:
        for path in batch["path"]:
            archive = StoredZip(path)
            start, _ = archive.members[ARCHIVE]
            entries = [json.loads(x) for x in archive.read(INDEX).splitlines()]
            runs = [entries[k:k + RECORDS_TOGETHER] for k in range(0, len(entries), RECORDS_TOGETHER)]
            yield pd.DataFrame({"path": path, "offset": [start + r[0]["offset"] for r in runs],
                                "lengths": [[e["length"] for e in r] for r in runs]})


def parse_record(data: bytes) -> tuple:
    """Fields of one compressed record; of a response, the payload's own
    length and digest."""
    data = zlib.decompress(data, 31)
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: None if fields[name] == ID % None else int(fields[name][len("<urn:page:"):-1])
    if fields["WARC-Type"] == "revisit":
        length = int(http.rsplit(b"Content-Length: ", 1)[1])
        return number("WARC-Record-ID"), length, fields["WARC-Payload-Digest"][5:], "revisit", number("WARC-Refers-To"), None
    return number("WARC-Record-ID"), len(payload), digest(payload), "response", None, payload


COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of the ZIP files in ``files`` (path, records), which :func:`write_archives` returns.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and,
    if wanted, payload (null for a revisit).
    """
    columns = COLUMNS if payloads else COLUMNS[:-1]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, offset, lengths in batch.itertuples(index=False):
                store, inner = open_store(path)
                with store.open_input_file(inner) as file:
                    k = 0
                    while k < len(lengths):
                        last, size = k, 0
                        while last < len(lengths) and (size < READ_BYTES):
                            size += int(lengths[last])
                            last += 1
                        data, at, rows = file.read_at(size, offset), 0, []
                        for length in lengths[k:last]:
                            rows.append(parse_record(data[at:at + length])[:len(columns)])
                            at += int(length)
                        yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                        k, offset = last, offset + size

    # Spark would put so few rows into one task; their number is known, so each gets its own.
    size = files.agg(F.count(F.lit(1)), F.sum("records")).first()
    tasks = [min(MOST_TASKS, max(1, n)) for n in (size[0], size[0] + (size[1] or 0) // RECORDS_TOGETHER)]
    places = files.select("path").repartition(tasks[0], "path").mapInPandas(
        _locate, "path string, offset long, lengths array<long>")
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return places.repartition(tasks[1], "path", "offset").mapInPandas(read, schema + ", payload binary" * payloads)


def archive_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all stored pages and read the archives back."""
    pages = corpus_table(spark, source_dir, "pages")
    return read_archives(write_archives(pages, new_folder(spark, "archives")), payloads=False)
