"""Web archives (WARC): writing pages, and reading records back in order.

Each record is one gzip member. Tasks write one archive each, as a stream, and read
an archive record by record: a member is unpacked piece by piece, its lengths frame
header and content, and its digests are verified. A page whose payload another page
has already is written as a revisit record, which refers to that page instead of
repeating the payload.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.storage import new_shared_folder, save_shared
from reelstat.sources.tables import read_table

#: Payloads from this size on are written once; for smaller ones a reference saves nothing.
LEAST_SHARED_BYTES = 100
READ_BYTES = 1 << 18
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` (page_id, url, html) below `folder`; return the archives' `path`s.

    `folder` is any place that pyarrow's file systems reach. Of pages with equal
    payloads, that with the smallest page_id is the response and others revisit it;
    pages with that same id are responses too. A null html is an empty payload, and
    page ids may be null. An archive counts only if its path is returned: what a lost
    task leaves is never read.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    known = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy(F.col("digest").alias("shared"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"))
    known = save_shared(known.drop("copies"), "repeated-payloads")
    refers_to = F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")).alias("refers_to")
    rows = rows.join(known, F.col("digest") == F.col("shared"), "left").select("page_id", "url", "digest", refers_to, "payload")
    started = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        system, local = fs.FileSystem.from_uri(path)
        with system.open_output_stream(local, compression=None) as out:
            for batch in batches:
                for values in zip(*batch.columns):
                    out.write(record(started, *(v.as_py() for v in values)))
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return save_shared(rows.mapInArrow(write, "path string"), "archives")


def record(date: str, page_id: int | None, url: str | None, digest: str, refers_to: int | None, payload: bytes) -> bytes:
    """One gzip member with a response, or with a revisit if it refers to another page."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=-._~"),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(file: BinaryIO) -> Iterator[bytes]:
    """Contents of the gzip members of a file, one at a time."""
    rest = b""
    while rest := rest or file.read(READ_BYTES):
        unpacker, parts = zlib.decompressobj(31), []
        while True:
            parts.append(unpacker.decompress(rest))
            if unpacker.eof:
                break
            if not (rest := file.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
        rest = unpacker.unused_data
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(data: bytes) -> tuple:
    """The columns of `read_archives` for one record; raises ValueError if lengths or digests don't hold."""
    at = data.find(b"\r\n\r\n") + 4
    fields = _fields(data[:at - 4])
    block = data[at: at + int(fields["content-length"])]
    if not data.startswith(b"WARC/") or data[at + int(fields["content-length"]):] != b"\r\n\r\n":
        raise ValueError("a record's content doesn't have the length that it states")
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if hashlib.sha256(block).hexdigest() != fields["warc-block-digest"].removeprefix("sha256:"):
        raise ValueError(f"the block of {fields['warc-record-id']} doesn't have its digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(_fields(http)["content-length"])
    number = lambda name: int(v) if (v := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    if fields["warc-type"] == "revisit":
        payload = None
    elif len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't have its length or digest")
    return number("warc-record-id"), fields.get("warc-target-uri"), fields["warc-type"], number("warc-refers-to"), size, digest, payload


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the archives at `path`.

    `payload_bytes` and `payload_digest` are those of the whole payload, also for
    revisits, whose `payload` is null. A damaged archive fails the job.
    """
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        to_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for path in (p.as_py() for batch in batches for p in batch["path"]):
            system, local = fs.FileSystem.from_uri(path)
            with system.open_input_stream(local, compression=None) as file:
                rows, held = [], 0
                for data in members(file):
                    rows.append(parse_record(data))
                    held += len(data)
                    if held > 16 * READ_BYTES:
                        yield to_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield to_batch(rows)

    # One archive for each task: there are far fewer paths than would fill a partition.
    return archives.repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def run_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder and list the records read back."""
    folder = new_shared_folder(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    records = read_archives(write_archives(read_table(spark, tables_dir, "pages"), folder))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
