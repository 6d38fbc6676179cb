"""Web archives in seekable Zstandard bundles: write pages, look records up by id."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.columns import small_batches
from ludex.session import ensure_checkpoint_dir

#: Bytes of records after which a frame ends.
FRAME = 1 << 18
# The seekable format: a skippable frame at the end lists the sizes of all frames before it.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, archive string, frame int, start long, length long"


def record_bytes(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """A response record, or a revisit record if refers_to names the page with the same payload.

    Both hold the HTTP head, whose length field gives the size of the full payload. Pages without id get a
    record id of their own."""
    record_id = f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id,
            "WARC-Date": date, "WARC-Target-URI": url and quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
            "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
            "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = [f"{k}: {v}\r\n" for k, v in head.items() if v]
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Type, ids, payload (None in a revisit), full payload size and digest of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][len("<urn:page:"):-1]) if fields.get(name, "").startswith("<urn:page:") else None
    response = fields["WARC-Type"] == "response"
    return {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "url": fields.get("WARC-Target-URI"),
            "payload": payload if response else None,
            "payload_bytes": len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": base32_sha1(payload) if response else fields["WARC-Payload-Digest"][len("sha1:"):]}


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


def full_path(spark: SparkSession, folder: str) -> str:
    """The folder with the file system that Spark takes for it, so that all machines write to the same one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    named = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub("^file:/+", "file:///", named).replace("s3a://", "s3://", 1)


class BundleWriter:
    """Appends records to one archive; each frame can be read without the others."""

    def __init__(self, out) -> None:
        self.out, self.frames, self.records, self.size = out, [], [], 0
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int, int]:
        """The frame of the record, where it starts in the frame's content, and its length."""
        place = len(self.frames), self.size, len(record)
        self.records.append(record)
        self.size += len(record)
        if self.size >= FRAME:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.records:
            packed = self.compressor.compress(b"".join(self.records))
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.records, self.size = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


@lru_cache(maxsize=64)
def frame_places(archive: str) -> list[tuple[int, int]]:
    """Start and packed size of each frame, from the table at the end of an archive."""
    fs, path = _store(archive)
    with fs.open_input_file(path) as f:
        end = f.size()
        count, _, magic = struct.unpack("<IBI", f.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{archive} has no seek table")
        sizes = [s for s, _ in struct.iter_unpack("<II", f.read_at(8 * count, end - 9 - 8 * count))]
    return list(zip(accumulate(sizes, initial=0), sizes))


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of pages (page_id, url, html) and return the index of all records.

    folder must be one that all executors reach. Of pages with equal payloads the one with the smallest
    page_id gets a response record, and the others revisit it. A null html counts as empty, a null url is
    left out; rows repeated with the smallest page_id are responses all. Each task writes an archive under
    a name of its own, so that a task done twice leaves a file that the index doesn't name, and no more.
    Rows without page_id are responses too; they can't be looked up by an id.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    small_batches(pages)
    folder = full_path(pages.sparkSession, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    told = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    first = told.groupBy("sha1").agg(F.min("page_id").alias("first")).withColumnRenamed("sha1", "of")
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    linked = told.join(first, F.col("sha1") == F.col("of")).select(
        "page_id", "url", "sha1", F.length("payload").alias("size"),
        F.when(revisit, F.col("first")).alias("refers_to"), F.when(~revisit, F.col("payload")).alias("payload"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, bundle = f"{folder}/{uuid.uuid4().hex}.warc.zst", None
        for batch in batches:
            places = []
            for r in batch.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples(index=False):
                if bundle is None:
                    fs, path = _store(archive)
                    bundle = BundleWriter(fs.open_output_stream(path, compression=None))  # else the name decides
                digest = base64.b32encode(bytes.fromhex(r.sha1)).decode()
                page_id, refers_to = (None if pd.isna(i) else int(i) for i in (r.page_id, r.refers_to))
                places.append((page_id, archive, *bundle.add(
                    record_bytes(page_id, r.url, r.payload, r.size, digest, refers_to, date))))
            yield pd.DataFrame(places, columns=["page_id", "archive", "frame", "start", "length"]).astype({"page_id": "Int64"})
        if bundle is not None:
            bundle.close()

    fs, path = _store(folder)
    fs.create_dir(path, recursive=True)
    return linked.mapInPandas(write, INDEX).checkpoint()


def read_records(index: DataFrame) -> DataFrame:
    """The records that index rows name. Records of one frame are read together, as it is unpacked once."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (archive, frame), rows in batch.groupby(["archive", "frame"]):
                start, size = frame_places(archive)[frame]
                fs, path = _store(archive)
                with fs.open_input_file(path) as f:
                    content = zstandard.ZstdDecompressor().decompress(f.read_at(size, start))
                yield pd.DataFrame([parse_record(content[a:a + n]) for a, n in zip(rows["start"], rows["length"])]).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})

    # A set number of tasks, as adaptive execution would join them by the size of the index, not of the records.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.repartition(tasks, "archive", "frame").sortWithinPartitions("archive", "frame").mapInPandas(
        read, "page_id long, record_type string, refers_to long, url string, payload binary, payload_bytes long, "
              "payload_digest string"))


def archive_report(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the shared folder and tell what reading them back gives."""
    folder = f"{ensure_checkpoint_dir(pages.sparkSession).rstrip('/')}/archives-{uuid.uuid4().hex}"
    return read_records(write_archives(pages, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
