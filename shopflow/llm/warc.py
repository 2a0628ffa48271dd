"""WARC archives of web pages, compressed record by record with a shared Zstandard dictionary.

Every task writes one ``.warc.zst`` archive.  It builds a dictionary from the first records it
archives, writes it in a leading skippable frame, and compresses each record on its own, so a reader
can start at any record.  Spark's text writer puts an empty skippable frame after each row, which
Zstandard readers pass over; its commit protocol keeps archives whole when tasks are repeated.

Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one with the largest id is
archived as a response and the others as revisits that refer to it.  A null payload is an empty one.
Pages without an id are responses.  A repeated row is archived as often as it occurs.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 65_536
DICTIONARY_SAMPLE_BYTES = 4_000_000
DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _name(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "")[len("<urn:x-page:"):-1]
    return int(number) if number else None


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit carries the HTTP header of its page but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _name(page_id)),
              ("WARC-Date", date), ("WARC-Target-URI", address), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _name(refers_to))]
    head = "".join(f"{key}: {value}\r\n" for key, value in fields)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary trained on the records, or their joined content where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def compress_records(records: Iterable[bytes]) -> Iterator[bytes]:
    """The dictionary frame, then one frame per record; holds ``DICTIONARY_SAMPLE_BYTES`` of records at most."""
    records, sample, size = iter(records), [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= DICTIONARY_SAMPLE_BYTES:
            break
    if not sample:
        return
    dictionary = build_dictionary(sample)
    yield struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
    compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
    while sample:
        yield compressor.compress(sample.pop(0))
    for record in records:
        yield compressor.compress(record)


def read_records(archive: bytes) -> Iterator[dict]:
    """The records of an archive: page id, type, payload size and digest, and the page referred to.

    Raises ``ValueError`` when a response does not have the digest that its header states.
    """
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(archive[8:8 + size])
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        memoryview(archive)[8 + size:], read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 20)
    while version := stream.readline():
        if version != b"WARC/1.1\r\n":
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            key, _, value = line.partition(": ")
            head[key] = value
        http, _, payload = stream.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
        stream.read(4)
        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        if head["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"payload of {head['WARC-Record-ID']} is damaged")
        yield {"page_id": _page(head["WARC-Record-ID"]), "payload_bytes": int(http.rpartition(b": ")[2]),
               "payload_digest": digest, "record_type": head["WARC-Type"], "refers_to": _page(head.get("WARC-Refers-To"))}


def write_archives(pages: DataFrame, path: str, date: str, page_id: str = "page_id", url: str = "url",
                   payload: str = "html") -> None:
    """Archive every page under ``path``; ``date`` is the WARC date of the records."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), body.alias("payload"))
    digests = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("page_id", F.sha1("payload").alias("digest"))
    groups = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(groups, "digest").where("page_id < refers_to").select(
        "page_id", "digest", "refers_to").distinct()
    keyed = rows.withColumn("digest", F.sha1("payload")).join(revisits, ["page_id", "digest"], "left")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for i in range(len(batch)):
                    page, address, content, refers_to = (column[i].as_py() for column in batch.columns)
                    yield format_record(page, address, content, refers_to, date)

        for frame in compress_records(records()):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    frames = keyed.select("page_id", "url", "payload", "refers_to").mapInArrow(archive, "frame binary")
    frames.select(F.col("frame").cast("string")).write.text(path, lineSep=EMPTY_FRAME)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
                            "record_type": pa.string(), "refers_to": pa.int64()})
        for batch in batches:
            for content in batch["content"]:
                if len(content.as_buffer()):
                    yield pa.RecordBatch.from_pylist(list(read_records(content.as_buffer().to_pybytes())), schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
