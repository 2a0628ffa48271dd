"""Files of token ids, in the order of the document ids.

A file is a row of blocks of at most ``BLOCK_IDS`` ids, each followed by a line break.  A block has
a header, the ids and lengths of the documents in it, and the ids as coded by ``id_coder``:

    4 bytes  ``TIDS``
    4 bytes  CRC-32 of everything after this field
    4 bytes  size in bytes of everything after this field
    4 bytes  number of documents, 4 bytes number of ids, 1 byte whether the first document began before
    8 bytes  id of each document, then 4 bytes for the number of its ids in this block
    the coded ids

All numbers are little-endian.  A block can be read without any other.  A null text is an empty one;
every document ends with the end id.  Repeated rows are written as often as they occur.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.id_coder import GROUP_BLOCKS, decode_blocks, encode_blocks
from shopflow.llm.tokens import read_tokenizer, text_encoder
from shopflow.session import materialize

BLOCK_IDS = 1 << 13
MAGIC = b"TIDS"
NO_ID = -(1 << 63)

Block = tuple[list[int], list[int], bool, np.ndarray]


def write_blocks(blocks: list[Block]) -> list[bytes]:
    """Blocks as stored; each comes as document ids, their numbers of ids, whether the first goes on, and all ids."""
    stored = []
    for (docs, lengths, goes_on, ids), code in zip(blocks, encode_blocks([ids for *_, ids in blocks])):
        body = struct.pack("<II?", len(docs), len(ids), goes_on)
        body += np.array(docs, "<i8").tobytes() + np.array(lengths, "<u4").tobytes() + code
        body = struct.pack("<I", len(body)) + body
        stored.append(MAGIC + struct.pack("<I", zlib.crc32(body)) + body)
    return stored


def read_blocks(content: bytes) -> Iterator[Block]:
    """The blocks of a file; raises ``ValueError`` when one is damaged."""
    at, heads, codes = 0, [], []
    while at < len(content):
        check, size = struct.unpack_from("<II", content, at + 4)
        end = at + 12 + size
        if content[at:at + 4] != MAGIC or zlib.crc32(content[at + 8:end]) != check:
            raise ValueError(f"damaged block at byte {at}")
        docs, n, goes_on = struct.unpack_from("<II?", content, at + 12)
        start = at + 21
        heads.append((np.frombuffer(content, "<i8", docs, start).tolist(),
                      np.frombuffer(content, "<u4", docs, start + 8 * docs).tolist(), goes_on, n))
        codes.append(content[start + 12 * docs:end])
        at = end + 1
    for i in range(0, len(codes), GROUP_BLOCKS):
        part = heads[i:i + GROUP_BLOCKS]
        for (*head, _), ids in zip(part, decode_blocks(codes[i:i + GROUP_BLOCKS], [n for *_, n in part])):
            yield *head, ids


def _cut_blocks(documents: Iterator[tuple[int, np.ndarray]]) -> Iterator[Block]:
    docs, lengths, parts, room, goes_on = [], [], [], BLOCK_IDS, False
    for doc, ids in documents:
        start = 0
        while start < len(ids):
            part = ids[start:start + room]
            docs.append(doc)
            lengths.append(len(part))
            parts.append(part)
            start, room = start + len(part), room - len(part)
            if not room:
                yield docs, lengths, goes_on, np.concatenate(parts)
                docs, lengths, parts, room, goes_on = [], [], [], BLOCK_IDS, start < len(ids)
    if docs:
        yield docs, lengths, goes_on, np.concatenate(parts)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every document and write the ids under ``path``, one file per range of document ids."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents() -> Iterator[tuple[int, np.ndarray]]:
            encoder = text_encoder(tokenizer.value)
            for batch in batches:
                for doc, body in zip(batch["doc_id"].to_pylist(), batch["body"]):
                    ids = np.frombuffer(encoder.encode(body.as_py()), encoder.dtype)
                    yield NO_ID if doc is None else doc, np.append(ids, encoder.dtype.type(end_id))

        group: list[Block] = []
        for block in _cut_blocks(documents()):
            group.append(block)
            if len(group) == GROUP_BLOCKS:
                yield pa.RecordBatch.from_arrays([pa.array(write_blocks(group), pa.binary())], ["block"])
                group = []
        if group:
            yield pa.RecordBatch.from_arrays([pa.array(write_blocks(group), pa.binary())], ["block"])

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("body")).repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "block binary").select(F.col("block").cast("string")).write.text(path)


def read_documents(content: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a file with all their ids."""
    doc, parts = None, []
    for docs, lengths, goes_on, ids in read_blocks(content):
        pieces = np.split(ids, np.cumsum(lengths)[:-1])
        for k, (name, piece) in enumerate(zip(docs, pieces)):
            if parts and not (k == 0 and goes_on):
                yield doc, np.concatenate(parts)
                parts = []
            doc = None if name == NO_ID else name
            parts.append(piece)
    if parts:
        yield doc, np.concatenate(parts)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, place = [], 0
                for doc, ids in read_documents(content.as_buffer().to_pybytes()):
                    rows.append((file, doc, place, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    place += len(ids)
                if rows:
                    kinds = (pa.string(), *[pa.int64()] * 4)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                        ["file", "doc_id", "place", "n_tokens", "ids_crc32"])

    stored = materialize(spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(
        read, "file string, doc_id long, place long, n_tokens long, ids_crc32 long"), "token-documents")
    before = Window.orderBy(F.asc_nulls_first("first"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("file").agg(F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("first"), F.sum("n_tokens").alias("n"))
    starts = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return stored.join(starts, "file").select(
        "doc_id", (F.col("earlier") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
