"""Mixture-controlled packing of documents into token sequences of one length.

Every source has a queue of documents, in storage order.  Deficit round-robin serves the queues:
each round gives every queue a quantum, its share of one sequence, and a queue sends its next slice
once its saved quanta cover it.  What a queue has not used is its deficit, carried to the next
sequence.  The served slices fill the sequences without gaps, cut only where a sequence is full.

The work is dealt out in shards of about ``SHARD_TOKENS`` tokens.  Each shard gets the same part of
every queue, so it holds the mixture of the whole table, and starts with the deficits that the
earlier shards leave; those follow from the queue positions alone, so all shards run at once.  Only
the last sequence of a shard can be short of tokens.

A null text is an empty one and has the end id only.  Repeated rows are packed as often as they
occur.  Documents without a source share a queue.  The ``MAX_QUEUES - 1`` sources with the most
documents have queues of their own and all further ones share the last.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.tokens import read_tokenizer, text_encoder
from shopflow.session import materialize

SEQUENCE_TOKENS = 4096
SLICE_TOKENS = 1024
SHARD_TOKENS = 1 << 20
MAX_QUEUES = 1000

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, queue int")


def _encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int, doc_id: str, text: str,
                      source: str) -> DataFrame:
    """One row per document: its ids, its queue, and its place in the queue among its task's documents."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    largest = docs.groupBy(source).count().orderBy(F.desc("count"), source).limit(MAX_QUEUES - 1).collect()
    queues = {row[0]: i for i, row in enumerate(largest)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = text_encoder(tokenizer.value), TaskContext.get().partitionId()
        end, ends = np.array([end_id], encoder.dtype).tobytes(), defaultdict(int)
        for batch in batches:
            columns = defaultdict(list)
            for body, name in zip(batch["body"], batch["source"]):
                ids, queue = encoder.encode(body.as_py()) + end, queues.get(name.as_py(), len(queues))
                n = len(ids) // encoder.dtype.itemsize
                for column, value in (("ids", ids), ("n", n), ("queue", queue), ("place", ends[queue])):
                    columns[column].append(value)
                ends[queue] += n
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(columns["ids"], pa.binary()), pa.array(columns["n"], pa.int64()),
                 pa.array(columns["queue"], pa.int32()), pa.array(columns["place"], pa.int64()),
                 pa.array([task] * len(batch), pa.int32())], ["doc_id", "ids", "n", "queue", "place", "task"])

    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("body"),
                        F.col(source).alias("source"))
    return plain.mapInArrow(encode, "doc_id long, ids binary, n long, queue int, place long, task int")


def serve_queues(queues: dict[int, deque[int]], shares: dict[int, float], deficits: dict[int, float],
                 quantum: int) -> Iterator[int]:
    """Deficit round-robin: yield the queue to take the next slice from, until all are empty.

    ``queues`` holds the slice lengths, ``shares`` the target proportions and ``deficits`` what
    each queue is owed at the start.
    """
    owed = defaultdict(float, deficits)
    while waiting := sorted(name for name, slices in queues.items() if slices):
        total = sum(shares[name] for name in waiting)
        for name in waiting:
            slices = queues[name]
            owed[name] += quantum * shares[name] / total
            while slices and (slices[0] <= owed[name] or len(waiting) == 1):
                owed[name] -= slices.popleft()
                yield name


def _pack_shard(shard: int, table: pa.Table, totals: dict[int, int], shards: int, sequence_tokens: int,
                slice_tokens: int) -> pa.Table:
    rows = table.sort_by([("position", "ascending"), ("doc_id", "ascending")]).to_pylist()
    slices, lengths, deficits = defaultdict(deque), defaultdict(deque), {}
    for row in rows:
        queue = row["queue"]
        deficits.setdefault(queue, shard * totals[queue] / shards - row["position"])
        for start in range(0, row["n"], slice_tokens):
            slices[queue].append((row, start))
            lengths[queue].append(min(slice_tokens, row["n"] - start))
    pieces: list[list] = []
    sequence = offset = 0
    for queue in serve_queues(lengths, totals, deficits, sequence_tokens):
        row, start = slices[queue].popleft()
        end = min(start + slice_tokens, row["n"])
        while start < end:
            taken = min(end - start, sequence_tokens - offset)
            last = pieces[-1] if pieces and offset else None
            if last and last[0] is row and last[1] + last[2] == start:
                last[2] += taken
            else:
                pieces.append([row, start, taken, sequence, offset])
            start, offset = start + taken, offset + taken
            if offset == sequence_tokens:
                sequence, offset = sequence + 1, 0
    size = [len(row["ids"]) // row["n"] for row, *_ in pieces]
    ids = [np.frombuffer(row["ids"], f"<u{k}", length, start * k).astype("<u4").tobytes()
           for k, (row, start, length, *_) in zip(size, pieces)]
    columns = [[row["doc_id"] for row, *_ in pieces], [p[1] for p in pieces], [p[2] for p in pieces], ids,
               [row["n"] for row, *_ in pieces], [(shard << 32) + p[3] for p in pieces], [p[4] for p in pieces]]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    arrays = [pa.array(c, pa.binary() if name == "ids" else pa.int64()) for name, c in zip(names, columns)]
    return pa.table([*arrays, pa.array([row["queue"] for row, *_ in pieces], pa.int32())], [*names, "queue"])


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                   source: str = "source", sequence_tokens: int = SEQUENCE_TOKENS,
                   slice_tokens: int = SLICE_TOKENS, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack every document, with ``end_id`` after its ids, into sequences of ``sequence_tokens``.

    Returns one row per piece: ``start`` and ``length`` in the document, its ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens`` of the whole document, and where the piece lies
    (``sequence_id``, ``offset``).
    """
    encoded = materialize(_encode_documents(docs, tokenizer_path, end_id, doc_id, text, source), "token-ids")
    before = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = encoded.groupBy("queue", "task").agg(F.sum("n").alias("n")).select(
        "queue", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    totals = {row[0]: row[1] for row in encoded.groupBy("queue").agg(F.sum("n")).collect()}
    shards = max(1, -(-sum(totals.values()) // shard_tokens))
    queue_total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair]) if totals else F.lit(None)

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        return _pack_shard(key[0].as_py(), table, totals, shards, sequence_tokens, slice_tokens)

    placed = encoded.join(tasks, ["queue", "task"]).withColumn("position", F.col("earlier") + F.col("place"))
    middle = F.col("position") + F.expr("n div 2")
    share = F.floor(middle * shards / (queue_total[F.col("queue")] if totals else F.lit(1)))
    return (
        placed.select(F.least(share, F.lit(shards - 1)).cast("long").alias("shard"), "doc_id", "ids", "n", "queue",
                      "position")
        .groupBy("shard").applyInArrow(pack, PIECES))
