"""Near-duplicate vectors by random-hyperplane hashing, exact cosines and connected components.

Two vectors link when they have the same label and length and a cosine of at least ``threshold``.  The
side of a random hyperplane on which a vector lies is one bit; ``bits`` of them name its bucket in a
table.  Vectors that share a bucket in any table are compared by their exact cosine in double precision.
There are as many tables as it takes to find a pair right at the threshold with the chance ``recall``;
closer pairs are found more often, and equal vectors always.

Equal vectors count as one and stand for all their copies.  A bucket is compared block by block, and what
leaves a block is each vector's number of links and the smallest vector it hangs together with, never
the pairs.  A pair counts only in the first table in which it shares a bucket.  Large buckets are dealt
out as pairs of blocks, so none has to fit in one task.

Vectors that are null, zero, without a label or an id, or hold a null or non-finite entry link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.operators.components import connected_components
from shopflow.session import materialize

THRESHOLD = 0.98
RECALL = 0.99
BUCKET_VECTORS = 16
MIN_BITS, MAX_BITS = 6, 60
BLOCK_VECTORS = 2000
CELL_ENTRIES = 4_000_000
SEED = 20_240_601


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))), F.lit(False))


def plan_tables(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits of a bucket name, for small buckets among so many vectors, and tables, for the wanted recall."""
    bits = min(MAX_BITS, max(MIN_BITS, math.ceil(math.log2(max(1, vectors) / BUCKET_VECTORS))))
    met = (1 - math.acos(min(1.0, threshold)) / math.pi) ** bits
    return bits, 1 if met == 1 else math.ceil(math.log(1 - recall) / math.log(1 - met))


def _matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of each length as the rows of a matrix, scaled to length 1, with their places."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        flat = vectors.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        rows = flat.reshape(len(places), length)
        rows = rows / np.abs(rows).max(1, keepdims=True)
        yield places, rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _name_buckets(vectors: pa.Array, bits: int, tables: int) -> np.ndarray:
    """One row of bucket names per vector, a column for each table."""
    names = np.zeros((len(vectors), tables), np.int64)
    for places, rows in _matrices(vectors):
        planes = np.random.default_rng([SEED, rows.shape[1]]).standard_normal((rows.shape[1], tables * bits))
        sides = (rows @ planes > 0).reshape(len(rows), tables, bits)
        names[places] = sides @ (1 << np.arange(bits, dtype=np.int64))
    return names


def hang_together(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row it is connected with."""
    first, left = np.arange(len(links)), np.ones(len(links), bool)
    for start in range(len(links)):
        reached = np.array([start]) if left[start] else ()
        while len(reached):
            left[reached], first[reached] = False, start
            reached = np.flatnonzero(links[reached].any(0) & left)
    return first


def _link_cell(cell: pa.Table, threshold: float) -> pa.Table:
    """Links of the vectors in the blocks of a cell: ``doc``, ``links`` (copies included) and ``other``."""
    cell = cell.sort_by([(name, "ascending") for name in ("bucket", "space", "low", "high", "doc")])
    keys = np.stack([cell[name].to_numpy() for name in ("bucket", "space", "low", "high")])
    starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)][:cell.num_rows])
    docs, copies, part, table = (cell[name].to_numpy() for name in ("doc", "copies", "part", "table"))
    vectors = cell["vector"].combine_chunks()
    names = cell["names"].combine_chunks().flatten().to_numpy().reshape(cell.num_rows, -1)
    found = [np.empty((3, 0), np.int64)]
    for start, end in zip(starts, [*starts[1:], cell.num_rows]):
        (_, rows), *_ = _matrices(vectors[start:end])
        links = rows @ rows.T >= threshold
        np.fill_diagonal(links, False)
        if keys[2, start] != keys[3, start]:
            links &= part[start:end, None] != part[None, start:end]
        for earlier in range(table[start]):
            name = names[start:end, earlier]
            links &= name[:, None] != name
        linked = np.flatnonzero(links.any(1))
        if len(linked):
            first = hang_together(links)[linked]
            found.append(np.stack([docs[start:end][linked], links[linked] @ copies[start:end], docs[start:end][first]]))
    return pa.table(dict(zip(("doc", "links", "other"), np.concatenate(found, 1))))


def _find_links(distinct: DataFrame, threshold: float, recall: float) -> DataFrame:
    """The links of distinct vectors, one row for each block in which a vector has some."""
    largest = distinct.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    bits, tables = plan_tables(largest, threshold, recall)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = _name_buckets(batch["vector"], bits, tables)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], batch["space"], pa.array(list(names), pa.list_(pa.int64()))], ["doc", "space", "names"])

    named = materialize(distinct.select("doc", "space", "vector").mapInArrow(
        name, "doc long, space long, names array<long>"), "vector-buckets")
    places = named.select("doc", "space", F.posexplode("names").alias("table", "name")).select(
        "doc", "space", "table", F.xxhash64("space", "table", "name").alias("bucket"))
    shared = places.groupBy("bucket", "space").count().where("count > 1")
    parts = F.ceil(F.col("count") / BLOCK_VECTORS)
    blocks = places.join(shared, ["bucket", "space"]).select(
        "doc", "space", "table", "bucket", F.pmod(F.xxhash64("doc"), parts).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other_part")).select(
        "doc", "table", "bucket", "part", F.least("part", "other_part").alias("low"),
        F.greatest("part", "other_part").alias("high"))
    blocks = materialize(blocks, "vector-blocks")
    entries = blocks.count() * (distinct.agg(F.max(F.size("vector"))).first()[0] or 0)
    cells = max(1000, entries // CELL_ENTRIES)
    dealt = blocks.withColumn("cell", F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(cells)))
    vectors = distinct.select("doc", "space", "copies", "vector").join(named.select("doc", "names"), "doc")
    return materialize(
        dealt.join(vectors, "doc").groupBy("cell")
        .applyInArrow(lambda cell: _link_cell(cell, threshold), "doc long, links long, other long"), "vector-links")


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Every row's ``vec_id``, ``n_links`` (other rows linked directly) and ``component_id``, the smallest id reachable.

    Rows that repeat an id count as copies of their own.
    """
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector"))
              & F.exists("vector", lambda x: x != 0))
    given = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    rows = given.select(
        "vec_id", "vector", F.xxhash64("label", F.size("vector")).alias("space"),
        F.when(usable, F.xxhash64("label", "vector")).alias("key"), F.xxhash64("vector", "label").alias("check"))
    distinct = materialize(
        rows.where("key is not null").groupBy("key", "check", "space", "vector")
        .agg(F.min("vec_id").alias("doc"), F.count("*").alias("copies")), "distinct-vectors")
    links = _find_links(distinct, threshold, recall)
    counts = links.groupBy("doc").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("doc", "other"))
    classes = (distinct.select("key", "check", "doc", "copies").join(counts, "doc", "left")
               .join(components, F.col("doc") == F.col("node"), "left")
               .select("key", "check", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "doc").alias("component_id")))
    return rows.select("vec_id", "key", "check").join(classes, ["key", "check"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
