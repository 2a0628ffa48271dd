"""Exact set-similarity join of texts by the rarest shingles of each.

A text's set holds its distinct runs of five words.  Two texts link when the Jaccard similarity of
their sets is at least ``threshold``.

All sets are put in one order, rarest shingle first, and a set is indexed under the first of them only:
two linked sets share so much that the first shingle they have in common lies there in both.  A
shingle's place in the order also tells how many rarer ones the other set lacks, so sets that meet at
late places cannot link.  Pages of one template therefore do not become candidates for the
template's sake: what is their own comes first and uses up the allowance.  The shingles of all texts are
counted, in ``COUNT_CELLS`` cells by their hash, so the counts take the same room however many there
are.  They decide only the order, so the result does not depend on shingles that share a cell.

Equal sets count as one.  Sets that share an indexed shingle form a group.  First, each is compared
with its neighbours in the group and with the group's first member, which is every pair in groups up to
``GROUP_NEIGHBOURS + 1`` and joins most families of copies.  Then, in larger groups, every pair
that can link and is not yet in one component is compared, so no link between components is missed.  Groups
with the same members, such as those of a template's many shingles, count as one, that of the rarest.  A
sketch of ``SKETCH_BITS`` parities bounds from below in how many shingles
two sets differ.  It drops most candidates, in large groups before they leave the group; the others are
verified on the full sets.  The
links then give connected components.

A null or empty text has an empty set and links with nothing; a text of fewer than five words is
one shingle.  Rows with a null id are left out of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.components import connected_components
from shopflow.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75
GROUP_NEIGHBOURS = 8
SKETCH_BITS = 2048
COUNT_CELLS = 1 << 22
COUNT_PARTS = 64
BUCKET_SHINGLES = 3_000_000
BUFFERED_ENTRIES = 1_000_000
COMPARED_AT_ONCE = 100_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply-and-shift finalizer)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words, A-Z lower-cased."""
    words = (text or "").encode().lower().split()
    return pd.util.hash_array(np.array(words, object), categorize=False) if words else np.empty(0, np.uint64)


def shingle_runs(words: np.ndarray) -> np.ndarray:
    """The hash of every run of ``SHINGLE_WORDS`` words, or of all words if there are fewer."""
    size = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * _MIX + words[k:len(words) - size + 1 + k]
    return _mix(runs)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles."""
    words = word_hashes(text)
    return np.unique(shingle_runs(words)) if len(words) else words


def least_common(size: np.ndarray, other: np.ndarray, threshold: float) -> np.ndarray:
    """Fewest shingles that linked sets of these sizes have in common."""
    return np.ceil(threshold / (1 + threshold) * (size + other) - 1e-6)


def _cells(shingles: np.ndarray) -> np.ndarray:
    """The cell in which each shingle is counted."""
    return (_mix(shingles) % np.uint64(COUNT_CELLS)).astype(np.int64)


def rarest_shingles(shingles: np.ndarray, counts: np.ndarray, threshold: float) -> np.ndarray:
    """The shingles under which a non-empty set is indexed, in the common order."""
    kept = len(shingles) - int(np.ceil(threshold * len(shingles) - 1e-6)) + 1
    return shingles[np.argsort(counts[_cells(shingles)], kind="stable")[:kept]]


def _set_keys(shingles: np.ndarray) -> tuple[int, int]:
    """Two independent 64-bit keys of a whole set."""
    return tuple(int(x.sum().astype(np.int64)) for x in (_mix(shingles), _mix(shingles ^ _MIX)))


def _sketch(shingles: np.ndarray) -> bytes:
    """For each of ``SKETCH_BITS`` classes of shingles, whether the set holds an odd number of them."""
    classes = (shingles % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(classes, minlength=SKETCH_BITS) & 1).tobytes()


def _plain(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("body"))


def describe_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, and the set's ``key``, ``check`` (null for an empty set) and ``sketch``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(body.as_py()) for body in batch["body"]]
            keys = [_set_keys(s) if len(s) else (None, None) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 *[pa.array([k[i] for k in keys], pa.int64()) for i in (0, 1)],
                 pa.array(map(_sketch, sets), pa.binary())], ["doc_id", "n_shingles", "key", "check", "sketch"])

    return _plain(docs, doc_id, text).mapInArrow(
        describe, "doc_id long, n_shingles long, key long, check long, sketch binary")


def _count_shingles(texts: DataFrame) -> np.ndarray:
    """For every cell, how many times a text holds a shingle of that cell; all texts count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, held = np.zeros(COUNT_CELLS, np.int64), [], 0
        for batch in batches:
            for body in batch["body"]:
                waiting.append(_cells(shingle_set(body.as_py())))
                held += len(waiting[-1])
                if held > COUNT_CELLS:
                    counts += np.bincount(np.concatenate(waiting), minlength=COUNT_CELLS)
                    waiting, held = [], 0
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=COUNT_CELLS)
        if counts.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(COUNT_PARTS), pa.int32()),
                 pa.array([part.astype(np.uint32).tobytes() for part in np.split(counts, COUNT_PARTS)], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()),
                 pa.array([np.minimum(x, 2**32 - 1).astype(np.uint32).tobytes() for x in sums.values()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    total = np.zeros((COUNT_PARTS, COUNT_CELLS // COUNT_PARTS), np.uint32)
    for row in texts.select("body").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        total[row["part"]] = np.frombuffer(row["counts"], np.uint32)
    return total.ravel()


def _index_documents(docs: DataFrame, buckets: int, threshold: float, counts: np.ndarray) -> DataFrame:
    """Deal the index entries of all sets into buckets; a task packs those of one bucket into one row."""
    def deal(rows: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
        shingle = _mix(np.concatenate([s for _, s in rows.values()]))
        lengths = [len(s) for _, s in rows.values()]
        owner = np.repeat(np.array(list(rows), np.int64), lengths)
        size = np.repeat(np.array([n for n, _ in rows.values()], np.int32), lengths)
        place = np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])
        bucket = ((shingle & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        mark, bucket = (shingle[order] >> np.uint64(32)).astype(np.uint32), bucket[order]
        starts = np.flatnonzero(np.r_[True, np.diff(bucket) != 0])
        parts = list(zip(starts, np.r_[starts[1:], len(bucket)]))
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[starts]), *[pa.array([x[i:j].tobytes() for i, j in parts], pa.binary())
                                         for x in (mark, owner[order], size[order], place[order])]],
            ["bucket", "marks", "owners", "sizes", "places"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = {}, 0
        for batch in batches:
            for body in batch["body"]:
                shingles = shingle_set(body.as_py())
                if len(shingles) and (key := _set_keys(shingles)[0]) not in rows:
                    rows[key] = len(shingles), rarest_shingles(shingles, counts, threshold)
                    held += len(rows[key][1])
                if held > BUFFERED_ENTRIES:
                    yield deal(rows)
                    rows, held = {}, 0
        if rows:
            yield deal(rows)

    return docs.mapInArrow(index, "bucket int, marks binary, owners binary, sizes binary, places binary")


def _group_bounds(mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry of a sorted array, the start of its run of equal values and the run's length."""
    starts = np.flatnonzero(np.r_[True, mark[1:] != mark[:-1]][:len(mark)])
    lengths = np.diff(np.r_[starts, len(mark)])
    return np.repeat(starts, lengths), np.repeat(lengths, lengths)


def _pair_neighbours(table: pa.Table, threshold: float) -> pa.Table:
    """Pairs of neighbours among the sets of a bucket that share a mark, and the members of large groups.

    A pair has ``a`` and ``b``; a member has ``a``, its ``mark``, ``size`` and ``place``, and ``kin``, a hash of all members.
    """
    mark, owner, size, place = (
        np.frombuffer(b"".join(table[name].to_pylist()), kind)
        for name, kind in (("marks", np.uint32), ("owners", np.int64), ("sizes", np.int32), ("places", np.int32)))
    order = np.argsort(mark, kind="stable")
    order = order[_group_bounds(mark[order])[1] > 1]
    order = order[np.lexsort((place[order], owner[order], mark[order]))]
    order = order[np.r_[True, (np.diff(mark[order].astype(np.int64)) != 0) | (np.diff(owner[order]) != 0)][:len(order)]]
    if len(order):
        start, _ = _group_bounds(mark[order])
        smallest = np.minimum.reduceat(size[order], np.unique(start))[np.unique(start, return_inverse=True)[1]]
        partner = np.maximum(smallest, threshold * size[order])
        order = order[size[order] - place[order] >= least_common(size[order], partner, threshold)]
    mark, owner, size, place = mark[order].astype(np.int64), owner[order], size[order], place[order]
    first, members = _group_bounds(mark)
    row = np.arange(len(mark))
    near = [(row[k:] - k, row[k:]) for k in range(1, GROUP_NEIGHBOURS + 1)]
    low, high = (np.concatenate([first if i == 0 else row, *[pair[i] for pair in near]]) for i in (0, 1))
    kept = (low < high) & (first[high] <= low)
    low, high = low[kept], high[kept]
    needed = least_common(size[low], size[high], threshold)
    kept = (size[low] - place[low] >= needed) & (size[high] - place[high] >= needed)
    pairs = pd.DataFrame({"a": owner[low[kept]], "b": owner[high[kept]]}).drop_duplicates()
    large = members > GROUP_NEIGHBOURS + 1
    starts, group = np.unique(first, return_inverse=True)
    mixed = _mix(owner.view(np.uint64))
    kin = np.add.reduceat(mixed, starts)[group].view(np.int64) if len(mark) else first
    n, bucket = int(large.sum()), table["bucket"][0].as_py()
    none = pa.nulls(len(pairs), pa.int64())
    return pa.table({
        "bucket": pa.array(np.full(len(pairs) + n, bucket, np.int32)),
        "a": pa.array(np.r_[pairs["a"].to_numpy(), owner[large]]),
        "b": pa.chunked_array([pa.array(pairs["b"].to_numpy()), pa.nulls(n, pa.int64())]),
        **{name: pa.chunked_array([none, pa.array(x[large].astype(np.int64))])
           for name, x in (("mark", mark), ("size", size), ("place", place), ("kin", kin))}})


def _can_link(differ: np.ndarray, size: np.ndarray, other: np.ndarray, threshold: float) -> np.ndarray:
    """Whether sets of these sizes that differ in at least so many shingles can still link."""
    return np.maximum(differ, np.abs(size - other)) * (1 + threshold) <= (1 - threshold) * (size + other) + 1e-6


def _pair_components(table: pa.Table, threshold: float) -> pa.Table:
    """The pairs of a group's members that can link by size, place and sketch and lie in two components."""
    members = table.select(["mark", "a", "size", "place", "component"]).to_pandas()
    members["row"] = np.arange(len(members))
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(members), SKETCH_BITS // 64)
    members["held"] = members.groupby(["mark", "component"])["a"].transform("size")
    members = members.sort_values(["mark", "held", "component"])
    members["main"] = members.groupby("mark")["component"].transform("last")
    members = members.sort_values(["mark", "size"])
    mark, owner, size, place, component, main, row = (
        members[name].to_numpy() for name in ("mark", "a", "size", "place", "component", "main", "row"))
    most = np.floor((size - place) * (1 + threshold) / threshold - size + 1e-6).astype(np.int64)
    group = _group_bounds(mark)[0] << 32
    rows = np.flatnonzero(component != main)
    low = np.searchsorted(group + size, (group + np.ceil(threshold * size - 1e-6).astype(np.int64))[rows])
    counts = np.maximum(np.searchsorted(group + size, (group + most)[rows], "right") - low, 0)
    found = [np.empty((0, 2), np.int64)]
    for part in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(np.cumsum(counts) // COMPARED_AT_ONCE)) + 1):
        one = np.repeat(rows[part], counts[part])
        other = np.arange(len(one)) + np.repeat(low[part] - np.cumsum(counts[part]) + counts[part], counts[part])
        kept = (component[one] != component[other]) & (size[one] <= most[other])
        one, other = one[kept], other[kept]
        differ = np.bitwise_count(sketches[row[one]] ^ sketches[row[other]]).sum(1, dtype=np.int64)
        kept = _can_link(differ, size[one], size[other], threshold)
        pairs = np.sort(np.stack([owner[one[kept]], owner[other[kept]]], 1), 1)
        found.append(pd.DataFrame(pairs).drop_duplicates().to_numpy())
    pairs = pd.DataFrame(np.concatenate(found), columns=["a", "b"]).drop_duplicates()
    return pa.Table.from_pandas(pairs, preserve_index=False)


def _drop_distant(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sketches and sizes allow a link."""
    for batch in batches:
        one, other = (np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(len(batch), -1)
                      for name in ("sketch_a", "sketch_b"))
        size, size_b = (batch[name].to_numpy() for name in ("n_a", "n_b"))
        close = _can_link(np.bitwise_count(one ^ other).sum(1, dtype=np.int64), size, size_b, threshold)
        yield batch.select(["a", "b"]).filter(pa.array(close))


def _verify(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for one, other in zip(batch["set_a"], batch["set_b"]):
            x, y = (np.frombuffer(value.as_buffer(), np.uint64) for value in (one, other))
            common = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
            linked.append(common >= threshold * (len(x) + len(y) - common) - 1e-9)
        yield pa.RecordBatch.from_arrays([batch["doc_a"], batch["doc_b"]], ["doc_a", "doc_b"]).filter(pa.array(linked))


def link_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """Every document's ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    texts = _plain(docs, doc_id, text)
    described = materialize(describe_sets(docs, doc_id, text), "shingle-sets")
    distinct = materialize(
        described.where("key is not null").groupBy("key", "check").agg(
            F.min("doc_id").alias("doc"), F.any_value("n_shingles").alias("n"), F.any_value("sketch").alias("sketch")),
        "distinct-sets")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(64, total // BUCKET_SHINGLES)
    groups = materialize(
        _index_documents(texts.select("body"), buckets, threshold, _count_shingles(texts)).groupBy("bucket")
        .applyInArrow(lambda table: _pair_neighbours(table, threshold),
                      "bucket int, a long, b long, mark long, size long, place long, kin long"), "shingle-groups")
    sketches = distinct.select("key", "n", "sketch")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(body.as_py()) for body in batch["body"]]
            same = [_set_keys(s)[0] == key for s, key in zip(sets, batch["key"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["doc"], pa.array([s.tobytes() for s in sets], pa.binary())],
                ["key", "doc", "shingles"]).filter(pa.array(same, pa.bool_()))

    def link(candidates: DataFrame) -> DataFrame:
        pairs = materialize(
            candidates.distinct()
            .join(sketches.toDF("a", "n_a", "sketch_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b"), "b")
            .mapInArrow(lambda batches: _drop_distant(batches, threshold), "a long, b long").distinct(), "candidate-pairs")
        paired = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        sets = materialize(
            texts.join(distinct.join(paired, "key", "left_semi"), F.col("doc_id") == F.col("doc"))
            .select("key", "doc", "body").mapInArrow(load, "key long, doc long, shingles binary"), "paired-sets")
        return materialize(
            pairs.join(sets.toDF("a", "doc_a", "set_a"), "a").join(sets.toDF("b", "doc_b", "set_b"), "b")
            .select("doc_a", "set_a", "doc_b", "set_b")
            .mapInArrow(lambda batches: _verify(batches, threshold), "doc_a long, doc_b long"), "set-links")

    def classify(components: DataFrame) -> DataFrame:
        return materialize(distinct.join(components, F.col("doc") == F.col("node"), "left").select(
            "key", "check", F.coalesce("component", "doc").alias("component")), "set-classes")

    components = materialize(connected_components(link(groups.where("b is not null").select("a", "b"))), "components")
    classes = classify(components)
    # All members have their shingles in the same order, so the smallest place is found in the group of the rarest.
    rarest = groups.where("b is null").groupBy("kin").agg(F.min(F.struct("place", "bucket", "mark")).alias("group")).select(
        "group.bucket", "group.mark", "kin")
    members = materialize(
        groups.where("b is null").drop("b").join(rarest, ["bucket", "mark", "kin"], "left_semi")
        .join(classes.select(F.col("key").alias("a"), "component"), "a"), "group-members")
    divided = members.groupBy("bucket", "mark").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = materialize(
        members.join(divided, ["bucket", "mark"], "left_semi").join(sketches.select(F.col("key").alias("a"), "sketch"), "a")
        .groupBy("bucket")
        .applyInArrow(lambda table: _pair_components(table, threshold), "a long, b long"), "component-pairs")
    if not apart.isEmpty():
        classes = classify(connected_components(components.toDF("doc_a", "doc_b").unionAll(link(apart))))
    return described.join(classes, ["key", "check"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_per_component(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           threshold: float = THRESHOLD) -> DataFrame:
    """The documents without linked ones of smaller id, with all their columns."""
    later = link_documents(docs, doc_id, text, threshold).where("component_id <> doc_id")
    return docs.join(later, docs[doc_id] == later["doc_id"], "left_anti")
