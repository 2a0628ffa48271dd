"""Repeated passages across documents, found by chaining shared word runs.

The seeds of a text are runs of five words; one run in ``SEED_SHARE`` is a seed, chosen by its hash
alone, so a copy has the same seeds wherever its words are unchanged.  Seeds that occur in one document
only are dropped.  Each remaining seed is paired with the next one at least ``REACH`` words later.
These spans link a document to the first document that holds the same span and to the last one before
it, so a passage in many documents makes two links per document, and documents that hold only a part
of it do not hide the whole copies.

The links between two documents are chained in order.  A chain gains ``SEED_GAIN`` for a seed and
loses ``GAP_COST`` for every word skipped on either side; a Fenwick tree over the positions in the
earlier document finds the best chain to extend.  The words between the seeds and around the ends are
then aligned, and the alignment is cut into passages where too few words match.  A passage counts from
``min_words`` words, of which at least ``min_matched`` must match in order.

Repeats inside one document are not reported.  Null, empty and shorter texts have no passages.
Documents without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.similarity_join import SHINGLE_WORDS, shingle_runs, word_hashes
from shopflow.session import WorkTables

SEED_SHARE = 4
REACH = 20
SEED_GAIN = 40.0
GAP_COST = 0.5
MIN_WORDS = 50
MIN_MATCHED = 0.75
MARGIN = 48
MAX_DROP = 40.0
GROUP_ROWS = 10_000

Match = tuple[int, int]


def find_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word positions of a text's seeds."""
    if len(words) < SHINGLE_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    runs = shingle_runs(words)
    places = np.flatnonzero(runs % np.uint64(SEED_SHARE) == 0)
    return runs[places].view(np.int64), places.astype(np.int32)


def find_spans(seeds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the distinct spans between seeds, which are given by ascending place."""
    ends = np.searchsorted(places, places + REACH)
    starts = np.flatnonzero(ends < len(places))
    starts = starts[places[ends[starts]] <= places[starts] + 2 * REACH]
    ends = ends[starts]
    keys = seeds[starts].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + seeds[ends].view(np.uint64)
    keys, kept = np.unique(keys, return_index=True)
    return keys.view(np.int64), places[starts[kept]], places[ends[kept]]


def best_chains(matches: list[Match]) -> list[list[Match]]:
    """Disjoint chains of matches that ascend on both sides, by falling score."""
    matches = sorted(set(matches))
    ranks = {other: k + 1 for k, other in enumerate(sorted({other for _, other in matches}))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ranks) + 1)
    scores, before, waiting, last = [], [], [], None
    for k, (place, other) in enumerate(matches):
        if place != last:  # matches at one place do not extend each other
            for value, rank, i in waiting:
                while rank < len(tree):
                    tree[rank] = max(tree[rank], (value, i))
                    rank += rank & -rank
            waiting, last = [], place
        best, rank = (-np.inf, -1), ranks[other] - 1
        while rank:
            best = max(best, tree[rank])
            rank -= rank & -rank
        extended = best[0] - GAP_COST * (place + other)
        scores.append(SEED_GAIN + max(0.0, extended))
        before.append(best[1] if extended > 0 else -1)
        waiting.append((scores[k] + GAP_COST * (place + other), ranks[other], k))
    chains, used = [], set()
    for k in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while k >= 0 and k not in used:
            used.add(k)
            chain.append(matches[k])
            k = before[k]
        if len(chain) > 1:
            chains.append(chain[::-1])
    return chains


def align(one: list[int], other: list[int], chain: list[Match]) -> list[Match]:
    """Positions of the equal words of two word lists, ascending on both sides, along a chain of matches."""
    pairs, start, start_other = [], 0, 0
    for end, end_other in [*chain, (len(one), len(other))]:
        gap, gap_other = one[start:end], other[start_other:end_other]
        if gap == gap_other:
            pairs += zip(range(start, end), range(start_other, end_other))
        else:
            for i, j, size in SequenceMatcher(None, gap, gap_other, autojunk=False).get_matching_blocks():
                pairs += zip(range(start + i, start + i + size), range(start_other + j, start_other + j + size))
        start, start_other = end, end_other
    return pairs


def cut_passages(pairs: list[Match], min_matched: float) -> Iterator[tuple[Match, Match, int]]:
    """First pair, last pair and number of pairs of the stretches in which ``min_matched`` of the words match.

    A matched word scores one; a skipped word costs so much that the score stays positive only above
    the limit.  A stretch ends at its best score, once the score has fallen by ``MAX_DROP`` or to nothing.
    """
    cost = min_matched / max(1 - min_matched, 1e-9)
    first = best_end = 0
    score = best = 1.0
    for k in range(1, len(pairs)):
        skipped = max(pairs[k][0] - pairs[k - 1][0], pairs[k][1] - pairs[k - 1][1]) - 1
        score += 1 - cost * skipped
        if score <= 0 or best - score > MAX_DROP:
            yield pairs[first], pairs[best_end], best_end - first + 1
            first = best_end = k
            score = best = 1.0
        elif score >= best:
            best, best_end = score, k
    if pairs:
        yield pairs[first], pairs[best_end], best_end - first + 1


def _repeated(seeds: DataFrame) -> DataFrame:
    """The seeds that occur more than once, found with one shuffle of all seeds."""
    return seeds.withColumn("count", F.count("*").over(Window.partitionBy("seed"))).where("count > 1").drop("count")


def _link_spans(spans: DataFrame, tables: WorkTables) -> DataFrame:
    """Matching places of every span and of the same span in its first document and in the last one before its own.

    A span in more than ``GROUP_ROWS`` documents is dealt into groups, so that no task sorts them all.
    Each group has its own order, and the first document of all is linked with every group.
    There is at most one such span in ``GROUP_ROWS`` rows, few enough to send them to all tasks.
    """
    held = F.struct("doc", "start", "end")
    many = spans.groupBy("span").count().where(F.col("count") > GROUP_ROWS)
    origins = tables.write(
        spans.join(F.broadcast(many), "span").groupBy("span", "count").agg(F.min(held).alias("origin")), "common-spans")
    dealt = spans.join(F.broadcast(origins), "span", "left").withColumn(
        "group", F.coalesce(F.pmod(F.xxhash64("doc"), F.ceil(F.col("count") / GROUP_ROWS)), F.lit(0)))
    order = Window.partitionBy("span", "group").orderBy("doc", "start", "end")
    sources = F.array("origin", F.first(held).over(order), F.lag(held).over(order))
    links = dealt.repartition("span", "group").withColumn("sources", F.array_distinct(F.array_compact(sources)))
    return links.withColumn("source", F.explode("sources")).where("source.doc < doc").select(
        "doc", F.col("source.doc").alias("first"), F.explode(F.array(*[
            F.struct(F.col(end).alias("place"), F.col(f"source.{end}").alias("first_place"))
            for end in ("start", "end")])).alias("match"))


def find_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                  min_matched: float = MIN_MATCHED) -> DataFrame:
    """Every passage that a document shares with an earlier one, but for those inside another of its passages.

    ``doc_id``, ``start`` and ``length`` (in words) place the later copy, ``first_doc_id``,
    ``first_start`` and ``first_length`` the earlier one; ``matched`` words agree.
    """
    spark, tables = docs.sparkSession, WorkTables()
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("body")).where("doc is not null")

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, body in zip(batch["doc"].to_pylist(), batch["body"]):
                seeds, places = find_seeds(word_hashes(body.as_py()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds), pa.array(np.full(len(seeds), doc, np.int64)), pa.array(places)],
                    ["seed", "doc", "place"])

    seeds = texts.mapInArrow(seed, "seed long, doc long, place int")
    by_doc = _repeated(seeds).groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("place", "seed"))).alias("seeds"))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, found in zip(batch["doc"].to_pylist(), batch["seeds"]):
                held = found.values
                spans, starts, ends = find_spans(held.field("seed").to_numpy(), held.field("place").to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(spans), pa.array(np.full(len(spans), doc, np.int64)), pa.array(starts), pa.array(ends)],
                    ["span", "doc", "start", "end"])

    spans = tables.write(by_doc.mapInArrow(pair, "span long, doc long, start int, end int"), "passage-spans")
    linked = _link_spans(spans, tables).groupBy("doc", "first").agg(F.collect_set("match").alias("matches"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                for found in best_chains([(m["place"], m["first_place"]) for m in row["matches"]]):
                    if found[-1][0] - found[0][0] + 2 * MARGIN >= min_words:
                        rows.append({"doc": row["doc"], "first": row["first"],
                                     "chain": [{"place": p, "first_place": q} for p, q in found]})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                {"doc": pa.int64(), "first": pa.int64(),
                 "chain": pa.list_(pa.struct({"place": pa.int32(), "first_place": pa.int32()}))}))

    chains = tables.write(
        linked.mapInArrow(chain, "doc long, first long, chain array<struct<place int, first_place int>>"), "passage-chains")
    tables.remove(spark, "passage-spans", "common-spans")
    # A chain goes to its later text and meets the words there; an earlier text gets each of its ranges once.
    ends = chains.select("*", *[F.element_at("chain", at)[place].alias(name) for name, place, at in (
        ("from", "place", 1), ("to", "place", -1), ("first_from", "first_place", 1), ("first_to", "first_place", -1))])
    later = ends.select(F.col("doc").alias("owner"), F.struct("from", "to", "first", "first_from", "first_to", "chain").alias("link"))
    earlier = ends.select(F.col("first").alias("owner"), F.struct("first_from", "first_to").alias("range"))
    needed = later.unionByName(earlier, allowMissingColumns=True).groupBy("owner").agg(
        F.collect_list("link").alias("links"), F.collect_set("range").alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "first", "first_from", "first_to", "chain", "words"]
        for batch in batches:
            for owner, links, ranges, body in zip(batch["owner"].to_pylist(), batch["links"], batch["ranges"], batch["body"]):
                words, links, ranges = word_hashes(body.as_py()).astype(np.uint32), links.values, ranges.values

                def between(starts: pa.Array, ends: pa.Array) -> pa.Array:
                    return pa.array([words[max(0, start - MARGIN):end + SHINGLE_WORDS + MARGIN].tobytes()
                                     for start, end in zip(starts.to_pylist(), ends.to_pylist())], pa.binary())

                chain = links.field("chain")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([owner] * len(links), pa.int64()), *map(links.field, names[1:4]), chain,
                     between(links.field("from"), links.field("to"))], names)
                place = ranges.field("first_from"), ranges.field("first_to")
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(ranges), pa.int64()), pa.array([owner] * len(ranges), pa.int64()), *place,
                     pa.nulls(len(ranges), chain.type), between(*place)], names)

    passages = tables.write(
        needed.join(texts, F.col("owner") == F.col("doc")).select("owner", "links", "ranges", "body").mapInArrow(
            cut, "doc long, first long, first_from int, first_to int, chain array<struct<place int, first_place int>>, words binary"),
        "passage-words")
    tables.remove(spark, "passage-chains")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "first_doc_id", "first_start", "first_length", "matched"]
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                one, other = (np.frombuffer(row[name], np.uint32).tolist() for name in ("words", "first_words"))
                shift = max(0, row["chain"][0]["place"] - MARGIN), max(0, row["chain"][0]["first_place"] - MARGIN)
                found = [(m["place"] - shift[0], m["first_place"] - shift[1]) for m in row["chain"]]
                for start, end, matched in cut_passages(align(one, other, found), min_matched):
                    length, length_other = (end[k] - start[k] + 1 for k in (0, 1))
                    if length >= min_words:
                        rows.append((row["doc"], start[0] + shift[0], length, row["first"], start[1] + shift[1],
                                     length_other, matched))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    firsts = passages.where("doc is null").select("first", "first_from", "first_to", F.col("words").alias("first_words"))
    joined = passages.where("doc is not null").join(firsts, ["first", "first_from", "first_to"])
    found = joined.select("doc", "first", "chain", "words", "first_words").mapInArrow(
        compare, "doc_id long, start long, length long, first_doc_id long, first_start long, first_length long, matched long")
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("doc_id").orderBy("start", F.desc("length"), "first_doc_id", "first_start").rowsBetween(
        Window.unboundedPreceding, -1)
    return found.withColumn("covered", F.max(end).over(before)).where(F.col("covered").isNull() | (end > F.col("covered"))).drop(
        "covered")
