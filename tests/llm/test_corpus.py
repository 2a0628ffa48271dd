"""The corpus operators on small made-up texts, with nulls, empty tables, repeats and clashing columns."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import (
    decontamination, id_coder, license_scan, line_dedup, packing, passage_dedup, quality, similarity_join, token_files,
    tokens, url_filters, warc)
from shopflow.llm.license_texts import LICENSE_TEXTS
from shopflow.llm.tokens import read_tokenizer, text_encoder
from shopflow.session import WorkTables

SCHEMA = "doc_id long, text string, source string, start long"


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(rng: random.Random, n: int, kinds: int = 2000) -> list[str]:
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def table(spark, texts):
    """Documents numbered from 0, with a column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, 7) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "a", "a b\nc", "a b\nc", "É\u00a0x 😀 'S " * 30, "x" * 5000, "\n\n\n\n", "word " * 20_000]


def test_every_operator_takes_odd_and_empty_tables(spark, tokenizer_path, scratch):
    for docs in (table(spark, ODD), table(spark, ODD).limit(0)):
        n = docs.count()
        items = docs.select(F.col("doc_id").alias("item_id"), "text")
        assert quality.judge_documents(docs).count() == n
        assert line_dedup.remove_repeated_lines(docs).count() == n
        assert decontamination.judge_documents(docs, items).count() == n
        assert decontamination.judge_documents(docs, items.limit(0)).where("n_hit > 0").count() == 0
        assert license_scan.scan_licenses(docs).count() == n
        assert similarity_join.link_documents(docs).count() == n
        assert passage_dedup.find_passages(docs).count() == 0
        assert packing.pack_documents(docs, tokenizer_path, 2).select("doc_id").distinct().count() == n
        token_files.write_token_files(docs, f"{scratch}/tokens{n}", tokenizer_path, 1)
        assert token_files.read_token_files(spark, f"{scratch}/tokens{n}").count() == n


def test_words_repeated_in_windows_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [" ".join(words(rng, n, 12)) for n in (0, 1, 2, 3, 5, 60, 300)]
    got = {r.doc_id: r.n_repeat_words for r in quality.judge_documents(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = text.split()
        windows = Counter(tuple(found[k:k + 3]) for k in range(len(found) - 2))
        hit = {k + j for k in range(len(found) - 2) if windows[tuple(found[k:k + 3])] > 1 for j in range(3)}
        assert got[i] == len(hit)


def test_rules_that_reject_most_per_second_run_first(spark):
    never = quality.Rule("never", lambda text: F.lit(False))
    always = quality.Rule("always", lambda text: F.lit(True))
    assert quality.order_rules(table(spark, ["a"] * 9).select("text"), [never, always]) == [always, never]


def test_repeated_line_windows_stay_only_where_they_come_first(spark):
    rows = line_dedup.remove_repeated_lines(table(spark, ["a\nb\nc\nd\nx", "y\na\nb\nc\nd", "a\nb\nz"])).collect()
    assert {r.doc_id: r.text for r in rows} == {0: "a\nb\nc\nd\nx", 1: "y", 2: "a\nb\nz"}


def test_short_and_long_benchmark_items_are_found(spark):
    rng = random.Random(2)
    long_item, filler = words(rng, 14), words(rng, 40)
    docs = table(spark, [" ".join(filler + long_item[2:13] + filler), "Say MAGIC, word!", "magic", " ".join(long_item[:9])])
    items = spark.createDataFrame([(1, " ".join(long_item)), (2, "magic word"), (3, None), (4, "!")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.item_ids) for r in decontamination.judge_documents(docs, items).collect()}
    assert got == {0: (11, [1]), 1: (2, [2]), 2: (0, None), 3: (0, None)}
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()} == {2, 3}


def test_components_match_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for n in [1, 3, 5, 6, 8, 9, 12, 20, 60, 200, 900]:
        base = words(rng, n)
        for edits in (0, 0, 1, 2, n // 30, n // 20):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(n)] = "new"
            texts.append(" ".join(copy + words(rng, rng.randrange(3))))
    sets = []
    for text in texts:
        found = text.split()
        size = min(5, len(found))
        sets.append({tuple(found[i:i + size]) for i in range(len(found) - size + 1)})
    parent = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.link_documents(table(spark, texts)).collect()}
    assert got == {i: (len(s), parent[i]) for i, s in enumerate(sets)}


def test_links_inside_large_template_families_are_found(spark):
    body = [f"t{i}" for i in range(10)]
    short = [" ".join([f"first{i // 2}", *body, f"last{i}"]) for i in range(2000)]
    long = [[f"long{i}" for i in range(854)] + [f"own{d}x{i}" for i in range(150)] for d in range(200)]
    for d in range(0, 200, 2):  # two share twenty words more
        long[d + 1][854:874] = long[d][854:874]
    rows = similarity_join.link_documents(table(spark, short + [" ".join(x) for x in long])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i // 2 * 2 for i in range(2200)}


def test_changed_copy_of_a_passage_is_found(spark):
    rng = random.Random(4)
    passage = words(rng, 60)
    changed = passage[:30] + ["other"] + passage[31:]
    texts = [" ".join(words(rng, 100)), " ".join(words(rng, 40) + passage + words(rng, 9)), " ".join(words(rng, 7) + changed)]
    assert [tuple(r) for r in passage_dedup.find_passages(table(spark, texts)).collect()] == [(2, 7, 60, 1, 40, 60, 59)]


def test_licences_are_known_however_they_are_laid_out(spark):
    """Wrapped at other words, in a comment block, and under a copyright line that names the year last."""
    known = {name: text for name, text in reversed(LICENSE_TEXTS) if name in ("MIT", "BSD-3-Clause")}
    texts = []
    for text in known.values():
        one_per_line = "\n".join(text.replace("COPYRIGHT HOLDER", "COPYRIGHT OWNER").split())
        commented = "\n".join(" * " + line for line in ["Copyright Example Inc. 2020", *text.split("\n")])
        texts += [one_per_line, "/*\n" + commented + "\n */", text + " More."]
    rows = license_scan.scan_licenses(table(spark, texts)).collect()
    assert {r.doc_id: r.license_id for r in rows} == {
        3 * i + k: name if k < 2 else None for i, name in enumerate(known) for k in range(3)}


def test_passages_with_regular_changes_are_found(spark):
    """Copies with every 8th to 15th word changed, between words of their own."""
    rng = random.Random(14)
    texts, planted = [], {}
    for length in (60, 100):
        for step in (8, 10, 12, 15):
            for _ in range(40):
                passage = words(rng, length, 10**6)
                changed = [f"x{rng.random()}" if k % step == step - 1 else word for k, word in enumerate(passage)]
                texts.append(" ".join(words(rng, 70, 10**6) + passage + words(rng, 70, 10**6)))
                planted[len(texts)] = len(texts) - 1, length, step
                texts.append(" ".join(words(rng, 30, 10**6) + changed + words(rng, 70, 10**6)))
    rows = passage_dedup.find_passages(table(spark, texts)).collect()
    found = {r.doc_id for r in rows if r.first_doc_id == planted[r.doc_id][0] and abs(r.start - 30) < 12}
    for kind in {p[1:] for p in planted.values()}:
        same = [doc for doc, p in planted.items() if p[1:] == kind]
        assert sum(doc in found for doc in same) >= 0.9 * len(same), kind
    assert all(r.matched >= 0.75 * max(r.length, r.first_length) for r in rows)


def test_seeds_and_spans_are_shuffled_once_to_be_linked(spark):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    seeds = spark.createDataFrame([(5, 1, 0), (5, 2, 3), (6, 1, 4), (7, 3, 1), (7, 3, 9)], "seed long, doc long, place int")
    repeated = passage_dedup._repeated(seeds)
    assert plan(repeated).count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, repeated.collect())) == [(5, 1, 0), (5, 2, 3), (7, 3, 1), (7, 3, 9)]

    spans = spark.createDataFrame([(5, 1, 0, 20), (5, 2, 3, 23), (6, 1, 4, 24)], "span long, doc long, start int, end int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        links = passage_dedup._link_spans(spans, WorkTables())
        assert plan(links).count("Exchange hashpartitioning") == 1
        assert sorted((r.doc, r.first, *r.match) for r in links.collect()) == [(2, 1, 3, 0), (2, 1, 23, 20)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_words_of_passages_are_shuffled_once_to_be_compared(spark):
    """One shuffle for each side of the comparison, and one to leave out passages inside others."""
    rng = random.Random(16)
    passage = words(rng, 60)
    texts = [" ".join(words(rng, n) + passage) for n in (5, 9, 0)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = passage_dedup.find_passages(table(spark, texts))
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
        assert {(r.doc_id, r.start, r.length, r.first_doc_id, r.first_start) for r in found.collect()} == {
            (1, 9, 60, 0, 5), (2, 0, 60, 0, 5)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_documents_with_parts_of_a_passage_do_not_hide_whole_copies(spark):
    rng = random.Random(15)
    passages = [words(rng, 60, 10**6) for _ in range(30)]
    parts = [part for p in passages for part in (p[:40], p[20:], p, p)]
    texts = [" ".join(words(rng, 20, 10**6) + part + words(rng, 20, 10**6)) for part in parts]
    rows = passage_dedup.find_passages(table(spark, texts)).collect()
    assert {r.doc_id for r in rows if r.length >= 60} == set(range(3, len(texts), 4))


def test_packed_pieces_cover_every_document_and_fill_sequences(spark, tokenizer_path):
    rng = random.Random(5)
    texts = [" ".join(words(rng, rng.choice([3, 40, 3000]))) for _ in range(60)]
    rows = packing.pack_documents(table(spark, texts), tokenizer_path, 2, sequence_tokens=512, slice_tokens=100,
                                  shard_tokens=20_000).collect()
    encoder = text_encoder(read_tokenizer(tokenizer_path))
    for i, text in enumerate(texts):
        ids = [*np.frombuffer(encoder.encode(text), encoder.dtype), 2]
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == ids
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert sum(end < 512 for end in ends.values()) <= len({s >> 32 for s in ends}) and max(ends.values()) <= 512


def test_word_memory_gives_the_ids_of_the_whole_text(tokenizer_path):
    from tokenizers import Tokenizer
    tokenizer, encoder = Tokenizer.from_file(tokenizer_path), text_encoder(read_tokenizer(tokenizer_path))
    for text in ["Don't stop, I'LL go... (no) x'S 3rd a1b2", "ÉCOLE Σίσυφος\u0301 \u0301x ß<|endoftext|> <|ENDOFTEXT|>", "a\tb\u2003c\r\n"]:
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_accented_words_share_the_ids_of_their_letters(tokenizer_path, monkeypatch):
    from tokenizers import Tokenizer
    tokenizer, encoder = Tokenizer.from_file(tokenizer_path), tokens.TextEncoder(read_tokenizer(tokenizer_path))
    encoder.encode("ÉTÉ!!")
    assert {"été", "!!"} <= set(encoder._known)
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 3)
    text = " ".join(a + b + c for a in "aÉßÿ×÷ªºµ'" for b in map(chr, range(33, 0x380)) for c in ("", "'S", "?"))
    assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder._known) <= 6


def test_coded_blocks_come_back_and_shrink():
    rng = np.random.default_rng(6)
    blocks = [rng.zipf(1.5, n).clip(max=49_000) for n in (1, 2, 900, 4000)] + [np.tile([7, 48_000, 3], 800)]
    codes = id_coder.encode_blocks(blocks)
    back = id_coder.decode_blocks(codes, [len(b) for b in blocks])
    assert all((a == b).all() for a, b in zip(blocks, back))
    assert len(codes[-1]) < len(blocks[-1]) // 8


def test_damaged_token_block_is_refused():
    stored = bytearray(token_files.write_blocks([([1], [3], False, np.array([5, 6, 5]))])[0] + b"\n")
    assert [ids.tolist() for *_, ids in token_files.read_blocks(bytes(stored))] == [[5, 6, 5]]
    stored[-3] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.read_blocks(bytes(stored)))


def test_licence_is_known_in_any_layout(spark):
    text = LICENSE_TEXTS[0][1].replace("\n", " ").upper().replace("SUBLICENSE", "sub-licence")
    docs = table(spark, ["Copyright (c) 2020 A. Person\n\n" + text, text + " more", "Prose here.\nReleased under the MIT licence"])
    got = {r.doc_id: (r.license_id, r.notice_ids) for r in license_scan.scan_licenses(docs).collect()}
    assert got[0][0] == "MIT" and got[1] == (None, []) and got[2] == (None, ["MIT"])


def test_common_licences_and_notices_are_known(spark):
    full = {name: text for name, text in LICENSE_TEXTS if len(text) > 5000}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(full)
    docs = table(spark, [*full.values(), "Prose here.\nLicensed under CC BY-NC 4.0.\nMore."])
    got = {r.doc_id: (r.license_id, r.notice_ids) for r in license_scan.scan_licenses(docs).collect()}
    assert got == {**{i: (name, []) for i, name in enumerate(full)}, len(full): (None, ["CC-BY-NC-4.0"])}


def test_longest_url_rule_wins(spark):
    allow, block = ["example.net/en/", "b.org"], ["net/", "b.org", "a.b.org/x"]
    urls = {"http://Example.NET/en/1": ("example.net/en/", "allow"), "http://example.net/en": ("net/", "block"),
            "a://m.example.net/de/?q": ("net/", "block"), "http://xexample.net": (None, "allow"), "http://b.org": ("b.org", "allow"),
            "http://a.b.org/xy": ("a.b.org/x", "block"), "http://a.b.org/y": ("b.org", "allow"), "nothing": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    assert {r.url: (r.rule, r.verdict) for r in url_filters.judge_urls(pages, allow, block).collect()} == urls


def test_archives_return_every_page_and_refer_copies_to_the_largest_id(spark, scratch):
    rows = [(1, "x" * 2000), (5, "x" * 2000), (5, "x" * 2000), (None, "x" * 2000), (7, None), (8, "y"), (9, "y")]
    pages = spark.createDataFrame([(i, "http://a b/\n", h) for i, h in rows], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc", "2024-01-01T00:00:00Z")
    got = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(spark, f"{scratch}/warc").collect())
    assert got == Counter((i, len(h or ""), "revisit" if i == 1 else "response", 5 if i == 1 else None) for i, h in rows)
