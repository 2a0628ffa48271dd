"""Quality rules as a short-circuit cascade.

Each rule looks at a text and rejects it or not.  ``order_rules`` measures every rule's running
time and share of rejected texts on a sample and puts the rules that reject most per second
first; ``first_failed_rule`` evaluates them in that order and stops at the first rejection.  The
order changes only the cost: a text is kept when no rule rejects it.

A null text counts as an empty one, which has too few words.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import SPACES, bind, covered_positions, split_words

MIN_WORDS = 50
WINDOW = 3
SAMPLE_ROWS = 2000


def count_symbols(text: Column) -> Column:
    """Characters of mark-up and currency: ``#*$%&|<>``."""
    return F.size(F.split(F.coalesce(text, F.lit("")), r"[#*$%&|<>]")) - 1


def count_word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, ""))


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")


def count_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    return bind(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def count_repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text, the first included."""
    def repeated(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        runs = bind(ordered, lambda rows: F.transform(
            F.filter(rows, lambda row, i: F.coalesce(F.get(rows, i - 1)["h"] == row["h"], F.lit(False))
                     | F.coalesce(F.get(rows, i + 1)["h"] == row["h"], F.lit(False))),
            lambda row: F.struct(row["i"].alias("start"), F.lit(WINDOW).alias("size"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            covered_positions(F.sort_array(runs)))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                           lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    return bind(words, lambda w: F.when(F.size(w) < WINDOW, 0).otherwise(bind(windows(w), repeated)))


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` maps a text column to true for the texts to drop."""

    name: str
    rejects: Callable[[Column], Column]


def _too_few_words(text: Column) -> Column:
    return F.size(split_words(text)) < MIN_WORDS


def _repetitive(text: Column) -> Column:
    return bind(split_words(text), lambda w: 100 * count_repeated_words(w) > 50 * F.size(w))


def _symbols(text: Column) -> Column:
    return 10 * count_symbols(text) > 3 * F.size(split_words(text))


def _duplicate_lines(text: Column) -> Column:
    return bind(_lines(text), lambda lines: 2 * F.size(F.array_distinct(lines)) < F.size(lines))


def _word_length(text: Column) -> Column:
    """Mean word length outside 2 to 15 characters."""
    return bind(split_words(text), lambda w: ~(count_word_chars(w) / F.greatest(F.size(w), F.lit(1))).between(2, 15))


BASE_RULES = (Rule("too_few_words", _too_few_words), Rule("repetitive", _repetitive))
STYLE_RULES = (Rule("symbols", _symbols), Rule("duplicate_lines", _duplicate_lines), Rule("word_length", _word_length))
RULES = BASE_RULES + STYLE_RULES


def order_rules(texts: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by falling share of rejected texts per second, measured on at most ``sample_rows`` texts.

    ``texts`` has one column, the text.  Rules that reject equally much per second keep their order.
    """
    (name,) = texts.columns
    sample = texts.limit(sample_rows).persist()

    def run(column: Column) -> tuple[float, float]:
        start = time.perf_counter()
        value = sample.agg(F.avg(column)).first()[0]
        return time.perf_counter() - start, value or 0.0

    run(F.length(name))
    fixed, _ = run(F.length(name))
    measured = []
    for rule in rules:
        seconds, rejected = run(rule.rejects(F.col(name)).cast("int"))
        measured.append((rejected / max(seconds - fixed, 0.001), rule))
    sample.unpersist()
    return [rule for _, rule in sorted(measured, key=lambda pair: -pair[0])]


def first_failed_rule(text: Column, rules: Sequence[Rule]) -> Column:
    """Name of the first rule that rejects the text, later rules unevaluated; null if none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(text), rule.name).otherwise(verdict)
    return verdict


def keep_good_documents(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    ordered = order_rules(docs.select(text), rules)
    return docs.where(first_failed_rule(F.col(text), ordered).isNull())


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    rules: Sequence[Rule] = STYLE_RULES) -> DataFrame:
    """Every document's text statistics and whether it is kept.

    ``base_failed`` marks the texts that ``BASE_RULES`` reject, decided here from the statistics;
    the cascade of ``rules`` runs over the others only.
    """
    ordered = order_rules(docs.select(text), rules)
    body = F.col("body")
    counted = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("body")).select(
        "doc_id", "body",
        bind(split_words(body), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), count_word_chars(w).cast("long").alias("word_chars"),
            count_repeated_words(w).cast("long").alias("n_repeat_words"))).alias("words"))
    n_words, n_repeat = F.col("words.n_words"), F.col("words.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > 50 * n_words)
    return counted.select(
        "doc_id", n_words, "words.word_chars", count_symbols(body).cast("long").alias("n_symbols"),
        count_duplicate_lines(body).cast("long").alias("n_dup_lines"), n_repeat, failed.alias("base_failed"),
        F.when(failed, False).otherwise(first_failed_rule(body, ordered).isNull()).alias("kept"))
