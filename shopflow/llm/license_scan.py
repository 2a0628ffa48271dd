"""Licence scan by canonical digest.

A text is brought to a canonical form: lower case, no copyright lines, one spelling for words with
several, and no punctuation or line breaks.  Its SHA-256 digest is joined with the digests of the
known licence texts, so only an entire text matches, however it is wrapped or punctuated.  Each
line of a longer text is looked up in the same way, which finds notices such as "Released under
the MIT License." in a footer.

A null, empty or blank text matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import bind
from shopflow.llm.license_texts import LICENSE_TEXTS

COPYRIGHT_LINES = (r"(?m)^[ \t*#/;]*(?:(?:copyright|\(c\)|©)[ \t]*(?:\(c\)|©|[\[<]?(?:year|yyyy)|.*\b(?:19|20)\d\d\b).*"
                   r"|all rights reserved\.?[ \t]*)$")
# British and older spellings, and the form that stands for both, without punctuation.
SPELLINGS = (
    ("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
    ("copyright owner", "copyright holder"), ("https ", "http "),
)


def one_spelling(plain: Column) -> Column:
    """Canonical words with one spelling for those that have several."""
    return reduce(lambda column, pair: F.replace(column, *map(F.lit, pair)), SPELLINGS, plain)


def canonical_lines(text: Column) -> Column:
    """Each line that holds a letter or digit, in lower case and without punctuation."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINES, "")
    lines = F.split(F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " "), "\n")
    return F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != "")


def digest(lines: Column) -> Column:
    """Digest of the whole canonical text; null for a text without letters and digits."""
    return F.when(F.size(lines) > 0, F.sha2(one_spelling(F.array_join(lines, " ")), 256))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  known: Sequence[tuple[str, str]] = tuple(LICENSE_TEXTS)) -> DataFrame:
    """Every document's ``digest``, the ``license_id`` of its entire text, and the ``notice_ids`` of its lines.

    ``known`` lists (identifier, text) pairs.  It comes from the caller's code and is broadcast.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(list(known), "license_id string, body string").select(
        "license_id", digest(canonical_lines(F.col("body"))).alias("digest")).dropDuplicates(["digest"])
    names = {row["digest"]: row["license_id"] for row in table.collect()}
    name_of = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    notices = F.array(*map(F.lit, names))

    def scan(lines: Column) -> Column:
        found = F.array_intersect(F.transform(lines, lambda line: F.sha2(one_spelling(line), 256)), notices)
        return F.struct(digest(lines).alias("digest"),
                        F.array_sort(F.array_distinct(F.transform(found, lambda x: name_of[x]))).alias("notice_ids"))

    scanned = docs.select(F.col(doc_id).alias("doc_id"), bind(canonical_lines(F.col(text)), scan).alias("scan"))
    return scanned.select("doc_id", "scan.*").join(F.broadcast(table), "digest", "left").select(
        "doc_id", "digest", "license_id", F.coalesce("notice_ids", F.array().cast("array<string>")).alias("notice_ids"))
