"""URL filters: allow and block entries for hosts and path prefixes.

An entry such as ``example.net/en/`` fits its host and all subdomains when the URL's path starts
with the entry's.  Of several fitting entries the one with the longest host wins, then the one
with the longest path, whether it allows or blocks.  An entry listed under both verdicts allows.
URLs that no entry fits get the default verdict.

The entries form a trie over the reversed labels of the host, each node with a trie over the path
segments.  It is broadcast, so a list has at most ``MAX_RULES`` entries.

A URL that is null or has no ``://`` has an empty host and path, which no entry fits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import lower_ascii

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 1_000_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class PathTrie:
    """Path prefixes by segment; the last segment of a prefix may be the start of the URL's."""

    def __init__(self) -> None:
        self.below: dict[str, PathTrie] = {}
        self.ends: dict[str, tuple[str, str]] = {}

    def add(self, path: str, rule: tuple[str, str]) -> None:
        *segments, last = path.split("/")
        node = self
        for segment in segments:
            node = node.below.setdefault(segment, PathTrie())
        if last not in node.ends or rule[1] == ALLOW:
            node.ends[last] = rule

    def longest(self, path: str) -> tuple[str, str] | None:
        node, found = self, None
        for segment in path.split("/"):
            fitting = [end for end in node.ends if segment.startswith(end)] if node.ends else ()
            if fitting:
                found = node.ends[max(fitting, key=len)]
            node = node.below.get(segment)
            if node is None:
                break
        return found


class HostTrie:
    """Hosts by reversed label, each with the paths of its entries."""

    def __init__(self) -> None:
        self.below: dict[str, HostTrie] = {}
        self.paths: PathTrie | None = None

    def add(self, rule: str, verdict: str) -> None:
        host, slash, path = rule.partition("/")
        node = self
        for label in reversed(host.split(".")):
            node = node.below.setdefault(label, HostTrie())
        node.paths = node.paths or PathTrie()
        node.paths.add(slash + path, (rule, verdict))

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        node, fitting = self, []
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            if node.paths:
                fitting.append(node.paths)
        return next((found for paths in reversed(fitting) if (found := paths.longest(path))), None)


def build_trie(allow: Iterable[str], block: Iterable[str]) -> HostTrie:
    rules = [(rule, verdict) for verdict, rules in ((ALLOW, allow), (BLOCK, block)) for rule in rules]
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} URL rules are more than the {MAX_RULES} that are broadcast")
    trie = HostTrie()
    for rule, verdict in rules:
        trie.add(rule, verdict)
    return trie


def judge_urls(pages: DataFrame, allow: Iterable[str], block: Iterable[str], default: str = ALLOW,
               url: str = "url") -> DataFrame:
    """The rows with ``host``, ``path``, the winning ``rule`` (null if none fits) and the ``verdict``.

    These four replace columns of the same names.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(allow, block))

    @F.pandas_udf("rule string, verdict string")
    def judge(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in columns:
            found = [trie.value.longest(host, path) or (None, default) for host, path in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    parts = {"host": url_host(F.col(url)), "path": url_path(F.col(url))}
    kept = [pages[name] for name in pages.columns if name.lower() not in ("host", "path", "rule", "verdict")]
    split = pages.select(F.struct(*kept).alias("page"), *[part.alias(name) for name, part in parts.items()])
    return split.withColumn("found", judge("host", "path")).select(
        "page.*", "host", "path", "found.rule", "found.verdict")
