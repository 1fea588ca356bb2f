"""URL allow and block lists, matched with a trie over reversed host labels and
path segments.

A rule is (verdict, host, path).  It fits its host and every subdomain when the
URL's path starts with the rule's path.  Of the rules that fit, the one with the
most host labels wins, then the one with the longest path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.session import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules are a hand-kept list that is sent to every executor.
MAX_RULES = 1_000_000


@dataclass
class _Node:
    children: dict = field(default_factory=dict)
    #: Below a host: the trie of path segments.
    paths: _Node | None = None
    #: Rules that end here: (rest of the last path segment, verdict, rule text).
    ends: list = field(default_factory=list)


class UrlTrie:
    """Longest-match lookup of (host, path) among allow and block rules."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        if len(rules) > MAX_RULES:
            raise ValueError(f"at most {MAX_RULES} rules can be sent to the executors, not {len(rules)}")
        self.root = _Node()
        for verdict, host, path in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"a rule allows or blocks, it doesn't {verdict!r}")
            node = self.root
            for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")):
                node = node.children.setdefault(label, _Node())
            node.paths = node.paths or _Node()
            node = node.paths
            *whole, rest = path.split("/")
            for segment in whole:
                node = node.children.setdefault(segment, _Node())
            node.ends.append((rest, verdict, host + path))
            node.ends.sort(key=lambda end: (-len(end[0]), end[1] != "block"))

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The winning rule's text and verdict, or two nulls."""
        found, node = (None, None), self.root
        for label in reversed(host.split(".")):
            node = node.children.get(label)
            if node is None:
                break
            if node.paths:
                found = self._longest_path(node.paths, path) or found
        return found

    @staticmethod
    def _longest_path(node: _Node, path: str) -> tuple[str, str] | None:
        found, segments = None, path.split("/")
        for k, segment in enumerate(segments):
            for rest, verdict, rule in node.ends:
                if segment.startswith(rest):
                    found = rule, verdict
                    break
            node = node.children.get(segment) if k < len(segments) - 1 else None
            if node is None:
                break
        return found


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII
    letters in lower case; empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(df: DataFrame, url: str, rules: list[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null where none fits) and ``verdict``
    (``default`` where none fits) for the URLs in column ``url``.  Columns of
    these names that ``df`` already has are replaced; rows are never dropped."""
    ship_package(df.sparkSession)
    trie = df.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf(StructType([StructField("rule", StringType()), StructField("verdict", StringType())]))
    def look_up(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([trie.value.match(h, p) for h, p in zip(host, path)], columns=["rule", "verdict"], dtype=object)

    host, path = host_of(F.col(url)), path_of(F.col(url))
    return (df.withColumns({"host": host, "path": path, "rule": look_up(host, path)})
            .withColumns({"verdict": F.coalesce("rule.verdict", F.lit(default)), "rule": F.col("rule.rule")}))
