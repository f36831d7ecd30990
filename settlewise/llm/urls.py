"""Allow and block rules for URLs, looked up in a trie.

The trie is keyed by the host's labels from the right (``com``, ``example``,
``www``), then by the path's segments. A rule fits its host and all subdomains
if the URL's path starts with the rule's path; of all rules that fit, the
longest decides, so an allowed section can lie inside a blocked site and the
other way round. Rules are curated lists: their size is checked before the
trie is sent to the tasks.

Null URLs and those without ``://`` have an empty host and path, which no rule
fits; URLs that no rule fits get the default verdict.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# Largest total length of the rules, in characters, that is sent to every task.
MAX_RULE_CHARS = 50_000_000


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _segments(path: str) -> list[str]:
    """Path pieces, each with the slash that ends it: ``/en/a`` is ``/``, ``en/``, ``a``."""
    *closed, last = path.split("/")
    return [f"{s}/" for s in closed] + [last] * bool(last)


class UrlTrie:
    """Rules by reversed host labels, then path segments.

    A node is ``[labels, segments, endings]``: child nodes by host label, child
    nodes by closed path segment, and the rules that end here as pairs of an
    open last segment (often empty) and the rule with its verdict.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root = [{}, {}, []]
        size = 0
        for verdict, rule in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(f"unknown verdict {verdict!r} of rule {rule!r}")
            size += len(rule)
            if size > MAX_RULE_CHARS:
                raise ValueError(f"the rules exceed {MAX_RULE_CHARS} characters")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(str.maketrans(_UPPER, _LOWER)).split(".")):
                node = node[0].setdefault(label, [{}, {}, []])
            pieces = _segments(slash + path)
            tail = pieces.pop() if pieces and not pieces[-1].endswith("/") else ""
            for piece in pieces:
                node = node[1].setdefault(piece, [{}, {}, []])
            node[2].append((tail, rule, verdict))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits and its verdict; a block wins over an equal allow."""
        best, node = None, self.root
        pieces = _segments(path)
        for label in reversed(host.split(".")) if host else ():
            node = node[0].get(label)
            if node is None:
                break
            at = node
            for k in range(len(pieces) + 1):
                rest = pieces[k] if k < len(pieces) else ""
                for tail, rule, verdict in at[2]:
                    if rest.startswith(tail):
                        best = max(best or (0, False, "", ""), (len(rule), verdict == BLOCK, rule, verdict))
                at = at[1].get(rest)
                if at is None:
                    break
        return best[2:] if best else None


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = ALLOW, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (null if none) and the ``verdict``.

    ``rules`` are pairs of a verdict and a host with an optional path, like
    ``("block", "example.com/en/")``. Columns of the four names are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def decide(hosts, paths):
        import pandas as pd

        found = [trie.value.match(h, p) or (None, default) for h, p in zip(hosts, paths, strict=True)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    return parts.withColumn("_found", decide("host", "path")).select(*kept, "host", "path", "_found.rule", "_found.verdict")
