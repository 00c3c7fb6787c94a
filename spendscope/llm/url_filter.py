"""Allow and block decisions for page addresses by the longest matching rule."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
_MAX_RULES = 1_000_000
DECISION = "struct<host:string,path:string,rule:string,verdict:string>"


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    found = _ADDRESS.search(url or "")
    if not found:
        return "", ""
    return found[1].encode().lower().decode(), found[2]


class UrlTrie:
    """Rules in a trie over reversed host labels, then over path segments.

    A rule is ``host/path``. It fits its host and every subdomain, for paths
    that start with the rule's path. A rule with more host labels beats one with
    fewer; at the same host the longer path wins. A rule given as both allow and
    block counts as block.
    """

    def __init__(self, allow: Iterable[str], block: Iterable[str]) -> None:
        self._root: dict = {"hosts": {}, "paths": None}
        for verdict, rules in (("allow", allow), ("block", block)):
            for rule in rules:
                self._add(rule, verdict)

    def _add(self, rule: str, verdict: str) -> None:
        host, slash, path = rule.partition("/")
        node = self._root
        for label in reversed(host.lower().split(".")):
            node = node["hosts"].setdefault(label, {"hosts": {}, "paths": None})
        *segments, start = (slash + path).split("/")
        if node["paths"] is None:
            node["paths"] = {"next": {}, "starts": {}}
        place = node["paths"]
        for segment in segments:
            place = place["next"].setdefault(segment, {"next": {}, "starts": {}})
        place["starts"][start] = (rule, verdict)

    def decide(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning rule and its verdict, or None when no rule fits."""
        node, fitting = self._root, []
        for label in reversed(host.split(".")):
            node = node["hosts"].get(label)
            if node is None:
                break
            if node["paths"]:
                fitting.append(node["paths"])
        segments = path.split("/")
        return next((won for paths in reversed(fitting) if (won := self._longest(paths, segments))), None)

    @staticmethod
    def _longest(place: dict, segments: list[str]) -> tuple[str, str] | None:
        best = None
        for segment in segments:
            starts = [start for start in place["starts"] if segment.startswith(start)]
            if starts:
                best = place["starts"][max(starts, key=len)]
            place = place["next"].get(segment)
            if place is None:
                break
        return best


def url_decider(allow: Iterable[str], block: Iterable[str], default: str = "allow"):
    """A column function judging a url by the rules; see :class:`UrlTrie`.

    It returns a struct of ``host``, ``path``, ``rule`` (null when none fits) and
    ``verdict``, which is ``default`` when no rule fits. Null urls and urls without
    ``://`` have an empty host and path. The trie travels to every worker, so
    there may be at most a million rules.
    """
    allow, block = list(allow), list(block)
    if len(allow) + len(block) > _MAX_RULES:
        raise ValueError(f"more than {_MAX_RULES} url rules; keep lists of single pages in a table and join them")
    trie = UrlTrie(allow, block)

    @F.arrow_udf(DECISION)
    def decision(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = []
            for url in column.to_pylist():
                host, path = split_url(url)
                rows.append((host, path, *(trie.decide(host, path) or (None, default))))
            parts = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(part, pa.string()) for part in parts], names=["host", "path", "rule", "verdict"]
            )

    def apply(url: Column) -> Column:
        return decision(url)

    return apply
