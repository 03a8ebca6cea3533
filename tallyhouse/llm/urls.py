"""URL allowlists and blocklists, stored in a trie of reversed host labels and path segments."""

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
)

ALLOW, BLOCK = "allow", "block"
MAX_RULE_CHARS = 20_000_000

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Sentinel trie keys. Host labels and path segments never contain a slash, so they cannot collide.
_PATHS, _ENDINGS = "/paths", "/endings"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (or null) and a ``verdict`` for column ``url``.

    The longest matching rule takes precedence, measured in characters of host plus path. Ties go
    to the longer host, then to block rules. If no rule matches, the verdict is ``default``. A URL
    that is null or lacks ``://`` has an empty host and path. Rows are evaluated independently with
    no shuffle, so duplicates are preserved. Existing columns with these four names are overwritten.

    The trie is broadcast, so rule lists over ``MAX_RULE_CHARS`` characters raise ``ValueError``.
    """
    if not {default, *(rule.verdict for rule in rules)} <= {ALLOW, BLOCK}:
        raise ValueError(f"A verdict is either {ALLOW!r} or {BLOCK!r}")
    if sum(len(rule.host) + len(rule.path) for rule in rules) > MAX_RULE_CHARS:
        raise ValueError(
            f"The rules exceed {MAX_RULE_CHARS} characters, too many to broadcast"
        )
    trie = pages.sparkSession.sparkContext.broadcast(_build_trie(rules))

    @arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        no_match = ((), None, default)
        best_matches = [
            max(_find_matching_rules(trie.value, host, path), default=no_match)[1:]
            for host, path in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        ]
        return pa.array(
            best_matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    host, path = parse_host_and_path(col("url"))
    best_match = match_rules("host", "path")
    return pages.withColumns({"host": host, "path": path}).withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (with A-Z lowercased) and the path (without query string or fragment)."""
    text = coalesce(url.cast("string"), lit(""))
    host, path = (
        regexp_extract(text, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _build_trie(rules: Iterable[UrlRule]) -> dict:
    """Build a trie keyed by reversed host labels, full path segments, then a segment prefix."""
    root: dict = {}
    for verdict, host, path in rules:
        if not host or "/" in host or path[:1] not in ("", "/"):
            raise ValueError(f"{host!r} and {path!r} are not a host and a path")
        host = host.translate(_LOWER_CASE)
        *segments, prefix = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(prefix),
        ):
            node = node.setdefault(key, {})
        entry = ((len(host + path), len(host), verdict == BLOCK), host + path, verdict)
        node[prefix] = max(entry, node.get(prefix, entry))
    return root


def _find_matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple]:
    """Yield the precedence, text and verdict of each matching rule."""
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_PATHS)
        for segment in segments:
            if node is None:
                break
            for length, prefixes in node.get(_ENDINGS, {}).items():
                if entry := prefixes.get(segment[:length]):
                    yield entry
            node = node.get(segment)
