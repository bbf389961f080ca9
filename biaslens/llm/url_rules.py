"""Allow and block rules for web addresses, looked up in a trie.

The trie branches on host labels from the last to the first, then on path segments,
so the look-up of an address takes as many steps as it has parts, whatever the
number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The trie is sent to every executor; about 1 GB for the longest list that is taken.
MOST_RULES = 2_000_000

# Block the first list, allow what the second says, and so on: the longest rule decides.
PAGE_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """A trie of (verdict, host and path) rules; of equal rules the last one counts."""
    root: dict = {}
    for count, (verdict, rule) in enumerate(rules, 1):
        if count > MOST_RULES:
            raise ValueError(f"more than {MOST_RULES} rules")
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule allows or blocks, it can't {verdict!r}")
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(("host", label), {})
        *whole, last = (slash + path).split("/")
        for segment in whole:
            node = node.setdefault(("path", segment), {})
        # The last segment may go on in the address, so it is kept by its length.
        node.setdefault(("ends",), {}).setdefault(len(last), {})[last] = (rule, verdict)
    return root


def match_rule(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The longest rule whose host is ``host`` or a parent of it and whose path begins ``path``."""
    best, node, segments = None, trie, path.split("/")
    for label in reversed(host.split(".")):
        node = node.get(("host", label))
        if node is None:
            break
        below = node
        for segment in segments:
            for length, ends in below.get(("ends",), {}).items():
                found = ends.get(segment[:length])
                # At equal length the longer host is met later and wins.
                if found and (best is None or len(found[0]) >= len(best[0])):
                    best = found
            below = below.get(("path", segment))
            if below is None:
                break
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page by its ``url``.

    The host stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in
    lower case; the path goes on up to ``?`` or ``#``.  A null url or one without ``://`` has
    neither.  Addresses that no rule fits have a null ``rule`` and the ``default`` verdict.
    Other columns stay, but for those named like the four new ones.
    """
    spark = pages.sparkSession
    trie = spark.sparkContext.broadcast(build_trie(rules))

    def look_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [match_rule(trie.value, h, p) or (None, default) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    judged = F.pandas_udf(look_up, "rule string, verdict string", F.PandasUDFType.SCALAR_ITER)
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    parts = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)}
    )
    known = [c for c in parts.columns if c not in ("rule", "verdict")]
    return parts.select(*known, judged("host", "path").alias("judged")).select(*known, "judged.rule", "judged.verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).drop("url")
