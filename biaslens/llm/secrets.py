"""Credentials in texts, found by one automaton for all rules.

All rules are compiled into one minimal automaton that reads a text once, from its
last byte to its first, and so marks every place where a match of some rule begins.
At those few places the rule's own automaton reads forward to the longest match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biaslens.llm.automata import Automaton, compile_patterns
from biaslens.llm.words import text_buffers


@dataclass(frozen=True)
class SecretRule:
    """Matches are leftmost, longest and do not overlap others of their kind.

    What is left of a match after ``lead`` (the whole match if that is None) must
    have ``least`` characters; shorter matches are dropped.
    """

    kind: str
    pattern: str
    least: int = 1
    lead: str | None = None
    any_case: bool = False


# The part of an assignment before its value; letters match in either case.
ASSIGNED_NAME = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

BASE_RULES = (
    SecretRule("assign", ASSIGNED_NAME + r"[A-Za-z0-9+/_.=-]+", 6, ASSIGNED_NAME, any_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Formats that name their issuer or purpose.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

_SPANS = "array<struct<kind: string, start: long, end: long>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _rows(automaton: Automaton) -> list[list]:
    """A state as a list of 256 next states and, last, what it accepts: one step is one look-up."""
    rows: list[list] = [[] for _ in automaton.accepts]
    for row, moves, accepts in zip(rows, automaton.moves.tolist(), automaton.accepts.tolist(), strict=True):
        row.extend([rows[x] for x in moves])
        row.append(accepts)
    return rows


def _longest(rows: list[list], dead: int, text: bytes, start: int) -> int:
    """Where the longest match from ``start`` on ends; ``start`` if there is none."""
    row, end, stop = rows[0], start, rows[dead] if dead >= 0 else None
    for at in range(start, len(text)):
        row = row[text[at]]
        if row is stop:
            break
        if row[256]:
            end = at + 1
    return end


def _finder(rules: tuple[SecretRule, ...]):
    search = compile_patterns([(r.pattern, r.any_case) for r in rules], search=True, backwards=True)
    alone = [(compile_patterns([(r.pattern, r.any_case)]), compile_patterns([(r.lead, r.any_case)]) if r.lead else None) for r in rules]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin = _rows(search)[0]
        own = [[(_rows(a), a.dead) if a else None for a in pair] for pair in alone]

        def spans(text: bytes) -> list[dict]:
            starts, row, at = [], begin, len(text)
            for byte in reversed(text):
                row = row[byte]
                at -= 1
                if row[256]:
                    starts.append((at, row[256]))
            found = []
            for number, rule in enumerate(rules if starts else ()):
                (rows, dead), lead = own[number]
                last = 0
                for start, matched in reversed(starts):
                    if start < last or not matched >> number & 1:
                        continue
                    last = _longest(rows, dead, text, start)
                    if last - (_longest(*lead, text, start) if lead else start) >= rule.least:
                        found.append((start, number, last))
            # Code points before each end of a span, counted in one pass.
            places, point, last = {}, 0, 0
            for at in sorted({at for x in found for at in (x[0], x[2])}):
                point += len(text[last:at].decode("utf-8", "replace"))
                places[at] = point
                last = at
            return [{"kind": rules[n].kind, "start": places[a], "end": places[b]} for a, n, b in sorted(found)]

        for batch in batches:
            offsets, raw = text_buffers(batch.column(1))
            data = memoryview(np.ascontiguousarray(raw))
            found = [spans(bytes(data[a:b])) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _SPAN_TYPE)], ["doc_id", "spans"])

    return run


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """The credentials in each document's whole text.

    Reads ``doc_id`` (long) and ``text`` and returns a row per input row: ``doc_id`` and
    ``spans``, an array of (kind, start, end) by start and then by the order of ``rules``.
    Positions count code points and ``end`` is exclusive.  Null and empty texts have no
    spans; a null doc_id stays null; repeated rows give repeated results.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_finder(rules), f"doc_id long, spans {_SPANS}")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of credentials of each basic kind, a digest of their places, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    basic = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
