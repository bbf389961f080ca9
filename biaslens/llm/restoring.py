"""Undoing disguises of words: look-alike characters, spread letters and stretched letters.

Each suspicious piece of text becomes a lattice of what its characters may stand for.
The most likely path under a character model of the whole corpus is the restored text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biaslens.llm.words import CHUNK_BYTES, text_buffers

# What a character may stand for inside a word.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
READ_AS_LETTER = math.log(0.3)
STRETCHED = math.log(0.1)

# Character classes of the model: no letter, a to z, any byte of other letters.
CLASSES = 28
_CLASS = np.zeros(256, dtype=np.int32)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = 27

_look = re.escape("".join(LOOK_ALIKES))
SUSPICIOUS = re.compile(rf"[^\W\d_][{_look}]+[^\W\d_]|(?:^|[^\w])[{_look}][^\W\d_]{{2}}|([^\W\d_])\1\1")
SPREAD = re.compile(r"(?<!\S)[^\s_](?:[ .\-_*][^\s_]){2,}(?!\S)")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES**3, dtype=np.int64)
    for batch in batches:
        offsets, raw = text_buffers(batch.column(0))
        for low in range(int(offsets[0]), int(offsets[-1]), CHUNK_BYTES):
            kinds = _CLASS[raw[low : min(low + CHUNK_BYTES + 2, int(offsets[-1]))]]
            total += np.bincount((kinds[:-2] * CLASSES + kinds[1:-1]) * CLASSES + kinds[2:], minlength=CLASSES**3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["triple", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a character class after two others, from all texts; at most 28 ** 3 counts reach the driver."""
    counts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit(""))).mapInArrow(_count, "triple long, n long")
    table = np.zeros(CLASSES**3)
    for triple, n in counts.groupBy("triple").agg(F.sum("n")).collect():
        table[triple] = n
    table = table.reshape(CLASSES, CLASSES, CLASSES) + 0.5
    return np.log(table / table.sum(axis=2, keepdims=True))


class Restorer:
    def __init__(self, model: np.ndarray):
        self.model = model.tolist()

    def _options(self, char: str, before: str, run: int) -> list[tuple[str, float]]:
        if char.isalpha():
            if char == before:
                return [("", 0.0)] if run > 2 else [(char, 0.0), ("", STRETCHED)]
            return [(char, 0.0)]
        return [(" ", 0.0), *((x, READ_AS_LETTER) for x in LOOK_ALIKES.get(char, ""))]

    def restore(self, text: str, spread: bool = False) -> str:
        """The most likely reading of a lower-case piece of text; in ``spread`` text every second character separates."""
        paths = {(0, 0): (0.0, "")}
        before, run = "", 0
        for at, char in enumerate(text):
            if spread and at % 2:
                options = [("", 0.0), (" ", 0.0)]
            else:
                run = run + 1 if char == before else 1
                options = self._options(char, before, run)
                before = char
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, read) in paths.items():
                for out, cost in options:
                    if out:
                        kind = 0 if out == " " else ord(out) - 96 if "a" <= out <= "z" else 27
                        key, value = (b, kind), score + cost + self.model[a][b][kind]
                    else:
                        key, value = (a, b), score + cost
                    if key not in after or value > after[key][0]:
                        after[key] = (value, read + out)
            paths = after
        return max((score + self.model[a][b][0], read) for (a, b), (score, read) in paths.items())[1]
