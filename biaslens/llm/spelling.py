"""Spelling variants: words that differ from a much more frequent word by one letter.

1. Words are counted over all texts.
2. Two near words agree in their first or in their last half.  Each word goes to a
   group for either half, and to those of words that are one letter shorter.  A group
   of average size holds the words of many halves; a larger one is split into blocks.
3. A group has a bit-sliced index: for each position and letter the set of its words,
   as bits, that have the letter there.  All words of the group are looked up at once,
   letter by letter: one set follows the words read without an error so far, two more
   those with one error, at the same and at the next position.
4. What the groups found is summed per word, and forms are followed to their roots.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biaslens.llm.tables import StepTables

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
# How much more frequent a form is than its variants.
RATIO = 10

# Letters of an average group, and the most that one task indexes for each of two blocks.
GROUP_LETTERS = 1 << 15
BLOCK_LETTERS = 1 << 17
# Words looked up at once.
LOOKUPS = 512

_FOUND = "word string, n_near long, near_n long, near_word string"


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of words of ``min_letters`` or more that occur ``min_count`` times or more.

    A word is a run of letters A to Z and U+00C0 to U+00FF; only A-Z are lower-cased.
    """
    runs = F.regexp_extract_all(docs["text"].cast("string"), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = docs.select(F.explode(runs).alias("run")).select(F.translate("run", upper, upper.lower()).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _groups(words: DataFrame) -> DataFrame:
    """The groups and blocks in which each word is indexed.

    ``length`` is that of a group's shorter words; ``side`` 0 groups by the first half, 1 by the last.
    """
    own = F.length("word")
    lengths = F.explode(F.array(own, own - 1)).alias("length")
    placed = words.select("word", "n", lengths).withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
    length = F.col("length")
    half = F.floor(length / 2).cast("int")
    key = F.when(F.col("side") == 0, F.substring("word", F.lit(1), half)).otherwise(F.right("word", length - half))
    sizes = placed.groupBy("length").agg(F.ceil(F.count("*") / 2 * (length + 1) / GROUP_LETTERS).alias("buckets"))
    # Few words are long: k lengths take k * k / 2 letters, so this table is small.
    placed = placed.join(F.broadcast(sizes), "length").withColumn("bucket", F.pmod(F.xxhash64(key), F.col("buckets"))).drop("buckets")
    group = ["length", "side", "bucket"]
    blocks = placed.groupBy(*group).agg(F.ceil(F.count("*") * (length + 1) / BLOCK_LETTERS).cast("int").alias("blocks"))
    # A group of several blocks has at least BLOCK_LETTERS letters, so there are few.
    placed = placed.join(F.broadcast(blocks.where("blocks > 1")), group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("word", F.lit(1)), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select("word", "n", *group, "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as sets of bits in 64-bit words."""
    spare = -flags.shape[-1] % 64
    packed = np.packbits(np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, spare)]), axis=-1, bitorder="little")
    return packed.view(np.uint64)


def near_pairs(words: np.ndarray, length: int, side: int, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the near words found for words of this length, among those of this length and of one letter more.

    Side 0 gives pairs that agree in the first half, side 1 the others.  Of two blocks, only pairs
    across them count.  A pair of equal length is given in both directions.
    """
    letters = words.astype(f"U{length + 1}").view(np.uint32).reshape(len(words), length + 1)
    alphabet, letters = np.unique(letters, return_inverse=True)
    letters = letters.reshape(len(words), length + 1)
    has = [_bits(letters[:, p] == np.arange(len(alphabet))[:, None]) for p in range(2)]
    longer = np.char.str_len(words) > length
    short_set, long_set = _bits(~longer), _bits(longer)
    two_blocks = block.min() != block.max()
    others = np.stack([_bits(block != b) for b in (block.min(), block.max())])
    lookups = np.flatnonzero(~longer)
    parts = [lookups[i : i + LOOKUPS] for i in range(0, len(lookups), LOOKUPS)]
    everything = np.full(len(short_set), ~np.uint64(0))
    # Per lookup: words read without an error; with one letter replaced; with one letter more.
    exact = [np.tile(everything, (len(part), 1)) for part in parts]
    replaced, shifted = [np.zeros_like(e) for e in exact], [np.zeros_like(e) for e in exact]
    first_half = exact
    for p in range(length):
        here, after = has
        for i, part in enumerate(parts):
            same, later = here[letters[part, p]], after[letters[part, p]]
            shifted[i] = (shifted[i] | exact[i]) & later
            replaced[i] = replaced[i] & same | exact[i] & ~same
            exact[i] = exact[i] & same
        if p + 1 == length // 2:
            first_half = list(exact)
        if p + 2 <= length:
            has = [after, _bits(letters[:, p + 2] == np.arange(len(alphabet))[:, None])]
    found = []
    for i, part in enumerate(parts):
        near = replaced[i] & short_set | (shifted[i] | exact[i]) & long_set
        near &= ~first_half[i] if side else first_half[i]
        if two_blocks:
            near &= others[(block[part] == block.max()).astype(int)]
        row, at = np.nonzero(near)
        item, bit = np.nonzero(np.unpackbits(near[row, at].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        found.append((part[row[item]], at[item] * 64 + bit))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _search(group: pa.Table) -> pa.Table:
    """For each word of a group the number of its near words there and the most frequent of them."""
    words = np.array(group.column("word").to_pylist(), dtype=str)
    n, block = group.column("n").to_numpy(), group.column("block").to_numpy()
    length, side = group.column("length")[0].as_py(), group.column("side")[0].as_py()
    one_block = group.column("first")[0] == group.column("second")[0]
    nothing = np.empty(0, dtype=np.int64)
    a, b = nothing, nothing
    if (np.char.str_len(words) == length).any() and len(words) > 1 and (one_block or block.min() != block.max()):
        a, b = near_pairs(words, length, side, block)
        more = np.char.str_len(words[b]) > length
        a, b = np.concatenate([a, b[more]]), np.concatenate([b, a[more]])
    rank = np.empty(len(words), dtype=np.int64)
    rank[np.lexsort((words, -n))] = np.arange(len(words))
    order = np.lexsort((rank[b], a))
    a, b = a[order], b[order]
    word, at, count = np.unique(a, return_index=True, return_counts=True)
    best = b[at]
    columns = [pa.array(words[word].tolist(), pa.string()), pa.array(count, pa.int64()), pa.array(n[best], pa.int64()), pa.array(words[best].tolist(), pa.string())]
    return pa.table(columns, ["word", "n_near", "near_n", "near_word"])


def _roots(forms: DataFrame, tables: StepTables) -> DataFrame:
    """Follow each word's form to the last one; ``forms`` has ``word`` and ``root``, its form."""
    while True:
        forms = tables.write(forms, "roots")
        next_forms = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(next_forms, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(next_forms, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: float = RATIO) -> DataFrame:
    """Group the words of all texts with the more frequent words that they may stand for.

    Reads ``text``; other columns do not matter, null texts have no words, and repeated rows
    count.  Two words are near if one letter inserted, deleted or replaced makes them equal.  A
    word's form is its most frequent near word, if that occurs ``ratio`` (above 1) times as often or more;
    of equally frequent ones the first in code-point order.  Returns per word (see
    ``word_counts``) ``word``, ``form`` (null if there is none), ``root`` (the last form that can
    be reached, or the word itself), ``n``, ``n_near`` (its near words) and ``form_n``.
    """
    tables = StepTables(docs.sparkSession, "spelling")
    words = tables.write(word_counts(docs, min_letters, min_count), "words")
    found = _groups(words).groupBy("length", "side", "bucket", "first", "second").applyInArrow(_search, _FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near_word"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    known = words.join(found, "word", "left").select(
        "word", F.when(has_form, F.col("best.near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.less")).alias("form_n"),
    )
    known = tables.write(known, "forms")
    roots = _roots(known.where("form is not null").select("word", F.col("form").alias("root")), tables)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
