"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from collections import Counter

import numpy as np

from biaslens.llm import spelling
from biaslens.llm.spelling import spelling_variants


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def _words():
    rng = np.random.default_rng(5)
    counts = Counter({"straßeneck": 1000, "straßenec": 60, "strassenec": 5, "a" * 7: 40, "a" * 8: 400, "a" * 9: 4, "b" * 300: 2, "b" * 301: 30, "alone÷word": 3})
    bases = ["".join(rng.choice(list("abcé"), rng.integers(7, 10))) for _ in range(12)]
    for _ in range(400):
        word = list(bases[rng.integers(len(bases))])
        for _ in range(rng.integers(0, 3)):
            at = rng.integers(len(word))
            word[at : at + rng.integers(0, 2)] = rng.choice(list("abcé"), rng.integers(0, 2))
        if len(word) >= 7:
            counts["".join(word)] = int(rng.choice([2, 3, 25, 300]))
    return counts


def _texts(spark, counts):
    words = [w for w, n in counts.items() for _ in range(n)]
    np.random.default_rng(6).shuffle(words)
    texts = [" ".join(words[i : i + 500]) for i in range(0, len(words), 500)]
    return spark.createDataFrame([(t, "x") for t in [*texts, None, "", "Once-only short É"]], "text string, word string")


def test_variants_equal_a_comparison_of_all_pairs(spark):
    counts = _words()
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(_texts(spark, counts)).collect()}
    want = _expected(counts)
    assert sum(v[0] is not None for v in want.values()) > 50 and any(v[0] and v[0] != v[1] for v in want.values())
    assert got == want


def test_only_a_to_z_are_lower_cased(spark):
    docs = spark.createDataFrame([("ÉTOILES étoileS Étoiles",), ("Étoiles1 Étoiles",)], "text string")
    assert {(r.word, r.n) for r in spelling_variants(docs).collect()} == {("Étoiles", 4)}
    assert spelling_variants(docs.limit(0)).count() == 0


def test_blocks_of_a_large_group_find_the_same_pairs():
    words = np.array(list(_words()))
    length = 8
    words = words[(np.char.str_len(words) == length) | (np.char.str_len(words) == length + 1)]
    block = np.arange(len(words)) % 2
    for side in (0, 1):
        whole = set(zip(*(x.tolist() for x in spelling.near_pairs(words, length, side, block * 0))))
        across = set(zip(*(x.tolist() for x in spelling.near_pairs(words, length, side, block))))
        assert whole and across == {(a, b) for a, b in whole if block[a] != block[b]}
