"""Periodic runs against a search of every period, on texts made up for the tests."""

import numpy as np

from biaslens.llm.periodic_runs import collapsed, find_runs, mismatches, periodic_runs, strongest


def _every_run(ids):
    """Runs found by comparing the sequence with itself at every distance."""
    ids, found = list(ids), {}
    for period in range(1, len(ids) // 3 + 1):
        start = 0
        for i in range(len(ids) - period + 1):
            if i == len(ids) - period or ids[i] != ids[i + period]:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def test_sums_of_squared_differences_are_exact():
    rng = np.random.default_rng(1)
    for width in (8, 64, 1024):
        blocks, windows = (rng.integers(0, 256, (3, n)).astype(np.uint64) for n in (width, 2 * width))
        want = [[int(((w[d : d + width].astype(int) - b.astype(int)) ** 2).sum()) for d in range(width + 1)] for b, w in zip(blocks, windows)]
        assert mismatches(blocks, windows).tolist() == want


def test_runs_equal_a_search_of_every_period():
    rng = np.random.default_rng(2)
    for trial in range(300):
        parts = []
        for _ in range(rng.integers(1, 6)):
            base = rng.integers(0, rng.integers(1, 6), rng.integers(1, 70))
            parts.append(np.resize(base, rng.integers(1, 6 * len(base) + 1)))
        ids = np.concatenate(parts)
        assert find_runs(ids, len(ids)) == _every_run(ids), trial


def test_documents_with_runs(spark):
    verse = [f"w{i}" for i in range(40)]
    texts = {
        1: None, 2: "", 3: " \t\n", 4: "a " * 23, 5: "a " * 24, 6: "É\u00a0x y\n" * 12 + "end",
        7: " ".join(["start", *verse * 3, *verse[:5], "end", *["no"] * 30]), 8: "a b " * 300_000, 9: "Word word " * 11,
    }
    docs = spark.createDataFrame([(t, i, "x") for i, t in texts.items()], "text string, doc_id long, runs string")
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    runs = {i: [tuple(x) for x in r.runs] for i, r in got.items()}
    assert runs == {
        1: [], 2: [], 3: [], 4: [], 5: [(0, 24, 1)], 6: [(0, 24, 2)], 7: [(1, 125, 40), (127, 30, 1)],
        8: [(0, 600_000, 2)], 9: [],
    }
    assert got[1].collapsed == "" and got[5].collapsed == "a" and got[6].collapsed == "É\u00a0x y end"
    assert got[7].collapsed == " ".join(["start", *verse, "end", "no"]) and tuple(got[7].strongest) == (127, 30, 1)
    assert got[8].collapsed == "a b" and got[4].strongest is None
    assert periodic_runs(docs.limit(0)).count() == 0


def test_overlapping_runs_and_ties():
    words = [b"x"] * 24 + [b"y", b"x"] * 12
    ids = np.array([w == b"y" for w in words], dtype=np.int64)
    runs = [(s, e - s, q) for s, e, q in find_runs(ids, len(ids))]
    assert runs == [(0, 24, 1), (23, 25, 2)]
    assert collapsed(words, runs) == b"x y" and strongest([(5, 30, 2), (1, 45, 3), (1, 30, 2)]) == (1, 30, 2)
