"""Text operators against brute force, on small rows made up for the tests."""

import re
import time

import numpy as np
import pyarrow as pa
import pytest

from biaslens.llm.automata import compile_patterns
from biaslens.llm.decontamination import benchmark_overlaps, shared_runs, tiles, without_benchmark
from biaslens.llm.licenses import find_licenses
from biaslens.llm.near_duplicates import near_duplicates, without_near_duplicates
from biaslens.llm.secrets import find_secrets
from biaslens.llm.url_rules import PAGE_RULES, judge_urls
from biaslens.llm.words import shingles, word_hashes

WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa".split()
SCHEMA = "doc_id long, text string, source string, component long, size long"


def prose(seed: int, n: int) -> list[str]:
    return np.random.default_rng(seed).choice([f"{a}{b}" for a in WORDS for b in WORDS], n).tolist()


def table(spark, texts: list, first: int = 1):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", -1, -2) for i, t in enumerate(texts, first)], SCHEMA)


def test_word_hashes_fold_case_and_white_space():
    a, b, c, d, e = word_hashes(pa.array(["The  quick\tFOX", "the quick\nfox ", None, "", "quick" * 300_000]))
    assert a.tolist() == b.tolist() and len(a) == 3 and len(c) == len(d) == 0 and len(e) == 1
    assert len(shingles(a, 5)) == 1 and len(shingles(a, 2)) == 2 and len(shingles(c, 2)) == 0


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 200)
    texts = [" ".join(base)]
    for i in range(1, 14):  # copies with more and more changed words
        changed = list(base)
        for k in range(i):
            changed[k * 13 + i] = f"new{i}x{k}"
        texts.append(" ".join(changed))
    texts += [" ".join(prose(9, 50)), " ".join(prose(9, 50)).upper(), None, "", "  ", "one two", "One TWO"]
    docs = table(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 3, 85).collect()}

    sets = {}
    for i, text in enumerate(texts, 1):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_of_odd_tables(spark):
    empty = near_duplicates(table(spark, []))
    assert empty.count() == 0
    text = " ".join(prose(3, 40))
    rows = [(5, text), (5, text), (7, text), (None, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = without_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 0, 5]


def test_tiles_are_longest_first_and_do_not_overlap():
    text, item = list("abcdefgXhijkl"), list("hijklabcdefg")
    pairs = [(i, j) for i in range(len(text) - 2) for j in range(len(item) - 2) if text[i : i + 3] == item[j : j + 3]]
    runs = shared_runs(np.array([i for i, _ in pairs]), np.array([j for _, j in pairs]), 3)
    assert tiles(runs, 3) == [(7, 0, 5), (5, 8, 0)]
    assert tiles([(6, 0, 0), (5, 4, 10)], 3) == [(6, 0, 0), (3, 6, 12)]


def test_benchmark_passages_are_found_in_any_order(spark):
    first, second, third = prose(1, 20), prose(2, 20), prose(3, 20)
    item = " ".join(first + second + third)
    texts = [
        " ".join(prose(4, 300) + third + first + second + prose(5, 9)),
        " ".join(prose(6, 100) + first + prose(7, 30)),
        item.upper(),
        None,
        "",
        " ".join(prose(8, 30) * 100),
    ]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (None, item)], "item_id long, text string")
    docs = table(spark, texts)
    short = [(5, " ".join(first[3:6]).upper()), (6, first[0]), (7, " ".join([first[5], first[3]]))]
    found = {(r.doc_id, r.item_id, r.start) for r in benchmark_overlaps(docs, spark.createDataFrame(short, "item_id long, text string")).collect()}
    assert {x for x in found if x[1] == 5} == {(1, 5, 323), (2, 5, 103), (3, 5, 3)}
    assert {d for d, i, _ in found if i == 6} >= {1, 2, 3} and not any(i == 7 for _, i, _ in found)
    found = {(r.doc_id, r.item_id, round(r.coverage, 2)) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(1, 1, 1.0), (3, 1, 1.0)}
    kept = without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 4, 5, 6}
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("pattern", [r"a(b|cd)*e?", r"[a-c]{2,3}d", r"(ab|a)(bc)?", r"[^a]b+", r"a{2}|\x62c"])
def test_automaton_agrees_with_regular_expressions(pattern):
    automaton = compile_patterns([(pattern, False)])
    rng = np.random.default_rng(0)
    for _ in range(300):
        text = "".join(rng.choice(list("abcde"), rng.integers(0, 7)))
        state = 0
        for byte in text.encode():
            state = automaton.moves[state, byte]
        assert bool(automaton.accepts[state]) == bool(re.fullmatch(pattern, text)), text


def test_secrets(spark):
    # Credentials made up for the test.
    texts = [
        'é token = "abcdef" and Secret:x1',
        "AKIA" + "A" * 16 + " AKIA" + "A" * 15,
        "f" * 24 + " " + "f" * 23,
        "secret=token : abcdefgh",
        None,
        "",
        "word " * 50_000 + "PASSWD=hunter22",
    ]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(table(spark, texts)).collect()}
    assert found == {
        1: [("assign", 2, 17)],
        2: [("access", 0, 20)],
        3: [("hex", 0, 24)],
        4: [],
        5: [],
        6: [],
        7: [("assign", 250_000, 250_015)],
    }


def test_url_rules(spark):
    cases = {
        "http://a.EXAMPLE.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "x://net/": ("net", "/", "net/", "block"),
        "x://net": ("net", "", None, "allow"),
        "x://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://example.com/de/a#/b": ("example.com", "/de/a", "example.com/de/", "block"),
        "x://b.org/fr/://c": ("b.org", "/fr/://c", "org/fr/", "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, PAGE_RULES).collect()}
    assert got == cases


def test_long_texts_take_seconds(spark):
    # Blanks, blank lines and credentials made up for the test.
    spaces = ["x" + " " * 1_000_000 + "y", "x" + " \n" * 500_000 + "y", "x" + "\n" * 1_000_000 + "Released under the MIT license.", "x. " * 300_000]
    texts = ["".join(f"é token=abcdef{i} " for i in range(100_000))]
    start = time.monotonic()
    assert [r.licenses for r in find_licenses(table(spark, spaces)).collect()] == [["MIT"]]
    spans = find_secrets(table(spark, texts)).first().spans
    assert len(spans) == 100_000 and texts[0][spans[-1].start : spans[-1].end] == "token=abcdef99999"
    assert time.monotonic() - start < 60


def test_licenses(spark):
    full = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software\nand associated documentation files"
    texts = [
        "Some text.\nReleased under the MIT License.",
        "Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0.",
        full,
        "released under the mit licence",
        None,
        "",
    ]
    got = {r.doc_id: (r.licenses, r.first_sentence) for r in find_licenses(table(spark, texts)).collect()}
    assert got == {1: (["MIT"], 1), 2: (["Apache-2.0", "CC-BY-NC-4.0"], 0)}


APACHE = """Copyright 2020 Some Author

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software"""
GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>."""
GPL_2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

You should have received a copy of the GNU General Public License along
with this program; if not, write to the Free Software Foundation, Inc."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
MIT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_3 = f"""{BSD_2}

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
UNLICENSE = "This is free and unencumbered software released into the public domain."


def test_standard_notices_are_recognised_however_lines_break(spark):
    notices = {
        "Apache-2.0": (APACHE, 2), "GPL-3.0-or-later": (GPL_3, 2), "GPL-2.0-or-later": (GPL_2, 2), "MPL-2.0": (MPL, 1), "MIT": (MIT, 2),
        "BSD-2-Clause": (BSD_2, 3), "BSD-3-Clause": (BSD_3, 4), "ISC": (ISC, 1), "Unlicense": (UNLICENSE, 1),
    }
    layouts = [lambda t: t, lambda t: "\n".join(t.split(" ")), *[lambda t, sign=sign: "\n".join(f"{sign} {line}" for line in t.split("\n")) for sign in ("#", " *", "//")]]
    texts = [layout(text) for text, _ in notices.values() for layout in layouts]
    wanted = [([name], n) for name, (_, n) in notices.items() for _ in layouts]
    got = {r.doc_id: (r.licenses, r.n_sentences) for r in find_licenses(table(spark, texts)).collect()}
    assert [got.get(i) for i in range(1, len(texts) + 1)] == wanted
