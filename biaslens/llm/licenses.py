"""Licences in documents, recognised by their sentences.

Texts are brought to a normal form (lower-case letters and digits, single blanks) in which
ends of sentences stay marked.  A known sentence is found where it starts and ends at such
marks; between its words there may be more of them, as line ends, colons and abbreviations
look like ends too and differ with the layout of a notice.  The numbers of the sentences
found, in order, are then held against the rules: each rule is a run of numbers that names a
licence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentences of common licence texts and notices, in normal form.
SENTENCES = {
    1: "released under the mit license",
    2: "licensed under the apache license version 2 0",
    3: "this work is licensed under the gnu general public license version 3",
    4: "licensed under cc by nc 4 0",
    5: "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    6: "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    7: "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    8: "you may obtain a copy of the license at http www apache org licenses license 2 0",
    9: "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    10: "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    11: "you should have received a copy of the gnu general public license along with this program",
    12: "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    13: "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    14: "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    15: "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    16: "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    17: "this source code form is subject to the terms of the mozilla public license v 2 0",
    18: "this is free and unencumbered software released into the public domain",
}

# Licences by their runs of sentences.  Earlier rules come first and use their sentences up.
RULES = (
    ("BSD-3-Clause", (12, 13, 14, 15)),
    ("BSD-2-Clause", (12, 13, 14)),
    ("MIT", (5, 6)),
    ("Apache-2.0", (7, 8)),
    ("GPL-3.0-or-later", (9, 11)),
    ("GPL-2.0-or-later", (10, 11)),
    ("GPL-3.0-or-later", (9,)),
    ("GPL-2.0-or-later", (10,)),
    ("Apache-2.0", (7,)),
    ("Apache-2.0", (2,)),
    ("MIT", (1,)),
    ("GPL-3.0-only", (3,)),
    ("CC-BY-NC-4.0", (4,)),
    ("ISC", (16,)),
    ("MPL-2.0", (17,)),
    ("Unlicense", (18,)),
)

# White space is shortened first, so that long runs of it cost no more than other text.
BLANKS, BLANK_LINES = r"[^\S\n]++", r" ?\n(?: ?\n)++ ?"
# A sentence ends at its mark before white space, at a blank line, or at a line end before a capital, digit, bullet or comment sign.
SENTENCE_END = r"(?<=[.!?:;])[ \n]+|\n\n| ?\n ?(?=[\p{Lu}\d*#/\-])"
# Before and after a known sentence: no further word of the same sentence.
START, STOP = r"(?<![a-z0-9] ?)", r"(?! ?[a-z0-9])"


def find_licenses(docs: DataFrame, sentences: dict[int, str] = SENTENCES, rules: tuple = RULES) -> DataFrame:
    """The documents that state a licence, and which.

    Reads ``doc_id`` and ``text``.  Returns ``doc_id``, ``licenses`` (names without repeats, in the
    order of the rules), ``n_sentences`` (known sentences found) and ``first_sentence`` (how many
    sentences stand before the first of them).  Documents without a known licence, null and empty
    texts have no row.  Rows that repeat a doc_id count as one document.
    """
    # Ends of sentences become "|", those of the text itself another sign.
    lines = F.regexp_replace(F.regexp_replace(F.replace(F.col("text").cast("string"), F.lit("|"), F.lit("/")), BLANKS, " "), BLANK_LINES, "\n\n")
    marked = F.regexp_replace(lines, SENTENCE_END, "|")
    normal = F.regexp_replace(F.lower(marked), "[^a-z0-9|]+", " ")
    patterns = {number: sentence.replace(" ", "[ |]+") for number, sentence in sentences.items()}
    stating = docs.select("doc_id", normal.alias("text")).where(F.col("text").rlike(f"{START}(?:{'|'.join(patterns.values())}){STOP}"))
    text = F.col("text")
    # Longer sentences first, as they can begin with a shorter one.
    for number in sorted(patterns, key=lambda n: -len(sentences[n])):
        text = F.regexp_replace(text, f"{START}{patterns[number]}{STOP}", f"#{number}")
    before = F.substring_index("text", "#", 1)
    place = F.length(before) - F.length(F.replace(before, F.lit("|"), F.lit("")))
    found = stating.select("doc_id", text.alias("text")).select("doc_id", place.alias("place"), F.regexp_extract_all("text", F.lit(r"#(\d+)")).alias("numbers"))
    per_doc = found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "numbers"))).alias("found"))
    per_doc = per_doc.select("doc_id", F.flatten("found.numbers").alias("numbers"), F.col("found")[0]["place"].alias("first_sentence"))
    # Each number stands between two commas, so that a run never matches part of a number.
    sequence = F.concat(F.lit(","), F.array_join("numbers", ",,"), F.lit(","))
    left, names = sequence, []
    for name, run in rules:
        pattern = F.lit("".join(f",{n}," for n in run))
        names.append(F.when(F.contains(left, pattern), F.lit(name)))
        left = F.replace(left, pattern, F.lit("|"))
    licenses = F.array_distinct(F.array_compact(F.array(*names)))
    listed = per_doc.select("doc_id", licenses.alias("licenses"), F.size("numbers").alias("n_sentences"), "first_sentence")
    return listed.where(F.size("licenses") > 0)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that state a licence."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
