"""Operators that learn, mix, index or write, on small rows made up for the tests."""

import json
import tracemalloc
import zlib

import numpy as np
import pandas as pd
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from biaslens.llm.archives import read_archives, write_archives
from biaslens.llm.components import components
from biaslens.llm.mixing import flight, mix_sources, mixed_documents
from biaslens.llm.restoring import CLASSES, Restorer
from biaslens.llm.tables import StepTables, fresh_folder
from biaslens.llm.token_files import END_ID, pack_block, token_ids, unpack_block
from biaslens.llm.toxicity import toxicity_scorer
from biaslens.llm.vectors import VectorIndex, near_vectors


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(50, 60)] + [(7, 7), (300, 200), (200, 300), (None, 1)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), StepTables(spark, "test")).collect()}
    assert got == {i: 1 for i in range(1, 31)} | {i: 50 for i in [*range(50, 60), 100]} | {200: 200, 300: 200}
    assert components(spark.createDataFrame([], "a long, b long"), StepTables(spark, "test")).count() == 0


def test_flight_keeps_documents_and_words():
    rng = np.random.default_rng(1)
    sizes, chances = rng.integers(1, 500, 400), np.full(400, 0.3)
    settled = flight(sizes, chances, rng)
    assert abs(settled.sum() - chances.sum()) < 1e-6 and abs(settled @ sizes - chances @ sizes) < 1e-3
    assert ((settled > 0) & (settled < 1)).sum() <= 2


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, " ".join(["w"] * (i % 50 + 1)), "abc"[i % 3]) for i in range(1, 900)] + [(1000, None, None), (1001, "", "a"), (None, "x y", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, [3.0, 1.0, 2.0], 1.5).collect()
    assert len(mix) == len(rows) and all(0 <= r.copies <= 2 for r in mix)
    for source in "abc":
        own = [r for r in mix if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 2
        assert own[0].target <= 2 * own[0].source_size
    again = {(r.doc_id, r.source, r.copies) for r in mix_sources(docs.repartition(7), [3.0, 1.0, 2.0], 1.5).collect()}
    assert again == {(r.doc_id, r.source, r.copies) for r in mix}
    assert mixed_documents(docs, [3.0, 1.0, 2.0], 1.5).count() == sum(r.copies for r in mix)
    assert mix_sources(docs.limit(0), [1.0], 1.5).count() == 0


def test_archives_come_back_whole(spark):
    same = "<p>é " + "x" * 200
    rows = [(1, "http://a/\nb", same), (2, None, same), (3, "u", "short"), (4, "u", "short"), (5, "", None), (6, "u", "a" * 2_000_000), (9, "u", same), (None, "u", same)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    folder = fresh_folder(spark, "archives")
    manifest = write_archives(pages, folder, StepTables(spark, "test"), file_bytes=600)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in read_archives(manifest, folder).collect()}
    size = len(same.encode())
    assert got == {
        1: (size, "response", None), 2: (size, "revisit", 1), 3: (5, "response", None), 4: (5, "response", None),
        5: (0, "response", None), 6: (2_000_000, "response", None), 9: (size, "revisit", 1), None: (size, "response", None),
    }
    assert manifest.count() > 1
    folder = fresh_folder(spark, "archives")
    assert read_archives(write_archives(pages.limit(0), folder, StepTables(spark, "test")), folder).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    x = np.concatenate([centres[rng.integers(0, 60, 500)] + 0.12 * rng.normal(size=(500, 16)), np.repeat(centres[:1], 40, axis=0)])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    # Very short and very long vectors count like others.
    x[:20] *= 1e-200
    x[20:40] *= 1e200
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.abs(x).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.minimum(group, np.where(near, group, len(x)).min(axis=1))
    found = sum(got[i][0] for i in range(len(x)))
    assert 0.9 * near.sum() <= found <= near.sum()
    assert np.mean([got[i][1] == group[i] for i in range(len(x))]) > 0.98
    assert all(got[i] == (0, i, True) for i in range(len(x), len(rows)))


def test_no_link_is_lost_in_a_group_of_near_vectors_over_many_lists(spark):
    rng = np.random.default_rng(4)
    group = rng.normal(size=24) + 0.17 * rng.normal(size=(6_000, 24))
    x = np.concatenate([group, rng.normal(size=(3_000, 24))])
    got = near_vectors(spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(x)), "embedding": x.tolist()}))).toPandas().sort_values("vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert near.sum() > 10_000_000
    assert got.n_links.tolist() == (near.sum(axis=1) - 1).tolist()
    assert got.component_id[:6_000].nunique() < 100


def test_memory_to_fit_the_vector_index_does_not_grow_with_its_lists():
    x = np.random.default_rng(3).standard_normal((9_000, 8))
    tracemalloc.start()
    try:
        assert len(VectorIndex.fit(x, 2_000).centres) == 2_000
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()


def test_vectors_link_within_each_length(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 0.0]), (5, [1.0, 0.1]), (6, [2.0, 0.0]), (7, [1.0, 0.0]), (8, [3.0])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 3, 4), (5, 3, 4), (6, 3, 4), (7, 3, 4), (8, 0, 8)]


def test_token_files_round_trip(spark, tmp_path):
    ids = np.random.default_rng(3).integers(0, 1 << 32, 1000, dtype=np.uint32)
    assert unpack_block(pack_block(ids, zlib.compress), zlib.decompress).tolist() == ids.tolist()

    tokenizer = Tokenizer(models.WordLevel({"[unk]": 0, "a": 5, "b": 70_000, ".": 9}, unk_token="[unk]"))
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
    (tmp_path / "words.json").write_text(json.dumps(json.loads(tokenizer.to_str())))
    texts = {3: "A b.", 1: None, 2: "", 9: "b a\n" * 60_000, 4: "é, a"}
    got = token_ids(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), str(tmp_path / "words.json")).collect()
    start = 0
    for row in sorted(got, key=lambda r: r.doc_id):
        want = np.array([*tokenizer.encode(texts[row.doc_id] or "").ids, END_ID], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
    assert len(got) == len(texts)


def test_disguised_words_are_restored():
    # A model in which the letters of the made-up insult follow each other.
    model = np.full((CLASSES, CLASSES, CLASSES), -6.0)
    padded = [0, 0, *[ord(c) - 96 for c in "grobnik"], 0]
    for a, b, c in zip(padded, padded[1:], padded[2:]):
        model[a, b, c] = -0.5
    restorer = Restorer(model)
    assert restorer.restore("gr0bn1k").split() == ["grobnik"]
    assert restorer.restore("grooooobnik").split() == ["grobnik"]
    assert restorer.restore("g r o b n i k", spread=True).split() == ["grobnik"]


def test_toxicity_on_held_out_texts(spark):
    # The insult is made up for the test.
    rng = np.random.default_rng(4)
    vocabulary = [f"{a}{b}{c}" for a in ("ta", "re", "mi") for b in ("lo", "nu", "ke", "sa") for c in ("n", "r", "st", "m")]
    texts = {i: rng.choice(vocabulary, 30).tolist() for i in range(400)}
    for i in range(0, 400, 5):
        texts[i][3] = texts[i][9] = "grobnik" if i < 300 else "gr0bn1k"
    docs = [(i, " ".join(words)) for i, words in texts.items()] + [(500, None), (501, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(7, None), (999, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity_scorer(docs, labels)("text").alias("score")).collect()}
    assert [scores[i] >= 0.5 for i in range(300, 400)] == [i % 5 == 0 for i in range(300, 400)]
    assert scores[500] < 0.5 and scores[501] < 0.5
    nothing = toxicity_scorer(docs, labels.limit(0))
    assert docs.select(nothing("text").alias("score")).where("score >= 0.5").count() == 0
