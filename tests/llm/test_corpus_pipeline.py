"""The corpus pipeline from documents to token files over a small folder with odd rows."""

import corpus_pipeline
from folders import data_folder


def test_the_pipeline_writes_documents_it_was_given(spark):
    folder = data_folder("odd")
    given = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    rows = sorted(corpus_pipeline.run(spark, folder).select("doc_id", "start", "n_tokens").collect(), key=lambda r: r.start)
    assert rows and {r.doc_id for r in rows} <= given
    # The token files hold one document right after the other.
    at = 0
    for r in rows:
        assert r.start == at and r.n_tokens >= 1
        at += r.n_tokens
