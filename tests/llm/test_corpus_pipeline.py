"""Stages of the corpus pipeline on documents with missing and repeated ids."""

from __future__ import annotations

import corpus_pipeline


def test_missing_and_repeated_ids(spark):
    """The texts are made up for the test."""
    texts = {i: " ".join(f"w{i}x{k}" for k in range(40)) for i in range(6)}
    rows = [(1, texts[1]), (2, texts[2]), (2, texts[2]), (2, None), (3, texts[1]), (None, texts[4]), (None, texts[5]), (None, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    whole = [(1, texts[1]), (2, texts[2]), (None, texts[4]), (None, texts[5]), (None, None)]
    key = lambda row: (row[0] or 9, row[1] or "")
    distinct = corpus_pipeline.without_near_copies(spark, docs, "")
    assert sorted(((r.doc_id, r.text) for r in distinct.collect()), key=key) == sorted(whole, key=key)
    for stage_input in (distinct, docs.where("doc_id is null or doc_id < 3")):
        cut = corpus_pipeline.without_repeated_passages(spark, stage_input, "").collect()
        assert sorted(((r.doc_id, r.text) for r in cut), key=key) == sorted(whole, key=key)
