"""Columns of the documents that are named like working columns of the operators pass through all stages."""

from __future__ import annotations

import corpus_pipeline

CLASHING = ["id", "_id", "row", "score", "n_lines", "lang_pred", "component", "carried", "a.b"]


def test_clashing_columns_survive_every_stage(spark):
    # Made-up texts: three different ones, a copy of the first, one without a letter and a NULL.
    words = ["the river ran past old stone houses", "bakers open early while streets stay dark", "ships carry grain over cold northern water"]
    texts = [*[f"{w} and {w[::-1]} end" for w in words], f"{words[0]} and {words[0][::-1]} end", "12 34", None]
    rows = [(i, t, "en", *[f"{c}{i}" for c in CLASHING]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *CLASHING])
    want = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == want
    kept = {tuple(r) for r in docs.collect()}
    assert kept == {rows[i] for i in (0, 1, 2)}
