"""An index of lines that is opened again on its folder."""

from __future__ import annotations

from reelflow.llm.lines import LineIndex


def test_reopened_index_goes_on(spark, tmp_path):
    folder = f"{tmp_path}/index"
    docs = spark.createDataFrame([(i, f"notice\nown {i}") for i in range(4)], "doc_id bigint, text string")

    def dropped(index):
        return sum(r.n_dropped for r in index.drop_lines(docs).collect())

    def reopened():
        return LineIndex(spark, folder, limit=3, shards=4)

    assert dropped(reopened().insert(docs)) == 4
    assert dropped(reopened()) == 4
    assert dropped(reopened().delete(docs.where("doc_id < 2"))) == 0
    # What a change that was interrupted before its filters leaves behind.
    docs.write.parquet(f"{folder}/refs-3")
    assert dropped(reopened()) == 0
    assert dropped(reopened().insert(docs.where("doc_id = 0"))) == 4
