"""Stages of the corpus pipeline on small tables made up for the tests."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_of_each_text_stays(spark):
    rows = [
        (1, "a long  text"), (1, "a long  text"), (1, "a long text"),  # one row written again and again
        (2, "a longtext"),  # a copy
        (3, "a long text"), (3, "something else"),  # two texts of one id, of which the first is a copy
        (4, None), (5, " "), (None, "no id"), (6, "alone"),
    ]
    docs = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in rows], SCHEMA)
    kept = corpus_pipeline.exact_stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect()), key=str) == sorted(
        [(0, "no id"), (1, "a long  text"), (3, "something else"), (5, " "), (6, "alone")], key=str
    )
    assert corpus_pipeline.exact_stage(spark, docs.limit(0), "").count() == 0


def test_all_stages_keep_one_clean_copy(spark, tmp_path):
    words = [f"word{k}" for k in range(400)]
    clean, other, passage = " ".join(words[:120]), " ".join(words[150:300]), " ".join(words[300:340])
    texts = [(1, clean), (2, clean), (3, clean + " end"), (4, other), (4, other), (5, "before " + passage), (6, None), (None, "no id")]
    spark.createDataFrame([(k, t, "en", "s", 0) for k, t in texts], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")  # none: the quality stage keeps all
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").count().collect()
    assert {r.doc_id for r in encoded} == {1, 4, 6}
    assert len({r["count"] for r in encoded if r.doc_id != 6}) == 1
