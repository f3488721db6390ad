"""Stages of the corpus pipeline on small made-up rows."""

import corpus_pipeline

DOCS = "doc_id bigint, text string, source string, lang string"


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some words", "a", None), (2, "12 !", "a", None), (3, None, "a", None)], DOCS)
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_rows_without_or_with_one_id_are_judged_by_their_own_text(spark):
    folder = spark.conf.get("spark.forklens.output.dir") + "/leaks"
    item = "a b c d e f g h i j k"
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.mode("overwrite").parquet(f"{folder}/benchmark.parquet")
    texts = [(7, "x " + item), (7, "clean one"), (None, item + " y"), (None, "clean two"), (5, "clean two"), (7, "clean one")]
    docs = spark.createDataFrame([(i, t, "a", "en") for i, t in texts], DOCS)
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert sorted(r.text for r in left.collect()) == ["clean one", "clean one", "clean two", "clean two"]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, left, folder).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(5, "clean two"), (7, "clean one")]
