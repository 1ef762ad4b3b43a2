"""The stages of the corpus pipeline on small made-up rows."""

import corpus_pipeline


def test_texts_without_an_id_of_their_own_are_judged_one_by_one(spark):
    texts = [" ".join(f"w{k}x{i}" for i in range(20)) for k in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (8, texts[4]), (9, texts[4]), (None, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(x) for x in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[5])], key=str)
