"""The corpus pipeline over the smallest tables."""

import os

import corpus_pipeline


def test_pipeline_keeps_columns_and_encodes_every_document(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = corpus_pipeline.drop_near_copies(spark, docs, root)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    encoded = corpus_pipeline.run(spark, root)
    assert encoded.where("restored AND n_pieces > 0").count() == encoded.count() > 0


def test_near_copies_go_from_80_percent_of_five_word_runs(spark):
    words = [f"w{i}" for i in range(200)]

    def changed(*places):
        return " ".join("new" if i in places else w for i, w in enumerate(words))

    texts = [changed(), changed(30, 70, 110, 150), changed(15, 45, 75, 105, 135, 165)]  # alike to 100, 81 and 73 %
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2}
