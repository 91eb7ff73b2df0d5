import os

import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_tokens(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns and kept.select("doc_id").distinct().count() == kept.count(), name
        left.append(kept.count())
        docs = kept
    assert all(0 < b < a for a, b in zip(left, left[1:])) and left[-1] > left[0] / 2
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.columns == ["doc_id", "n_tokens", "ids"] and encoded.count() == left[-1]
