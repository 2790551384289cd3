import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # Other data may have columns with the names that the stages use for their own results.
    names = ["draw", "evidence", "log_weight", "removed_chars", "passages", "token_ids", "n_tokens", "round_trip", "others"]
    docs = docs.select("*", *[F.lit(name).alias(name) for name in names])
    rows = docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        docs, before = stage(spark, docs, data_dir), docs
        docs = corpus_pipeline.stored(docs, "test-stage")
        assert 0 < docs.count() <= rows
        rows = docs.count()
        if number < len(corpus_pipeline.STAGES):
            assert docs.schema.simpleString() == before.schema.simpleString()
            assert docs.where(" and ".join(f"{name} = '{name}'" for name in names)).count() == rows
    assert docs.where("not round_trip").count() == 0
