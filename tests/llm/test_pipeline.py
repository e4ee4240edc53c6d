import corpus_pipeline


def test_stages_keep_the_columns_and_end_in_token_ids(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = corpus_pipeline.run(spark, sf0001)
    assert found.columns == ["doc_id", "ids", "decoded"]
    assert 0 < found.count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns
