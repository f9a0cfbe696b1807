import corpus_pipeline


def test_stages_keep_the_columns_and_only_the_last_adds_copies(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    mixed = corpus_pipeline.run(spark, sf0001)
    assert mixed.columns == [*docs.columns, "copy"]
    assert 0 < mixed.select("doc_id").distinct().count() <= docs.count()
