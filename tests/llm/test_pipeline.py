import corpus_pipeline


def test_every_stage_takes_what_the_one_before_left(spark, odd_documents, tmp_path):
    docs = odd_documents
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        result = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == odd_documents.columns
        docs = result
    assert "sequence_id" in docs.columns


def test_whole_run_packs_kept_documents_only(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    assert 0 < packed.select("doc_id").distinct().count() < documents
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
