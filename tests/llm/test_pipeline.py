import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, docs, scratch_dir):
    rows = docs
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, rows, scratch_dir)
        assert stage(spark, rows.limit(0), scratch_dir).count() == 0
        made.write.parquet(f"{scratch_dir}/{name}")
        made = spark.read.parquet(f"{scratch_dir}/{name}")
        if name != "piece_encoding":
            assert made.columns == rows.columns
        assert made.count() > 0
        rows = made
    assert rows.where("size(token_ids) = 0").count() == 0


def test_run(spark, data_dir):
    result = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert 0 < result.select("doc_id").distinct().count() < 200
