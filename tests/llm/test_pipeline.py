"""The stages from documents to tokens, one after the other."""

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_copies(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, odd_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > sizes[4] == sizes[5]


def test_stages_take_an_empty_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    empty = docs.where("doc_id < -1")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd_dir).count() == 0
