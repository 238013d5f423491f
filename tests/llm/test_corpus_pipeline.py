import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_works_on_what_the_one_before_kept(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.collect()}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, sf001).cache()
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids, name
        assert i == 4 or docs.columns == columns, name
        ids = left
    assert corpus_pipeline.run(spark, sf001).count() == docs.count()


def test_odd_rows_pass_through(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("row", F.lit(1)).withColumn("_id", F.lit("x"))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
    assert docs.count()
    assert corpus_pipeline.STAGES[0][1](spark, docs.limit(0).selectExpr("doc_id", "'' text", "'' lang"), odd).count() == 0
