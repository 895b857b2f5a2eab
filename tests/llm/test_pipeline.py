"""The corpus pipeline on a few made-up documents, odd ones among them."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    passage = spark.read.parquet(f"{small_dir}/benchmark.parquet").first().text
    text = F.when(F.col("doc_id") == 3, F.lit(passage)).when(F.col("doc_id") == 4, F.lit("123 ..."))
    docs = docs.withColumn("text", F.coalesce(text, "text"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, small_dir)
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert 4 not in kept["identify_language"] and 3 in kept["drop_near_duplicates"]
    assert 3 not in kept["drop_benchmark_passages"]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_dir).count() == 0


def test_documents_without_labels_stay(spark):
    rows = [(1, "Plain words.", None), (2, "123 ...", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_repeated_rows_stay_once(spark):
    # Made-up texts; ids 1 and 2 came twice, 2 with another text.
    rows = [(1, "one two three four five six"), (1, "one two three four five six"),
            (2, "red green blue white black grey"), (2, "north east south west up down"),
            (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in docs.collect()[1:])


def test_stages_take_columns_named_like_their_own(spark, small_dir):
    names = ["score", "Lang_Pred", "copy", "_copies", "copies", "_id", "_version", "n_lines", "kept", "spans", "id"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("doc_id < 60").select(
        "*", *(F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names))
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        kept = stage(spark, docs, small_dir)
        same = [n for n in names if n != "copy" or i < 4]
        assert sorted(kept.columns) == sorted(docs.columns)
        assert kept.where(" or ".join(f"{n} <> concat('{n} ', doc_id)" for n in same)).isEmpty()
        docs = kept
    assert docs.count() > 30


def test_identified_language_is_kept(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    blanked = docs.withColumn("lang", F.when(F.col("doc_id") % 5 > 0, F.col("lang")))
    kept = corpus_pipeline.identify_language(spark, blanked, "").where("doc_id % 5 = 0").select("doc_id", "lang")
    right = kept.join(docs.select("doc_id", F.col("lang").alias("stated")), "doc_id").agg(
        F.avg((F.col("lang") == F.col("stated")).cast("double"))).first()[0]
    assert right > 0.97
