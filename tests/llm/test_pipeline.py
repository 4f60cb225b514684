from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_place_every_document(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_dir).cache()
        assert left.columns == docs.columns, name
        assert 0.5 * docs.count() < left.count() <= docs.count()
        docs = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_run_keeps_clean_rows_with_missing_and_repeated_ids(spark, small_dir, tmp_path):
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    passage = spark.read.parquet(f"{small_dir}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    # made-up texts: clean ones without an id or under one id, beside one that holds a benchmark item
    own = [(i, " ".join(f"{w}{n}" for n in range(40))) for i, w in ((None, "red"), (None, "blue"), (-1, "green"), (-1, "grey"))]
    rows = spark.createDataFrame([*own, (None, f"so {passage}"), (-1, f"and {passage} too")], docs.schema)
    docs = docs.union(rows).withColumns({"score": F.lit("s"), "n_words": F.lit("n")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path)).cache()
        assert left.where("score = 's' and n_words = 'n'").count() == left.count()
    assert sorted(r.text for r in left.where("doc_id is null or doc_id = -1").collect()) == sorted(t for _, t in own)
    assert corpus_pipeline.run(spark, str(tmp_path)).select("sequence_id").distinct().count() > 0
