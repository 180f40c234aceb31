"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

from corpus_pipeline import STAGES, run
from vendorlens.llm.decontaminate import benchmark_matches
from vendorlens.llm.near_duplicates import near_duplicate_classes


def test_each_stage_does_its_work(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for i, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf0001).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        if i < 4:
            assert docs.columns == columns and 0.5 * before < docs.count() <= before, name
            before = docs.count()
        if name == "near duplicates":
            assert near_duplicate_classes(docs).where("doc_id != class_id").isEmpty()
        if name == "benchmark quotes":
            assert benchmark_matches(docs, spark.read.parquet(f"{sf0001}/benchmark.parquet")).where("n_hit > 0").isEmpty()
    assert docs.select("doc_id").distinct().count() == before
    packed = run(spark, sf0001)
    assert packed.count() == docs.count() and packed.where("size(ids) != length").isEmpty()
