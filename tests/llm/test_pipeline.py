import re

import corpus_pipeline
from tests.llm import cases


def test_stages_keep_columns_and_drop_copies(spark):
    docs = cases.documents(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert kept.columns == docs.columns, name
        docs = kept
    ids = {r["doc_id"] for r in docs.collect()}
    assert not ids & {1, 2, 3, 4, 7, 8, 9, 18}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0


def test_documents_without_known_languages_are_kept(spark):
    docs = cases.documents(spark).selectExpr("doc_id", "text", "cast(null as string) lang")
    kept = {r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert kept == {i for i, text in enumerate(cases.texts()) if any(c.isalpha() for c in text or "")}


def test_repeated_rows_are_one_document(spark, tmp_path):
    docs = cases.with_repeats(spark)
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    once = corpus_pipeline.drop_exact_copies(spark, stored, "")
    assert once.count() == len({re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in cases.texts()})
    assert corpus_pipeline.drop_near_copies(spark, stored, "").where("text like 'w% w% w%'").groupBy("text").count().where("count > 1").count() == 0


def test_every_row_is_mixed_by_its_own_draw(spark, tmp_path):
    docs = spark.range(600).selectExpr("cast(null as long) doc_id", "repeat('w ', 1 + id % 7) text", "concat('s', id % 2) source", "id mark")
    docs.write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    taken = corpus_pipeline.mix_to_weights(spark, stored, "").selectExpr("source", "size(split(trim(text), ' ')) n").groupBy("source").sum("n").collect()
    words = sum(1 + i % 7 for i in range(600))
    assert {r["source"]: round(r["sum(n)"] / words, 2) for r in taken} == {"s0": 0.33, "s1": 0.67}
