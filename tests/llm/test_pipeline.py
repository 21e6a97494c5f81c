"""The corpus pipeline, stage by stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import documents, invented_texts, odd_documents


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with labels for some documents; the insults are made up for the test."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 200, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def corpus(spark):
    texts = [t + (" blorghead snurfling" if i % 4 == 0 else "") for i, t in enumerate(invented_texts(200, 9))]
    copies = [texts[1] + " a tail of words", "first line\n" + texts[3], "other line\n" + texts[3]]
    return documents(spark, [*texts, *copies])


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_all_columns_whatever_their_names(spark, folder, name, stage):
    for docs in (corpus(spark), odd_documents(spark)):
        docs = docs.withColumns({c: F.lit("mine") for c in ("toxic", "severity", "removed_lines", "size", "row", "id", "digest", "a.b")})
        found = stage(spark, docs, folder)
        assert found.schema.names == docs.columns and found.dtypes == docs.dtypes
        rows = found.collect()
        assert rows and all(set(r[5:]) == {"mine"} for r in rows)
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_decisions_take_effect(spark, folder):
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["toxicity"](spark, corpus(spark), folder)
    assert {r.doc_id % 4 for r in kept.where("doc_id < 200").collect()} == {1, 2, 3} and kept.where("doc_id < 200").count() == 150
    text = {r.doc_id: r.text for r in stages["line_dedup"](spark, kept, folder).collect()}
    assert text[201] == "first line" and text[202] == "other line"


def test_every_kept_document_is_packed(spark, folder):
    corpus(spark).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048
    assert packed.where(F.length("tokens") != 4 * F.col("length")).isEmpty() and packed.select("doc_id").distinct().count() > 50
