"""The corpus pipeline, stage by stage and as a whole.  All texts are made up for the tests."""

import random

import corpus_pipeline
import pytest

WORDS = {"en": "the of and that with thing there water house under".split(),
         "de": "und der nicht schön über einen wasser haus unter wort".split()}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, rng, rows = str(tmp_path_factory.mktemp("tables")), random.Random(3), []
    for i in range(600):
        lang = ("en", "de")[i % 4 // 2]
        text = ". ".join(" ".join(rng.choice(WORDS[lang]) for _ in range(10)) for _ in range(8))
        rows.append((i, text, lang, "ab"[i % 3 // 2], 7.5, 99))
    rows += [(600 + i, rows[0][1] + " end", "en", "a", 7.5, 99) for i in range(5)]  # near copies
    rows += [(700 + i, "#|$ %%QX& " * 60, "en", "b", 7.5, 99) for i in range(5)] + [(800, None, None, None, None, None), (801, "", "en", "a", 1.0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, copy int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.range(600).selectExpr("id as doc_id", "1 as quality").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_further_columns_as_they_are(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 600")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, tables)
        assert result.columns == docs.columns
        assert result.where("not (score <=> 7.5 and copy <=> 99)").isEmpty()


def test_each_stage_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_quality(spark, docs, tables).select("doc_id").collect()}
    assert not kept & set(range(700, 705)) and len(kept & set(range(600))) >= 590
    single = {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, tables).select("doc_id").collect()}
    assert not single & set(range(600, 605)) and 0 in single and 701 not in single and 700 in single
    encoded = corpus_pipeline.run(spark, tables)
    assert encoded.where("n_tokens < 1 or length(token_ids) <> 4 * n_tokens or doc_id >= 600").isEmpty()
    n = {r[0]: r[1] for r in encoded.groupBy("source").count().collect()}
    assert abs(n["a"] - n["b"]) < 0.25 * sum(n.values())
