"""Results follow the data: grown tables, part files, late notices and long chains.

All rows are made up for the tests.
"""

import datetime as dt

import pytest

from corpus_themes.functions import text as T
from corpus_themes.functions.html import parse_text_nodes
from corpus_themes.operators.similarity import connected_components
from corpus_themes.plans import reports, scoring
from corpus_themes.sources.schemas import TABLE_SCHEMAS
from corpus_themes.streaming import jobs
from tests.helpers import data_dir


def test_scoring_sees_rows_added_in_the_same_session(spark, tmp_path):
    for name in ("report_texts", "ontology_terms", "stop_words"):
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        (rows.where("not doc_id like '%7.txt'") if name == "report_texts" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    before = scoring.load_corpus(spark, str(tmp_path)).count()
    first = reports.corpus_topic_ranking(spark, str(tmp_path))
    was = first.collect()
    spark.read.parquet(f"{data_dir('sf0.001')}/report_texts.parquet").where("doc_id like '%7.txt'").write.mode(
        "append").parquet(f"{tmp_path}/report_texts.parquet")
    assert scoring.load_corpus(spark, str(tmp_path)).count() > before
    now = reports.corpus_topic_ranking(spark, str(tmp_path)).collect()
    assert now != was and now == reports.corpus_topic_ranking(spark, data_dir("sf0.001")).collect()
    assert first.collect() == was  # an earlier result is still readable


def test_late_notices_in_part_files_count(spark, tmp_path):
    folder = f"{tmp_path}/report_changes.parquet"
    for i, day in enumerate((1, 20, 5)):
        at = dt.datetime(2024, 6, day, 12)
        spark.createDataFrame([(i, f"reports/{i}.txt", 1, "upsert", at, at)] * 2,
                              TABLE_SCHEMAS["report_changes"]).write.mode("append").parquet(folder)
        found = jobs.stream_change_lag_monitor(spark, str(tmp_path)).collect()
        assert len(found) == i + 1 and all(r["n_changes"] == 1 for r in found)


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("(id * 7919) % 301 as src", "((id + 1) * 7919) % 301 as dst")
    found = connected_components(edges).collect()
    assert len(found) == 301 and {r["component"] for r in found} == {0}


def test_a_bare_less_than_sign_stays_in_its_text_node():
    assert [t for _, _, t in parse_text_nodes("<p>costs < income</p><p>a<!-- x -->b</p>")] == ["costs < income", "a", "b"]


@pytest.mark.parametrize("end", [" ", "\u0085", "\n"])
def test_a_line_terminator_is_not_part_of_a_word(spark, end):
    row = spark.createDataFrame([(["growth", "growth" + end],)], "pieces array<string>")
    assert row.select(T.keep_word_shaped("pieces")).first()[0] == ["growth"]
