"""Physical plans have the shape the scale notes promise."""

from pyspark.sql import functions as F

from corpus_themes.plans import pages, scoring
from corpus_themes.sources.corpus import read_text_corpus
from corpus_themes.sources.tables import read_table
from tests.helpers import data_dir


def plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_path_stays_in_the_jvm_and_broadcasts(spark):
    sc = scoring.scoring_for(spark, data_dir("sf0.01"))
    text = plan_text(sc.ranking)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_corpus_scan_is_pruned_pushed_down_and_trimmed_early(spark):
    # The extra filter keeps this plan from matching a corpus cached by other tests.
    raw = read_table(spark, data_dir("sf0.01"), "report_texts").where(F.col("doc_id").isNotNull())
    corpus = read_text_corpus(raw, persist=False).select("doc_id", "text")
    text = corpus._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in text.split("\n") if "FileScan" in line)
    assert "StringEndsWith(doc_id,.txt)" in scan.split("PushedFilters:")[1]
    assert scan.split("ReadSchema:")[1].strip() == "struct<doc_id:string,text:string,loaded_at:timestamp>"
    # The newest version of each file is picked partly before the shuffle.
    corpus.collect()
    final = corpus._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final and "Partial" in final


def test_page_text_reads_only_needed_columns(spark):
    df = pages.html_to_text(spark, data_dir("sf0.01"))
    text = plan_text(df)
    assert "ArrowEvalPython" in text
    assert "fetched_at" not in text.split("ReadSchema")[-1].split("\n")[0]
