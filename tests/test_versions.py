"""Ontology uploads in force, corrected reports, and web pages against reports.  All rows are made up."""

import datetime as dt
import math

import pytest

from corpus_themes.plans import versions
from corpus_themes.sources.schemas import TABLE_SCHEMAS


def day(n):
    return dt.datetime(2024, 1, n)


@pytest.fixture
def tables(spark, tmp_path):
    def report(doc, issuer, text, loaded):
        return (f"reports/{doc}", issuer, 2020, "annual", "en", text, day(loaded))

    rows = {
        "report_texts": [
            report("a.txt", 1, "solar wind", 1), report("b.txt", 1, "solar power solar", 5), report("c.txt", 2, "wind", 9),
            report("b.txt", 1, "solar power", 3), report("b.txt", 1, "solar power", 3), report("b.txt", 1, " SOLAR power", 4),
            report("d.txt", None, None, 9)],
        "report_pages": [(7, 1, "pages/x.html", "<p>solar</p>", day(1)), (7, 1, "pages/x.html", "<p>solar</p>", day(1)),
                         (8, 2, "pages/y.html", "<p>12</p>", day(1))],
        "ontology_terms": [(1, "clim", "solar"), (2, "clim", "wind"), (3, "Power", "solar power")],
        "ontology_files": [(1, "o.json", '{"topic_cd": "old", "term": "solar"}', day(4)),
                           (2, "o.json", '{"topic_cd": "new", "term": "wind"}', day(8)), (3, "p.json", "", day(9))],
        "stop_words": [("english", "the")],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_reports_keep_the_ontology_of_their_time(spark, tables):
    got = {tuple(r)[:3]: r["weight"] for r in versions.topic_scores_by_ontology_in_force(spark, tables).collect()}
    idf = {"solar": math.log(5 / 3), "wind": math.log(5 / 3)}
    assert got == {("reports/b.txt", "old", 1): pytest.approx(2 * idf["solar"]),
                   ("reports/c.txt", "new", 2): pytest.approx(idf["wind"])}


def test_corrected_reports_show_their_changed_terms(spark, tables):
    got = [tuple(r) for r in versions.report_revision_term_changes(spark, tables).collect()]
    assert got == [("reports/b.txt", 3, "solar", day(5), 0, 1)]


def test_pages_and_reports_share_one_corpus(spark, tables):
    rows = {(r["issuer_id"], r["topic"]): r for r in versions.web_report_topic_gap(spark, tables).collect()}
    assert set(rows) == {(1, "clim"), (1, "power")}  # the second issuer's page has no text
    assert rows[1, "clim"]["page_share"] == 1 and rows[1, "power"]["page_share"] == 0
    assert all(r["gap"] == pytest.approx(r["page_share"] - r["report_share"]) for r in rows.values())
    assert sum(r["report_share"] for r in rows.values()) == pytest.approx(1)
