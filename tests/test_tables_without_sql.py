"""Jobs SQL cannot restate, checked against brute force or their laws."""

import html
import math
import re

import pytest
from pyspark.sql import functions as F

from corpus_themes.plans import discovery, pages
from corpus_themes.sources.tables import read_table
from tests.helpers import data_dir

_MARKUP = re.compile(
    r"(?is)(<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)"
    r"|<title\b.*?(?:</title\s*>|$)|<![^>]*>|<\?[^>]*>|</?[a-zA-Z][^>]*>)")
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
         "param", "source", "track", "wbr"}


def brute_force_text(doc):
    """Visible text by a regex scan with an explicit element stack."""
    if not doc:
        return ""
    stack, out = [], []
    for piece in _MARKUP.split(doc):
        if not piece:
            continue
        if _MARKUP.fullmatch(piece):
            low = piece.lower()
            if low.startswith(("<!--", "<script", "<style", "<title", "<!", "<?")):
                continue
            name = re.match(r"</?([a-zA-Z][^\s/>]*)", piece).group(1).lower()
            if piece.startswith("</"):
                if name in stack:
                    while stack.pop() != name:
                        pass
            elif name not in _VOID and not piece.rstrip(">").endswith("/"):
                stack.append(name)
            continue
        if not stack or stack[-1] == "head":
            continue
        t = html.unescape(piece).replace("\n", " ").replace("\xa0", " ").strip()
        t = re.sub("[0-9]", "", t).replace("(", "").replace(")", "")
        if re.search("[a-zA-Z]", t):
            out.append("\n" + t)
    return "".join(out)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_html_text_matches_brute_force(spark, sf):
    tables = data_dir(sf)
    raw = {r.page_id: r.html for r in read_table(spark, tables, "report_pages").collect()}
    got = {r.page_id: r.text for r in pages.html_to_text(spark, tables).collect()}
    assert set(got) == set(raw)
    mismatched = [p for p in raw if got[p] != brute_force_text(raw[p])]
    assert not mismatched, mismatched[:5]


def test_lda_laws_on_real_tables(spark):
    tables = data_dir("sf0.001")
    d = discovery.discovery_for(spark, tables)
    vocab = {r.term for r in d.vocabulary.collect()}
    topics = discovery.describe_lda_topics(spark, tables).collect()
    assert {r.topic for r in topics} == set(range(1, 14))
    for t in range(1, 14):
        rows = sorted((r for r in topics if r.topic == t), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(100, len(vocab)) + 1))
        assert all(r.term in vocab and r.weight > 0 for r in rows)
        assert all(a.weight >= b.weight for a, b in zip(rows, rows[1:]))
        assert len({r.term for r in rows}) == len(rows)
        assert sum(r.weight for r in rows) <= 1 + 1e-9
    mixture = discovery.lda_document_topic_mixture(spark, tables)
    per_doc = mixture.groupBy("doc_id").agg(F.count("*").alias("n"), F.sum("weight").alias("s")).collect()
    n_docs = d.base.corpus.count()
    assert len(per_doc) == n_docs
    assert all(r.n == 13 and math.isclose(r.s, 1.0, abs_tol=1e-6) for r in per_doc)
    lines = [r.line for r in sorted(discovery.report_lda(spark, tables).collect(), key=lambda r: r.seq)]
    assert lines[0] == "Topic #1"
    assert lines[-1] == f"13 topics distributed over {n_docs} documents and {len(vocab)} unique words"


def test_new_report_scoring_and_online_fit_laws(spark):
    import datetime as dt

    tables = data_dir("sf0.001")
    corpus = discovery.discovery_for(spark, tables).base.corpus
    cutoff = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    later = {r.doc_id for r in corpus.where(F.col("loaded_at") >= F.lit(cutoff)).collect()}
    scored = discovery.lda_score_new_reports(spark, tables).collect()
    assert {r.doc_id for r in scored} == later
    by_doc = {}
    for r in scored:
        assert 0.0 <= r.weight <= 1.0 and 1 <= r.topic <= 13
        by_doc.setdefault(r.doc_id, []).append(r.weight)
    assert all(len(w) == 13 and math.isclose(sum(w), 1.0, abs_tol=1e-6) for w in by_doc.values())
    online = discovery.lda_online_fit(spark, tables).collect()
    vocab = {r.term for r in discovery.discovery_for(spark, tables).vocabulary.collect()}
    assert {r.topic for r in online} == set(range(1, 14))
    for t in range(1, 14):
        rows = sorted((r for r in online if r.topic == t), key=lambda r: r.rank)
        assert all(r.term in vocab and r.weight > 0 for r in rows)
        assert all(a.weight >= b.weight for a, b in zip(rows, rows[1:]))
        assert sum(r.weight for r in rows) <= 1 + 1e-9
