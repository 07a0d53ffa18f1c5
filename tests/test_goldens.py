"""Small hand-built inputs with known answers."""

import math

import pytest
from pyspark.sql import functions as F

from corpus_themes.functions import html as H
from corpus_themes.functions.text import tokenize
from corpus_themes.operators import weighting as W
from corpus_themes.plans import reports
from corpus_themes.plans.scoring import TopicScoring
from corpus_themes.sources.ontology import normalize_pairs, read_ontology_files

STOP = "the and that for was with this are from".split()


def test_tokeniser_cases(spark):
    cases = [
        ("Risk, risk; RISK#risk", ["risk", "risk", "risk", "risk"]),
        ("growth. (net) bank's profit", ["profit"]),
        ("r&d co2 b2b e-mail human_rights", ["r&d", "b2b", "e-mail", "human_rights"]),
        ("long--term a__b x&&y", ["longterm"]),
        ("ab-__-cd ab_--_cd", ["abcd", "ab__cd"]),
        ("the tax is on", ["tax"]),
        ("café crédit euro", ["euro"]),
        ("", []),
        ("   UPPER\tCase  ", ["upper", "case"]),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, text string")
    got = {r.i: r.tokens for r in df.select("i", tokenize("text", STOP).alias("tokens")).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


HTML_CASES = [
    ('<html><head><title>T</title><script>var t="</p>";</script></head><body><p>Hi</p></body></html>',
     "\nHi"),
    ("<p>Net profit (2016) rose</p><p>1,234</p>", "\nNet profit  rose"),
    ("<p>2016 report</p>", "\n report"),
    ("<p>R&amp;D&nbsp;costs &amp;lt;</p>", "\nR&D costs &lt;"),
    ("<p><b>Re</b>port</p>", "\nRe\nport"),
    ("loose<p>in</p>", "\nin"),
    ("<p>a<!-- x\ny -->b</p>", "\na\nb"),
    ("<p>42</p>", ""),
    ("<html><head><style>p {color: red}</style>Head text<body><p>caf&#233;</p>", "\ncafé"),
    (None, ""),
    ("", ""),
]


def test_html_cases(spark):
    df = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(HTML_CASES)], "i int, html string")
    out = df.select("i", H.joined_text(H.cleaned_nodes(H.text_nodes("html"))).alias("text"))
    got = {r.i: r.text for r in out.collect()}
    assert [got[i] for i in range(len(HTML_CASES))] == [want for _, want in HTML_CASES]


ONTOLOGY = [("renew", "solar"), ("renew", "solar power"), ("cchg", "emissions"), ("cchg", "solar"),
            ("hurgts", "human rights"), ("div", "diversity"), ("finliter", "bank")]
DOCS = [
    ("d1", "The bank funds Solar Power and solar panels"),
    ("d2", "bank reports human rights, diversity; diversity"),
    ("d3", "bank emissions # emissions solar growth."),
    ("d4", "bank profit"),
]


def four_documents(spark, merge=True):
    corpus = spark.createDataFrame(DOCS, "doc_id string, text string")
    records = spark.createDataFrame(ONTOLOGY, "topic_cd string, term string")
    return TopicScoring(corpus=corpus, pairs=normalize_pairs(records), stop_words=STOP,
                        merge_phrases=merge)


def rounded(rows, *cols):
    return {tuple(r[c] if not isinstance(r[c], float) else round(r[c], 6) for c in cols) for r in rows}


def test_four_document_scores(spark):
    sc = four_documents(spark)
    assert rounded(sc.doc_weights.collect(), "doc_id", "total_weight") == {
        ("d1", 3.259698), ("d2", 3.665163), ("d3", 2.343407), ("d4", 0.916291)}
    assert rounded(sc.scores.collect(), "doc_id", "topic", "weight") == {
        ("d1", "renew", 1.427116), ("d1", "cchg", 0.510826), ("d2", "div", 1.832581),
        ("d2", "hurgts", 0.916291), ("d3", "cchg", 2.343407), ("d3", "renew", 0.510826)}
    ranking = sc.ranking.orderBy("rank").collect()
    assert [(r.topic, round(r.weight, 6), r.rank) for r in ranking] == [
        ("cchg", 2.854233, 1), ("renew", 1.937942, 2), ("div", 1.832581, 3), ("hurgts", 0.916291, 4)]
    analysis = {r.doc_id: r for r in sc.analysis.collect()}
    assert analysis["d4"].topic_weights == {} and analysis["d4"].topic_terms == {}
    assert analysis["d3"].topic_weights["cchg"] > analysis["d3"].total_weight - 1e-9


def test_four_documents_without_phrase_merging(spark):
    sc = four_documents(spark, merge=False)
    assert rounded(sc.ranking.collect(), "topic", "weight", "rank") == {
        ("cchg", 3.365058, 1), ("div", 1.832581, 2), ("renew", 1.532477, 3)}


def test_frequent_vocabulary_uses_corpus_count(spark):
    sc = four_documents(spark)
    vocab = W.frequent_vocabulary(sc.counts)
    assert sorted((r.term, r.term_id) for r in vocab.collect()) == [
        ("bank", 0), ("diversity", 1), ("emissions", 2), ("solar", 3)]


def test_duplicate_ontology_rows_change_nothing(spark):
    base = four_documents(spark).ranking.collect()
    corpus = spark.createDataFrame(DOCS, "doc_id string, text string")
    records = spark.createDataFrame(ONTOLOGY * 3 + [("RENEW", "Solar")], "topic_cd string, term string")
    again = TopicScoring(corpus=corpus, pairs=normalize_pairs(records), stop_words=STOP).ranking.collect()
    assert rounded(base, "topic", "weight", "rank") == rounded(again, "topic", "weight", "rank")


def test_reports_layout(spark):
    sc = four_documents(spark)
    ranking = sc.ranking.orderBy("rank").collect()
    group = [r.line for r in reports.report_group_lines(sc.ranking).orderBy("seq").collect()]
    assert group == ["%s\t%.12g" % (r.topic, r.weight) for r in ranking]
    lines = [r.line for r in reports.report_term_lines(sc.analysis).orderBy("seq").collect()]
    assert lines[0].startswith("d1\t3.25969")
    assert lines[1].startswith("\trenew\t1.42711")
    assert lines[2].startswith("\t\tsolar_power\t")
    assert not any(line.startswith("d4") for line in lines)
    seqs = [r.seq for r in reports.report_term_lines(sc.analysis).collect()]
    assert sorted(seqs) == list(range(1, len(seqs) + 1))


def test_ontology_file_layouts(spark):
    jsonl = ('{"topic_cd": "RENEW", "term": "Solar Power", "id": 1}\n'
             '{"topic_cd": "DIV", "term": "diversity", "id": 2}\n')
    array = ('[\n {"id": 1, "term": "Solar Power", "topic_cd": "RENEW"},\n'
             ' {"topic_cd": "DIV", "term": "diversity", "id": 2},\n'
             ' {"topic_cd": "DIV", "term": "diversity", "id": 2},\n {"topic_cd": "X", "id": 3}\n]')
    pretty = ('{\n  "topic_cd": "RENEW",\n  "term": "Solar Power"\n}\n{\n  "term": "diversity",\n'
              '  "topic_cd": "DIV"\n}\n{"topic_cd": "CUT", "term": "trunc')
    files = spark.createDataFrame([(1, "a.jsonl", jsonl), (2, "b.json", array), (3, "c.json", pretty),
                                   (4, "d.json", "")], "file_id long, file_name string, body string")
    got = read_ontology_files(files.withColumn("uploaded_at", F.current_timestamp())).collect()
    want = {("renew", "solar_power", "solar power"), ("div", "diversity", "diversity")}
    for name in ("a.jsonl", "b.json", "c.json"):
        assert {(r.topic, r.term, r.phrase) for r in got if r.file_name == name} == want
    assert not [r for r in got if r.file_name == "d.json"]


def test_ontology_values_must_be_strings(spark):
    # Made-up upload with a numeric term and a null topic.
    body = ('{"topic_cd": "A", "term": 5}\n{"topic_cd": null, "term": "x"}\n'
            '{"topic_cd": "B", "term": "ok"}')
    files = spark.createDataFrame([(1, "f.json", body)], "file_id long, file_name string, body string")
    got = read_ontology_files(files.withColumn("uploaded_at", F.current_timestamp())).collect()
    assert [(r.topic, r.term) for r in got] == [("b", "ok")]
