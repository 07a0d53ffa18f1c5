"""Report lines against a plain Python rendering of the same analysis."""

from corpus_themes.plans import reports, scoring
from tests.helpers import data_dir


def render(analysis_rows, with_terms):
    lines = []
    for doc in sorted(analysis_rows, key=lambda r: r.doc_id):
        if not doc.topic_weights:
            continue
        lines.append("%s\t%.12g" % (doc.doc_id, doc.total_weight))
        ranked = sorted(doc.topic_weights.items(), key=lambda kv: (-round(kv[1], 6), kv[0]))
        for topic, weight in ranked:
            lines.append("\t%s\t%.12g" % (topic, weight))
            if with_terms:
                for t in doc.topic_terms[topic]:
                    lines.append("\t\t%s\t%.12g" % (t.term, t.weight))
    return lines


def test_document_and_term_reports(spark):
    tables = data_dir("sf0.01")
    analysis = scoring.analyze_documents(spark, tables)
    rows = analysis.collect()
    for with_terms, build in ((False, reports.report_document_lines), (True, reports.report_term_lines)):
        got = build(analysis).collect()
        assert sorted(r.seq for r in got) == list(range(1, len(got) + 1))
        assert [r.line for r in sorted(got, key=lambda r: r.seq)] == render(rows, with_terms)


def test_reports_read_the_stored_analysis(spark):
    tables = data_dir("odd")
    stored = reports.ontology_tfidf_analysis(spark, tables).collect()
    lines = reports.topic_importance_reports(spark, tables)
    per_group = [r.line for r in lines.where("report = 'per_group'").orderBy("seq").collect()]
    totals = {}
    for doc in stored:
        for topic, weight in doc.topic_weights.items():
            totals[topic] = totals.get(topic, 0.0) + weight
    assert len(per_group) == len(totals)
    assert {line.split("\t")[0] for line in per_group} == set(totals)
    per_file = lines.where("report = 'per_file'").collect()
    assert sorted(r.seq for r in per_file) == list(range(1, len(per_file) + 1))
