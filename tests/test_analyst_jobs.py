"""Analyst jobs against plain Python restatements over the same tables."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from corpus_themes.plans import analyst, breakdowns, scoring
from tests.helpers import canon_rows, data_dir

pytestmark = pytest.mark.parametrize("sf", ["sf0.001", "odd"])
WORD = re.compile(r"[a-zA-Z][a-zA-Z0-9_&\-]+[a-zA-Z]")


def topic_pairs(spark, tables):
    return {(r["topic"], r["term"]) for r in scoring.normalize_ontology_terms_job(spark, tables).collect()}


def ranked(weights, keys=1):
    """Rows ``(*group, rank, name, weight)``, heaviest first within the group."""
    groups = defaultdict(list)
    for row in weights:
        groups[row[:keys]].append(row[keys:])
    for group, rows in groups.items():
        rows.sort(key=lambda r: (-round(r[1], 6), r[0].encode()))
        yield from ((*group, i, *r) for i, r in enumerate(rows, 1))


def ranking_of(tokens, pairs):
    """Corpus ranking ``{topic: (weight, rank)}`` of token lists."""
    df = Counter(t for ts in tokens for t in set(ts))
    cf = Counter(t for ts in tokens for t in ts)
    totals = defaultdict(float)
    for topic, term in pairs:
        if 0 < df[term] < len(tokens):
            totals[topic] += cf[term] * math.log((len(tokens) + 1) / (df[term] + 1))
    return {topic: (w, i) for i, topic, w in ranked([(t, w) for t, w in totals.items()], 0)}


def scored_tokens(spark, tables):
    return {r["doc_id"]: r["tokens"] for r in scoring.scoring_for(spark, tables).tokens.collect()}


def test_keywords(spark, sf):
    tables = data_dir(sf)
    weights = [(r["doc_id"], r["term"], r["weight"]) for r in scoring.tfidf_weights(spark, tables).collect()
               if r["weight"] > 0]
    want = [r for r in ranked(weights) if r[1] <= 10]
    assert canon_rows(analyst.report_keywords(spark, tables).collect()) == canon_rows(want)


def test_contexts(spark, sf):
    tables = data_dir(sf)
    topics = defaultdict(set)
    for topic, term in topic_pairs(spark, tables):
        topics[term].add(topic)
    stop = set(scoring.load_stop_words(spark, tables))
    want = []
    for row in scoring.merge_phrases(spark, tables).collect():
        text = re.sub("&{2,}", "", re.sub("-{2,}", "", re.sub("_{2,}", "", row["text"])))
        pieces = [p for p in re.split("[ \t\n\x0b\f\r;,#]", text) if p]
        want += [(row["doc_id"], i + 1, topic, p, " ".join(pieces[max(0, i - 10):i]), " ".join(pieces[i + 1:i + 11]))
                 for i, p in enumerate(pieces) if WORD.fullmatch(p) and p not in stop for topic in topics.get(p, ())]
    assert want and canon_rows(analyst.topic_term_contexts(spark, tables).collect()) == canon_rows(want)


def test_phrase_candidates(spark, sf):
    tables = data_dir(sf)
    stop = set(scoring.load_stop_words(spark, tables))
    known = {r["phrase"] for r in scoring.normalize_ontology_terms_job(spark, tables).collect()}
    words = {r["term"]: r["cf"] for r in scoring.term_counts(spark, tables).collect()}
    cf, df = Counter(), Counter()
    for row in scoring.strip_repeated_chars(spark, tables).collect():
        parts = re.split("([ \t\n\x0b\f\r;,#])", row["text"])
        found = [f"{a} {b}" for a, gap, b in zip(parts[::2], parts[1::2], parts[2::2])
                 if gap == " " and all(WORD.fullmatch(w) and w not in stop for w in (a, b))]
        cf.update(found)
        df.update(set(found))
    total = sum(words.values())
    want = [(p, n, df[p], n * total / math.prod(words[w] for w in p.split(" ")))
            for p, n in cf.items() if n > 1 and p not in known]
    assert want and canon_rows(analyst.ontology_phrase_candidates(spark, tables).collect()) == canon_rows(want)


def test_new_reports_are_scored_by_earlier_ones(spark, sf):
    tables = data_dir(sf)
    tokens, pairs = scored_tokens(spark, tables), topic_pairs(spark, tables)
    cutoff = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    new = {r["doc_id"] for r in scoring.load_corpus(spark, tables).where("loaded_at >= timestamp'2024-07-01 00:00:00Z'").collect()}
    base = [ts for d, ts in tokens.items() if d not in new]
    df = Counter(t for ts in base for t in set(ts))
    want = defaultdict(float)
    for doc in new:
        count = Counter(tokens[doc])
        for topic, term in pairs:
            if count[term] and 0 < df[term] < len(base):
                want[doc, topic] += count[term] * math.log((len(base) + 1) / (df[term] + 1))
    got = analyst.score_new_reports(spark, tables, cutoff).collect()
    assert canon_rows(got) == canon_rows([(*k, w) for k, w in want.items()])


def test_languages_and_first_years(spark, sf):
    tables = data_dir(sf)
    corpus = {r["doc_id"]: r for r in scoring.load_corpus(spark, tables).collect()}
    whole, totals, docs = defaultdict(float), defaultdict(float), Counter()
    for r in scoring.document_weights(spark, tables).collect():
        whole[corpus[r["doc_id"]]["lang"]] += r["total_weight"]
    for r in scoring.document_topic_weights(spark, tables).collect():
        key = corpus[r["doc_id"]]["lang"], r["topic"]
        totals[key] += r["weight"]
        docs[key] += 1
    want = [(lang, topic, w, docs[lang, topic], w / whole[lang], rank)
            for lang, rank, topic, w in ranked([(*k, w) for k, w in totals.items()])]
    assert canon_rows(breakdowns.topic_weights_by_language(spark, tables).collect()) == canon_rows(want)
    years = defaultdict(set)
    for r in scoring.match_ontology(spark, tables).collect():
        doc = corpus[r["doc_id"]]
        years[doc["issuer_id"], r["term"]].add(doc["report_year"])
    want = [(*k, min(ys - {None}, default=None)) for k, ys in years.items()]
    assert canon_rows(breakdowns.ontology_term_first_seen(spark, tables).collect()) == canon_rows(want)
