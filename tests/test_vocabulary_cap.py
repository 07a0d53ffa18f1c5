"""The scoring vocabulary cap: only the most frequent terms get weights."""

from pyspark.sql import functions as F

from corpus_themes.functions.text import tokenize
from corpus_themes.operators import weighting as W
from corpus_themes.plans.breakdowns import per_group_idf_topic_weights
from tests.helpers import canon_rows, data_dir


def test_cap_keeps_most_frequent_terms(spark):
    docs = spark.createDataFrame(
        [("d1", "alpha alpha alpha beta beta gamma"), ("d2", "alpha beta delta"), ("d3", "")],
        "doc_id string, text string")
    tokens = docs.select("doc_id", tokenize("text", []).alias("tokens"))
    tf = W.term_frequencies(tokens)
    counts = W.term_counts(tf)
    vocab = W.top_vocabulary(counts, max_size=2)
    assert sorted((r.term, r.term_id) for r in vocab.collect()) == [("alpha", 0), ("beta", 1)]
    in_vocab = W.vocabulary_filter(counts, max_size=2)
    idf = W.inverse_document_frequency(counts, in_vocab, docs.select(F.count("*")).scalar())
    assert sorted(r.term for r in idf.collect()) == ["alpha", "beta"]
    assert W.vocabulary_filter(counts, max_size=10) is None
    weights = W.tfidf(tf, idf)
    assert {r.term for r in weights.collect()} == {"alpha", "beta"}


def test_cap_within_groups_equals_a_full_ranking(spark):
    rows = [(g, f"{'abcd'[i % 4] * 5}{i:03d}"[:8], 1 + (i * 7) % 5, 1) for g in (1, None) for i in range(200)]
    rows += [(2, "only", 3, 1)]
    counts = spark.createDataFrame(rows, "issuer_id long, term string, cf long, df long")
    for cap in (1, 37, 80, 199, 500):
        kept = {(r.issuer_id, r.term) for r in W.capped_group_vocabulary(counts, "issuer_id", cap).collect()}
        want = set()
        for group in (1, 2, None):
            own = sorted((-cf, term) for g, term, cf, _ in rows if g == group)
            want |= {(group, term) for _, term in own[:cap]}
        assert kept == want


def test_low_cap_gives_each_issuer_its_own_vocabulary(spark):
    tables = data_dir("odd")
    whole = per_group_idf_topic_weights(spark, tables).collect()
    assert canon_rows(per_group_idf_topic_weights(spark, tables, max_vocabulary=10**6).collect()) == canon_rows(whole)
    capped = {(r.issuer_id, r.topic): r.weight for r in per_group_idf_topic_weights(spark, tables, max_vocabulary=20).collect()}
    full = {(r.issuer_id, r.topic): r.weight for r in whole}
    assert capped.keys() <= full.keys() and all(w <= full[k] + 1e-9 for k, w in capped.items())
    assert sum(capped.values()) < sum(full.values())
