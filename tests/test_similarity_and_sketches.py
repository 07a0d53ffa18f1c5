"""Near duplicates against brute force; sketches within their error bounds."""

import itertools
import random

from pyspark.sql import functions as F

from corpus_themes.functions.text import normalize_text
from corpus_themes.operators import similarity as SIM
from corpus_themes.operators.ranking import salted_join
from corpus_themes.plans import approx, discovery, reports, scoring
from tests.helpers import canon_rows, data_dir


def planted_sets():
    rng = random.Random(7)
    vocab = [f"w{i:03d}" for i in range(400)]
    docs = []
    for family in range(6):
        base = rng.sample(vocab, 60)
        for copy in range(4):
            words = set(base)
            for _ in range(copy * 2):
                words.discard(rng.choice(sorted(words)))
                words.add(rng.choice(vocab))
            docs.append((f"f{family}c{copy}", sorted(words)))
    docs.append(("same1", ["alpha", "beta"]))
    docs.append(("same2", ["beta", "alpha"]))
    docs.append(("same3", ["alpha", "beta"]))
    docs += [(f"r{i:02d}", rng.sample(vocab, 30)) for i in range(20)]
    return docs


def brute_pairs(docs, threshold):
    out = {}
    for (a, sa), (b, sb) in itertools.combinations(docs, 2):
        sa, sb = set(sa), set(sb)
        j = len(sa & sb) / len(sa | sb)
        if j >= threshold:
            out[tuple(sorted((a, b)))] = j
    return out


def test_sketches_within_bounds(spark):
    tables = data_dir("sf0.01")
    exact_counts = {r.term: (r.cf, r.df) for r in scoring.term_counts(spark, tables).collect()}
    total = sum(cf for cf, _ in exact_counts.values())
    n_docs = scoring.plain_tokens(spark, tables).corpus.count()
    top = {r.term: r.cf_estimate for r in approx.approx_top_terms(spark, tables).collect()}
    heavy = {t for t, (cf, _) in exact_counts.items() if cf > total / 100}
    assert heavy <= set(top)
    assert all(exact_counts[t][0] >= total / 100 - total / 10000 for t in top)
    assert all(abs(top[t] - exact_counts[t][0]) <= total / 10000 for t in top)
    dfs = {r.term: r.df_estimate for r in approx.approx_document_frequency(spark, tables).collect()}
    assert set(dfs) == set(exact_counts)
    assert all(dfs[t] >= exact_counts[t][1] for t in dfs)
    close = sum(dfs[t] - exact_counts[t][1] <= 0.001 * n_docs for t in dfs)
    assert close >= 0.99 * len(dfs)
    vocab = scoring.scoring_for(spark, tables).vocabulary.count()
    n_terms = approx.approx_vocabulary_size(spark, tables).first().n_terms
    assert abs(n_terms - vocab) <= 0.05 * vocab


def test_analysis_round_trip_is_exact(spark):
    tables = data_dir("odd")
    want = scoring.analyze_documents(spark, tables).collect()
    got = reports.analysis_round_trip(spark, tables).collect()
    assert sorted(got, key=lambda r: r.doc_id) == sorted(want, key=lambda r: r.doc_id)


def test_document_index_is_dense(spark):
    tables = data_dir("odd")
    idx = discovery.index_documents(spark, tables).collect()
    assert sorted(r.doc_index for r in idx) == list(range(len(idx)))
    assert len({r.doc_id for r in idx}) == len(idx)


def test_results_ignore_partitioning(spark):
    tables = data_dir("sf0.01")
    first = scoring.rank_group_topics(spark, tables).collect()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        scoring._SCORINGS.clear()
        spark.catalog.clearCache()
        second = scoring.rank_group_topics(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        scoring._SCORINGS.clear()
    assert canon_rows(first) == canon_rows(second)


def test_hot_copy_group_is_exact(spark):
    # One text shared by a third of the documents, plus distinct ones.
    docs = [(f"hot{i:03d}", "Same  report text") for i in range(60)]
    docs += [(f"doc{i:03d}", f"report number {i}") for i in range(120)]
    docs += [("blank1", "  "), ("blank2", "")]
    frame = spark.createDataFrame(docs, "doc_id string, text string")
    norm = frame.select("doc_id", F.sha2(normalize_text("text"), 256).alias("h"))
    groups = norm.groupBy("h").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("n")) \
        .where("n > 1")
    got = {(r.doc_id, r.group_id, r.n) for r in salted_join(norm, groups, "h").collect()}
    want = {(f"hot{i:03d}", "hot000", 60) for i in range(60)} | {("blank1", "blank1", 2), ("blank2", "blank1", 2)}
    assert got == want


def test_text_export_rejects_repeated_names(spark, tmp_path):
    import pytest

    from corpus_themes.sources.sinks import write_text_files

    docs = spark.createDataFrame([("a.txt", "one"), ("a.txt", "two"), ("b.txt", "")],
                                 "file_name string, text string")
    target = tmp_path / "files"
    with pytest.raises(ValueError, match="a.txt"):
        write_text_files(docs, str(target))
    assert not target.exists()


def test_settled_components_need_no_round(spark, monkeypatch):
    written, stored = [], SIM.stored
    monkeypatch.setattr(SIM, "stored", lambda df, label: written.append(label) or stored(df, label))
    stars = spark.createDataFrame([(5, 1), (7, 1), (9, 2), (2, 2)], "src long, dst long")
    found = {tuple(r) for r in SIM.connected_components(stars).collect()}
    assert found == {(1, 1), (5, 1), (7, 1), (2, 2), (9, 2)} and written == ["edges"]
    chain = spark.createDataFrame([(i + 1, i) for i in range(20)], "src long, dst long")
    assert {tuple(r) for r in SIM.connected_components(chain).collect()} == {(i, 0) for i in range(21)}
