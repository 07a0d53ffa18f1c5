"""Topics of two models are linked one to one, at the highest total similarity."""

import datetime as dt
from itertools import permutations

import numpy as np

from corpus_themes.operators.matching import best_partners
from corpus_themes.plans import discovery


def test_partners_equal_the_best_of_all_pairings():
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 5, 5, 6):
        for grid in (rng.random((n, n)), rng.integers(0, 3, (n, n)) / 2, np.zeros((n, n))):
            found = best_partners(grid)
            assert sorted(found) == list(range(n))
            best = max(sum(grid[i, p[i]] for i in range(n)) for p in permutations(range(n)))
            assert abs(grid[np.arange(n), found].sum() - best) < 1e-9


def _tables(spark, folder, rows):
    """Made-up reports ``(doc_id, year, text)`` with the other columns that the loaders read."""
    loaded = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame(
        [(i, 1, year, "annual", "en", text, loaded) for i, year, text in rows],
        "doc_id string, issuer_id long, report_year int, kind string, lang string, text string, loaded_at timestamp",
    ).write.parquet(f"{folder}/report_texts.parquet")
    spark.createDataFrame([("english", "the")], "list_name string, word string").write.parquet(
        f"{folder}/stop_words.parquet")
    spark.createDataFrame([(1, "t", "solar")], "id long, topic_cd string, term string").write.parquet(
        f"{folder}/ontology_terms.parquet")
    return str(folder)


def test_drift_links_topics_with_the_same_words(spark, tmp_path):
    energy, staff = "solar wind turbine grid power " * 60, "wages union training safety hiring " * 60
    rows = [(f"r{year}-{i}.txt", year, (energy, staff)[i % 2]) for year in (2018, 2022) for i in range(12)]
    folder = _tables(spark, tmp_path, [*rows, ("none.txt", None, "undated undated " * 50)])
    found = discovery.lda_topic_drift(spark, folder, k=2).collect()
    assert len(found) == 4
    linked = {(r.earlier_topic, r.later_topic): r.similarity for r in found if r.linked}
    other = [r.similarity for r in found if not r.linked]
    assert len(linked) == 2 and min(linked.values()) > 0.9 > 0.5 > max(other)


def test_drift_without_later_reports_has_no_rows(spark, tmp_path):
    folder = _tables(spark, tmp_path, [("a.txt", 2018, "solar solar wind wind")])
    assert discovery.lda_topic_drift(spark, folder, k=2).collect() == []
