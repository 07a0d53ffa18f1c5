"""Long phrase lists are searched through an index, with the results of trying each phrase."""

import random
import time

from pyspark.sql import functions as F

from corpus_themes.functions import phrases as P
from corpus_themes.functions import text as T
from corpus_themes.plans import scoring
from tests.helpers import canon_rows, data_dir


def _made_up(seed: int):
    """Texts and overlapping phrases over few letters, some joined by '_' already."""
    rng = random.Random(seed)
    words = ["a", "ab", "ba", "b", "aba", "é"]
    texts = [None, "", *("".join(rng.choice(words) + rng.choice("  _") for _ in range(40)) for _ in range(60))]
    found = {"".join(rng.choice(words) + rng.choice("  _") for _ in range(3)).strip(" _") for _ in range(150)}
    ordered = sorted((p for p in found if " " in p), key=lambda p: (-len(p), p.encode()))
    return texts, [(p, p.replace(" ", "_")) for p in ordered]


def test_index_merges_like_one_phrase_at_a_time(spark):
    for seed in range(3):
        texts, phrases = _made_up(seed)
        docs = spark.createDataFrame([(t,) for t in texts], "text string")
        both = docs.select(T.merge_phrases("text", phrases).alias("tried"),
                           P.join_indexed(F.col("text"), phrases).alias("indexed")).collect()
        assert any(r.tried != t for r, t in zip(both, texts))
        assert [r.tried for r in both] == [r.indexed for r in both]


def test_phrase_hits_are_the_same_with_an_index(spark, monkeypatch):
    tables = data_dir("odd")
    tried = scoring.phrase_hits(spark, tables).collect()
    monkeypatch.setattr(P, "INDEXED_FROM", 0)
    assert tried and canon_rows(scoring.phrase_hits(spark, tables).collect()) == canon_rows(tried)


def test_time_hardly_depends_on_the_phrase_list(spark):
    docs = scoring.plain_tokens(spark, data_dir("sf0.01")).normalized

    def seconds(n: int) -> float:
        phrases = [(f"made up {i}", f"made_up_{i}") for i in range(n)]
        start = time.time()
        docs.select(T.merge_phrases("text", phrases).alias("t")).agg(F.sum(F.length("t"))).collect()
        return time.time() - start

    seconds(2_000)
    few, many = seconds(2_000), seconds(150_000)
    assert many < 10 * few + 10, (few, many)  # 75 times as many phrases
