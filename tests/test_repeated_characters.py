import random
import re

from pyspark.sql import functions as F

from corpus_themes.functions import text as T


def test_runs_and_words_are_those_of_the_plain_rules(spark):
    rng = random.Random(1)
    # Made-up texts of odd characters, some with the mark that stands for runs.
    texts = ["".join(rng.choices("ab1_-& ,;\n\x01Z\xe9\xa0", k=rng.randint(0, 30))) for _ in range(3_000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", T.strip_repeated_chars("text").alias("stripped"), T.word_pieces("text").alias("words"))
    for row in rows.collect():
        assert row.stripped == re.sub("&{2,}", "", re.sub("-{2,}", "", re.sub("_{2,}", "", row.text)))
        assert row.words == [w for w in re.split("[ \t\n\x0b\f\r;,#]", row.text) if re.fullmatch("[a-zA-Z][a-zA-Z0-9_&-]+[a-zA-Z]", w)]


def test_replacements_see_earlier_ones(spark):
    texts = spark.createDataFrame([("net zero plan",), ("zero",), (None,)], "text string")
    found = texts.select(T.replace_each(F.col("text"), [("net zero", "net_zero"), ("net_zero plan", "plan")]).alias("t"))
    assert [r.t for r in found.collect()] == ["plan", "zero", None]
