"""Jobs for analysts: why a report scores, what the ontology lacks, what changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_themes.functions import text as T
from corpus_themes.operators import scoring as S
from corpus_themes.operators import weighting as W
from corpus_themes.operators.ranking import top_per_group, weight_order
from corpus_themes.plans.curation import apply_changes
from corpus_themes.plans.scoring import TopicScoring, load_stop_words, plain_tokens, scoring_for
from corpus_themes.session import run_path
from corpus_themes.sources.ontology import term_topics
from corpus_themes.sources.sinks import write_table
from corpus_themes.sources.tables import read_table

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def report_keywords(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` heaviest terms of each report, in the ontology or not."""
    weights = scoring_for(spark, tables_dir).weights.where(F.col("weight") > 0)
    return top_per_group(weights, ["doc_id"], weight_order("weight", "term"), n).select(
        "doc_id", "rank", "term", "weight")


def topic_term_contexts(spark: SparkSession, tables_dir: str, width: int = 10) -> DataFrame:
    """Every mention of an ontology term with up to ``width`` pieces on either side.

    Mentions are found and cut out inside each report's row, so only they are
    exploded and joined to their topics.
    """
    sc = scoring_for(spark, tables_dir)
    terms = sorted(term_topics(sc.pairs))
    pieces = sc.merged.select("doc_id", F.filter(
        T.split_pieces(T.strip_repeated_chars("text")), lambda p: p != "").alias("pieces"))
    numbered = F.transform("pieces", lambda p, i: F.struct(i.alias("i"), p.alias("term")))
    mentions = F.transform(F.filter(numbered, lambda m: m["term"].isin(terms)), lambda m: F.struct(
        (m["i"] + 1).alias("position"), m["term"].alias("term"),
        F.array_join(F.slice("pieces", F.greatest(m["i"] - width + 1, F.lit(1)), F.least(m["i"], F.lit(width))), " ")
        .alias("before"),
        F.array_join(F.slice("pieces", m["i"] + 2, F.lit(width)), " ").alias("after")))
    found = pieces.select("doc_id", F.explode_outer(mentions).alias("m")).select("doc_id", "m.*")
    stop_words = load_stop_words(spark, tables_dir)
    scored = found.where(_scored_word("term", stop_words))
    topics = S.bounded_broadcast(S.topic_term_pairs(sc.pairs), S.BROADCAST_ONTOLOGY_LIMIT)
    return scored.join(topics, "term").select("doc_id", "position", "topic", "term", "before", "after")


def _scored_word(name: str, stop_words: list[str], min_length: int = 3):
    """Whether a piece is one that the tokeniser keeps."""
    word = F.col(name)
    return word.rlike(T.WORD_SHAPE) & (F.length(word) >= min_length) & ~word.isin(stop_words)


def ontology_phrase_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-word phrases that recur in the reports but are missing from the ontology.

    The words of a phrase are parted by exactly one space, so a text is cut at
    single spaces and the end of each part is paired with the start of the next.
    ``lift`` compares a phrase's count with what its words' counts suggest.
    """
    base = plain_tokens(spark, tables_dir)
    stop_words = load_stop_words(spark, tables_dir)
    inner = "[^\\t\\n\\x0B\\f\\r;,#]*"
    parts = base.normalized.select("doc_id", F.transform(
        F.split(T.strip_repeated_chars("text"), " ", -1), lambda p: F.struct(
            F.regexp_extract(p, f"^({inner})", 1).alias("start"),
            F.regexp_extract(p, f"({inner})\\z", 1).alias("end"))).alias("parts"))
    neighbours = F.zip_with("parts", F.slice("parts", F.lit(2), F.size("parts")), lambda a, b: F.struct(
        a["end"].alias("first"), b["start"].alias("second")))
    phrases = (parts.select("doc_id", F.explode_outer(neighbours).alias("p")).select("doc_id", "p.*")
               .where(_scored_word("first", stop_words) & _scored_word("second", stop_words)))
    counts = (phrases.groupBy("doc_id", "first", "second").agg(F.count("*").alias("n"))
              .groupBy("first", "second").agg(F.sum("n").alias("cf"), F.count("*").alias("df"))
              .where(F.col("cf") > 1).withColumn("phrase", F.concat_ws(" ", "first", "second")))
    known = S.bounded_broadcast(base.pairs.select("phrase").distinct(), S.BROADCAST_ONTOLOGY_LIMIT)
    total = base.counts.select(F.sum("cf")).scalar()
    return (counts.join(known, "phrase", "left_anti")
            .join(base.counts.select(F.col("term").alias("first"), F.col("cf").alias("c1")), "first")
            .join(base.counts.select(F.col("term").alias("second"), F.col("cf").alias("c2")), "second")
            .select("phrase", "cf", "df", (F.col("cf").cast("double") * total
                                           / (F.col("c1").cast("double") * F.col("c2"))).alias("lift")))


def score_new_reports(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Topic scores of reports loaded from ``cutoff`` on, with the term weights of earlier ones.

    The weights are stored first and the new reports scored from the stored
    table, so a report's score does not depend on what is loaded with it.
    """
    sc = scoring_for(spark, tables_dir)
    earlier = F.col("loaded_at") < F.lit(cutoff).cast("timestamp")
    base_docs = sc.corpus.where(earlier).select("doc_id")
    counts = W.term_counts(sc.tf.join(base_docs, "doc_id", "left_semi"))
    idf = write_table(W.inverse_document_frequency(
        counts, W.vocabulary_filter(counts), base_docs.select(F.count("*")).scalar()),
        run_path(spark, "base_term_weights"))
    new_tf = sc.tf.join(sc.corpus.where(~earlier).select("doc_id"), "doc_id", "left_semi")
    return S.document_topic_weights(S.match_ontology(W.tfidf(new_tf, idf), sc.pairs))


def refresh_topic_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic weights and ranks before and after the change feed is applied.

    Writes the refreshed corpus, scores it as a corpus of its own and writes the
    ranking; a topic without a match on one side has nulls there.
    """
    old = scoring_for(spark, tables_dir)
    corpus = write_table(apply_changes(old.corpus, read_table(spark, tables_dir, "report_changes")),
                         run_path(spark, "refreshed_corpus"))
    new = TopicScoring(corpus=corpus, pairs=old.pairs, stop_words=old.stop_words)
    before = old.ranking.select("topic", F.col("weight").alias("old_weight"), F.col("rank").alias("old_rank"))
    refreshed = write_table(before.join(new.ranking, "topic", "full").select(
        "topic", "old_weight", "old_rank", "weight", "rank"), run_path(spark, "refreshed_ranking"))
    new.tf.unpersist()
    return refreshed
