"""Ontology matching and topic scores.

``score(d, k)`` is the sum of the positive weights of document ``d``'s terms
that topic ``k`` lists.  A term in two topics counts fully in both, a term
listed twice in one topic counts once, and a term found in every document
weighs zero and matches nothing.  Topics without a match are absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_themes.operators.ranking import rank_by_weight

# Largest ontology (topic, term) table joined by broadcast.
BROADCAST_ONTOLOGY_LIMIT = 1_000_000


def topic_term_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct ``(topic, term)`` pairs of an ontology."""
    return pairs.select("topic", "term").distinct()


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Larger tables are left to the planner (sort-merge or adaptive joins).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def match_ontology(weights: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(doc_id, topic, term, weight)`` for positive weights of ontology terms."""
    side = bounded_broadcast(topic_term_pairs(pairs), BROADCAST_ONTOLOGY_LIMIT)
    return (weights.where(F.col("weight") > 0).join(side, "term")
            .select("doc_id", "topic", "term", "weight"))


def document_topic_weights(matches: DataFrame) -> DataFrame:
    """``(doc_id, topic, weight)``: score of each document for each matched topic."""
    return matches.groupBy("doc_id", "topic").agg(F.sum("weight").alias("weight"))


def group_topic_weights(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum document scores per topic (and per ``by`` group)."""
    return scores.groupBy(*by, "topic").agg(F.sum("weight").alias("weight"))


def rank_document_topics(scores: DataFrame) -> DataFrame:
    return rank_by_weight(scores, ["doc_id"], tie_col="topic")


def rank_topic_terms(matches: DataFrame) -> DataFrame:
    return rank_by_weight(matches, ["doc_id", "topic"], tie_col="term")


def rank_group_topics(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank topic totals heaviest first; one row per topic (and group)."""
    return rank_by_weight(totals, list(by), tie_col="topic")


def ordered_term_list(weight_col: str = "weight", term_col: str = "term") -> F.Column:
    """Aggregate of ``(term, weight)`` structs, heaviest first, ties by term."""
    keyed = F.collect_list(F.struct(
        (-F.round(F.col(weight_col), 6)).alias("k"),
        F.col(term_col).alias("term"),
        F.col(weight_col).alias("weight")))
    return F.transform(F.sort_array(keyed),
                       lambda x: F.struct(x["term"].alias("term"), x["weight"].alias("weight")))


def document_topic_terms(matches: DataFrame) -> DataFrame:
    """``(doc_id, topic, terms)``: the weighted terms behind each score.

    A group holds at most the terms of one topic, so the list is bounded by
    the ontology, not by the data.
    """
    return matches.groupBy("doc_id", "topic").agg(ordered_term_list().alias("terms"))


def analyze_documents(doc_weights: DataFrame, matches: DataFrame) -> DataFrame:
    """One nested analysis record per document.

    ``topic_weights`` maps each matched topic to its score and ``topic_terms``
    maps it to the ordered ``(term, weight)`` list; unmatched documents get
    empty maps.
    """
    per_topic = matches.groupBy("doc_id", "topic").agg(
        F.sum("weight").alias("weight"), ordered_term_list().alias("terms"))
    per_doc = per_topic.groupBy("doc_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("topic", "weight"))))
        .alias("topic_weights"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("topic", "terms"))))
        .alias("topic_terms"))
    empty_weights = F.create_map().cast("map<string,double>")
    empty_terms = F.create_map().cast("map<string,array<struct<term:string,weight:double>>>")
    return (
        doc_weights.join(per_doc, "doc_id", "left")
        .select("doc_id", "total_weight",
                F.coalesce("topic_weights", empty_weights).alias("topic_weights"),
                F.coalesce("topic_terms", empty_terms).alias("topic_terms"))
    )
