"""Approximate corpus statistics with bounded summaries.

For corpora where exact distinct counts or full frequency tables are too
costly: HyperLogLog for the vocabulary size, a frequent-items sketch for the
most frequent terms and a count-min sketch for document frequencies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_themes.operators import sketches as K
from corpus_themes.operators.weighting import explode_tokens
from corpus_themes.plans.scoring import plain_tokens, scoring_for


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct scored terms (HyperLogLog++, ~1% error)."""
    tokens = scoring_for(spark, tables_dir).tokens
    return explode_tokens(tokens).agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("n_terms"))


def approx_top_terms(spark: SparkSession, tables_dir: str, n: int = 100, tracked: int = 50_000) -> DataFrame:
    """Up to ``n`` terms above 1% of all tokens, with nearly exact counts.

    A frequent-items sketch that tracks ``tracked`` terms miscounts each by less than 1 / 30,000 of
    all tokens.  Terms that may lie above the 1% line are listed.
    """
    terms = explode_tokens(plain_tokens(spark, tables_dir).tokens)
    summary = terms.agg(F.count("*").alias("total"), F.call_function("approx_top_k", "term", F.lit(n), F.lit(tracked)).alias("top"))
    return summary.select("total", F.inline("top").alias("term", "cf_estimate")).where(
        F.col("cf_estimate") >= F.col("total") * (1 / 100 - 1 / 30_000)).select("term", "cf_estimate")


def approx_document_frequency(spark: SparkSession, tables_dir: str, rel_error: float = 0.001,
                              failure: float = 0.01) -> DataFrame:
    """Document frequency of every term from a count-min sketch.

    The sketch counts (document, term) pairs; its width is chosen so that
    the expected overestimate is below ``rel_error * N``, and its depth
    ``ceil(ln(1 / failure))`` bounds the chance of exceeding it.
    """
    base = plain_tokens(spark, tables_dir)
    pairs = base.tf.select("term")
    n_docs, n_pairs = spark.range(1).select(
        base.n_docs, pairs.select(F.count("*")).scalar()).first()
    width = K.count_min_width(n_pairs, max(rel_error * n_docs, 1e-9))
    depth = max(1, math.ceil(math.log(1.0 / failure)))
    estimates = K.count_min_estimates(pairs, base.counts.select("term"), width, depth)
    return estimates.select("term", F.col("estimate").cast("long").alias("df_estimate"))
