"""Term statistics and TF-IDF weights as long tables.

Notation: ``tf`` is a term's count in one document, ``cf`` its count in the
corpus, ``df`` the number of documents holding it and ``N`` the number of
documents.  ``idf = ln((N + 1) / (df + 1))`` and ``weight = tf * idf``: raw
counts, natural log, no length normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_themes.operators.indexing import dense_index

# Vocabulary cap of the scoring path (the usual count-vectoriser default).
DEFAULT_MAX_VOCABULARY = 262_144

# Largest vocabulary that is broadcast to the joins; the cap bounds its size.
BROADCAST_VOCABULARY_LIMIT = 2_000_000


def explode_tokens(tokens: DataFrame, tokens_col: str = "tokens", *keep: str) -> DataFrame:
    """One row per token occurrence: ``(*keep, term)``.

    ``explode_outer`` plus a null filter is used on purpose: a plain
    ``explode`` makes the optimizer add a ``size(tokens) > 0`` filter below
    the projection, which would run the whole tokeniser twice per document.
    """
    return (tokens.select(*keep, F.explode_outer(tokens_col).alias("term"))
            .where(F.col("term").isNotNull()))


def term_frequencies(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``(doc_id, term, tf)`` for every distinct token of every document.

    Each document sits in one row, so the map-side partial aggregation already
    yields one row per (document, term) before anything is shuffled.
    """
    return (
        explode_tokens(tokens, tokens_col, "doc_id")
        .groupBy("doc_id", "term")
        .agg(F.count("*").alias("tf"))
    )


def term_counts(tf: DataFrame) -> DataFrame:
    """``(term, cf, df)``: corpus count and document frequency of each term.

    Frequent words appear in nearly every document; the partial aggregation
    sends one row per term and map task, so such hot keys cost no skew.
    """
    return tf.groupBy("term").agg(F.sum("tf").alias("cf"), F.count("*").alias("df"))


def _number_terms(counts: DataFrame) -> DataFrame:
    return dense_index(counts.select("term", "cf"),
                       [F.col("cf").desc(), F.col("term").asc()], "term_id")


def top_vocabulary(counts: DataFrame, max_size: int = DEFAULT_MAX_VOCABULARY) -> DataFrame:
    """The ``max_size`` most frequent terms by ``cf`` (ties by term), ids from 0."""
    numbered = _number_terms(counts)
    return (numbered.where(F.col("term_id") < max_size)
            .select("term", "cf", F.col("term_id").cast("int").alias("term_id")))


def vocabulary_filter(counts: DataFrame, max_size: int = DEFAULT_MAX_VOCABULARY) -> DataFrame | None:
    """The capped vocabulary's terms, or ``None`` when the cap cannot bind.

    Counting the distinct terms is one cheap aggregate; only a corpus with
    more terms than ``max_size`` pays for the global frequency ranking.
    """
    if counts.count() <= max_size:
        return None
    return top_vocabulary(counts, max_size).select("term")


def capped_group_vocabulary(counts: DataFrame, group: str, max_size: int) -> DataFrame:
    """The rows of each group's ``max_size`` most frequent terms by ``cf`` (ties by term).

    Terms are first counted by frequency and first letters.  The counts tell where the cap
    falls, and only terms that share both with the last one kept are ranked among themselves, so no
    task sorts the vocabulary of a whole group.
    """
    rows = counts.withColumn("letters", F.left("term", F.lit(4)))
    cell = [group, "cf", "letters"]
    before = Window.partitionBy(group).orderBy(F.desc("cf"), "letters").rowsBetween(Window.unboundedPreceding, -1)
    cells = (rows.groupBy(*cell).agg(F.count("*").alias("n"))
             .withColumn("room", max_size - F.coalesce(F.sum("n").over(before), F.lit(0)))
             .where("room > 0").select(*[F.col(c).alias(f"cell_{c}") for c in cell], "room"))
    same = [F.col(c).eqNullSafe(F.col(f"cell_{c}")) for c in cell]
    return (rows.join(cells, same).withColumn("place", F.row_number().over(Window.partitionBy(*cell).orderBy("term")))
            .where("place <= room").select(*counts.columns))


def frequent_vocabulary(counts: DataFrame, min_count: int = 2) -> DataFrame:
    """Terms with ``cf >= min_count``, numbered from 0 by ``cf`` desc, term asc."""
    numbered = _number_terms(counts.where(F.col("cf") >= min_count))
    return numbered.select("term", "cf", F.col("term_id").cast("int").alias("term_id"))


def inverse_document_frequency(counts: DataFrame, vocabulary: DataFrame | None,
                               n_docs: Column, min_doc_freq: int = 1) -> DataFrame:
    """``(term, df, idf)`` for each vocabulary term.

    ``n_docs`` is a scalar column (for example a scalar subquery counting the
    corpus), so no table is cross-joined.  Terms below ``min_doc_freq`` get 0.
    """
    n = n_docs.cast("double")
    idf = F.log((n + F.lit(1.0)) / (F.col("df").cast("double") + F.lit(1.0)))
    if vocabulary is not None:
        counts = counts.join(vocabulary.select("term"), "term", "left_semi")
    return (
        counts
        .select("term", "df",
                F.when(F.col("df") >= min_doc_freq, idf).otherwise(F.lit(0.0)).alias("idf"))
    )


def tfidf(tf: DataFrame, idf: DataFrame, max_vocabulary: int = DEFAULT_MAX_VOCABULARY) -> DataFrame:
    """``(doc_id, term, tf, weight)`` for document terms in the vocabulary.

    The IDF table has at most ``max_vocabulary`` rows, so it is broadcast when
    that bound is small enough; the large ``tf`` side keeps its partitioning
    by document and is never shuffled for this join.
    """
    side = idf.select("term", "idf")
    if max_vocabulary <= BROADCAST_VOCABULARY_LIMIT:
        side = F.broadcast(side)
    return (tf.join(side, "term")
            .select("doc_id", "term", "tf", (F.col("tf") * F.col("idf")).alias("weight")))


def document_weights(corpus: DataFrame, weights: DataFrame) -> DataFrame:
    """``(doc_id, total_weight)`` for every corpus document; 0.0 without terms."""
    totals = weights.groupBy("doc_id").agg(F.sum("weight").alias("total_weight"))
    return (corpus.select("doc_id").join(totals, "doc_id", "left")
            .select("doc_id", F.coalesce("total_weight", F.lit(0.0)).alias("total_weight")))
