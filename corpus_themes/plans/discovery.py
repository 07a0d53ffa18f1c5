"""Topic discovery: LDA over the plain tokens of the corpus.

Flow: tokens (no phrase merging) -> term frequencies -> corpus counts ->
vocabulary of terms seen more than once, numbered by frequency -> sparse
count vectors -> LDA (EM, k = 13, 50 iterations) -> top terms per topic ->
text report.  One fitted model per session and seed is shared by the jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_themes.functions.numbers import format_g12
from corpus_themes.operators import modeling as M
from corpus_themes.operators import weighting as W
from corpus_themes.operators.indexing import dense_index
from corpus_themes.operators.matching import match_topics
from corpus_themes.operators.scoring import BROADCAST_ONTOLOGY_LIMIT, bounded_broadcast, topic_term_pairs
from corpus_themes.operators.topic_em import TopicModel
from corpus_themes.plans.scoring import TopicScoring, plain_tokens, scoring_for
from corpus_themes.session import run_path
from corpus_themes.sources.sinks import write_lines, write_table


class Discovery:
    """Vocabulary, vectors and fitted models of one corpus."""

    def __init__(self, tokens: TopicScoring):
        self.base = tokens
        self._models: dict = {}

    @cached_property
    def vocabulary(self) -> DataFrame:
        return W.frequent_vocabulary(self.base.counts).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def vocab_size(self):
        return self.vocabulary.select(F.count("*")).scalar()

    @cached_property
    def encoded(self) -> DataFrame:
        return M.encode_terms(self.base.tf, self.vocabulary)

    @cached_property
    def vectors(self) -> DataFrame:
        return M.count_vectors(self.base.corpus, self.encoded, self.vocab_size)

    @cached_property
    def features(self) -> DataFrame:
        # LDA passes over its input once per iteration: keep it materialised.
        return M.with_features(self.vectors).persist(StorageLevel.MEMORY_AND_DISK)

    def model(self, seed: int = 42, optimizer: str = "em", k: int = M.DEFAULT_TOPICS,
              max_iter: int = M.DEFAULT_ITERATIONS):
        key = (seed, optimizer, k, max_iter)
        if key not in self._models:
            self._models[key] = M.fit_lda(self.features, k=k, max_iter=max_iter, seed=seed,
                                          optimizer=optimizer)
        return self._models[key]

    def topics(self, seed: int = 42, optimizer: str = "em", n: int = 100, k: int = M.DEFAULT_TOPICS) -> DataFrame:
        return M.describe_topics(self.model(seed, optimizer, k), self.vocabulary, n)

    def release(self) -> None:
        """Drop the cached stages; a later use builds them again."""
        for value in vars(self).values():
            if isinstance(value, DataFrame):
                value.unpersist()


_DISCOVERIES: dict = {}


def discovery_for(spark: SparkSession, tables_dir: str) -> Discovery:
    """The shared discovery stages of a tables folder, built anew when its tables change."""
    key, tokens = (spark.sparkContext.applicationId, tables_dir), plain_tokens(spark, tables_dir)
    old = _DISCOVERIES.get(key)
    if old is None or old.base is not tokens:
        if old:
            old.release()
        _DISCOVERIES[key] = Discovery(tokens)
    return _DISCOVERIES[key]


def lda_report_lines(topics: DataFrame, n_docs, n_terms, k: int = M.DEFAULT_TOPICS) -> DataFrame:
    """Report lines: per topic a header and its term lines, then a count footer."""
    headers = topics.select("topic").distinct().select(
        "topic", F.lit(0).alias("rank"),
        F.concat(F.lit("Topic #"), F.col("topic").cast("string")).alias("line"))
    terms = topics.select("topic", "rank",
                          F.concat_ws("\t", "term", format_g12("weight")).alias("line"))
    footer = topics.sparkSession.range(1).select(
        F.lit(k + 1).alias("topic"), F.lit(0).alias("rank"),
        F.format_string("%d topics distributed over %d documents and %d unique words",
                        F.lit(k), n_docs, n_terms).alias("line"))
    keyed = headers.unionByName(terms).unionByName(footer)
    return dense_index(keyed, [F.col("topic").asc(), F.col("rank").asc()], "seq",
                       start=1).select("seq", "line")


# ---------------------------------------------------------------- jobs


def frequent_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms seen more than once in the corpus, numbered from 0 by frequency."""
    return discovery_for(spark, tables_dir).vocabulary


def encode_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document terms as vocabulary ids with their counts."""
    return discovery_for(spark, tables_dir).encoded


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents (empty ones included), vocabulary terms and tokens of the corpus."""
    d = discovery_for(spark, tables_dir)
    n_tokens = d.base.tf.select(F.coalesce(F.sum("tf"), F.lit(0)).cast("long")).scalar()
    return spark.range(1).select(
        d.base.n_docs.alias("n_docs"), d.vocab_size.alias("n_terms"), n_tokens.alias("n_tokens"))


def index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense document indices 0 .. N-1, assigned in doc_id order."""
    corpus = plain_tokens(spark, tables_dir).corpus.select("doc_id")
    return dense_index(corpus, [F.col("doc_id").asc()], "doc_index")


def count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse term-count vector of each document over the discovery vocabulary."""
    return discovery_for(spark, tables_dir).vectors


def fit_lda(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Fit the 13-topic EM model and summarise it in one row."""
    d = discovery_for(spark, tables_dir)
    model = d.model(seed)
    if isinstance(model, TopicModel):
        fitted = model.log_likelihood, model.log_prior
    else:
        fitted = float(model.trainingLogLikelihood()), float(model.logPrior())
    return spark.createDataFrame(
        [(M.DEFAULT_TOPICS, model.vocabSize(), "em", M.DEFAULT_ITERATIONS, *fitted)],
        "k int, vocab_size int, optimizer string, max_iter int, log_likelihood double, log_prior double")


def describe_lda_topics(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The 100 most probable terms of each fitted topic."""
    return discovery_for(spark, tables_dir).topics(seed)


def report_lda(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Topic-discovery report lines with the count footer; written as text."""
    d = discovery_for(spark, tables_dir)
    lines = lda_report_lines(d.topics(seed), d.base.n_docs, d.vocab_size)
    stored = write_table(lines, run_path(spark, "report_lda", "table"))
    write_lines(stored, run_path(spark, "report_lda", "text"))
    return stored


def lda_topic_discovery(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Discover 13 topics, write the report and return the topic terms."""
    d = discovery_for(spark, tables_dir)
    topics = write_table(d.topics(seed), run_path(spark, "lda_topics"))
    write_lines(lda_report_lines(topics, d.base.n_docs, d.vocab_size),
                run_path(spark, "lda_topic_report"))
    return topics


def lda_document_topic_mixture(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Topic proportions of every document under the fitted model."""
    d = discovery_for(spark, tables_dir)
    return M.topic_mixture(d.model(seed), d.features, M.DEFAULT_TOPICS)


def lda_online_fit(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Top terms of 13 topics fitted by online variational inference."""
    return discovery_for(spark, tables_dir).topics(seed, optimizer="online")


def lda_ontology_alignment(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Relate each discovered topic to the ontology topics among its top terms."""
    topics = discovery_for(spark, tables_dir).topics(seed)
    pairs = bounded_broadcast(topic_term_pairs(scoring_for(spark, tables_dir).pairs), BROADCAST_ONTOLOGY_LIMIT)
    return (topics.join(pairs.withColumnRenamed("topic", "onto_topic"), "term")
            .groupBy(F.col("topic").alias("lda_topic"), F.col("onto_topic").alias("topic"))
            .agg(F.sum("weight").alias("overlap"), F.count("*").cast("int").alias("n_terms")))


def lda_score_new_reports(spark: SparkSession, tables_dir: str,
                          cutoff: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc),
                          seed: int = 42, k: int = M.DEFAULT_TOPICS) -> DataFrame:
    """Fit on reports loaded before ``cutoff``; infer mixtures of the later ones.

    The vocabulary comes from the training reports only; the fitted model is
    stored for reuse.
    """
    base = plain_tokens(spark, tables_dir)
    loaded = base.corpus.select("doc_id", "loaded_at")
    cut = F.lit(cutoff).cast("timestamp")
    train_docs = loaded.where(F.col("loaded_at") < cut).select("doc_id")
    new_docs = loaded.where(~(F.col("loaded_at") < cut)).select("doc_id")
    train_tf = base.tf.join(train_docs, "doc_id", "left_semi")
    vocab = W.frequent_vocabulary(W.term_counts(train_tf))
    size = vocab.select(F.count("*")).scalar()
    train = M.with_features(M.count_vectors(train_docs, M.encode_terms(train_tf, vocab), size)) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    model = M.fit_lda(train, k=k, seed=seed)
    M.save_model(model, spark, run_path(spark, "lda_model_before_cutoff"))
    new_tf = base.tf.join(new_docs, "doc_id", "left_semi")
    scoring = M.with_features(M.count_vectors(new_docs, M.encode_terms(new_tf, vocab), size))
    return M.topic_mixture(model, scoring, k)


def lda_topic_count_selection(spark: SparkSession, tables_dir: str,
                              ks: tuple[int, ...] = (5, 9, 13, 17), max_iter: int = M.DEFAULT_ITERATIONS,
                              held_out: float = 0.2, seed: int = 42) -> DataFrame:
    """Fit LDA for several ``k`` and compare held-out log perplexity (lower is better).

    Uses the online optimiser: topics fitted by expectation-maximisation give some
    words no probability at all, and their held-out perplexity is not a number.
    """
    d = discovery_for(spark, tables_dir)
    train, test = d.features.randomSplit([1.0 - held_out, held_out], seed=seed)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for k in ks:
        model = M.fit_lda(train, k=k, max_iter=max_iter, seed=seed, optimizer="online")
        rows.append((k, float(model.logPerplexity(test)), float(model.logLikelihood(test))))
    best = min(rows, key=lambda r: r[1])[0]
    return spark.createDataFrame(
        [(k, p, ll, k == best) for k, p, ll in rows],
        "k int, log_perplexity double, log_likelihood double, chosen boolean")


def lda_seed_stability(spark: SparkSession, tables_dir: str, seeds: tuple[int, ...] = (42, 7, 2024),
                       top_n: int = 20, max_iter: int = M.DEFAULT_ITERATIONS) -> DataFrame:
    """How stable each topic's top terms are when LDA is refitted under other seeds.

    Every topic of the first seed's fit gets a partner of its own in each refit, so that the
    top ``top_n`` terms of all partners together overlap most (Jaccard index).
    """
    d = discovery_for(spark, tables_dir)

    def top_terms(seed: int, name: str) -> DataFrame:
        terms = M.describe_topics(d.model(seed, max_iter=max_iter), d.vocabulary, top_n)
        sizes = terms.groupBy("topic").agg(F.count("*").alias(f"n_{name}"))
        return terms.join(sizes, "topic").select(F.col("topic").alias(name), f"n_{name}", "term")

    base, rows = top_terms(seeds[0], "left"), []
    for seed in seeds[1:]:
        overlap = base.join(top_terms(seed, "right"), "term").groupBy("left", "right").agg(
            (F.count("*") / (F.first("n_left") + F.first("n_right") - F.count("*"))).alias("jaccard"))
        rows += [(seed, *pair[:3]) for pair in match_topics(overlap, M.DEFAULT_TOPICS) if pair[3]]
    return spark.createDataFrame(rows, "seed int, topic int, matched_topic int, jaccard double")


def topic_similarity(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cosine ``(left, right, similarity)`` of the term weights of two topic lists, where above 0."""
    def unit(topics: DataFrame, name: str) -> DataFrame:
        length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("topic")))
        return topics.select(F.col("topic").alias(name), "term", (F.col("weight") / length).alias(f"w_{name}"))

    return unit(left, "left").join(unit(right, "right"), "term").groupBy("left", "right").agg(
        F.least(F.sum(F.col("w_left") * F.col("w_right")), F.lit(1.0)).alias("similarity"))


def lda_topic_drift(spark: SparkSession, tables_dir: str, split_year: int = 2020, k: int = M.DEFAULT_TOPICS,
                    seed: int = 42) -> DataFrame:
    """Which topics last: those of reports before ``split_year`` linked one to one with those since.

    Both sets are modelled by themselves, each with its own vocabulary.  Reports without a year are left
    out.  A partner with a low similarity means that a theme faded and another one emerged.  If
    either set has no word that occurs twice, there are no topics to compare and no rows.
    """
    whole = plain_tokens(spark, tables_dir)
    year, lists = F.col("report_year"), []
    for name, chosen in (("earlier", year < split_year), ("later", year >= split_year)):
        part = Discovery(replace(whole, corpus=whole.corpus.where(chosen)))
        if not part.vocabulary.isEmpty():
            lists.append(write_table(part.topics(seed, k=k), run_path(spark, "lda_topic_drift", name)))
        part.release()
        part.base.tf.unpersist()
    rows = match_topics(topic_similarity(*lists), k) if len(lists) == 2 else []
    return spark.createDataFrame(rows, "earlier_topic int, later_topic int, similarity double, linked boolean")
