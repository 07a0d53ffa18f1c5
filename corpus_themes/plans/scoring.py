"""Ontology scoring of the report corpus.

Flow: corpus -> normalise -> merge phrases -> tokens -> term frequencies ->
term counts -> vocabulary -> IDF -> TF-IDF -> ontology matches -> document
scores -> corpus totals -> ranks.  ``TopicScoring`` builds each stage once and
shares it between the jobs of this module.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_themes.functions import text as T
from corpus_themes.functions.phrases import found_phrases
from corpus_themes.operators import scoring as S
from corpus_themes.operators import weighting as W
from corpus_themes.session import table_state
from corpus_themes.sources.corpus import read_text_corpus
from corpus_themes.sources.ontology import (
    all_phrases, normalize_ontology_terms, phrase_list, stop_word_list,
)
from corpus_themes.sources.tables import read_table, table_path


@dataclass
class TopicScoring:
    """All stages of ontology scoring over one corpus.

    ``corpus`` needs ``doc_id`` and ``text``; ``pairs`` is the ontology as
    ``(topic, term, phrase)``.  With ``merge_phrases`` off, multi-word terms
    match only where the text already joins them with '_'.
    """

    corpus: DataFrame
    pairs: DataFrame
    stop_words: list[str]
    merge_phrases: bool = True
    max_vocabulary: int = W.DEFAULT_MAX_VOCABULARY
    min_length: int = 3

    @cached_property
    def phrases(self) -> list[tuple[str, str]]:
        return phrase_list(self.pairs) if self.merge_phrases else []

    @cached_property
    def normalized(self) -> DataFrame:
        return self.corpus.select("doc_id", T.normalize_text("text").alias("text"))

    @cached_property
    def merged(self) -> DataFrame:
        """Normalised text with multi-word phrases joined by '_'."""
        return self.corpus.select(
            "doc_id", T.merge_phrases(T.normalize_text("text"), self.phrases).alias("text"))

    @cached_property
    def tokens(self) -> DataFrame:
        """The scored tokens of each document, in order with repeats."""
        return self.merged.select(
            "doc_id", T.tokens_from_normalized("text", self.stop_words, self.min_length)
            .alias("tokens"))

    @cached_property
    def tf(self) -> DataFrame:
        # Reused by the counts, the weights and several reports: keep it.
        return W.term_frequencies(self.tokens).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def counts(self) -> DataFrame:
        return W.term_counts(self.tf)

    @cached_property
    def n_docs(self) -> Column:
        """Number of corpus documents, empty ones included (a scalar subquery)."""
        return self.corpus.select(F.count("*")).scalar()

    @cached_property
    def vocabulary(self) -> DataFrame:
        return W.top_vocabulary(self.counts, self.max_vocabulary)

    @cached_property
    def idf(self) -> DataFrame:
        in_vocabulary = W.vocabulary_filter(self.counts, self.max_vocabulary)
        return W.inverse_document_frequency(self.counts, in_vocabulary, self.n_docs)

    @cached_property
    def weights(self) -> DataFrame:
        return W.tfidf(self.tf, self.idf, self.max_vocabulary)

    @cached_property
    def doc_weights(self) -> DataFrame:
        return W.document_weights(self.corpus, self.weights)

    @cached_property
    def matches(self) -> DataFrame:
        return S.match_ontology(self.weights, self.pairs)

    @cached_property
    def scores(self) -> DataFrame:
        return S.document_topic_weights(self.matches)

    @cached_property
    def totals(self) -> DataFrame:
        return S.group_topic_weights(self.scores)

    @cached_property
    def ranking(self) -> DataFrame:
        return S.rank_group_topics(self.totals).select("topic", "weight", "rank")

    @cached_property
    def analysis(self) -> DataFrame:
        return S.analyze_documents(self.doc_weights, self.matches)


_SCORINGS: dict = {}


_CACHED_STATES: dict = {}


def _fresh(rows: DataFrame, tables_dir: str, name: str) -> DataFrame:
    """Cache ``rows``, after dropping a cached copy made before their table changed."""
    spark = rows.sparkSession
    key, state = (spark.sparkContext.applicationId, tables_dir, name), table_state(spark, table_path(tables_dir, name))
    if _CACHED_STATES.get(key) != state:
        rows.unpersist()
        _CACHED_STATES[key] = state
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def load_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_text_corpus(read_table(spark, tables_dir, "report_texts"), persist=False)
    return _fresh(rows, tables_dir, "report_texts")


def load_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = normalize_ontology_terms(read_table(spark, tables_dir, "ontology_terms"), cache=False)
    return _fresh(rows, tables_dir, "ontology_terms")


def load_stop_words(spark: SparkSession, tables_dir: str, list_name: str = "english") -> list[str]:
    return stop_word_list(read_table(spark, tables_dir, "stop_words"), list_name)


def tables_state(spark: SparkSession, tables_dir: str) -> tuple:
    """What tells whether the tables behind the scoring have changed."""
    return tuple(table_state(spark, table_path(tables_dir, name))
                 for name in ("report_texts", "ontology_terms", "stop_words"))


def scoring_for(spark: SparkSession, tables_dir: str, merge_phrases: bool = True,
                stop_list: str = "english") -> TopicScoring:
    """The shared scoring stages of a tables folder, built anew when its tables change."""
    folder = (spark.sparkContext.applicationId, tables_dir)
    state = tables_state(spark, tables_dir)
    for old in [k for k in _SCORINGS if k[0] == folder and k[1] != state]:
        stages = _SCORINGS.pop(old)
        for value in vars(stages).values():
            if isinstance(value, DataFrame):
                value.unpersist()
    key = (folder, state, merge_phrases, stop_list)
    if key not in _SCORINGS:
        _SCORINGS[key] = TopicScoring(
            corpus=load_corpus(spark, tables_dir),
            pairs=load_pairs(spark, tables_dir),
            stop_words=load_stop_words(spark, tables_dir, stop_list),
            merge_phrases=merge_phrases,
        )
    return _SCORINGS[key]


def plain_tokens(spark: SparkSession, tables_dir: str) -> TopicScoring:
    """Stages over the plain tokens (no phrase merging): the discovery path."""
    return scoring_for(spark, tables_dir, merge_phrases=False)


# ---------------------------------------------------------------- jobs


def read_text_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: one current version of each ``.txt`` report file."""
    return load_corpus(spark, tables_dir)


def normalize_ontology_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(topic, term, phrase)`` pairs of the curated ontology."""
    return load_pairs(spark, tables_dir)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text, trimmed of outer white space and lower-cased."""
    return plain_tokens(spark, tables_dir).normalized


def merge_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised text with the ontology's multi-word phrases joined by '_'."""
    return scoring_for(spark, tables_dir).merged


def strip_repeated_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised text without runs of repeated '_', '-' and '&'."""
    norm = plain_tokens(spark, tables_dir).normalized
    return norm.select("doc_id", T.strip_repeated_chars("text").alias("text"))


def split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pieces of each document, split at white space, ';', ',' and '#'."""
    norm = plain_tokens(spark, tables_dir).normalized
    return norm.select("doc_id", T.split_pieces(T.strip_repeated_chars("text")).alias("pieces"))


def filter_word_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-shaped pieces only, in order with repeats."""
    pieces = split_tokens(spark, tables_dir)
    return pieces.select("doc_id", T.keep_word_shaped("pieces").alias("tokens"))


def remove_stopwords(spark: SparkSession, tables_dir: str, list_name: str = "english") -> DataFrame:
    """Word-shaped tokens without the words of a named stop list."""
    words = load_stop_words(spark, tables_dir, list_name)
    shaped = filter_word_shape(spark, tables_dir)
    return shaped.select("doc_id", T.drop_stopwords("tokens", words).alias("tokens"))


def filter_min_length(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Stop-word-free tokens of at least ``n`` characters."""
    kept = remove_stopwords(spark, tables_dir)
    return kept.select("doc_id", T.keep_min_length("tokens", n).alias("tokens"))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered lower-case word tokens of each document (no phrase merging)."""
    return plain_tokens(spark, tables_dir).tokens


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each term in each document (plain tokens)."""
    return plain_tokens(spark, tables_dir).tf


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus count and document frequency of every term (plain tokens)."""
    return plain_tokens(spark, tables_dir).counts


def top_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring vocabulary: most frequent scored terms up to the cap."""
    return scoring_for(spark, tables_dir).vocabulary


def inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed IDF of every scored vocabulary term."""
    return scoring_for(spark, tables_dir).idf


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of every scored term in every document."""
    return scoring_for(spark, tables_dir).weights


def document_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total TF-IDF weight of each document."""
    return scoring_for(spark, tables_dir).doc_weights


def match_ontology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ontology topics attached to each positively weighted document term."""
    return scoring_for(spark, tables_dir).matches


def document_topic_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of each document for each matched topic."""
    return scoring_for(spark, tables_dir).scores


def group_topic_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's scores summed over the whole corpus."""
    return scoring_for(spark, tables_dir).totals


def rank_group_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus topic totals ranked heaviest first."""
    return scoring_for(spark, tables_dir).ranking


def rank_document_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched topics ranked within each document."""
    return S.rank_document_topics(scoring_for(spark, tables_dir).scores)


def rank_topic_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched terms ranked within each document and topic."""
    return S.rank_topic_terms(scoring_for(spark, tables_dir).matches)


def document_topic_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted terms behind each document's topic score."""
    return S.document_topic_terms(scoring_for(spark, tables_dir).matches)


def analyze_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested analysis record per document."""
    return scoring_for(spark, tables_dir).analysis


def shipped_topic_totals_without_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus topic ranking with phrases never merged (multi-word terms rarely match)."""
    return plain_tokens(spark, tables_dir).ranking


def phrase_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ontology entries occur in which documents, as plain substrings.

    Each document is searched where it lies; only the phrases found are joined with their topics.
    """
    pairs = load_pairs(spark, tables_dir).select("topic", "phrase").distinct()
    norm = plain_tokens(spark, tables_dir).normalized
    found = norm.select("doc_id", F.explode_outer(found_phrases(F.col("text"), all_phrases(pairs))).alias("phrase"))
    return (found.where(F.col("phrase").isNotNull()).join(S.bounded_broadcast(pairs, S.BROADCAST_ONTOLOGY_LIMIT), "phrase")
            .select("doc_id", "topic", "phrase"))
