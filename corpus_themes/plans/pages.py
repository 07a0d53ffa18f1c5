"""HTML pages to text: extraction, text corpus export and topic ranking.

Pages are parsed once per row by an Arrow-batched UDF; the visibility rules,
cleaning and joining are Spark expressions on the node arrays, so no page is
exploded into a shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_themes.functions import html as H
from corpus_themes.plans.scoring import TopicScoring, load_pairs, load_stop_words
from corpus_themes.session import run_path
from corpus_themes.sources.corpus import base_name, read_html_pages
from corpus_themes.sources.sinks import write_lines, write_table
from corpus_themes.sources.tables import read_table


def load_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pages; the deduplication shuffle also spreads them before the parse."""
    return read_html_pages(read_table(spark, tables_dir, "report_pages"))


def page_nodes(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "issuer_id", "file_path", H.text_nodes("html").alias("nodes"))


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, doc_name, text)`` for every distinct page."""
    nodes = page_nodes(pages)
    return nodes.select(
        "page_id",
        F.concat(base_name("file_path"), F.lit(".txt")).alias("doc_name"),
        H.joined_text(H.cleaned_nodes("nodes")).alias("text"))


# ---------------------------------------------------------------- jobs


def read_html_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw pages, one row per distinct page id."""
    return load_pages(spark, tables_dir)


def visible_text_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's visible text nodes in document order, with their parent tag."""
    nodes = page_nodes(load_pages(spark, tables_dir))
    return nodes.select("page_id", F.posexplode(H.visible_nodes("nodes")).alias("pos", "node")) \
        .select("page_id", "pos", F.col("node.parent").alias("parent"), F.col("node.text").alias("text"))


def clean_text_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's cleaned visible text nodes that hold a letter, in order."""
    nodes = page_nodes(load_pages(spark, tables_dir))
    return nodes.select("page_id", F.posexplode(H.cleaned_nodes("nodes")).alias("pos", "text"))


def html_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible, cleaned text of each page."""
    return page_texts(load_pages(spark, tables_dir))


def html_pages_to_text_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every page's text as a corpus table keyed by page id.

    Also writes the list of doc_names used by more than one page.  Reruns
    overwrite the stored corpus, so nothing is duplicated.
    """
    texts = page_texts(load_pages(spark, tables_dir))
    stored = write_table(texts, run_path(spark, "page_corpus"))
    clashes = stored.groupBy("doc_name").agg(F.count("*").alias("n_pages")).where("n_pages > 1")
    write_table(clashes, run_path(spark, "page_corpus_name_clashes"))
    return stored


def validate_report_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that yield no text or whose output name collides with another page."""
    pages = load_pages(spark, tables_dir)
    texts = page_texts(pages).join(pages.select("page_id", "html"), "page_id")
    no_html = texts.where(F.col("html") == "").select("page_id", F.lit("no_html").alias("problem"))
    no_text = texts.where((F.col("html") != "") & (F.col("text") == "")).select(
        "page_id", F.lit("no_text").alias("problem"))
    names = texts.groupBy("doc_name").agg(F.count("*").alias("n")).where("n > 1")
    clash = texts.join(names, "doc_name", "left_semi").select(
        "page_id", F.lit("name_clash").alias("problem"))
    flagged = no_html.unionByName(no_text).unionByName(clash)
    return write_table(flagged, run_path(spark, "flagged_pages"))


def html_to_topic_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank ontology topics over the texts of all pages, end to end from HTML."""
    texts = write_table(page_texts(load_pages(spark, tables_dir)),
                        run_path(spark, "html_ranking", "page_corpus"))
    corpus = texts.select(F.col("page_id").cast("string").alias("doc_id"), "text") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    sc = TopicScoring(corpus=corpus, pairs=load_pairs(spark, tables_dir),
                      stop_words=load_stop_words(spark, tables_dir))
    write_table(sc.analysis, run_path(spark, "html_ranking", "analysis"))
    ranking = write_table(sc.ranking, run_path(spark, "html_ranking", "ranking"))
    from corpus_themes.plans.reports import report_group_lines

    write_lines(report_group_lines(ranking), run_path(spark, "html_ranking", "report"))
    return ranking
