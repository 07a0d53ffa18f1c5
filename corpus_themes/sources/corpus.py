"""Corpus loaders: current text files and fetched HTML pages."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CORPUS_COLUMNS = ("doc_id", "issuer_id", "report_year", "kind", "lang", "text", "loaded_at")
PAGE_COLUMNS = ("page_id", "issuer_id", "file_path", "html", "fetched_at")


def current_version_window() -> Window:
    """Order of versions of one file: newest load first, then greatest text."""
    return Window.partitionBy("doc_id").orderBy(
        F.col("loaded_at").desc(), F.col("text").desc_nulls_last())


def read_text_corpus(report_texts: DataFrame, suffix: str = ".txt",
                     persist: bool = True) -> DataFrame:
    """One current version of each text file: the corpus.

    Keeps rows whose ``doc_id`` ends with ``suffix`` (case-sensitive), then per
    ``doc_id`` the row with the latest ``loaded_at`` (ties: greatest text,
    null lowest).  Null text becomes ''.  Text is kept byte for byte.

    The shuffle is a hash partitioning on ``doc_id``; the top-1 window is
    applied partially before the exchange, so repeated loads of a file are
    collapsed map-side.  The result stays partitioned by ``doc_id``, which the
    per-document aggregations downstream reuse without another shuffle.
    """
    ranked = (
        report_texts.select(*CORPUS_COLUMNS)
        .where(F.col("doc_id").endswith(suffix))
        .withColumn("_version", F.row_number().over(current_version_window()))
        .where(F.col("_version") == 1)
        .drop("_version")
        .withColumn("text", F.coalesce(F.col("text"), F.lit("")))
    )
    return ranked.persist(StorageLevel.MEMORY_AND_DISK) if persist else ranked


def read_html_pages(report_pages: DataFrame) -> DataFrame:
    """One row per distinct ``page_id``; null html becomes ''.

    Repeated deliveries of a page are whole-row copies, so the first row per
    key is kept; the deduplication is a partial-then-final aggregation on
    ``page_id`` that drops copies before the shuffle.
    """
    return (
        report_pages.select(*PAGE_COLUMNS)
        .dropDuplicates(["page_id"])
        .withColumn("html", F.coalesce(F.col("html"), F.lit("")))
    )


def base_name(path_col: str = "file_path") -> F.Column:
    """Part of a path after its last '/'."""
    return F.regexp_extract(F.col(path_col), "([^/]*)$", 1)
