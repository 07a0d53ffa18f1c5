"""Jobs that compare what changes over time: ontology uploads, corrected reports, web pages and reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_themes.functions import text as T
from corpus_themes.operators.scoring import BROADCAST_ONTOLOGY_LIMIT, bounded_broadcast
from corpus_themes.plans.folders import scores_by_ontology
from corpus_themes.plans.pages import load_pages, page_texts
from corpus_themes.plans.scoring import TopicScoring, load_corpus, load_pairs, load_stop_words
from corpus_themes.session import run_path
from corpus_themes.sources.ontology import normalize_pairs, ontology_file_records, phrase_list
from corpus_themes.sources.sinks import write_table
from corpus_themes.sources.tables import read_table


def topic_scores_by_ontology_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, topic, file_id, weight)``: each report scored with the latest ontology uploaded before it was loaded.

    Later uploads therefore leave earlier scores as they are.  Uploads without usable terms are passed over, and
    reports older than the first one have no row but count in the document frequencies.
    """
    files = read_table(spark, tables_dir, "ontology_files")
    pairs = normalize_pairs(ontology_file_records(files), keys=("file_id",)).persist()
    corpus = load_corpus(spark, tables_dir)
    scores = scores_by_ontology(spark, corpus.select("doc_id", "text"), pairs, "file_id",
                                load_stop_words(spark, tables_dir), "scores")
    # Uploads are few, so a report's own one follows from a list of them.
    uploads = files.join(pairs.select("file_id").distinct(), "file_id").agg(
        F.collect_set(F.struct("uploaded_at", "file_id"))).scalar()
    in_force = corpus.select("doc_id", "loaded_at", uploads.alias("uploads")).select("doc_id", F.array_max(
        F.filter("uploads", lambda u: u["uploaded_at"] <= F.col("loaded_at")))["file_id"].alias("file_id"))
    return scores.join(in_force, ["doc_id", "file_id"]).select("doc_id", "topic", "file_id", "weight")


def web_report_topic_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issuer and topic, its share of the weight of the web pages less that of the reports.

    Reports and pages are scored as one corpus, so that their weights compare.
    """
    pages = load_pages(spark, tables_dir)
    texts = page_texts(pages).join(pages.select("page_id", "issuer_id"), "page_id").select(
        F.concat(F.lit("page:"), "page_id").alias("doc_id"), "issuer_id", F.lit(True).alias("web"), "text")
    reports = load_corpus(spark, tables_dir).select(
        F.concat(F.lit("report:"), "doc_id").alias("doc_id"), "issuer_id", F.lit(False).alias("web"), "text")
    corpus = write_table(reports.unionByName(texts), run_path(spark, "web_report_corpus"))
    stages = TopicScoring(corpus=corpus, pairs=load_pairs(spark, tables_dir), stop_words=load_stop_words(spark, tables_dir))
    owners = corpus.where("issuer_id is not null").select("doc_id", "issuer_id", "web")

    def by_kind(rows: DataFrame, value: str, *keys: str) -> DataFrame:
        part = [F.coalesce(F.sum(F.when(F.col("web") == web, F.col(value))), F.lit(0.0)).alias(name)
                for web, name in ((False, f"report_{value}"), (True, f"page_{value}"))]
        return rows.join(owners, "doc_id").groupBy("issuer_id", *keys).agg(*part)

    totals = by_kind(stages.doc_weights, "total_weight").where("report_total_weight > 0 and page_total_weight > 0")
    shares = by_kind(stages.scores, "weight", "topic").join(totals, "issuer_id").select(
        "issuer_id", "topic", (F.col("report_weight") / F.col("report_total_weight")).alias("report_share"),
        (F.col("page_weight") / F.col("page_total_weight")).alias("page_share"))
    return write_table(shares.withColumn("gap", F.col("page_share") - F.col("report_share")),
                       run_path(spark, "web_report_topic_gap"))


def report_revision_term_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ontology terms that each corrected version of a report holds more or less often than the one before.

    Versions are the distinct loads of a file, numbered by time, then by text.
    """
    pairs = load_pairs(spark, tables_dir)
    loads = read_table(spark, tables_dir, "report_texts").where(F.col("doc_id").endswith(".txt")).select(
        "doc_id", "loaded_at", F.coalesce("text", F.lit("")).alias("text")).distinct()
    files = Window.partitionBy("doc_id")
    versions = loads.withColumn("n", F.count("*").over(files)).where("n > 1").withColumn(
        "version", F.row_number().over(files.orderBy("loaded_at", "text")))
    tokens = T.tokens_from_normalized(T.merge_phrases(T.normalize_text("text"), phrase_list(pairs)),
                                      load_stop_words(spark, tables_dir))
    terms = bounded_broadcast(pairs.select("term").distinct(), BROADCAST_ONTOLOGY_LIMIT)
    words = versions.select("doc_id", "version", "loaded_at", F.explode(tokens).alias("term")).join(terms, "term")
    counts = words.groupBy("doc_id", "version", "term").agg(F.count("*").alias("count")).persist(StorageLevel.MEMORY_AND_DISK)
    last = versions.select("doc_id", F.col("version").alias("in_version"), "loaded_at")
    # Each count is the new one of its own version and the old one of the next.
    sides = counts.select("doc_id", F.col("version").alias("in_version"), "term", F.col("count").alias("new"), F.lit(0).alias("old")).unionByName(
        counts.select("doc_id", (F.col("version") + 1).alias("in_version"), "term", F.lit(0).alias("new"), F.col("count").alias("old")))
    changed = sides.groupBy("doc_id", "in_version", "term").agg(
        F.sum("old").alias("old_count"), F.sum("new").alias("new_count")).where("in_version > 1 and old_count <> new_count")
    return changed.join(last, ["doc_id", "in_version"]).select(
        "doc_id", F.col("in_version").alias("version"), "term", "loaded_at", "old_count", "new_count")
