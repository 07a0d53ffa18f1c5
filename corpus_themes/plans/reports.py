"""Ranked text reports and the jobs that write them.

Each report is a DataFrame of ``(seq, line)``; ``seq`` numbers the lines from
1 in report order and is assigned by a distributed dense numbering, so no
task ever holds a whole report.  Numbers carry 12 significant digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_themes.functions.numbers import format_g12
from corpus_themes.operators.indexing import dense_index
from corpus_themes.plans.scoring import scoring_for, tables_state
from corpus_themes.session import dataset_tag, output_path, run_path
from corpus_themes.sources.sinks import (
    path_exists, read_analysis, write_analysis, write_lines, write_table,
)

TAB = "\t"


def report_group_lines(ranking: DataFrame) -> DataFrame:
    """``{topic}\\t{weight}`` per topic, ``seq`` = rank."""
    return ranking.select(
        F.col("rank").cast("long").alias("seq"),
        F.concat_ws(TAB, "topic", format_g12("weight")).alias("line"))


def _ranked_topics(analysis_col: str = "topic_weights") -> F.Column:
    """The (topic, weight) entries of a document, heaviest first, ties by topic."""
    keyed = F.transform(F.map_entries(analysis_col), lambda e: F.struct(
        (-F.round(e["value"], 6)).alias("k"), e["key"].alias("topic"), e["value"].alias("weight")))
    return F.sort_array(keyed)


def _document_lines(analysis: DataFrame, with_terms: bool) -> DataFrame:
    """Each matched document's lines as one ordered array, then numbered.

    Only one row per document goes through the distributed numbering (which
    reserves as many numbers as the document has lines); the arrays are
    exploded afterwards, so the report is never sorted line by line.
    """
    header = F.concat_ws(TAB, "doc_id", format_g12("total_weight"))

    def topic_block(x):
        line = F.concat(F.lit(TAB), x["topic"], F.lit(TAB), format_g12(x["weight"]))
        if not with_terms:
            return F.array(line)
        terms = F.transform(F.element_at(F.col("topic_terms"), x["topic"]), lambda t: F.concat(
            F.lit(TAB + TAB), t["term"], F.lit(TAB), format_g12(t["weight"])))
        return F.concat(F.array(line), terms)

    lines = F.concat(F.array(header), F.flatten(F.transform(_ranked_topics(), topic_block)))
    per_doc = (analysis.where(F.size("topic_weights") > 0)
               .select("doc_id", lines.alias("lines"))
               .withColumn("n_lines", F.size("lines")))
    numbered = dense_index(per_doc, [F.col("doc_id").asc()], "first_seq", start=1, size_col="n_lines")
    exploded = numbered.select("first_seq", F.posexplode("lines").alias("pos", "line"))
    return exploded.select((F.col("first_seq") + F.col("pos")).cast("long").alias("seq"), "line")


def report_document_lines(analysis: DataFrame) -> DataFrame:
    """Per-document report: document and total, then its ranked topics."""
    return _document_lines(analysis, with_terms=False)


def report_term_lines(analysis: DataFrame) -> DataFrame:
    """Three-level report: document, ranked topics, ranked terms under each."""
    return _document_lines(analysis, with_terms=True)


def all_report_lines(analysis: DataFrame) -> DataFrame:
    """``(report, seq, line)`` of the per-file, per-group and terms reports."""
    from corpus_themes.operators.scoring import group_topic_weights, rank_group_topics

    scores = analysis.select("doc_id", F.explode("topic_weights").alias("topic", "weight"))
    ranking = rank_group_topics(group_topic_weights(scores))
    return (
        report_document_lines(analysis).select(F.lit("per_file").alias("report"), "seq", "line")
        .unionByName(report_group_lines(ranking).select(
            F.lit("per_group").alias("report"), "seq", "line"))
        .unionByName(report_term_lines(analysis).select(
            F.lit("terms").alias("report"), "seq", "line"))
    )


# ---------------------------------------------------------------- jobs


def corpus_topic_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank ontology topics by summed TF-IDF weight over the report corpus.

    Writes the ranking table and its tab-separated report, and returns the
    stored ranking.
    """
    ranking = scoring_for(spark, tables_dir).ranking
    stored = write_table(ranking, run_path(spark, "corpus_topic_ranking", "table"))
    write_lines(report_group_lines(stored), run_path(spark, "corpus_topic_ranking", "report"))
    return stored


def report_group_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus topic report lines, heaviest topic first."""
    lines = report_group_lines(scoring_for(spark, tables_dir).ranking)
    write_lines(lines, run_path(spark, "report_group_topics"))
    return lines


def report_document_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-document topic report lines."""
    lines = report_document_lines(scoring_for(spark, tables_dir).analysis)
    write_lines(lines, run_path(spark, "report_document_topics"))
    return lines


def report_topic_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document -> topic -> term report lines."""
    lines = report_term_lines(scoring_for(spark, tables_dir).analysis)
    write_lines(lines, run_path(spark, "report_topic_terms"))
    return lines


def analysis_table_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the stored analysis of one tables folder lives."""
    return output_path(spark, "analysis", dataset_tag(f"{tables_dir} {tables_state(spark, tables_dir)}"))


def ontology_tfidf_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every report against the ontology and store the nested analysis.

    Nothing per document is gathered on the driver: the analysis is written
    by the executors and read back.  A finished analysis of the same tables is reused, so
    results that were returned earlier stay readable.
    """
    path = analysis_table_path(spark, tables_dir)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_analysis(scoring_for(spark, tables_dir).analysis, path)
    return read_analysis(spark, path)


def analysis_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the analysis table and return the rows read back from it."""
    analysis = scoring_for(spark, tables_dir).analysis
    path = run_path(spark, "analysis_round_trip")
    write_analysis(analysis, path)
    return read_analysis(spark, path)


def topic_importance_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-file, per-group and terms reports from the stored analysis.

    The reports read the analysis table that ``ontology_tfidf_analysis``
    stored for this tables folder, without rescoring; only when no table is
    stored yet is the analysis produced first.
    """
    path = analysis_table_path(spark, tables_dir)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        ontology_tfidf_analysis(spark, tables_dir)
    analysis = read_analysis(spark, path)
    lines = write_table(all_report_lines(analysis), run_path(spark, "topic_reports", "lines"))
    for name in ("per_file", "per_group", "terms"):
        write_lines(lines.where(F.col("report") == name),
                    run_path(spark, "topic_reports", name))
    return lines
