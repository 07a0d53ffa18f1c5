"""Continuous versions of the corpus jobs.

Each job has a ``start_*`` function that returns a running streaming query
(for a real deployment with a processing-time trigger) and a job function
``(spark, tables_dir)`` that drains everything available, then returns the
current result.  Progress lives in the query checkpoint, results in tables
under the output folder, so a stopped job resumes without losing or
repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpus_themes.functions.text import merge_phrases, normalize_text, tokens_from_normalized
from corpus_themes.operators.weighting import term_counts, term_frequencies
from corpus_themes.plans.curation import apply_changes, deciding_changes
from corpus_themes.plans.pages import page_texts
from corpus_themes.plans.scoring import load_corpus, load_pairs, load_stop_words
from corpus_themes.session import dataset_tag, output_path, run_path
from corpus_themes.sources.corpus import CORPUS_COLUMNS, PAGE_COLUMNS, read_text_corpus
from corpus_themes.sources.ontology import phrase_list, term_topics
from corpus_themes.sources.tables import stream_table
from corpus_themes.sources.sinks import path_exists, write_table
from corpus_themes.streaming.state import SplitTable

LATE_AFTER_SECONDS = 24 * 3600

# Bumped whenever a streaming plan or its state layout changes, so that a new
# plan never resumes from an incompatible checkpoint.
STREAM_PLAN_VERSION = 3


def _place(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Target and checkpoint folders of one job on one source folder."""
    tag = dataset_tag(tables_dir)
    base = output_path(spark, "streams", f"{name}-{tag}-v{STREAM_PLAN_VERSION}")
    return f"{base}/table", f"{base}/checkpoint"


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(stream: DataFrame, checkpoint: str, handler, available_now: bool,
           output_mode: str = "append", interval: str = "1 minute") -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


# ---------------------------------------------------------------- HTML pages


def start_html_to_text(spark: SparkSession, tables_dir: str, available_now: bool = True):
    """Extract text of newly fetched pages; a page id already stored is ignored.

    The stored corpus is itself the record of pages seen, so no unbounded
    in-memory state is kept.  Batch ``n`` writes folder ``batch=n``.
    """
    target, checkpoint = _place(spark, tables_dir, "html_to_text")

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.select(*PAGE_COLUMNS).dropDuplicates(["page_id"]) \
            .withColumn("html", F.coalesce("html", F.lit("")))
        if path_exists(spark, target):
            seen = (spark.read.schema("page_id long, doc_name string, text string, batch int")
                    .parquet(target).where(F.col("batch") < batch_id).select("page_id"))
            pages = pages.join(seen, "page_id", "left_anti")
        page_texts(pages).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return _start(stream_table(spark, tables_dir, "report_pages"), checkpoint, handle, available_now), target


def stream_html_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page texts maintained continuously; equals the batch extraction."""
    query, target = start_html_to_text(spark, tables_dir)
    _drain(query)
    if not path_exists(spark, target):
        return spark.createDataFrame([], "page_id long, doc_name string, text string")
    return spark.read.parquet(target).select("page_id", "doc_name", "text")


# ---------------------------------------------------------------- change feed


DECISIONS = "change_id long, doc_id string, op string, changed_at timestamp"


def start_corpus_merge(spark: SparkSession, tables_dir: str, available_now: bool = True):
    """Keep the deciding change of each document as notifications arrive.

    That is the one of latest ``changed_at``, then highest change id, so a late
    notice never overrides a newer one and a redelivered notice changes nothing.
    No report text is stored here: the corpus is merged when it is read.
    """
    target, checkpoint = _place(spark, tables_dir, "corpus_merge")
    decisions = SplitTable(spark, f"{target}/decisions", DECISIONS, "doc_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("change_id", "doc_id", "op", "changed_at")
        known = decisions.read(batch_id, decisions.touched(new))
        decisions.write(deciding_changes(new.unionByName(known)), batch_id)

    return _start(stream_table(spark, tables_dir, "report_changes"), checkpoint, handle,
                  available_now), decisions


def stream_corpus_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current corpus, reports loaded since the last notice included, with the change feed applied."""
    query, decisions = start_corpus_merge(spark, tables_dir)
    _drain(query)
    merged = apply_changes(load_corpus(spark, tables_dir), decisions.read())
    return write_table(merged, run_path(spark, "stream_merged_corpus"))


# ---------------------------------------------------------------- term counts


def start_term_counts(spark: SparkSession, tables_dir: str, available_now: bool = True):
    """Keep the term frequencies of the current file versions up to date.

    State: for each file the load time and text of its current version with its
    term frequencies, split by file.  A batch reads and writes only the parts that its files
    belong to, and only new versions are tokenised.
    """
    target, checkpoint = _place(spark, tables_dir, "term_counts")
    files = SplitTable(spark, f"{target}/files", "doc_id string, loaded_at timestamp, text string, terms map<string,long>",
                       "doc_id")
    stop_words = load_stop_words(spark, tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = read_text_corpus(batch, persist=False).select("doc_id", "loaded_at", "text")
        known = files.read(batch_id, files.touched(rows))
        both = rows.withColumn("terms", F.lit(None).cast("map<string,long>")).unionByName(known)
        # Of equal versions the stored one wins, which has its terms already.
        newest = Window.partitionBy("doc_id").orderBy(
            F.desc("loaded_at"), F.desc("text"), F.col("terms").isNull())
        current = both.withColumn("place", F.row_number().over(newest)).where("place = 1").drop("place")
        fresh = current.where(F.col("terms").isNull())
        counted = term_frequencies(fresh.select(
            "doc_id", tokens_from_normalized(normalize_text("text"), stop_words).alias("tokens"))).groupBy("doc_id").agg(
            F.map_from_entries(F.collect_list(F.struct("term", "tf"))).alias("counted"))
        files.write(current.join(counted, "doc_id", "left").select(
            "doc_id", "loaded_at", "text",
            F.coalesce("terms", "counted", F.create_map().cast("map<string,long>")).alias("terms")), batch_id)

    return _start(stream_table(spark, tables_dir, "report_texts"), checkpoint, handle,
                  available_now), files


def stream_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus counts and document frequencies kept current as files load."""
    query, files = start_term_counts(spark, tables_dir)
    _drain(query)
    return term_counts(files.read().select("doc_id", F.explode("terms").alias("term", "tf")))


# ---------------------------------------------------------------- daily mentions


def start_topic_mentions_daily(spark: SparkSession, tables_dir: str, available_now: bool = True):
    """Count ontology term mentions per topic and load day, as files load.

    Every distinct loaded row counts on its own (a repeated delivery is
    dropped by streaming deduplication).  Term to topics lookup is a literal
    map built from the bounded ontology, so each row is scored in place.
    """
    target, checkpoint = _place(spark, tables_dir, "topic_mentions_daily")
    pairs = load_pairs(spark, tables_dir)
    stop_words = load_stop_words(spark, tables_dir)
    phrases = phrase_list(pairs)
    by_term = term_topics(pairs)
    lookup = F.create_map(*[x for t, ts in sorted(by_term.items())
                            for x in (F.lit(t), F.array(*[F.lit(v) for v in sorted(ts)]))]) \
        if by_term else F.create_map().cast("map<string,array<string>>")

    rows = stream_table(spark, tables_dir, "report_texts").where(F.col("doc_id").endswith(".txt"))
    keyed = rows.withColumn("row_key", F.sha2(F.to_json(F.struct(
        *CORPUS_COLUMNS, F.unix_micros("loaded_at").alias("loaded_us"))), 256))
    distinct = keyed.dropDuplicates(["row_key"])
    tokens = tokens_from_normalized(merge_phrases(normalize_text("text"), phrases), stop_words)
    mentions = F.flatten(F.transform(tokens, lambda t: F.coalesce(
        F.element_at(lookup, t), F.array().cast("array<string>"))))
    per_row = distinct.select(F.to_date("loaded_at").alias("day"), mentions.alias("m")).select(
        "day", F.explode_outer(F.transform(F.array_distinct("m"), lambda k: F.struct(
            k.alias("topic"), F.size(F.filter("m", lambda x: x == k)).alias("n")))).alias("x")
    ).where(F.col("x").isNotNull())
    daily = per_row.groupBy("day", F.col("x.topic").alias("topic")).agg(
        F.sum("x.n").cast("long").alias("mentions"), F.count("*").alias("n_docs"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return _start(daily, checkpoint, handle, available_now, output_mode="complete"), target


def stream_topic_mentions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ontology-term mentions per topic in newly loaded reports."""
    query, target = start_topic_mentions_daily(spark, tables_dir)
    _drain(query)
    if not path_exists(spark, target):
        return spark.createDataFrame([], "day date, topic string, mentions long, n_docs long")
    return spark.read.parquet(target).select("day", "topic", "mentions", "n_docs")


# ---------------------------------------------------------------- lag monitor


def start_change_lag_monitor(spark: SparkSession, tables_dir: str, available_now: bool = True,
                             late_after_seconds: int = LATE_AFTER_SECONDS):
    """Daily delivery delay of change notifications.

    Redeliveries are dropped by ``change_id``, however late they come; there is no
    watermark, which would drop late notices with them.
    """
    target, checkpoint = _place(spark, tables_dir, "change_lag_monitor")
    changes = (stream_table(spark, tables_dir, "report_changes")
               .dropDuplicates(["change_id"]))
    lag_us = F.unix_micros("arrived_at") - F.unix_micros("changed_at")
    daily = changes.groupBy(F.to_date("arrived_at").alias("day")).agg(
        F.count("*").alias("n_changes"),
        F.count(F.when(lag_us > F.lit(late_after_seconds * 1_000_000), 1)).alias("n_late"),
        F.max(F.expr("(unix_micros(arrived_at) - unix_micros(changed_at)) div 1000000"))
        .alias("max_lag_s"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return _start(daily, checkpoint, handle, available_now, output_mode="complete"), target


def stream_change_lag_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: notices, late notices and the largest delay in seconds."""
    query, target = start_change_lag_monitor(spark, tables_dir)
    _drain(query)
    if not path_exists(spark, target):
        return spark.createDataFrame([], "day date, n_changes long, n_late long, max_lag_s long")
    return spark.read.parquet(target).select("day", "n_changes", "n_late", "max_lag_s")
