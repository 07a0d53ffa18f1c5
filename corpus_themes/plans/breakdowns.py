"""Topic scores broken down by issuer, year, report kind and term.

All breakdowns share one corpus-wide IDF (except ``per_group_idf_topic_weights``)
and start from the document scores of ``TopicScoring``.  Group keys may be
null; a null key forms its own group, and joins on such keys are null-safe.
Hot groups (one issuer may hold a large share of the reports) are summed with
partial aggregation, so no group reaches one task whole.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_themes.functions.text import is_blank, trim_unicode
from corpus_themes.operators.peers import profile_peers
from corpus_themes.operators.ranking import rank_by_weight, top_per_group, weight_order
from corpus_themes.operators.scoring import bounded_broadcast, topic_term_pairs
from corpus_themes.operators.weighting import DEFAULT_MAX_VOCABULARY, capped_group_vocabulary
from corpus_themes.plans.scoring import plain_tokens, scoring_for
from corpus_themes.sources.tables import read_table

# Bound for broadcasting the fixed issuer directory.
ISSUER_BROADCAST_LIMIT = 1_000_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"):
    """Join on ``keys`` treating null as an ordinary key value."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def scores_with(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Document scores with chosen corpus columns attached."""
    sc = scoring_for(spark, tables_dir)
    return sc.scores.join(sc.corpus.select("doc_id", *cols), "doc_id")


def topic_weights_by_issuer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic totals per issuer (corpus-wide IDF), ranked within the issuer."""
    totals = scores_with(spark, tables_dir, "issuer_id").groupBy("issuer_id", "topic").agg(
        F.sum("weight").alias("weight"))
    return rank_by_weight(totals, ["issuer_id"]).select("issuer_id", "topic", "weight", "rank")


def topic_weights_by_issuer_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic totals and matched-document counts per issuer and report year."""
    totals = (scores_with(spark, tables_dir, "issuer_id", "report_year")
              .groupBy("issuer_id", "report_year", "topic")
              .agg(F.sum("weight").alias("weight"), F.count("*").alias("n_docs")))
    return rank_by_weight(totals, ["issuer_id", "report_year"]).select(
        "issuer_id", "report_year", "topic", "weight", "n_docs", "rank")


def topic_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's weight per report year, and its share of that year's weight."""
    sc = scoring_for(spark, tables_dir)
    per_topic = (scores_with(spark, tables_dir, "report_year")
                 .groupBy("report_year", "topic")
                 .agg(F.sum("weight").alias("weight"), F.count("*").alias("n_docs")))
    year_totals = (sc.doc_weights.join(sc.corpus.select("doc_id", "report_year"), "doc_id")
                   .groupBy("report_year").agg(F.sum("total_weight").alias("year_weight")))
    joined = _null_safe_join(per_topic, year_totals, ["report_year"], "left")
    share = F.when(F.col("year_weight") != 0, F.col("weight") / F.col("year_weight"))
    return joined.select("report_year", "topic", "weight", "n_docs", share.alias("share"))


def topic_year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each issuer's topic weight from the previous report year."""
    rows = topic_weights_by_issuer_year(spark, tables_dir).where(
        F.col("issuer_id").isNotNull() & F.col("report_year").isNotNull()).select(
        "issuer_id", "report_year", "topic", "weight")
    prev = rows.select("issuer_id", "topic", (F.col("report_year") + 1).alias("report_year"),
                       F.col("weight").alias("prev_weight"))
    return (rows.join(prev, ["issuer_id", "report_year", "topic"], "left")
            .select("issuer_id", "report_year", "topic", "weight", "prev_weight",
                    (F.col("weight") - F.col("prev_weight")).alias("delta")))


def top_reports_per_topic(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring documents of each topic."""
    sc = scoring_for(spark, tables_dir)
    top = top_per_group(sc.scores, ["topic"], weight_order("weight", "doc_id"), n)
    return top.select("topic", "rank", "doc_id", "weight")


def topic_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two topics match the same document, with their Jaccard index.

    A document holds at most one row per ontology topic, so the pairs formed
    within a document are bounded by the ontology, not by the corpus.
    """
    sc = scoring_for(spark, tables_dir)
    docs = sc.scores.select("doc_id", "topic")
    a, b = docs.alias("a"), docs.alias("b")
    pairs = (a.join(b, (F.col("a.doc_id") == F.col("b.doc_id")) & (F.col("a.topic") < F.col("b.topic")))
             .groupBy(F.col("a.topic").alias("topic_a"), F.col("b.topic").alias("topic_b"))
             .agg(F.count("*").alias("n_docs")))
    per_topic = docs.groupBy("topic").agg(F.count("*").alias("n"))
    na = per_topic.select(F.col("topic").alias("topic_a"), F.col("n").alias("n_a"))
    nb = per_topic.select(F.col("topic").alias("topic_b"), F.col("n").alias("n_b"))
    return (pairs.join(na, "topic_a").join(nb, "topic_b")
            .select("topic_a", "topic_b", "n_docs",
                    (F.col("n_docs") / (F.col("n_a") + F.col("n_b") - F.col("n_docs")))
                    .alias("jaccard")))


def topic_term_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which terms drive each topic's corpus total, ranked within the topic."""
    sc = scoring_for(spark, tables_dir)
    per_term = sc.matches.groupBy("topic", "term").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n_docs"))
    totals = sc.totals.select("topic", F.col("weight").alias("topic_weight"))
    shared = per_term.join(totals, "topic").withColumn(
        "share", F.col("weight") / F.col("topic_weight"))
    return rank_by_weight(shared, ["topic"], tie_col="term").select(
        "topic", "term", "weight", "n_docs", "share", "rank")


def ontology_term_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every ontology term among scored tokens, unseen ones included."""
    sc = scoring_for(spark, tables_dir)
    pairs = topic_term_pairs(sc.pairs)
    counts = sc.counts.select("term", "cf", "df")
    return (pairs.join(counts, "term", "left")
            .select("topic", "term",
                    F.coalesce("cf", F.lit(0)).cast("long").alias("cf"),
                    F.coalesce("df", F.lit(0)).cast("long").alias("df"))
            .withColumn("zero_weight", F.col("df") == sc.n_docs))


def unmatched_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that match no topic, with token count, weight and blankness."""
    sc = scoring_for(spark, tables_dir)
    matched = sc.scores.select("doc_id").distinct()
    return (sc.corpus.select("doc_id", is_blank("text").alias("blank"))
            .join(matched, "doc_id", "left_anti")
            .join(sc.tokens.select("doc_id", F.size("tokens").cast("long").alias("n_tokens")),
                  "doc_id")
            .join(sc.doc_weights, "doc_id")
            .select("doc_id", "n_tokens", "total_weight", "blank"))


def ontology_expansion_candidates(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Non-ontology terms that often share documents with a topic's terms."""
    sc = scoring_for(spark, tables_dir)
    ontology_terms = bounded_broadcast(sc.pairs.select("term").distinct(), 1_000_000)
    candidates = (sc.weights.where(F.col("weight") > 0)
                  .join(ontology_terms, "term", "left_anti")
                  .select("doc_id", "term", "weight"))
    topic_docs = sc.scores.select("doc_id", "topic")
    stats = (candidates.join(topic_docs, "doc_id")
             .groupBy("topic", "term")
             .agg(F.count("*").alias("n_docs"), F.sum("weight").alias("weight")))
    order = [F.col("n_docs").desc(), F.round("weight", 6).desc(), F.col("term").asc()]
    return top_per_group(stats, ["topic"], order, n).select("topic", "rank", "term", "n_docs", "weight")


def per_group_idf_topic_weights(spark: SparkSession, tables_dir: str,
                                max_vocabulary: int = DEFAULT_MAX_VOCABULARY) -> DataFrame:
    """Topic totals per issuer, each issuer's reports forming their own corpus.

    ``N``, ``df`` and the vocabulary are counted within the issuer.  The
    vocabulary cap only needs a ranking inside groups whose vocabulary
    exceeds it; other groups keep all their terms.
    """
    sc = scoring_for(spark, tables_dir)
    groups = sc.corpus.select("doc_id", "issuer_id")
    tf = sc.tf.join(groups, "doc_id")
    counts = tf.groupBy("issuer_id", "term").agg(F.sum("tf").alias("cf"), F.count("*").alias("df"))
    sizes = counts.groupBy("issuer_id").agg(F.count("*").alias("n_terms"))
    # One row per issuer: broadcast after a size check, so a hot issuer's
    # many (issuer, term) rows are never funnelled into one join task.
    big = bounded_broadcast(sizes.where(F.col("n_terms") > max_vocabulary).select("issuer_id"),
                            ISSUER_BROADCAST_LIMIT)
    small_vocab = _null_safe_join(counts, big.withColumn("_big", F.lit(True)), ["issuer_id"], "left") \
        .where(F.col("_big").isNull()).drop("_big")
    capped = capped_group_vocabulary(_null_safe_join(counts, big, ["issuer_id"], "inner"), "issuer_id", max_vocabulary)
    # Only ontology terms can score.
    pairs = bounded_broadcast(topic_term_pairs(sc.pairs), 1_000_000)
    vocab = small_vocab.unionByName(capped).join(pairs.select("term"), "term", "left_semi")
    n_docs = bounded_broadcast(groups.groupBy("issuer_id").agg(F.count("*").alias("n")),
                               ISSUER_BROADCAST_LIMIT)
    idf = _null_safe_join(vocab, n_docs, ["issuer_id"]).select(
        "issuer_id", "term",
        F.log((F.col("n") + 1.0) / (F.col("df") + 1.0)).alias("idf"))
    matched_tf = tf.join(pairs, "term")
    weights = _null_safe_join(matched_tf, idf, ["issuer_id", "term"]).select(
        "issuer_id", "topic", (F.col("tf") * F.col("idf")).alias("weight")).where(F.col("weight") > 0)
    totals = weights.groupBy("issuer_id", "topic").agg(F.sum("weight").alias("weight"))
    return rank_by_weight(totals, ["issuer_id"]).select("issuer_id", "topic", "weight", "rank")


def topic_share_of_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matched topic's score as a share of the document's total weight."""
    sc = scoring_for(spark, tables_dir)
    return (sc.scores.join(sc.doc_weights, "doc_id")
            .select("doc_id", "topic", "weight",
                    (F.col("weight") / F.col("total_weight")).alias("share")))


def corpus_profile_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token yield of the corpus per declared language."""
    pt = plain_tokens(spark, tables_dir)
    per_doc = pt.corpus.select("doc_id", "lang", F.length("text").alias("chars")).join(
        pt.tokens.select("doc_id", F.size("tokens").alias("n")), "doc_id")
    return per_doc.groupBy("lang").agg(
        F.count("*").alias("n_docs"),
        F.count(F.when(F.col("n") == 0, 1)).alias("n_empty"),
        F.sum("n").cast("long").alias("n_tokens"),
        F.sum("chars").cast("long").alias("n_chars"))


def topic_weights_by_report_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic totals per report kind (trimmed, lower-cased)."""
    scored = scores_with(spark, tables_dir, "kind").withColumn(
        "kind", F.lower(trim_unicode("kind")))
    totals = scored.groupBy("kind", "topic").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n_docs"))
    return rank_by_weight(totals, ["kind"]).select("kind", "topic", "weight", "n_docs", "rank")


def issuer_topic_leaders(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per topic, the issuers giving it the largest share of their total weight."""
    sc = scoring_for(spark, tables_dir)
    by_issuer = topic_weights_by_issuer(spark, tables_dir).where(F.col("issuer_id").isNotNull())
    issuer_total = (sc.doc_weights.join(sc.corpus.select("doc_id", "issuer_id"), "doc_id")
                    .where(F.col("issuer_id").isNotNull())
                    .groupBy("issuer_id").agg(F.sum("total_weight").alias("issuer_total")))
    shares = by_issuer.join(issuer_total, "issuer_id").select(
        "topic", "issuer_id", (F.col("weight") / F.col("issuer_total")).alias("share"))
    top = top_per_group(shares, ["topic"], weight_order("share", "issuer_id"), n)
    names = bounded_broadcast(
        read_table(spark, tables_dir, "issuers").select("issuer_id", "name").dropDuplicates(["issuer_id"]),
        ISSUER_BROADCAST_LIMIT)
    return top.join(names, "issuer_id", "left").select("topic", "rank", "issuer_id", "name", "share")


def issuer_report_coverage(spark: SparkSession, tables_dir: str,
                           first_year: int = 2015, last_year: int = 2024) -> DataFrame:
    """Reports per issuer and year (zero when missing), to spot gaps."""
    sc = scoring_for(spark, tables_dir)
    grid = read_table(spark, tables_dir, "issuers").select(
        "issuer_id", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("report_year"))
    counts = (sc.corpus.where(F.col("issuer_id").isNotNull() & F.col("report_year").isNotNull())
              .groupBy("issuer_id", "report_year")
              .agg(F.count("*").alias("n_reports"),
                   F.count(F.when(is_blank("text"), 1)).alias("n_blank")))
    return (grid.join(counts, ["issuer_id", "report_year"], "left")
            .select("issuer_id", "report_year",
                    F.coalesce("n_reports", F.lit(0)).cast("long").alias("n_reports"),
                    F.coalesce("n_blank", F.lit(0)).cast("long").alias("n_blank")))


def approx_topic_score_quantiles(spark: SparkSession, tables_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each topic's document scores.

    A mergeable quantile sketch per topic replaces a sort of all scores.
    """
    sc = scoring_for(spark, tables_dir)
    qs = [0.5, 0.9, 0.99]
    sketch = sc.scores.groupBy("topic").agg(
        F.percentile_approx("weight", qs, accuracy).alias("values"))
    return sketch.select(
        "topic",
        F.posexplode("values").alias("i", "weight")).select(
        "topic", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "weight")


def topic_weights_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic totals per issuer sector (corpus-wide IDF), ranked within the sector.

    Reports whose issuer is unknown or missing from the directory form the
    null sector.  The issuer directory is small and broadcast after a size
    check.
    """
    sectors = bounded_broadcast(
        read_table(spark, tables_dir, "issuers").select("issuer_id", "sector").dropDuplicates(["issuer_id"]),
        ISSUER_BROADCAST_LIMIT)
    scored = scores_with(spark, tables_dir, "issuer_id").join(sectors, "issuer_id", "left")
    totals = scored.groupBy("sector", "topic").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n_docs"))
    return rank_by_weight(totals, ["sector"]).select("sector", "topic", "weight", "n_docs", "rank")


def topic_weights_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic totals per issuer country (corpus-wide IDF), ranked within the country.

    Unknown issuers and issuers without a country form the null country.
    """
    countries = bounded_broadcast(
        read_table(spark, tables_dir, "issuers").select("issuer_id", "country").dropDuplicates(["issuer_id"]),
        ISSUER_BROADCAST_LIMIT)
    scored = scores_with(spark, tables_dir, "issuer_id").join(countries, "issuer_id", "left")
    totals = scored.groupBy("country", "topic").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n_docs"))
    return rank_by_weight(totals, ["country"]).select("country", "topic", "weight", "n_docs", "rank")


def topic_term_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, term and report year: summed matched weight and matched documents.

    Shows which terms drive a topic's rise or fall; null years form their own rows.
    """
    sc = scoring_for(spark, tables_dir)
    dated = sc.matches.join(sc.corpus.select("doc_id", "report_year"), "doc_id")
    return dated.groupBy("topic", "term", "report_year").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n_docs"))


def topic_weights_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic totals per declared language, with their share of the language's whole weight.

    Reports without a language form the null group.
    """
    sc = scoring_for(spark, tables_dir)
    totals = scores_with(spark, tables_dir, "lang").groupBy("lang", "topic").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n_docs"))
    whole = (sc.doc_weights.join(sc.corpus.select("doc_id", "lang"), "doc_id")
             .groupBy("lang").agg(F.sum("total_weight").alias("lang_weight")))
    shared = _null_safe_join(totals, whole, ["lang"]).withColumn("share", F.col("weight") / F.col("lang_weight"))
    return rank_by_weight(shared, ["lang"]).select("lang", "topic", "weight", "n_docs", "share", "rank")


def ontology_term_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First report year in which each issuer's reports match an ontology term.

    Null when none of those reports has a year; unknown issuers form the null group.
    """
    sc = scoring_for(spark, tables_dir)
    return (sc.matches.select("doc_id", "term")
            .join(sc.corpus.select("doc_id", "issuer_id", "report_year"), "doc_id")
            .groupBy("issuer_id", "term").agg(F.min("report_year").alias("first_year")))


def issuer_topic_peers(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Per issuer, the ``n`` others whose reports spread their weight over the topics most alike."""
    weights = topic_weights_by_issuer(spark, tables_dir).where(F.col("issuer_id").isNotNull())
    return profile_peers(weights, "issuer_id", "topic", n)


def topic_weight_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic totals by issuer sector, country, report year and kind, with the subtotals of all combinations.

    The ``by_*`` flags tell a subtotal from documents that lack a value: a dimension that a row is not
    broken down by is null, and so is a missing value in one that it is.
    """
    issuers = bounded_broadcast(
        read_table(spark, tables_dir, "issuers").select("issuer_id", "sector", "country").dropDuplicates(["issuer_id"]),
        ISSUER_BROADCAST_LIMIT)
    scored = (scores_with(spark, tables_dir, "issuer_id", "report_year", "kind")
              .withColumn("kind", F.lower(trim_unicode("kind"))).join(issuers, "issuer_id", "left"))
    dimensions = {"sector": "by_sector", "country": "by_country", "report_year": "by_year", "kind": "by_kind"}
    # One aggregation per full combination first, so that the 16 subsets expand few rows.
    finest = scored.groupBy(*dimensions, "topic").agg(F.sum("weight").alias("weight"), F.count("*").alias("n_docs"))
    subsets = [[*chosen, "topic"] for n in range(len(dimensions) + 1) for chosen in combinations(dimensions, n)]
    flags = [(F.grouping(c) == 0).alias(flag) for c, flag in dimensions.items()]
    return finest.groupingSets([[F.col(c) for c in s] for s in subsets], *dimensions, "topic").agg(
        F.sum("weight").alias("weight"), F.sum("n_docs").alias("n_docs"), *flags).select(
        *dimensions.values(), *dimensions, "topic", "weight", "n_docs")


def issuer_topic_smoothed_trend(spark: SparkSession, tables_dir: str, years: int = 3) -> DataFrame:
    """Mean of each issuer's topic weights over a report year and the ``years - 1`` before it.

    Years without reports are left out of the mean; years with reports but without the topic lower it.
    """
    def reaching(rows: DataFrame) -> DataFrame:
        """Each row once for every year whose window it lies in."""
        return rows.withColumn("in_year", F.explode(F.sequence("report_year", F.col("report_year") + (years - 1))))

    reported = scoring_for(spark, tables_dir).corpus.where("issuer_id is not null and report_year is not null").select(
        "issuer_id", "report_year").distinct()
    counted = reaching(reported).groupBy("issuer_id", "in_year").agg(
        F.count("*").cast("int").alias("n_years"), F.max(F.col("report_year") == F.col("in_year")).alias("has_reports"))
    weights = topic_weights_by_issuer_year(spark, tables_dir).where("issuer_id is not null and report_year is not null")
    summed = reaching(weights).groupBy("issuer_id", "in_year", "topic").agg(
        F.sum("weight").alias("total"),
        F.coalesce(F.sum(F.when(F.col("report_year") == F.col("in_year"), F.col("weight"))), F.lit(0.0)).alias("weight"))
    return summed.join(counted.where("has_reports"), ["issuer_id", "in_year"]).select(
        "issuer_id", F.col("in_year").alias("report_year"), "topic", "weight", "n_years",
        (F.col("total") / F.col("n_years")).alias("mean_weight"))
