"""Mixing sources to target weights by Poisson replication.

Every document of a source is repeated ``rate`` times on average, where the rate
takes the source from its present share of the rows to its target share.  The
number of copies is drawn by inverting the Poisson distribution at a number
that depends on the document and the seed only, so a rerun or a retried task
repeats the same rows, and no document needs to know of another.  High rates are
split over several such draws, whose sum has the Poisson distribution too.  The copies are
then dealt over all partitions and ordered within them by a hash: a global
shuffle that no source, however large, can clog.

All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_themes.operators.ranking import salted_join

DRAW_RATE = 200.0  # mean of a single draw; higher rates are the sum of several draws
SMALL_SOURCES = 10_000  # rows up to which the table of rates is broadcast


def unit_interval(*parts: Column) -> Column:
    """A number in (0, 1) that depends on the values of ``parts`` only."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) / F.lit(float(2**53))


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... copies, as an array.

    Runs to twelve standard deviations above the mean, where what is left
    over is below the resolution of ``unit_interval``.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(
            state["steps"], F.array(F.element_at(state["steps"], -1) + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])


def source_rates(docs: DataFrame, source_col: str, targets: DataFrame | None,
                 total: float | None = None) -> DataFrame:
    """``(source, rate)``: mean copies per row that give each source its weight.

    ``targets`` holds ``(source, weight)``; weights are relative, and sources
    that it lacks get none.  Without it, all sources weigh the same.  ``total``
    is the expected number of result rows, by default as many as come in.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("rows"))
    if targets is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        wanted = targets.groupBy("source").agg(F.sum("weight").cast("double").alias("weight"))
        weighted = sizes.join(wanted.withColumnRenamed("source", "wanted"),
                              F.col("source").eqNullSafe(F.col("wanted")), "left").select(
            "source", "rows", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    sums = weighted.agg(F.sum("rows").alias("all_rows"), F.sum("weight").alias("all_weights")).first()
    rows = float(total if total is not None else sums["all_rows"] or 0)
    weights = float(sums["all_weights"] or 0) or 1.0
    rate = F.col("weight") / F.lit(weights) * F.lit(rows) / F.col("rows")
    return weighted.select("source", rate.alias("rate"))


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, total: float | None = None,
                id_col: str = "doc_id", source_col: str = "source", seed: int = 17) -> DataFrame:
    """``docs`` with each source at its target weight, in a global random order.

    All columns of ``docs`` are kept and ``copy`` (from 1) is added; an input column
    of that name is replaced.  Rows without a source are a source of their own.
    Repeated rows draw the same number of copies.  An empty table stays empty.
    """
    kept = [c for c in docs.columns if c != "copy"]
    draws = F.greatest(F.ceil(F.col("rate") / DRAW_RATE), F.lit(1)).cast("int")
    rates = source_rates(docs, source_col, targets, total).select(
        F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("_source_key"),
        draws.alias("_draws"), poisson_steps(F.col("rate") / draws).alias("_steps"))
    keyed = docs.select(*kept, F.xxhash64(F.coalesce(F.col(source_col).cast("string"), F.lit("")),
                                          F.col(source_col).isNull()).alias("_source_key"))
    if rates.count() <= SMALL_SOURCES:
        joined = keyed.join(F.broadcast(rates), "_source_key")
    else:
        joined = salted_join(keyed, rates, "_source_key")

    def drawn(*parts: Column) -> Column:
        number = unit_interval(F.col(id_col), F.lit(seed), *parts)
        return F.size(F.filter("_steps", lambda step: step <= number))

    further = F.aggregate(F.sequence(F.lit(2), F.col("_draws")), F.lit(0), lambda n, i: n + drawn(i))
    copies = drawn() + F.when(F.col("_draws") > 1, further).otherwise(0)
    repeated = (joined.withColumn("_copies", copies).where("_copies > 0")
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*kept, "copy"))
    place = F.xxhash64(F.col(id_col), F.col("copy"), F.lit(seed + 1))
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return (repeated.withColumn("_place", place).repartition(n, "_place")
            .sortWithinPartitions("_place").drop("_place"))


def balanced_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table with every source at the same weight."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
