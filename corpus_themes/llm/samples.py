"""Training rows of the classifiers: bounded samples, chosen by a hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_themes.operators.ranking import top_per_group


def held_out(id_col: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a row is kept from learning, by the CRC-32 of its id; null ids are."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(True))


def sample_per_group(rows: DataFrame, group: str, n: int, key: str = "doc_id") -> DataFrame:
    """At most ``n`` rows of each group, the same ones in every run.

    Rows are chosen by id before any text is read: those of the smallest hashes.  Each
    id has a level, which one more half of all hashes reaches for every step down.
    Counts by level tell how far down a group's ``n`` rows lie, so only about twice
    as many are ranked, however large the group.  Rows without a group are left out.
    """
    ids = rows.where(F.col(group).isNotNull()).select(key, group).distinct()
    share = (F.xxhash64(key).cast("double") + F.lit(2.0**63) + F.lit(1.0)) / F.lit(2.0**64)
    levelled = ids.withColumn("_level", F.floor(-F.log2(share)))
    from_top = Window.partitionBy(group).orderBy(F.desc("_level"))
    reached = levelled.groupBy(group, "_level").agg(F.count("*").alias("_n")).withColumn(
        "_n", F.sum("_n").over(from_top))
    lowest = reached.groupBy(group).agg(
        F.coalesce(F.max(F.when(F.col("_n") >= n, F.col("_level"))), F.lit(0)).alias("_lowest"))
    near = levelled.join(F.broadcast(lowest), group).where("_level >= _lowest").select(key, group)
    return top_per_group(near, [group], [F.xxhash64(key), F.col(key)], n).drop("rank")
