"""Dense, ordered numbering of rows without a single-partition window.

Rows are range-partitioned on the ordering keys, numbered within each range,
and shifted by the row counts of the preceding ranges.  The numbered ranges
are checkpointed to the shared checkpoint folder first, so the partition
numbers that the offsets refer to cannot change if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_themes.session import checkpoint_dir


def dense_index(df: DataFrame, order: list[Column], index_col: str,
                num_partitions: int | None = None, start: int = 0,
                size_col: str | None = None) -> DataFrame:
    """Add ``index_col`` = ``start`` .. ``start + n - 1`` following ``order``.

    ``order`` must be a total order (end with a unique key) for the numbering
    to be deterministic.  With ``size_col``, each row reserves that many
    consecutive numbers and ``index_col`` is the first of them (a running
    offset), which lets a row expand into numbered lines afterwards.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = (F.col(size_col) if size_col else F.lit(1)).cast("long")
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = (
        df.repartitionByRange(n, *order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_size", size)
        .withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
        .checkpoint(eager=True)
    )
    # One row per range partition: a tiny table, safe to sum in one task.
    sizes = ranged.groupBy("_range").agg(F.sum("_size").alias("_n"))
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(index_col, (F.col("_offset") + F.col("_before") + start).cast("long"))
        .drop("_range", "_size", "_before", "_offset")
    )
