"""Ranking by weight with deterministic tie-breaks.

Weights are compared after rounding to six decimals, so that sums that differ
only in their last bits rank the same; names then break ties in binary order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weight_order(weight_col: str, tie_col: str) -> list:
    return [F.round(F.col(weight_col), 6).desc(), F.col(tie_col).asc()]


def rank_by_weight(df: DataFrame, partition_by: Sequence[str], weight_col: str = "weight",
                   tie_col: str = "topic", rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` from 1 within ``partition_by`` (heaviest first)."""
    order = weight_order(weight_col, tie_col)
    window = (Window.partitionBy(*partition_by) if partition_by else Window).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window))


def top_per_group(df: DataFrame, partition_by: Sequence[str], order: list, n: int,
                  rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered from 1.

    The row-number filter lets Spark cut each group to ``n`` rows before the
    shuffle, so a hot group never reaches one task whole.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)


def salted_join(big: DataFrame, small: DataFrame, key: str, salts: int = 32,
                how: str = "inner") -> DataFrame:
    """Join on ``key`` when one key value may hold a large share of ``big``.

    ``big`` rows get a salt from a hash of all their columns; ``small`` (one
    row per key) is replicated once per salt.  A hot key is then spread over
    ``salts`` tasks instead of one, while ``small`` grows only ``salts``-fold.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
