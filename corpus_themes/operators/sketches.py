"""Count-min frequencies: a mergeable summary built by one ordinary aggregation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_min_estimates(items: DataFrame, keys: DataFrame, width: int, depth: int) -> DataFrame:
    """Count-min estimates of how often each key occurs among ``items``.

    ``items`` and ``keys`` both have a ``term`` column.  The sketch is a
    ``depth x width`` table of counters built by one aggregation; an
    estimate is the minimum over the ``depth`` counters of the key, so it
    never falls below the true count.
    """
    rows = F.sequence(F.lit(0), F.lit(depth - 1))

    def cells(df):
        return df.select("term", F.explode(rows).alias("row")).withColumn(
            "cell", F.pmod(F.xxhash64("term", "row"), F.lit(width)))

    sketch = cells(items).groupBy("row", "cell").agg(F.count("*").alias("c"))
    probes = cells(keys.select("term"))
    return (probes.join(sketch, ["row", "cell"], "left")
            .groupBy("term").agg(F.min(F.coalesce("c", F.lit(0))).alias("estimate")))


def count_min_width(total: int, max_error: float) -> int:
    """Counters per row so that the expected overestimate stays below ``max_error``."""
    if max_error <= 0:
        raise ValueError("max_error must be positive")
    return max(1, int(math.ceil(math.e * total / max_error)))
