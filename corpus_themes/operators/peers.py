"""Exact nearest rows by cosine over profiles that share a few dimensions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_themes.operators.ranking import top_per_group

BLOCK_VALUES = 2_000_000  # profile entries (16 MB) that every task compares its rows with at a time


def profile_peers(weights: DataFrame, id_col: str, dimension: str, n: int = 5, block_values: int = BLOCK_VALUES) -> DataFrame:
    """``(id, rank, peer_id, similarity)``: the ``n`` most similar others of each id.

    ``weights`` holds ``(id, dimension, weight)``; absent dimensions weigh 0.  Similarity is the cosine,
    compared after rounding to six decimals, then by the smaller id.  Ids without a weight other than 0 take
    no part.  Profiles meet block by block, and a task keeps ``n`` candidates of each id, so pairs are
    never written out.
    """
    names = [r[0] for r in weights.select(dimension).distinct().orderBy(dimension).collect()]
    value = [F.coalesce(F.sum(F.when(F.col(dimension) == d, F.col("weight"))), F.lit(0.0)) for d in names]
    profiles = weights.groupBy(F.col(id_col).alias("id")).agg(F.array(*value).alias("profile")).where(
        F.col("id").isNotNull() & F.exists("profile", lambda w: w != 0)).persist()
    blocks = max(1, -(-profiles.count() * len(names) // block_values))

    def compare(block: pa.Table):
        ids = block.column("id").to_numpy()
        order = np.argsort(ids)
        ids, others = ids[order], _units(block.column("profile").combine_chunks())[order]

        def nearest(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                own, mine = batch.column(0).to_numpy(), _units(batch.column(1))
                for start in range(0, len(own), 256):
                    some = own[start:start + 256]
                    cosine = np.einsum("ik,jk->ij", mine[start:start + 256], others)
                    key = np.where(some[:, None] == ids, -np.inf, np.round(cosine, 6))
                    best = np.argsort(-key, axis=1, kind="stable")[:, :n]  # ties keep the order of ids
                    row = np.repeat(np.arange(len(some)), best.shape[1])
                    kept = np.isfinite(key[row, best.ravel()])
                    row, best = row[kept], best.ravel()[kept]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some[row]), pa.array(ids[best]), pa.array(np.clip(cosine[row, best], -1, 1))],
                        ["id", "peer_id", "similarity"])
        return nearest

    found = None
    for i in range(blocks):
        block = profiles.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i).toArrow()
        if len(block):
            part = profiles.mapInArrow(compare(block), "id long, peer_id long, similarity double")
            found = found.unionByName(part) if found else part
    if found is None:
        found = weights.sparkSession.createDataFrame([], "id long, peer_id long, similarity double")
    top = top_per_group(found, ["id"], [F.round("similarity", 6).desc(), F.col("peer_id")], n)
    return top.select(F.col("id").alias(id_col), "rank", "peer_id", "similarity")


def _units(profiles: pa.Array) -> np.ndarray:
    values = profiles.flatten().to_numpy(zero_copy_only=False).reshape(len(profiles), -1)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))
