"""Whitening of embeddings: uncorrelated components of unit variance.

Embeddings of a corpus repeat: copies of a text have copies of its vector.  Vectors
are rounded to steps of 1/256 first, and identical ones are grouped.  The fit sees each
distinct vector with a weight, one or its number of rows, and each is whitened
once; the results are then joined back to the rows.

Sums are exact integers.  The covariance is the sum of small matrices that tasks
make of centred vectors, so only numbers for each pair of dimensions reach the driver.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_themes.llm.vectors import list_column, matrix, usable_vectors
from corpus_themes.session import stored

STEPS = 256  # of a unit, to which vector entries are rounded down
COMPONENTS = 4
KEY = ["key", "key2"]  # two 64-bit hashes that tell distinct vectors apart
_EXACT = 2.0**62  # integers below this fit in 64 bits with room to spare


class Fit(NamedTuple):
    n: int  # total weight
    sums: np.ndarray  # of each dimension, as Python integers
    axes: np.ndarray  # unit eigenvectors, one a column
    variances: np.ndarray  # along them
    explained: np.ndarray  # shares of the total variance


def distinct_vectors(rows: DataFrame, column: str, steps: int = STEPS) -> DataFrame:
    """``(x, times, key, key2)``: each distinct rounded vector and its number of rows."""
    return _rounded(rows, column, steps).groupBy("x").agg(F.count("*").alias("times")).select("x", "times", *_keys())


def _rounded(rows: DataFrame, column: str, steps: int) -> DataFrame:
    return rows.withColumn("x", F.transform(column, lambda c: F.floor(c.cast("double") * steps)))


def _keys() -> list:
    return [F.xxhash64("x").alias("key"), F.xxhash64(F.lit(1), "x").alias("key2")]


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums`` without rounding: in 64 bits if it fits, else as Python integers."""
    largest = n * float(np.abs(x.astype(float)).max(initial=0)) + max(abs(int(s)) for s in sums)
    return x * n - sums.astype(np.int64) if largest < _EXACT else x.astype(object) * n - sums


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Total weight, and the weighted sum of each dimension."""
    def add(batches):
        for batch in batches:
            x, weight = matrix(batch.column(0)), batch.column(1).to_numpy()
            if len(x):
                wide = float(np.abs(x.astype(float)).max()) * float(weight.sum()) >= _EXACT
                totals = ((x.astype(object) if wide else x) * weight[:, None]).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(totals), dtype=np.int32)), pa.array([int(weight.sum())] * len(totals), pa.int64()),
                     pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))], ["dimension", "n", "total"])

    parts = vectors.select("x", "weight").mapInArrow(add, "dimension int, n long, total decimal(38,0)")
    found = parts.groupBy("dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dimension").collect()
    return found[0].n if found else 0, np.array([int(r.total) for r in found], object)


def _scatter(vectors: DataFrame, centre, size: int) -> np.ndarray:
    """Sum of ``weight * v v'`` over the vectors ``v`` that ``centre`` makes of each batch."""
    upper = np.triu_indices(size)

    def multiply(batches):
        total = np.zeros((size, size))
        for batch in batches:
            v = centre(matrix(batch.column(0)))
            if len(v):
                total += v.T @ (v * batch.column(1).to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(upper[0]), dtype=np.int32)), pa.array(total[upper])], ["entry", "value"])

    parts = vectors.mapInArrow(multiply, "entry int, value double").groupBy("entry").agg(F.sum("value").alias("value"))
    result = np.zeros((size, size))
    found = parts.toArrow()
    entry = found.column("entry").to_numpy()
    result[upper[0][entry], upper[1][entry]] = result[upper[1][entry], upper[0][entry]] = found.column("value").to_numpy()
    return result


def fit(vectors: DataFrame) -> Fit | None:
    """Principal axes of weighted distinct vectors ``(x, weight)``; None without vectors."""
    n, sums = _sums(vectors)
    if not n:
        return None
    covariance = _scatter(vectors.select("x", "weight"), lambda x: _centred(x, n, sums).astype(float) / n, len(sums)) / n
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = np.maximum(variances[::-1], 0), axes[:, ::-1]
    total = np.trace(covariance)
    return Fit(n, sums, axes, variances, variances / total if total > 0 else variances)


def _whitened(vectors: DataFrame, model: Fit, components: int) -> DataFrame:
    """``(key, key2, weight, whitened, deviation)`` of each distinct vector."""
    kept = model.variances[:components]
    # Rounding leaves traces of variance where there is none.
    known = kept > 1e-12 * max(model.variances[0], 1e-300)
    scale = np.where(known, 1 / np.sqrt(np.where(known, kept, 1)), 0)
    axes = model.axes[:, :components] * scale

    def apply(batches):
        for batch in batches:
            x = matrix(batch.column(0))
            if not len(x):
                continue
            centred = _centred(x, model.n, model.sums)
            if centred.dtype != object and x.shape[1] * float(np.abs(centred).max())**2 >= _EXACT:
                centred = centred.astype(object)
            deviation = [int(d) if d < 2**63 else None for d in (centred * centred).sum(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], list_column((centred.astype(float) / model.n) @ axes), pa.array(deviation, pa.int64())],
                [*KEY, "weight", "whitened", "deviation"])

    return vectors.select("x", *KEY, "weight").mapInArrow(
        apply, "key long, key2 long, weight long, whitened array<double>, deviation long")


def _identity_error(whitened: DataFrame, n: int, components: int) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    means = whitened.select([(F.sum(F.col("whitened")[i] * F.col("weight")) / n).alias(f"m{i}") for i in range(components)])
    mean = np.array(means.first(), float)
    covariance = _scatter(whitened.select("whitened", "weight"), lambda v: v - mean, components) / n
    return float(np.abs(covariance - np.eye(components)).max())


def whiten(rows: DataFrame, column: str = "embedding", id_col: str = "vec_id", components: int = COMPONENTS,
           steps: int = STEPS, by_rows: bool = False) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` of every usable vector.

    Each row of ``rows`` gives one row for each of the first ``components`` principal
    components (fewer if vectors are shorter).  ``n`` is the total weight of the fit: distinct
    vectors, or rows with ``by_rows``.  ``deviation`` is the squared distance from the mean,
    times the square of ``n`` and of ``steps``; it is null beyond 64 bits.

    Null and empty vectors, and those with null or non-finite entries, give no row, nor do those
    of an unusual length.  Repeated rows give repeated results, null ids are kept, other columns are
    ignored.  A component without variance is 0 everywhere.  An empty table gives an empty result.
    """
    good = usable_vectors(rows, column)
    vectors = stored(distinct_vectors(good, column, steps), "distinct-vectors").withColumn(
        "weight", F.col("times") if by_rows else F.lit(1).cast("long"))
    kind = dict(rows.dtypes)[id_col]
    model = fit(vectors)
    if not model:
        return rows.sparkSession.createDataFrame(
            [], f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    components = min(components, len(model.sums))
    whitened = stored(_whitened(vectors, model, components), "whitened-vectors")
    error = _identity_error(whitened, model.n, components)
    explained = F.array(*[F.lit(float(e)) for e in model.explained[:components]])
    keyed = _rounded(good, column, steps).select(id_col, *_keys())
    return keyed.join(whitened.drop("weight"), KEY).select(
        id_col, "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        id_col, (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First four whitened components of every vector of the ``embeddings`` table."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
