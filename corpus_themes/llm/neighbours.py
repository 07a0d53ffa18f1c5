"""Nearest neighbours by cosine: random projections, kd-trees and a chi-square stopping test.

**Projection.**  Vectors of unit length are projected on a few random directions with
normally distributed (2-stable) entries.  The squared distance of two projections,
divided by the squared distance of the vectors, then follows a chi-square distribution.

**Tree.**  A kd-tree over the projections, its upper splits fitted on a bounded sample, sorts
all vectors into leaves.

**Search.**  For each query, leaves are visited by growing distance from its projection, and
their vectors are compared with it exactly.  It ends when a vector nearer than the neighbours
found so far would lie in the leaves seen with probability ``CONFIDENCE`` or more.  The neighbours
in the query's own part of the tree set the first bound.

Equal vectors are one point with its smallest ids, so copies cost nothing.  Queries are rows of
the same table, taken in blocks of bounded size that every task searches its part of the tree for.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpus_themes.llm.vectors import matrix, usable_vectors
from corpus_themes.operators.ranking import top_per_group
from corpus_themes.session import stored

DIRECTIONS = 8  # of the projection; an even number
CONFIDENCE = 0.97  # with which a nearer vector would have been seen when a search ends
SAMPLE = 16_384  # vectors that the upper splits of the tree are fitted on
PART_VECTORS = 10_000  # that the upper splits aim at
LEAF_VECTORS = 256
BLOCK_BYTES = 1 << 24  # of query vectors searched for at a time
_SLACK = 1e-12  # rounding of a matrix product
_KEY = ["key", "key2"]  # two 64-bit hashes that tell distinct vectors apart


def directions(size: int) -> np.ndarray:
    """The random directions for vectors of ``size`` entries, the same ones every time."""
    return np.random.default_rng(size).standard_normal((size, DIRECTIONS))


def chi_square_quantile(p: float, freedom: int = DIRECTIONS) -> float:
    """The value that a chi-square variable of even ``freedom`` exceeds with probability ``1 - p``."""
    def beyond(x: float) -> float:
        return math.exp(-x / 2) * sum((x / 2)**i / math.factorial(i) for i in range(freedom // 2))

    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if beyond(middle) > 1 - p else (low, middle)
    return high


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, in double precision."""
    vectors = vectors.astype(float)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares stay in range
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def upper_splits(points: np.ndarray, depth: int) -> np.ndarray:
    """Medians of a complete kd-tree whose levels take the directions in turn."""
    splits = np.zeros(1 << depth)
    inside = {1: np.arange(len(points))}
    for node in range(1, 1 << depth):
        rows = inside.pop(node)
        values = points[rows, (node.bit_length() - 1) % DIRECTIONS]
        splits[node] = np.median(values) if len(rows) else 0.0
        inside[2 * node], inside[2 * node + 1] = rows[values <= splits[node]], rows[values > splits[node]]
    return splits


def part_of(points: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """The part of the tree that each point falls in."""
    node = np.ones(len(points), np.int64)
    for level in range(len(splits).bit_length() - 1):
        node = 2 * node + (points[:, level % DIRECTIONS] > splits[node])
    return node - len(splits)


def leaves(points: np.ndarray, size: int = LEAF_VECTORS) -> list[np.ndarray]:
    """Row numbers of the leaves that median splits of the widest direction lead to."""
    done, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        inside = points[rows]
        widest = int(np.argmax(inside.max(axis=0) - inside.min(axis=0)))
        order = np.argpartition(inside[:, widest], len(rows) // 2)
        open_nodes += [rows[order[len(rows) // 2:]], rows[order[:len(rows) // 2]]]
    return done


def _index(points: DataFrame, queries: DataFrame, splits: np.ndarray, size: int, found: int) -> DataFrame:
    """Points and queries in the order of the tree, queries with a lower bound of their neighbours' cosines."""
    axes = directions(size)
    both = points.withColumn("query", F.lit(False)).unionByName(queries.withColumn("query", F.lit(True)), True)

    def place(batches):
        for batch in batches:
            part = part_of(units(matrix(batch.column("vector"))) @ axes, splits) if batch.num_rows else []
            yield batch.append_column("part", pa.array(part, pa.int64()))

    def order(batches):
        leaf = 0
        for batch in batches:
            asks = batch.column("query").to_numpy(zero_copy_only=False)
            at, ask = np.flatnonzero(~asks), np.flatnonzero(asks)
            vectors = units(matrix(batch.column("vector"))) if batch.num_rows else np.zeros((0, size))
            groups = [at[rows] for rows in leaves(vectors[at] @ axes)]
            bound = np.full(batch.num_rows, -1.0)
            for start in range(0, len(ask) if len(at) >= found else 0, 1024):
                some = ask[start:start + 1024]
                bound[some] = np.partition(vectors[some] @ vectors[at].T, -found, axis=1)[:, -found]
            number = np.concatenate([[leaf + i] * len(rows) for i, rows in enumerate(groups)] + [[-1] * len(ask)])
            leaf += len(groups)
            rows = np.concatenate([*groups, ask]).astype(np.int64)
            taken = batch.select(["query", *_KEY, "ids", "vector"]).take(pa.array(rows))
            yield taken.append_column("leaf", pa.array(number.astype(np.int64))).append_column("bound", pa.array(bound[rows]))

    kind = dict(points.dtypes)
    schema = f"query boolean, key long, key2 long, ids {kind['ids']}, vector {kind['vector']}"
    placed = both.select("query", *_KEY, "ids", "vector").mapInArrow(place, schema + ", part long")
    return placed.repartition("part").sortWithinPartitions("part").mapInArrow(order, schema + ", leaf long, bound double")


class Search:
    """The nearest points of a block of queries, over one part of the tree after another."""

    def __init__(self, queries: np.ndarray, bound: np.ndarray, found: int):
        self.unit = units(queries)
        self.axes = directions(queries.shape[1])
        self.projected = self.unit @ self.axes
        self.best = np.full((len(queries), found), -np.inf)
        self.bound = bound - _SLACK
        self.reach = chi_square_quantile(CONFIDENCE)
        self.compared = 0

    def worst(self) -> np.ndarray:
        """The cosine that a point must reach to be among a query's nearest."""
        return np.maximum(self.bound, self.best[:, -1] - _SLACK)

    def visit(self, vectors: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, row of ``vectors``) that may be among the nearest; leaves start at ``starts``."""
        unit = units(vectors)
        points = unit @ self.axes
        ends = np.append(starts[1:], len(unit))
        gap = np.zeros((len(self.unit), len(starts)))
        for i, side in enumerate(self.projected.T):
            low, high = np.minimum.reduceat(points[:, i], starts), np.maximum.reduceat(points[:, i], starts)
            gap += np.maximum(np.maximum(low - side[:, None], side[:, None] - high), 0)**2
        nearest_first = np.argsort(gap, axis=1)
        asking, pairs = np.arange(len(self.unit)), []
        for place in range(len(starts)):
            leaf = nearest_first[asking, place]
            # The stopping test: gaps only grow from here on, and bounds only tighten.
            going = gap[asking, leaf] <= self.reach * (2 - 2 * self.worst()[asking])
            asking, leaf = asking[going], leaf[going]
            if not len(asking):
                break
            order = np.argsort(leaf, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
                query, a, b = asking[group], starts[leaf[group[0]]], ends[leaf[group[0]]]
                cosine = self.unit[query] @ unit[a:b].T
                self.compared += cosine.size
                row, column = np.nonzero(cosine >= self.worst()[query, None])
                if len(row):
                    pairs.append((query[row], a + column, cosine[row, column]))
                    better = np.unique(row)
                    joined = np.concatenate([self.best[query[better]], cosine[better]], axis=1)
                    self.best[query[better]] = -np.sort(-joined, axis=1)[:, :self.best.shape[1]]
        if not pairs:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        query, row, cosine = map(np.concatenate, zip(*pairs))
        kept = cosine >= self.worst()[query]
        return query[kept], row[kept]


def _found_in(points: DataFrame, block: pa.Table, found: int) -> DataFrame:
    """``(key, key2, ids, score)``: for each query of the block, the nearest points of each task."""
    shared = points.sparkSession.sparkContext.broadcast(
        (matrix(block.column("vector").combine_chunks()), block.column("bound").to_numpy(),
         block.column("key").to_numpy(), block.column("key2").to_numpy()))

    def search(batches):
        queries, bound, key, key2 = shared.value
        state = Search(queries, bound, found)
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, leaf = matrix(batch.column(1)), batch.column(2).to_numpy()
            query, row = state.visit(vectors, np.flatnonzero(np.diff(leaf, prepend=leaf[0] - 1)))
            new = pa.table({"query": query, "score": (state.unit[query] * units(vectors)[row]).sum(axis=1),
                            "ids": batch.column(0).take(pa.array(row))})
            new = new.append_column("first", pc.list_element(new.column("ids"), 0))
            kept = pa.concat_tables([kept, new]) if kept else new
            kept = kept.sort_by([("query", "ascending"), ("score", "descending"), ("first", "ascending")])
            number = kept.column("query").to_numpy()
            place = np.arange(len(number)) - np.searchsorted(number, number)
            kept = kept.filter(pa.array(place < found)).combine_chunks()
        if kept and len(kept):
            number = kept.column("query").to_numpy()
            yield from pa.table({"key": key[number], "key2": key2[number], "ids": kept.column("ids"),
                                 "score": kept.column("score")}).to_batches()

    return points.select("ids", "vector", "leaf").mapInArrow(
        search, f"key long, key2 long, ids {dict(points.dtypes)['ids']}, score double")


def nearest(rows: DataFrame, is_query: Column, k: int = 5, column: str = "embedding", id_col: str = "vec_id") -> DataFrame:
    """``(query_id, rank, <id_col>, score)``: the ``k`` nearest other rows found for each query row.

    ``is_query`` marks the rows to search for; all rows are candidates but the query's own.
    ``score`` is the cosine in double precision; ranks follow it, then the smaller id.  The search is
    approximate: a neighbour is missed with a probability of at most ``1 - CONFIDENCE`` or so.

    Vectors that are null, empty, all zero, of an unusual length, or hold null or non-finite
    entries take no part, nor do rows with a null id.  Of rows with one id and vector, one counts.
    With fewer than ``k`` other rows all are returned.  Other columns are ignored.
    """
    found = k + 1  # a query's own vector is among them
    good = usable_vectors(rows, column).where(F.exists(column, lambda c: c != 0) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(column).alias("vector"), is_query.alias("asks"),
        F.xxhash64(column).alias("key"), F.xxhash64(F.lit(1), column).alias("key2"))
    n = good.count()
    kind = dict(rows.dtypes)[id_col]
    if not n:
        return rows.sparkSession.createDataFrame([], f"query_id {kind}, rank int, `{id_col}` {kind}, score double")
    share = F.pmod("key2", F.lit(1 << 30)) < int(min(1, SAMPLE / n) * (1 << 30))
    sample = matrix(good.where(share).select("vector").distinct().toArrow().column(0).combine_chunks())
    size = len(good.select("vector").first()[0])
    depth = max(0, min(math.ceil(math.log2(n / PART_VECTORS)), int(math.log2(max(len(sample), 8) / 8))))
    splits = upper_splits(units(sample) @ directions(size), depth) if len(sample) else np.zeros(1)

    # The smallest ids of each distinct vector; a distinct id is one candidate.
    smallest = F.dense_rank().over(Window.partitionBy(*_KEY).orderBy("id"))
    points = good.select("id", "vector", *_KEY, smallest.alias("place")).where(F.col("place") <= found).groupBy(*_KEY).agg(
        F.array_sort(F.collect_set("id")).alias("ids"), F.first("vector").alias("vector"))
    queries = good.where("asks").select(*_KEY, "vector").dropDuplicates(_KEY)
    index = stored(_index(points, queries, splits, size, found), "vector-index")

    asked = index.where("query")
    blocks = max(1, math.ceil(asked.count() * size * 8 / BLOCK_BYTES))
    answers = None
    for i in range(blocks):
        block = asked.where(F.pmod("key", F.lit(blocks)) == i).select(*_KEY, "vector", "bound").toArrow()
        if len(block):
            part = stored(_found_in(index.where("not query"), block, found), "neighbours")
            answers = answers.unionByName(part) if answers else part
    if answers is None:
        return rows.sparkSession.createDataFrame([], f"query_id {kind}, rank int, `{id_col}` {kind}, score double")
    top = top_per_group(answers.select(*_KEY, "score", F.explode("ids").alias("id")), _KEY, [F.desc("score"), "id"], found)
    lists = top.groupBy(*_KEY).agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("near"))
    asking = good.where("asks").select(F.col("id").alias("query_id"), *_KEY).distinct()
    # Without the query itself, those behind it move up.
    others = asking.join(lists, _KEY).select("query_id", F.slice(
        F.filter("near", lambda r: r["id"] != F.col("query_id")), 1, k).alias("near"))
    return others.select("query_id", F.posexplode("near").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(id_col), F.col("hit.score").alias("score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one in the ``embeddings`` table."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(rows, F.col("vec_id") % 50 == 0)
