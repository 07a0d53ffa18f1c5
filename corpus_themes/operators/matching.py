"""One-to-one matching of two small sets, such as the topics of two models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


def best_partners(similarity: np.ndarray) -> np.ndarray:
    """The column paired with each row so that the similarities sum to the most.

    ``similarity`` is square.  Rows join one at a time; each takes the cheapest chain of
    changed partners that ends in a free column, with prices that keep all costs at zero or above.
    """
    cost = similarity.max(initial=0.0) - similarity
    n = len(cost)
    holder = np.full(n, -1)  # row that holds each column
    row_price, column_price = np.zeros(n), np.zeros(n)
    for new in range(n):
        distance, before, done = np.full(n, np.inf), np.full(n, -1), np.zeros(n, bool)
        row, column, reached = new, -1, 0.0
        while row >= 0:
            step = reached + cost[row] - row_price[row] - column_price
            shorter = ~done & (step < distance)
            distance[shorter], before[shorter] = step[shorter], column
            column = int(np.argmin(np.where(done, np.inf, distance)))
            done[column], reached = True, distance[column]
            row = holder[column]
        row_price[new] += reached
        held = np.flatnonzero(done & (holder >= 0))
        row_price[holder[held]] += reached - distance[held]
        column_price[held] -= reached - distance[held]
        while column >= 0:
            holder[column] = holder[before[column]] if before[column] >= 0 else new
            column = before[column]
    return np.argsort(holder)


def match_topics(similarity: DataFrame, k: int) -> list[tuple[int, int, float, bool]]:
    """``(left, right, similarity, linked)`` for every two of ``k`` topics on either side.

    ``similarity`` holds at most ``k * k`` rows ``(left, right, similarity)``, numbered from 1; missing
    ones count as 0.
    """
    grid = np.zeros((k, k))
    for left, right, value in similarity.collect():
        grid[left - 1, right - 1] = value
    partner = best_partners(grid)
    return [(i + 1, j + 1, float(grid[i, j]), bool(partner[i] == j)) for i in range(k) for j in range(k)]
