"""Looking up a value for every distinct term of a corpus, without a hot key.

To score documents by a table with a row for each distinct term (a word count,
the number of pieces, a probability), the plain way explodes each document into
its terms and shuffles these.  Here the documents of a task are packed into
*blocks* first.  A block lists its distinct terms once, and its documents refer
to them by position.  Only the lists are shuffled, by term, and the values come
back to their block.  A term that every document holds costs one row a block.

A packed table has one row a document: ``block``, the columns of the caller,
``refs`` (compressed positions) and, in the first row of each block alone, the
list ``terms``.  It is stored, so block numbers hold when a task is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TERMS = 1_000_000  # distinct terms at which a block is closed


def pack(values: np.ndarray) -> bytes:
    """Compress an array of 32-bit integers."""
    raw = np.ascontiguousarray(values, np.int32).tobytes()
    return pa.compress(raw, codec="zstd", asbytes=True) if raw else b""


def unpack(data: bytes, size: int) -> np.ndarray:
    """The ``size`` integers of a packed array."""
    return np.frombuffer(pa.decompress(data, 4 * size, "zstd", asbytes=True), np.int32) if size else np.zeros(0, np.int32)


def block_number(count: int) -> int:
    """A number for the ``count``-th block of this task that no other task uses."""
    return (TaskContext.get().partitionId() << 32) + count


def block_batch(number: int, columns: dict[str, pa.Array], terms: dict[str, pa.Array]) -> pa.RecordBatch:
    """Arrow rows of one block; each list in ``terms`` goes into the first row."""
    n = len(next(iter(columns.values())))
    arrays = {"block": pa.array(np.full(n, number, np.int64)), **columns}
    for name, values in terms.items():
        offsets = pa.array([0] + [len(values)] * n, pa.int32())
        filled = pa.ListArray.from_arrays(offsets, values)
        arrays[name] = filled if n == 1 else pa.concat_arrays([filled.slice(0, 1), pa.nulls(n - 1, filled.type)])
    return pa.RecordBatch.from_arrays(list(arrays.values()), list(arrays))


def term_rows(packed: DataFrame, *lists: str) -> DataFrame:
    """``(block, pos, <lists>)``: the distinct terms of each block, one a row."""
    rows = packed.where(F.col(lists[0]).isNotNull()).select(
        "block", F.posexplode(F.arrays_zip(*lists)).alias("pos", "term"))
    return rows.select("block", "pos", *[F.col("term")[c].alias(c) for c in lists])


def resolve(packed: DataFrame, values: DataFrame, score: Callable[[pa.Table, pa.Table], pa.Table],
            schema: str) -> DataFrame:
    """Bring ``values`` (block, pos, ...) back to their blocks and score the documents.

    ``score`` gets the documents of one block and its values in order of ``pos``.
    """
    def of_block(docs: pa.Table, found: pa.Table) -> pa.Table:
        return score(docs, found.sort_by("pos"))

    # Both sides stem from one table; new column identities keep them apart.
    values = values.toDF(*values.columns)
    return packed.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(of_block, schema)
