"""State tables for ``foreachBatch`` sinks, split so that a batch rewrites only what it touches.

Micro-batch ``n`` reads versions older than ``n`` and writes version ``n`` with overwrite.  A batch
that is replayed after a failure therefore rewrites the same version from the same inputs, which
makes the sink idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class SplitTable:
    """A Parquet table whose rows are dealt over parts by a hash of ``key``.

    Stored as ``<path>/v=<batch>/part=<number>``.  A version holds the parts that its batch touched; the
    table is the newest version of each part.  The number of parts must stay the same for a stored table;
    choose it so that a part takes a few seconds to rewrite.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, parts: int = 64):
        self.spark, self.path, self.schema, self.key, self.parts = spark, path.rstrip("/"), schema, key, parts

    def part(self) -> Column:
        """The part that a row belongs to."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """Numbers of the parts that ``rows`` belong to."""
        return [r.part for r in rows.select(self.part().alias("part")).distinct().collect()]

    def newest(self, before: int | None = None) -> dict[int, int]:
        """Newest complete version of each part, older than batch ``before`` if given."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

        def numbers(folder, prefix: str) -> list[int]:
            names = [status.getPath().getName() for status in files.listStatus(folder)]
            return sorted(int(name[len(prefix):]) for name in names if name.startswith(prefix))

        found = {}
        for version in numbers(root, "v=") if files.exists(root) else []:
            folder = jvm.org.apache.hadoop.fs.Path(root, f"v={version}")
            if (before is None or version < before) and files.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
                found |= dict.fromkeys(numbers(folder, "part="), version)
        return found

    def read(self, before: int | None = None, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of all parts, or of the given ones, as they were before batch ``before``."""
        newest = self.newest(before)
        chosen = newest if parts is None else newest.keys() & set(parts)
        paths = [f"{self.path}/v={newest[part]}/part={part}" for part in sorted(chosen)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the parts that ``rows`` belong to; ``rows`` must hold them whole."""
        (rows.withColumn("part", self.part()).repartition("part").write.mode("overwrite")
         .partitionBy("part").parquet(f"{self.path}/v={batch_id}"))
