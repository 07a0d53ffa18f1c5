"""Writers: tables, ordered text reports and per-document text files."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet (replacing earlier output) and return the stored rows.

    Overwrite mode makes a rerun after a failure replace, never duplicate,
    the output.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path).select(*df.columns)


def write_lines(lines: DataFrame, path: str, order_col: str = "seq") -> None:
    """Write the ``line`` column as a text file in ``order_col`` order.

    The global sort range-partitions the lines, so part files follow each
    other in order and no task holds the whole report.
    """
    (lines.orderBy(order_col).select("line")
     .write.mode("overwrite").option("lineSep", "\n").text(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


def write_analysis(analysis: DataFrame, path: str) -> None:
    """Store the nested per-document analysis as Parquet (maps and lists kept)."""
    analysis.write.mode("overwrite").parquet(path)


def read_analysis(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored analysis; no rescoring is needed for the reports."""
    return spark.read.parquet(path).select("doc_id", "total_weight", "topic_weights", "topic_terms")


def assert_unique(df: DataFrame, key: str) -> None:
    """Fail when two rows share ``key``; only the clashing keys are gathered."""
    clashes = df.groupBy(key).count().where(F.col("count") > 1).limit(20).collect()
    if clashes:
        names = ", ".join(str(r[key]) for r in clashes)
        raise ValueError(f"repeated {key}: {names}")


def _file_system(folder: str):
    from pyarrow import fs as pafs

    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_text_files(docs: DataFrame, folder: str) -> None:
    """Write one UTF-8 file per ``(file_name, text)`` row into ``folder``, which must be new or empty.

    Fails before writing anything when two rows share a file name.  Every
    task writes its own rows straight to the shared folder, so no text passes
    through the driver.  A file is written under a hidden name and renamed once it is
    whole, so a task that is repeated or lost leaves no half file.
    """
    from pyarrow import fs as pafs

    assert_unique(docs, "file_name")
    filesystem, base = _file_system(folder)
    if filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
        raise ValueError(f"{folder} already holds files")
    filesystem.create_dir(base, recursive=True)

    def write_batches(batches):
        import pandas as pd

        fs_, root = _file_system(folder)
        for pdf in batches:
            sizes = []
            for name, text in zip(pdf["file_name"], pdf["text"]):
                payload = (text or "").encode("utf-8")
                part = f"{root}/.{name}.{uuid.uuid4().hex}"
                with fs_.open_output_stream(part) as out:
                    out.write(payload)
                if fs_.get_file_info(f"{root}/{name}").type == pafs.FileType.NotFound:
                    fs_.move(part, f"{root}/{name}")
                else:  # an earlier attempt of this task got that far
                    fs_.delete_file(part)
                sizes.append(len(payload))
            yield pd.DataFrame({"file_name": pdf["file_name"], "n_bytes": sizes})

    written = docs.select("file_name", "text").mapInPandas(
        write_batches, "file_name string, n_bytes long")
    written.write.format("noop").mode("overwrite").save()


def read_text_files(names: DataFrame, folder: str) -> DataFrame:
    """Read the named files of ``folder`` back as ``(file_name, text)``.

    Empty files are returned too (Spark's file readers skip them).
    """
    def read_batches(batches):
        import pandas as pd

        fs_, root = _file_system(folder)
        for pdf in batches:
            texts = []
            for name in pdf["file_name"]:
                with fs_.open_input_stream(f"{root}/{name}") as src:
                    texts.append(src.read().decode("utf-8"))
            yield pd.DataFrame({"file_name": pdf["file_name"], "text": texts})

    return names.select("file_name").mapInPandas(read_batches, "file_name string, text string")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (shared) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
