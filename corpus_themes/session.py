"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "corpus-themes", **conf: str) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC timestamps.

    The master and the number of shuffle partitions are set only when given, so
    that the values of ``spark-submit`` hold on a cluster.
    """
    builder = (
        SparkSession.builder
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # HTML pages can be large; keep Arrow batches for the parsing UDF small.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Numbering and label propagation checkpoint often; drop unused ones.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_setting(spark: SparkSession) -> str | None:
    """The shared folder that ``spark.checkpoint.dir`` names, if it is set."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)


def _local_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh temporary folder, allowed only where one machine runs everything."""
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all "
                         "executors share; a machine-local folder is used on local masters only")
    return tempfile.mkdtemp(prefix=prefix)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a local master gets a fresh temporary folder;
    any other master is an error.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_setting(spark) or _local_folder(spark, "corpus-themes-ckpt-"))
    return sc.getCheckpointDir()


def stored(df: DataFrame, label: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    Cuts the lineage: later stages reread the files when an executor is lost.
    Every call takes a folder of its own, so no result replaces another.
    ``schema`` gives other types to read the same columns with.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(schema or df.schema).parquet(path)


_LOCAL_OUTPUT_ROOT: list[str] = []


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and reports.

    Taken from ``corpus_themes.output.dir`` when set, else a stable folder
    inside the cluster's shared ``spark.checkpoint.dir``.  Only when neither is
    set (a local run) is a fresh temporary folder used for the process.
    """
    explicit = spark.conf.get("corpus_themes.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    shared = shared_setting(spark)
    if shared:
        return shared.rstrip("/") + "/corpus-themes-output"
    if not _LOCAL_OUTPUT_ROOT:
        _LOCAL_OUTPUT_ROOT.append(_local_folder(spark, "corpus-themes-out-"))
    return _LOCAL_OUTPUT_ROOT[0]


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A new output folder, so that no run replaces the result of another."""
    return output_path(spark, *parts, f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")


def table_state(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Size, number of files and modification time of a stored table."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = files.getContentSummary(where)
    return summary.getLength(), summary.getFileCount(), files.getFileStatus(where).getModificationTime()


def dataset_tag(tables_dir: str) -> str:
    """Short stable tag of a tables folder, to keep stored results apart per input."""
    import hashlib

    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
