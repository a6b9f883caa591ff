"""Session helpers: shared scratch folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows below which a side of a join counts as small enough to broadcast.  The
# lexicons, vocabulary (m rows) and concept tables stay far below this.
BROADCAST_ROW_LIMIT = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system; the session setting is
    used as is.  Only when the setting is missing (a local test session) a new
    local folder is created and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="conceptspace-ckpt-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:  # a session may refuse to change core settings at runtime
            pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/conceptspace/{purpose}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path in it, resolved as Spark's readers resolve it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Publish a folder written under a temporary name; False if ``dst`` is there already.

    Some file systems would move the folder into an existing one, so that case is told apart first.
    """
    fs, source = file_system(spark, src)
    target = file_system(spark, dst)[1]
    return not fs.exists(target) and bool(fs.rename(source, target))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; else leave it to a shuffle join."""
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def small_table(spark: SparkSession, rows: list[tuple] | pd.DataFrame, schema: str) -> DataFrame:
    """A table of rows that the driver holds.

    They go to Spark as Arrow data. From plain lists, Spark would start further Python workers on every core to
    unpack them, and these stay in memory beside the workers of other steps.
    """
    if isinstance(rows, pd.DataFrame):
        return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False), schema)
    names = StructType.fromDDL(schema).names
    columns = zip(*rows) if rows else ((),) * len(names)
    return spark.createDataFrame(pa.table([pa.array(list(c)) for c in columns], names), schema)


def default_parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it arrived in fewer partitions than that.

    Large inputs already come in many file splits and are left alone; a few
    large files (one split per file) would otherwise tokenize on a few cores.
    """
    want = default_parallelism(df.sparkSession)
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers (once per Spark context).

    Vectorized UDFs and ``mapInPandas`` functions are pickled by reference to
    this package, so executors need it on their path.  The package is zipped
    and added with ``addPyFile``, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import zipfile
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="conceptspace-pkg-")
    archive = os.path.join(out_dir, "conceptspace.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
