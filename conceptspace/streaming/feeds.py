"""Streaming sources over parquet folders (or a single parquet file)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from conceptspace.session import file_system
from conceptspace.sources.tables import SCHEMAS


def parquet_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over parquet files with the declared schema of ``table``.

    ``path`` may be a folder that receives new files, or one parquet file;
    files are taken oldest first.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, hpath = file_system(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)
