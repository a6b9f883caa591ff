"""Helpers shared by the document operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptspace.session import checkpoint_root, ship_package


def byte_texts(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def prepare(spark: SparkSession) -> None:
    """Register the shared checkpoint folder and make this package importable on executors."""
    checkpoint_root(spark)
    ship_package(spark)


def row_hash(df: DataFrame) -> Column:
    """Hash of all columns of a row, nulls included. It tells rows apart whose ids are null or shared; only equal rows share it."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def partitions_for(spark: SparkSession, units: int, per_partition: int) -> int:
    """Partitions that hold ``per_partition`` units each, at least the session's shuffle setting."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-units // per_partition))


def numbered_columns(df: DataFrame) -> DataFrame:
    """``df`` with its columns named c0, c1, ... while an operator adds columns of its own."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    while name.lower() in {c.lower() for c in df.columns}:
        name = f"_{name}"
    return name


def keep_columns(df: DataFrame, **parts: str) -> DataFrame:
    """Only the named columns, under fixed internal names, so other columns can't clash."""
    return df.select(*[F.col(f"`{source}`").alias(name) for name, source in parts.items()])
