"""Dense 0..N-1 (or 1..N) numbering of a DataFrame in a total order, without a
single-partition window.

The rows are range-partitioned on the order keys and sorted within each
range; the ranged rows are checkpointed so that partition membership and
in-partition positions are fixed; each range's row count gives its offset
(one row per range, a tiny table that is broadcast); the number of a row is
its range offset plus its position inside the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conceptspace.session import checkpoint_root


def dense_number(df: DataFrame, order: list[Column], id_col: str, start: int = 0,
                 num_ranges: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ``order``.

    ``order`` must be a total order (ties broken down to a unique key) so the
    numbering is deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_range", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    out = ranged.join(F.broadcast(offsets.select("_range", "_offset", "_first")), "_range")
    out = out.withColumn(id_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(start)).cast("bigint"))
    return out.drop("_range", "_pos", "_offset", "_first")
