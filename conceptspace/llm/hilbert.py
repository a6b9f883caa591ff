"""Order documents along a Hilbert curve and cut the order into shards.

Neighbours on the curve are close in every chosen metadata column, so each
shard covers a small box of them and a filter on any of the columns skips most files.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conceptspace.llm.common import numbered_columns, prepare
from conceptspace.operators.numbering import dense_number


def hilbert_index(cells: list[np.ndarray], bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each point; ``cells`` holds its coordinates, ``bits`` bits each.

    The usual way: undo the turns of the sub-cubes from the top bit down, Gray-decode, then interleave the bits.
    """
    x = [np.asarray(c, np.int64).copy() for c in cells]
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for axis in x:
            turned = (axis >> b & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            if axis is not x[0]:
                axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | ((axis ^ flip) >> b & 1)
    return index


def _order_key(df: DataFrame, column: str, kind: T.DataType) -> Column:
    """A number that orders like the column. Of strings it holds the six bytes after what all of them begin with."""
    if not isinstance(kind, T.StringType):
        return F.col(column).cast("double")
    low, high = (v.encode() if v else b"" for v in df.agg(F.min(column), F.max(column)).first())
    same = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    tail = F.substring(F.encode(F.col(column), "utf-8"), same + 1, 6)
    return F.conv(F.rpad(F.hex(tail), 12, "0"), 16, 10).cast("double")


def curve_shards(rows: DataFrame, by: list[str], shards: int, ties: list[str], bits: int = 6) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (0.. within it) along the Hilbert curve over the columns ``by``.

    Each column is quantised to at most 2^bits cells of about equal counts (nulls: the first cell).
    Shards are runs of the curve and their counts differ by one at most; rows in one cell are
    ordered by ``ties``, and equal rows are interchangeable. All columns of ``rows`` are carried along, so leave
    texts out unless the result is to be written. An empty table stays empty.
    """
    prepare(rows.sparkSession)
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    by, ties = ([f"c{names.index(c)}" for c in chosen] for chosen in (by, ties))
    rows = numbered_columns(rows.select(*[F.col(f"`{c}`") for c in names])).checkpoint()
    kinds = {f.name: f.dataType for f in rows.schema}
    keys = [_order_key(rows, c, kinds[c]) for c in by]
    steps = [i / 2**bits for i in range(1, 2**bits)]
    cuts = rows.agg(*[F.percentile_approx(k, steps, 2000).alias(f"c{i}") for i, k in enumerate(keys)]).first()
    edges = [np.unique(np.array(c or [], float)) for c in cuts]

    def place(*values: pa.Array) -> pa.Array:
        numbers = [np.nan_to_num(v.cast(pa.float64()).to_numpy(zero_copy_only=False), nan=-np.inf) for v in values]
        # few distinct values still spread over the whole axis, so that every column counts alike
        cells = [np.searchsorted(e, n, "right") * 2**bits // (len(e) + 1) for e, n in zip(edges, numbers)]
        return pa.array(hilbert_index(cells, bits))

    placed = rows.withColumn("curve", F.arrow_udf(place, "long")(*keys))
    ranked = dense_number(placed, [F.col("curve"), *map(F.col, ties)], "rank")
    n = rows.count()
    shard = F.floor(F.col("rank") * shards / F.lit(max(n, 1)).cast("decimal(20,0)")).cast("int")
    first = F.ceil(F.col("shard") * F.lit(n).cast("decimal(20,0)") / shards).cast("long")
    return (ranked.withColumn("shard", shard).withColumn("slot", F.col("rank") - first)
            .select(*[f"c{i}" for i in range(len(names))], "shard", "slot").toDF(*names, "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in slot order in files of about equal size."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
