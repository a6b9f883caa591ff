"""Answer request streams against a saved model, each request exactly once.

Every micro-batch's answers are written with ``foreachBatch`` to a folder
named by the batch id.  After a restart Spark replays an unfinished batch
with the same id and the same input, which overwrites its folder, so the
answer table never holds a request twice and never misses one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_answering(requests: DataFrame, answer: Callable[[DataFrame], DataFrame], table_path: str,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``answer`` on every batch of ``requests`` and append its rows to ``table_path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        answer(batch).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    writer = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_answers(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_path).select(*columns)
