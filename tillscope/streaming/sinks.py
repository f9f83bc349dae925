"""An idempotent change-log sink for streaming aggregates.

Each micro-batch's updated rows go to their own ``batch_id=<n>`` folder; a
replayed batch overwrites its folder, so a restart never counts a row twice.
The current table is the newest row per key across all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class ChangeLog:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self, spark: SparkSession, schema) -> DataFrame:
        """The newest version of every key."""
        log = spark.read.schema(schema.add("batch_id", "long")).parquet(self.path)
        w = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return log.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn", "batch_id")
