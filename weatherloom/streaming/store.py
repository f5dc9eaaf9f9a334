"""Per-batch Parquet folders: the exactly-once sink behind the streaming jobs.

``foreachBatch`` may run a micro-batch again after a failure.  Every job here
writes batch ``N``'s output to its own folder ``batch=N`` with overwrite, and
only reads folders of earlier batches, so a replay rewrites the same rows.
Readers either take the newest row per key (upserts) or sum per-batch
partial aggregates (counters), always reading every batch folder once.

Jobs that must know what came before, such as earlier rows of a run, keep it
in an :class:`ArrivalStore`, where a batch reads only the hours it touches.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.plans.storage import try_read


class BatchStore:
    """A table made of one folder per micro-batch under ``root``."""

    def __init__(self, root: str):
        self.root = root

    def write(self, df: DataFrame, batch_id: int, partition_by: str | None = None) -> None:
        if partition_by:
            df = df.hint("rebalance", partition_by)  # else every task writes a file for every value
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(os.path.join(self.root, f"batch={batch_id}"))

    def read(self, spark: SparkSession) -> DataFrame | None:
        """Rows of all batches, with ``batch``; None if there are none."""
        return try_read(spark, self.root)

    def latest(self, spark: SparkSession, keys: list[str], columns: list[str]) -> DataFrame | None:
        """The newest row of each key over all batches."""
        df = self.read(spark)
        if df is None:
            return None
        newest = df.groupBy(*keys).agg(F.max(F.struct("batch", *[F.col(c) for c in columns])).alias("_r"))
        return newest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in columns])


class ArrivalStore:
    """Rows with ``received_at``, in one folder per hour of the week and micro-batch: ``hour=<0 to 167>/batch=<n>``.

    A row, its repeats and the other rows of its run share their time of arrival,
    however late they are read.  A batch therefore finds them in the folders of its
    own hours.  Of other weeks in these folders it reads only the files' footers, so
    its work follows its own size and not that of the table.  Rows without a time
    share the folder ``hour=-1``.
    """

    def __init__(self, root: str):
        self.root = root

    @staticmethod
    def _hour() -> Column:
        return F.coalesce(F.pmod(F.floor(F.unix_seconds("received_at") / 3600), F.lit(168)), F.lit(-1)).cast("int")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch; a replay replaces them.

        Rows are dealt out by hour first, so that an hour has as many files as its size
        asks for, and not one from every task, and a task sorts a bounded share of them.
        """
        (df.withColumn("hour", self._hour()).hint("rebalance", "hour").withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(self.root))

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All rows, with ``batch``; None if there are none."""
        return try_read(spark, self.root)

    def beside(self, rows: DataFrame) -> DataFrame | None:
        """Stored rows from the hours in which ``rows`` arrived, with ``batch``; None if there are none."""
        hours, first, last = rows.agg(F.collect_set(self._hour()), F.min(F.unix_micros("received_at")),
                                      F.max(F.unix_micros("received_at"))).first()
        if not hours:
            return None
        stored = try_read(rows.sparkSession, f"{self.root}/hour={{{','.join(map(str, sorted(hours)))}}}", self.root)
        if stored is None or first is None:
            return stored
        span = F.col("received_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        return stored.where(span | F.col("received_at").isNull())
