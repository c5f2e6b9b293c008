"""The stored log of distinct ad clicks, which also finds redelivered ones."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import ads


class ClickLog:
    """Distinct clicks in a folder, partitioned by UTC day and by the micro-batch that brought them.

    A message and its redeliveries carry the same time, so all copies of a
    click fall on one day. A batch is therefore compared with the stored clicks
    of its own days alone, within its span of times, and the stream keeps no
    state that would grow with the feed. A click repeated a month later still counts once.
    """

    COLUMNS = "ts timestamp, province string, city string, user_id bigint, ad_id bigint, date string, batch_id bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # The folder must exist before the first batch reads it.
        spark.createDataFrame([], self.COLUMNS).write.mode("append").partitionBy("date", "batch_id").parquet(path)

    def read(self, days: list[str] | None = None) -> DataFrame:
        """Stored clicks with their day and batch, of all days or of ``days``."""
        rows = self.spark.read.schema(self.COLUMNS).parquet(self.path)
        return rows if days is None else rows.where(F.col("date").isin(days))

    def add(self, clicks: DataFrame, batch_id: int) -> list[str]:
        """Store the clicks that no earlier batch brought, and return their days.

        Batches are numbered in order. One that runs again after a failure is
        compared with the same earlier batches and so writes the same partitions.
        """
        batch_id = int(batch_id)
        # Read twice below, and parsed from the feed only once.
        rows = ads.with_date(ads.distinct_clicks(clicks)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = rows.groupBy("date").agg(F.min(F.unix_micros("ts")).alias("first"), F.max(F.unix_micros("ts")).alias("last")).collect()
            if not days:
                return []
            first, last = min(d["first"] for d in days), max(d["last"] for d in days)
            earlier = self.read([d["date"] for d in days]).where(
                (F.col("batch_id") < batch_id) & F.col("ts").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
            new = rows.join(earlier.select(*ads.CLICK_COLUMNS), ads.CLICK_COLUMNS, "left_anti")
            new.select(*ads.CLICK_COLUMNS, "date", F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("date", "batch_id").parquet(self.path)
        finally:
            rows.unpersist()
        stored = self.read([d["date"] for d in days]).where(F.col("batch_id") == batch_id)
        return sorted(r.date for r in stored.select("date").distinct().collect())
