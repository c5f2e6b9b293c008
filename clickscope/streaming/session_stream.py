"""Continuous session roll-up over arriving action-log files.

A streaming aggregation keeps one partial roll-up per session in the state
store (no watermark: a row arriving days later, in a later date partition,
still joins its session). Each micro-batch writes the sessions it changed
into that batch's own partition of an update log; the current roll-up is the
latest version of every session. Replaying a batch after a restart rewrites
the same partition, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscope import schemas
from clickscope.operators.actions import normalize_actions
from clickscope.operators.sessions import SESSION_COLUMNS, seconds_between
from clickscope.runtime import fresh_dir
from clickscope.sources.results import ResultStore
from clickscope.streaming.sources import stream_table

UPDATES = "session_updates"


def rollup_state(actions: DataFrame) -> DataFrame:
    """The per-session aggregate kept in streaming state."""
    return actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.collect_set("search_keyword").alias("search_keywords"),
        F.collect_set("click_category_id").alias("click_category_ids"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("step_length"),
    )


class SessionRollupStream:
    def __init__(self, spark: SparkSession, store_root: str):
        self.spark = spark
        self.store = ResultStore(spark, store_root)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        shaped = batch.select(
            "session_id", "user_id",
            F.array_sort("search_keywords").alias("search_keywords"),
            F.array_sort("click_category_ids").alias("click_category_ids"),
            "start_time", "end_time",
            seconds_between(F.col("start_time"), F.col("end_time")).alias("visit_length"),
            "step_length", F.lit(int(batch_id)).cast("bigint").alias("batch_id"),
        )
        self.store.replace(UPDATES, shaped, "batch_id", int(batch_id))

    def start(self, actions_dir: str, checkpoint_dir: str, available_now: bool = True,
              files_per_trigger: int | None = None) -> StreamingQuery:
        raw = stream_table(self.spark, actions_dir, "visit_actions", schemas.VISIT_ACTIONS, files_per_trigger)
        writer = rollup_state(normalize_actions(raw)).writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint_dir).foreachBatch(self._write)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def current(self) -> DataFrame:
        """The latest version of every session."""
        updates = self.store.read(UPDATES, [*SESSION_COLUMNS, "batch_id"])
        latest = Window.partitionBy("session_id").orderBy(F.desc("batch_id"))
        return updates.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1).select(
            *SESSION_COLUMNS)


def session_rollup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the action log as a stream and return the maintained roll-up."""
    root = fresh_dir(spark, "session-stream")
    job = SessionRollupStream(spark, f"{root}/tables")
    job.start(tables_dir, f"{root}/_checkpoint").awaitTermination()
    return job.current()
