"""Streaming jobs over the ad-click feed.

``run_click_stream`` turns the raw feed into distinct typed clicks and a
quarantine. ``AdRealtimeJob`` additionally maintains the per-user daily
counts, the blacklist and the clean ad statistics while messages arrive.
Both take a folder in which feed files arrive, or any streaming DataFrame with
the columns of the feed (one read from a message broker, for example).

Restart safety: the feed is replayable and has a checkpoint, and every write
of a micro-batch replaces whole partitions (the batch's own partitions of the
click log and the days it touched). A batch replayed after a failure therefore
writes the same partitions again instead of adding to them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscope import schemas
from clickscope.operators import ads, attribution
from clickscope.operators.actions import normalize_actions
from clickscope.runtime import fresh_dir, shared_dir
from clickscope.sources import tables
from clickscope.sources.results import ResultStore
from clickscope.streaming.click_log import ClickLog
from clickscope.streaming.sources import stream_table

FEED = "ad_click_feed"
ROLE_TABLES = {
    "user_clicks": "ad_user_click_count",
    "blacklist": "ad_blacklist",
    "stats": "ad_stat",
    "province_top": "ad_province_top3",
    "trend": "ad_click_trend",
}
USER_CLICK_COLUMNS = ["date", "user_id", "ad_id", "click_count"]
STAT_COLUMNS = ["date", "province", "city", "ad_id", "click_count"]
TOP_COLUMNS = ["date", "province", "ad_id", "click_count"]
TREND_COLUMNS = ["date", "hour", "minute", "ad_id", "click_count"]


def feed_stream(spark: SparkSession, feed: str | DataFrame, files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream: ``feed`` itself, or the files arriving in the folder that it names."""
    if isinstance(feed, DataFrame):
        return feed
    return stream_table(spark, feed, FEED, schemas.AD_CLICK_FEED, files_per_trigger)


def _start(stream: DataFrame, checkpoint: str, available_now: bool, sink: str | Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Write a stream to Parquet files in the folder ``sink``, or hand its micro-batches to the function ``sink``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(sink).start() if callable(sink) else writer.format("parquet").start(sink)


def batch_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid clicks of the stored feed, computed in batch."""
    return ads.distinct_clicks(ads.valid_clicks(ads.parse_messages(tables.scan_ad_feed(spark, tables_dir))))


@dataclass
class ClickStreamOutput:
    log: ClickLog
    quarantine_path: str

    def clicks(self) -> DataFrame:
        return self.log.read().select(*ads.CLICK_COLUMNS)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantine_path)


def start_click_stream(spark: SparkSession, feed: str | DataFrame, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True, files_per_trigger: int | None = None
                       ) -> tuple[list[StreamingQuery], ClickStreamOutput]:
    """Start the parse/de-duplicate stream (clicks) and the quarantine stream."""
    parsed = ads.parse_messages(feed_stream(spark, feed, files_per_trigger))
    out = ClickStreamOutput(ClickLog(spark, f"{out_dir}/clicks"), f"{out_dir}/quarantine")
    return [
        _start(ads.valid_clicks(parsed), f"{checkpoint_dir}/clicks", available_now, out.log.add),
        _start(ads.invalid_messages(parsed), f"{checkpoint_dir}/quarantine", available_now, out.quarantine_path),
    ], out


def run_click_stream(spark: SparkSession, feed: str | DataFrame, out_dir: str | None = None,
                     checkpoint_dir: str | None = None) -> ClickStreamOutput:
    """Replay the feed to its end and return the written outputs."""
    out_dir = out_dir or fresh_dir(spark, "ad-click-stream")
    queries, out = start_click_stream(spark, feed, out_dir, checkpoint_dir or f"{out_dir}/_checkpoints")
    for q in queries:
        q.awaitTermination()
    return out


class AdRealtimeJob:
    """Maintains the ad tables from the click stream, one micro-batch at a time.

    Each micro-batch adds its new distinct clicks to the click log. The days
    they fall on are then recomputed from the log: user counts, the blacklist
    (users reaching ``threshold`` on one ad in one day; once listed, always
    listed), and, for those days and every day on which a newly listed user
    clicked, the clean statistics, province top three and minute trend.
    Recomputing a day replaces that day's partition; other days of the log are
    not read. The days of newly listed users come from the daily user counts.

    Without ``statistics`` only the click log and the blacklist are kept.
    """

    def __init__(self, spark: SparkSession, store_root: str, threshold: int, statistics: bool = True):
        if threshold is None or int(threshold) < 1:
            raise ValueError("the blacklist threshold must be at least 1")
        self.spark = spark
        self.store = ResultStore(spark, store_root)
        self.log = ClickLog(spark, self.store.path("ad_click_log"))
        self.threshold = int(threshold)
        self.statistics = statistics
        self.store.ensure(ROLE_TABLES["blacklist"], "user_id bigint, batch_id bigint", "batch_id")
        for role, cols in (("user_clicks", "user_id bigint, ad_id bigint, click_count bigint"),
                           ("stats", "province string, city string, ad_id bigint, click_count bigint"),
                           ("province_top", "province string, ad_id bigint, click_count bigint"),
                           ("trend", "hour string, minute string, ad_id bigint, click_count bigint")):
            if statistics:
                self.store.ensure(ROLE_TABLES[role], f"{cols}, date string", "date")

    # -- reading the maintained tables ------------------------------------------
    def blacklist(self) -> DataFrame:
        return self.store.read(ROLE_TABLES["blacklist"], ["user_id"]).distinct()

    def user_clicks(self) -> DataFrame:
        return self.store.read(ROLE_TABLES["user_clicks"], USER_CLICK_COLUMNS)

    def stats(self) -> DataFrame:
        return self.store.read(ROLE_TABLES["stats"], STAT_COLUMNS)

    def province_top(self) -> DataFrame:
        return self.store.read(ROLE_TABLES["province_top"], TOP_COLUMNS)

    def trend(self) -> DataFrame:
        return self.store.read(ROLE_TABLES["trend"], TREND_COLUMNS)

    # -- one micro-batch ------------------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        days = self.log.add(batch, batch_id)
        if not days:
            return
        touched = ads.user_clicks(self.log.read(days).select(*ads.CLICK_COLUMNS))
        if self.statistics:
            self.store.replace_many(ROLE_TABLES["user_clicks"], touched, "date", days)
            touched = self.user_clicks().where(F.col("date").isin(days))
        earlier = self.store.read(ROLE_TABLES["blacklist"], ["user_id", "batch_id"]).where(
            F.col("batch_id") < int(batch_id)).select("user_id")
        shared_dir(self.spark)
        # Cut the lineage to the blacklist files before writing into the same table.
        new_users = ads.blacklist(touched, self.threshold).join(earlier, "user_id", "left_anti").checkpoint()
        self.store.replace(ROLE_TABLES["blacklist"],
                           new_users.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")),
                           "batch_id", int(batch_id))
        if not self.statistics:
            return
        listed_days = self.user_clicks().join(new_users, "user_id", "left_semi").select("date").distinct()
        redo = sorted(set(days) | {r.date for r in listed_days.collect()})
        clean = ads.clean_clicks(self.log.read(redo).select(*ads.CLICK_COLUMNS), self.blacklist())
        day_stats = ads.ad_stats(clean)
        self.store.replace_many(ROLE_TABLES["stats"], day_stats, "date", redo)
        self.store.replace_many(ROLE_TABLES["province_top"], ads.province_top(day_stats), "date", redo)
        self.store.replace_many(ROLE_TABLES["trend"], ads.click_trend(clean), "date", redo)

    def start(self, feed: str | DataFrame, checkpoint_dir: str, available_now: bool = True,
              files_per_trigger: int | None = None, quarantine_path: str | None = None) -> list[StreamingQuery]:
        parsed = ads.parse_messages(feed_stream(self.spark, feed, files_per_trigger))
        return [
            _start(ads.valid_clicks(parsed), f"{checkpoint_dir}/realtime", available_now, self.process_batch),
            _start(ads.invalid_messages(parsed), f"{checkpoint_dir}/quarantine", available_now,
                   quarantine_path or f"{self.store.root}/ad_quarantine"),
        ]

    def run_available(self, feed: str | DataFrame, checkpoint_dir: str, files_per_trigger: int | None = None) -> None:
        for q in self.start(feed, checkpoint_dir, True, files_per_trigger):
            q.awaitTermination()


DEFAULT_THRESHOLD = 5


def _replayed_job(spark: SparkSession, tables_dir: str, threshold: int, statistics: bool = True) -> AdRealtimeJob:
    root = fresh_dir(spark, "ad-realtime")
    job = AdRealtimeJob(spark, f"{root}/tables", threshold, statistics)
    job.run_available(tables_dir, f"{root}/_checkpoints")
    return job


# --- query functions over a tables folder -------------------------------------------

def ad_click_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid clicks after replaying the feed as a stream."""
    return run_click_stream(spark, tables_dir).clicks()


def ad_realtime_job(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The clean ad statistics maintained by the realtime job over the feed."""
    return _replayed_job(spark, tables_dir, threshold).stats()


def ad_blacklist(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The blacklist table kept by the realtime job as clicks arrive."""
    return _replayed_job(spark, tables_dir, threshold, statistics=False).blacklist()


def ad_user_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads.user_clicks(batch_clicks(spark, tables_dir))


def _clean(spark, tables_dir, threshold):
    clicks = batch_clicks(spark, tables_dir)
    return ads.clean_clicks(clicks, ads.blacklist(ads.user_clicks(clicks), threshold))


def ad_clicks_clean(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return _clean(spark, tables_dir, threshold)


def ad_stats(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return ads.ad_stats(_clean(spark, tables_dir, threshold))


def ad_province_top(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return ads.province_top(ads.ad_stats(_clean(spark, tables_dir, threshold)))


def ad_click_trend(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return ads.click_trend(_clean(spark, tables_dir, threshold))


def ad_blacklist_history(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """When, and on which ad, each blacklisted user first reached the threshold."""
    return ads.blacklist_history(batch_clicks(spark, tables_dir), threshold)


def ad_payment_attribution(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD,
                           window_hours: int = 24) -> DataFrame:
    """Which ads lead to sales: payments credited to the ad that their user last clicked."""
    actions = normalize_actions(tables.scan_actions(spark, tables_dir))
    return attribution.ad_payment_attribution(_clean(spark, tables_dir, threshold), actions, window_hours)


def ad_unique_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads.unique_users_approx(batch_clicks(spark, tables_dir))


DEFAULT_BACKFILL_DAY = "2026-06-10"


def ad_click_daily_batch(spark: SparkSession, tables_dir: str, threshold: int = DEFAULT_THRESHOLD,
                         day: str = DEFAULT_BACKFILL_DAY, store_root: str | None = None) -> DataFrame:
    """Recompute one day's clean statistics from the whole stored feed (late
    messages included) and replace that day in the ``ad_stat`` table of
    ``store_root`` (by default the lasting result tables); other days stay."""
    stats = ads.ad_stats(_clean(spark, tables_dir, threshold)).where(F.col("date") == day)
    store = ResultStore(spark, store_root or f"{shared_dir(spark)}/results")
    store.replace(ROLE_TABLES["stats"], stats, "date", day)
    return store.read_tag(ROLE_TABLES["stats"], STAT_COLUMNS, "date", day)
