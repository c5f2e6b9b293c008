"""Payments credited to the ad that their user last clicked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.parse import ntz_epoch_seconds

BUCKET_MS = 3_600_000


def ad_payment_attribution(clicks: DataFrame, actions: DataFrame, window_hours: int = 24) -> DataFrame:
    """Clicks per ad, with the payments and paying users credited to it.

    A payment is credited to its user's latest click at or before it and at
    most ``window_hours`` earlier (of clicks at one moment, to the smallest
    ad). This as-of join never sorts a user's whole history: timelines are cut
    into hours, a payment looks for a click in its own hour first, and
    otherwise takes the last click of an earlier hour, carried forward over
    one row per user and hour. Equal moments are folded before that.
    """
    if int(window_hours) < 0:
        raise ValueError("the window must not be negative")
    shown = clicks.groupBy("ad_id").agg(F.count("*").alias("click_count"))
    clicked = clicks.where(F.col("user_id").isNotNull()).groupBy("user_id", F.unix_millis("ts").alias("at")).agg(F.min("ad_id").alias("ad_id"))
    paid = actions.where(
        F.col("user_id").isNotNull() & F.col("action_time").isNotNull()
        & (F.col("pay_category_ids").isNotNull() | F.col("pay_product_ids").isNotNull())
    ).groupBy("user_id", (ntz_epoch_seconds(F.col("action_time")) * 1000).alias("at")).agg(F.count("*").alias("payments"))
    click = F.struct(F.col("at").alias("clicked_at"), F.col("ad_id"))
    events = clicked.select("user_id", "at", click.alias("click"), F.lit(0).cast("bigint").alias("payments")).unionByName(
        paid.select("user_id", "at", F.lit(None).cast("struct<clicked_at:bigint,ad_id:bigint>").alias("click"), "payments")
    ).withColumn("bucket", F.floor(F.col("at") / BUCKET_MS))
    # At one moment the click comes first ("payments" is 0), so the payment sees it.
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("at", "payments").rowsBetween(Window.unboundedPreceding, 0)
    near = events.withColumn("last_click", F.last("click", ignorenulls=True).over(in_bucket)).where("payments > 0")
    earlier = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("user_id", "bucket").agg(F.max("click").alias("click")).select(
        "user_id", "bucket", F.last("click", ignorenulls=True).over(earlier).alias("carried"))
    credited = near.join(carried, ["user_id", "bucket"]).withColumn("last_click", F.coalesce("last_click", "carried")).where(
        F.col("at") - F.col("last_click.clicked_at") <= int(window_hours) * 3_600_000)
    per_ad = credited.groupBy(F.col("last_click.ad_id").alias("ad_id"), "user_id").agg(F.sum("payments").alias("payments")).groupBy(
        "ad_id").agg(F.sum("payments").alias("paid_count"), F.count("*").alias("paying_users"))
    return shown.join(per_ad, "ad_id", "left").select(
        "ad_id", "click_count", F.coalesce("paid_count", F.lit(0)).alias("paid_count"), F.coalesce("paying_users", F.lit(0)).alias("paying_users"))


# DuckDB SQL for ad_payment_attribution over clean clicks ({clean}) and typed actions ({actions}), {hours} back.
AD_PAYMENT_ATTRIBUTION_SQL = """
WITH c AS ({clean}),
m AS (SELECT user_id, ts, min(ad_id) AS ad_id FROM c GROUP BY ALL),
p AS (SELECT user_id, CAST(action_time AS TIMESTAMP) AS t FROM ({actions})
      WHERE user_id IS NOT NULL AND action_time IS NOT NULL AND (pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL)),
j AS (SELECT p.user_id, m.ad_id FROM p ASOF JOIN m ON p.user_id = m.user_id AND p.t >= m.ts
      WHERE m.ts >= p.t - INTERVAL {hours} HOUR),
a AS (SELECT ad_id, count(*) AS paid_count, count(DISTINCT user_id) AS paying_users FROM j GROUP BY ad_id),
s AS (SELECT ad_id, count(*) AS click_count FROM c GROUP BY ad_id)
SELECT s.ad_id, s.click_count, coalesce(a.paid_count, 0) AS paid_count, coalesce(a.paying_users, 0) AS paying_users
FROM s LEFT JOIN a USING (ad_id)
"""
