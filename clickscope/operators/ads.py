"""Ad-click parsing and statistics, for batch and streaming DataFrames.

A feed message is ``<epoch millis> <province> <city> <user_id> <ad_id>``.
The same expressions parse a stored log in batch and a live feed in a
stream; the statistics below are plain aggregations over typed clicks.
All calendar fields are UTC, derived from the instant itself, so they do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLICK_COLUMNS = ["ts", "province", "city", "user_id", "ad_id"]
DIGITS = r"^[0-9]+\z"
MILLIS_PER_DAY = 86_400_000
# Largest epoch-millisecond value a Spark timestamp can hold.
MAX_TIMESTAMP_MILLIS = 9_223_372_036_854_775


def parse_messages(feed: DataFrame) -> DataFrame:
    """Feed rows with the parsed click fields and a ``valid`` flag.

    Surrounding spaces are removed and the text is split at runs of spaces;
    a message is valid with exactly five fields whose first, fourth and fifth
    are decimal digits within bigint range.

    The split is produced by a one-element ``inline``, so it runs once per
    message: a filter on ``valid`` cannot be pushed below the generator and
    re-run the split for every field it reads.
    """
    split = feed.select(
        "log_partition", "log_offset", "received_at", "message",
        F.inline(F.array(F.struct(
            F.trim(F.col("message")).alias("_text"),
            F.split(F.trim(F.col("message")), " +").alias("_parts"),
        ))),
    )
    text, parts = F.col("_text"), F.col("_parts")

    def digits(i: int) -> Column:
        piece = parts.getItem(i)
        return F.when(piece.rlike(DIGITS), piece.try_cast("bigint"))

    millis, user, ad = digits(0), digits(3), digits(4)
    valid = (
        F.col("message").isNotNull() & (text != "") & (F.size(parts) == 5)
        & millis.isNotNull() & user.isNotNull() & ad.isNotNull()
        & (millis <= MAX_TIMESTAMP_MILLIS)
    )
    return split.select(
        "log_partition", "log_offset", "received_at", "message",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, F.timestamp_millis(millis)).alias("ts"),
        F.when(valid, parts.getItem(1)).alias("province"),
        F.when(valid, parts.getItem(2)).alias("city"),
        F.when(valid, user).alias("user_id"),
        F.when(valid, ad).alias("ad_id"),
    )


def valid_clicks(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("valid")).select(*CLICK_COLUMNS)


def invalid_messages(parsed: DataFrame) -> DataFrame:
    """Quarantined messages with their partition and offset."""
    return parsed.where(~F.col("valid")).select("log_partition", "log_offset", "received_at", "message")


def distinct_clicks(clicks: DataFrame) -> DataFrame:
    """Redeliveries (equal in all five fields) count once."""
    return clicks.dropDuplicates(CLICK_COLUMNS)


def utc_date(ts: Column) -> Column:
    """``yyyy-MM-dd`` UTC day of an instant."""
    ms = F.unix_millis(ts)
    return F.date_from_unix_date(((ms - ms % MILLIS_PER_DAY) / MILLIS_PER_DAY).cast("int")).cast("string")


def utc_hour_minute(ts: Column) -> tuple[Column, Column]:
    """Two-digit UTC hour and minute of an instant."""
    ms_of_day = F.unix_millis(ts) % MILLIS_PER_DAY
    hour = ((ms_of_day - ms_of_day % 3_600_000) / 3_600_000).cast("int")
    minute_ms = ms_of_day % 3_600_000
    minute = ((minute_ms - minute_ms % 60_000) / 60_000).cast("int")
    return F.lpad(hour.cast("string"), 2, "0"), F.lpad(minute.cast("string"), 2, "0")


def with_date(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("date", utc_date(F.col("ts")))


def user_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC day, user and ad."""
    return with_date(clicks).groupBy("date", "user_id", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def blacklist(user_counts: DataFrame, threshold: int) -> DataFrame:
    """Users with at least ``threshold`` clicks on one ad in one day."""
    if threshold is None or int(threshold) < 1:
        raise ValueError("the blacklist threshold must be at least 1")
    return user_counts.where(F.col("click_count") >= int(threshold)).select("user_id").distinct()


def blacklist_history(clicks: DataFrame, threshold: int) -> DataFrame:
    """For each blacklisted user, the day, ad and moment of first crossing ``threshold``, with that day's clicks.

    Only clicks of pairs that do cross are ranked, and the constant rank bound
    lets each task drop later clicks before the shuffle.
    """
    crossing = user_clicks(clicks).where(F.col("click_count") >= int(threshold))
    if int(threshold) < 1:
        raise ValueError("the blacklist threshold must be at least 1")
    order = Window.partitionBy("date", "user_id", "ad_id").orderBy("ts")
    crossed = with_date(clicks).join(crossing, ["date", "user_id", "ad_id"]).select(
        "date", "user_id", "ad_id", "click_count", "ts", F.row_number().over(order).alias("_rank")
    ).where(F.col("_rank") <= int(threshold)).where(F.col("_rank") == int(threshold))
    first = crossed.groupBy("user_id").agg(F.min(F.struct("ts", "ad_id", "date", "click_count")).alias("_first"))
    return first.select("user_id", "_first.date", "_first.ad_id", "_first.click_count", F.col("_first.ts").alias("crossed_at"))


def clean_clicks(clicks: DataFrame, listed: DataFrame) -> DataFrame:
    """Clicks of users not on the blacklist (a left anti join on user_id)."""
    return clicks.join(listed.select("user_id"), "user_id", "left_anti").select(*CLICK_COLUMNS)


def ad_stats(clean: DataFrame) -> DataFrame:
    """Clean clicks per UTC day, province, city and ad."""
    return with_date(clean).groupBy("date", "province", "city", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def province_top(stats: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-clicked ads per day and province (ties by ad id)."""
    per_province = stats.groupBy("date", "province", "ad_id").agg(
        F.sum("click_count").cast("bigint").alias("click_count")
    )
    order = Window.partitionBy("date", "province").orderBy(F.desc("click_count"), F.asc("ad_id"))
    return per_province.withColumn("_rank", F.row_number().over(order)).where(
        F.col("_rank") <= int(k)
    ).drop("_rank")


def click_trend(clean: DataFrame) -> DataFrame:
    """Clean clicks per UTC day, hour, minute and ad."""
    hour, minute = utc_hour_minute(F.col("ts"))
    return clean.select(utc_date(F.col("ts")).alias("date"), hour.alias("hour"), minute.alias("minute"),
                        "ad_id").groupBy("date", "hour", "minute", "ad_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


AD_USERS_LG_K = 14


def unique_users_approx(clicks: DataFrame, lg_k: int = AD_USERS_LG_K) -> DataFrame:
    """Estimated distinct users per UTC day and ad (HLL sketches)."""
    return with_date(clicks).groupBy("date", "ad_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_k)).cast("double").alias("approx_users")
    )


# DuckDB SQL for the distinct valid clicks of the stored feed (ad_click_feed).
AD_CLICKS_SQL = """
WITH m AS (SELECT string_split_regex(trim(message, ' '), ' +') AS p FROM ad_click_feed
           WHERE message IS NOT NULL AND trim(message, ' ') <> ''),
v AS (SELECT p, TRY_CAST(p[1] AS BIGINT) AS ms, TRY_CAST(p[4] AS BIGINT) AS u, TRY_CAST(p[5] AS BIGINT) AS ad
      FROM m WHERE len(p) = 5 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[4], '[0-9]+')
                   AND regexp_full_match(p[5], '[0-9]+'))
SELECT DISTINCT epoch_ms(ms) AS ts, p[2] AS province, p[3] AS city, u AS user_id, ad AS ad_id
FROM v WHERE ms IS NOT NULL AND u IS NOT NULL AND ad IS NOT NULL AND ms <= 9223372036854775
"""

# DuckDB SQL for per-user daily clicks; {clicks} is the distinct clicks SQL.
AD_USER_CLICKS_SQL = """
SELECT strftime(ts, '%Y-%m-%d') AS date, user_id, ad_id, count(*) AS click_count
FROM ({clicks}) GROUP BY ALL
"""

# DuckDB SQL for the clicks of users never listed at threshold {threshold}.
AD_CLEAN_CLICKS_SQL = """
WITH c AS ({clicks}),
b AS (SELECT DISTINCT user_id FROM (""" + AD_USER_CLICKS_SQL.replace("{clicks}", "SELECT * FROM c") + """)
      WHERE click_count >= {threshold})
SELECT * FROM c WHERE user_id NOT IN (SELECT user_id FROM b)
"""

# DuckDB SQL for clean clicks per day, province, city and ad ({clean}).
AD_STATS_SQL = """
SELECT strftime(ts, '%Y-%m-%d') AS date, province, city, ad_id, count(*) AS click_count
FROM ({clean}) GROUP BY ALL
"""

# DuckDB SQL for clean clicks per day, hour, minute and ad ({clean}).
AD_CLICK_TREND_SQL = """
SELECT strftime(ts, '%Y-%m-%d') AS date, strftime(ts, '%H') AS hour, strftime(ts, '%M') AS minute,
       ad_id, count(*) AS click_count
FROM ({clean}) GROUP BY ALL
"""

# DuckDB SQL for the blacklist at {threshold}; {user_clicks} is the per-user daily clicks SQL.
AD_BLACKLIST_SQL = """
SELECT DISTINCT user_id FROM ({user_clicks}) WHERE click_count >= {threshold}
"""

# DuckDB SQL for the top three ads per day and province; {stats} is the ad statistics SQL.
AD_PROVINCE_TOP_SQL = """
WITH p AS (SELECT date, province, ad_id, CAST(sum(click_count) AS BIGINT) AS click_count
           FROM ({stats}) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) AS rn FROM p)
SELECT date, province, ad_id, click_count FROM r WHERE rn <= 3
"""

# DuckDB SQL for the first crossing of {threshold} by each listed user; {clicks} is the distinct clicks SQL.
AD_BLACKLIST_HISTORY_SQL = """
WITH c AS (SELECT *, strftime(ts, '%Y-%m-%d') AS date FROM ({clicks})),
r AS (SELECT *, row_number() OVER (PARTITION BY date, user_id, ad_id ORDER BY ts) AS rn,
             count(*) OVER (PARTITION BY date, user_id, ad_id) AS click_count FROM c),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, ad_id) AS first FROM r WHERE rn = {threshold})
SELECT user_id, date, ad_id, click_count, ts AS crossed_at FROM f WHERE first = 1
"""
