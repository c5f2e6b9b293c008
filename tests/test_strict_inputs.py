"""Table folders as streams, and texts that are nearly but not quite valid. All texts are made up."""

import pytest
from pyspark.sql import functions as F

from clickscope.functions.parse import parse_id_list
from clickscope.operators.ads import parse_messages
from clickscope.operators.products import product_status
from clickscope.sources.tables import scan_actions
from clickscope.operators.actions import normalize_actions
from clickscope.streaming import ad_jobs, session_stream
from clickscope.plans import session_jobs
from tests.helpers import normalize, spark_rows


def test_streams_read_a_table_folder_and_no_neighbour(spark, sf001, scratch):
    feed = spark.read.parquet(f"{sf001}/ad_click_feed.parquet")
    feed.repartition(3).write.parquet(f"{scratch}/ad_click_feed.parquet")
    feed.limit(9).withColumn("log_partition", F.lit(99)).write.parquet(f"{scratch}/ad_click_feed_old.parquet")
    assert normalize(spark_rows(ad_jobs.ad_click_stream(spark, scratch))) == normalize(spark_rows(ad_jobs.ad_click_stream(spark, sf001)))


def test_session_stream_reads_a_table_folder(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/visit_actions.parquet").repartition(3).write.parquet(f"{scratch}/visit_actions.parquet")
    found = session_stream.session_rollup_stream(spark, scratch)
    assert found.count() == session_jobs.session_rollup(spark, sf001).count()


@pytest.mark.parametrize("text, status", [
    ('{"product_status": 1}', "1"), ("{'product_status': 1}", None), ('{"product_status": 1} more', None),
    ('{"product_status": 1}, {}', None), ("{}", None), ("", None), (None, None), ('{"product_status": "0", "x": {"y": 1}}', "0")])
def test_status_needs_one_whole_json_object(spark, text, status):
    rows = spark.createDataFrame([(text,)], "t string")
    assert rows.select(product_status(F.col("t"))).first()[0] == status


def test_numbers_end_where_the_text_ends(spark):
    assert spark.createDataFrame([("12\n,7",)], "t string").select(parse_id_list(F.col("t"))).first()[0] == [7]
    feed = spark.createDataFrame([(0, k, None, t) for k, t in enumerate(["1 p c 2 3", "1 p c 2 3\n", "1 p c 2 3\r\n"])],
                                 "log_partition int, log_offset long, received_at timestamp, message string")
    assert [r.valid for r in parse_messages(feed).orderBy("log_offset").collect()] == [True, False, False]
