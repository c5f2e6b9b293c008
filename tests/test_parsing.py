import datetime as dt

from pyspark.sql import functions as F

from clickscope import schemas
from clickscope.functions.parse import has_bad_id_piece, parse_action_time, parse_id_list
from clickscope.operators.ads import parse_messages
from clickscope.sources.tasks import decode_task_params


def test_action_time_layouts(spark):
    cases = [
        ("2026-06-01 1:02:03", dt.datetime(2026, 6, 1, 1, 2, 3)),
        ("2026-06-01 01:02:03", dt.datetime(2026, 6, 1, 1, 2, 3)),
        ("2026-02-30 1:02:03", None),       # impossible date
        ("2026-06-01 24:00:00", None),      # impossible hour
        ("2026-06-01 23:60:00", None),      # impossible minute
        ("2026-06-01 001:02:03", None),     # three-digit hour
        ("2026/06/05 10:11:12", None),
        ("2026-06-05T10:11:12", None),
        ("1781234567", None),
        ("null", None),
        ("", None),
        (None, None),
        ("2028-02-29 0:00:00", dt.datetime(2028, 2, 29, 0, 0, 0)),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_action_time(F.col("t"))).collect()]
    assert got == [want for _, want in cases]
    assert df.select(parse_action_time(F.col("t"))).schema[0].dataType.simpleString() == "timestamp_ntz"


def test_id_lists(spark):
    cases = [
        ("1,2,3", [1, 2, 3], False),
        ("3, 17, 240", [3, 17, 240], False),
        ("2,", [2], False),
        ("1, 1", [1, 1], False),
        ("", None, False),
        ("n/a", None, True),
        ("4,x,5", [4, 5], True),
        ("99999999999999999999", None, True),  # beyond bigint
        (None, None, False),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "s string")
    rows = df.select(parse_id_list(F.col("s")), has_bad_id_piece(F.col("s"))).collect()
    assert [r[0] for r in rows] == [want for _, want, _ in cases]
    assert [r[1] for r in rows] == [bad for _, _, bad in cases]


def test_task_params_decoding(spark):
    # Parameter texts made up for the test, covering the stored variants.
    rows = [
        (1, "session", '{"startDate": ["2026-06-01"], "endDate": ["2026-06-02"], "cities": [" A , B"]}'),
        (2, "session", '{"startDate": ["2026-06-01"], "startAge": [25], "endAge": [45], "sex": ["female"]}'),
        (3, "session", '{"endDate": ["2026-06-10"]}'),
        (4, "session", '{"startDate": ["2026-06-01"], "endDate": ['),
        (5, "page", '{"startDate": ["2026-06-01"], "targetPageFlow": ["1,2", "3"], "keywords": [""]}'),
        (6, "session", '{"startDate": ["2026-06-01"], "professionals": ["a", "b,c"], "categoryIds": ["7, 8,x"]}'),
    ]
    tasks = spark.createDataFrame(rows, "task_id bigint, task_type string, task_param string")
    got = {r.task_id: r for r in decode_task_params(tasks).collect()}
    assert got[1].cities == [" A ", " B"] and got[1].end_date == dt.date(2026, 6, 2) and got[1].valid
    assert (got[2].start_age, got[2].end_age, got[2].sex) == (25, 45, "female")
    assert got[3].valid is False and got[3].start_date is None
    assert got[4].valid is False and got[4].end_date is None
    assert got[5].target_page_flow == [1, 2, 3] and got[5].keywords is None
    assert got[6].professionals == ["a", "b", "c"] and got[6].category_ids == [7, 8]


def test_ad_message_layouts(spark):
    # Made-up feed messages: <epoch millis> <province> <city> <user_id> <ad_id>.
    cases = [
        ("1781234567000 Hebei Baoding 17 3", (1781234567000, "Hebei", "Baoding", 17, 3)),
        ("  1781234567000   Hebei  Baoding 17   3 ", (1781234567000, "Hebei", "Baoding", 17, 3)),
        ("1781234567000 Hebei Baoding 17", None),           # four fields
        ("1781234567000 Hebei Baoding 17 3 9", None),       # six fields
        ("1781234567000 Hebei Baoding u17 3", None),        # user is not digits
        ("1781234567000 Hebei Baoding -17 3", None),        # sign is not a digit
        ("1781234567000 Hebei Baoding 17 9223372036854775808", None),  # beyond bigint
        ("9223372036854775807 Hebei Baoding 17 3", None),   # beyond the timestamp range
        ("1781234567000\tHebei\tBaoding\t17\t3", None),     # tabs do not separate
        ("", None),
        ("   ", None),
        (None, None),
    ]
    feed = spark.createDataFrame(
        [(0, i, dt.datetime(2026, 6, 10), m) for i, (m, _) in enumerate(cases)], schemas.AD_CLICK_FEED
    )
    parsed = parse_messages(feed).withColumn("ms", F.unix_millis("ts"))
    got = {r.log_offset: r for r in parsed.collect()}
    assert len(got) == len(cases)
    for i, (_, want) in enumerate(cases):
        row = got[i]
        if want is None:
            assert row.valid is False and row.ts is None and row.user_id is None, i
        else:
            millis, province, city, user, ad = want
            assert row.valid is True, i
            assert row.ms == millis, i
            assert (row.province, row.city, row.user_id, row.ad_id) == (province, city, user, ad), i
