import datetime as dt

from pyspark.sql import functions as F

from postpulse.functions.messages import decode_delimited, decode_json, encode_delimited, encode_json
from postpulse.operators.archive import archive_rows

POSTS = [
    # Made-up posts; text holds commas, quotes, line breaks and non-ASCII characters.
    (1, "ann", 'a, "quoted", b\r\nnext', 2, 10, dt.datetime(2026, 3, 1, 9, 5, 7), 0.6, "positive"),
    (2, None, "", 0, 0, dt.datetime(2026, 3, 2, 0, 0, 0), -0.0001, "negative"),
    (3, "bob", "emoji 😀 and café", 2147483647, 2147483647, dt.datetime(2026, 3, 3, 23, 59, 59), 0.0, "neutral"),
]
SCHEMA = "post_id long, user_name string, text string, retweets long, likes long, ts timestamp, score double, topic string"


def test_delimited_round_trip(spark):
    posts = spark.createDataFrame(POSTS, SCHEMA)
    msgs = encode_delimited(posts).select("topic", F.lit(0).alias("partition"),
                                          F.monotonically_increasing_id().alias("offset"), "value")
    got = sorted(decode_delimited(msgs).collect(), key=lambda r: r["post_id"])
    assert all(r["reason"] is None for r in got)
    assert got[0]["text"] == 'a, "quoted", bnext'
    assert got[0]["date"] == dt.date(2026, 3, 1) and got[0]["time"] == "09:05:07"
    assert got[1]["user_name"] is None and got[1]["score"] == -0.0001
    assert got[2]["likes"] == 2147483647


def test_json_round_trip_keeps_everything(spark):
    posts = spark.createDataFrame(POSTS, SCHEMA)
    back = decode_json(encode_json(posts)).collect()
    want = {(p[0], p[1], p[2], p[3], p[4], p[5]) for p in POSTS}
    assert {(r["post_id"], r["user_name"], r["text"], r["retweets"], r["likes"], r["ts"]) for r in back} == want


def test_decode_rejections(spark):
    # Made-up message values, some deliberately broken.
    values = [
        b"Tweet_ID,Username,Text,Retweets,Likes,Date,Time,Score",
        b"1,ann,too,short",
        b"\xff\xfe,ann,x,1,2,2026-03-01,10:00:00,0.5",
        b"n/a,ann,x,1,2,2026-03-01,10:00:00,0.5",
        b"2,ann,x,many,2,2026-03-01,10:00:00,0.5",
        b"3,ann,x,1,2,2026-02-30,10:00:00,0.5",
        b"4,ann,x,1,2,2026-03-01,10:00:00,NaN",
        b"5,,a,b,c,1,2,2026-3-1,1:2:3,0.25",
    ]
    rows = [("weird" if i == 7 else "positive", 0, i, None, v) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
    got = {r["offset"]: r for r in decode_delimited(msgs).collect()}
    assert [got[i]["reason"] for i in range(7)] == ["header", "short", "bad_utf8", "bad_id", "bad_retweets",
                                                     "bad_date_time", "bad_score"]
    ok = got[7]
    assert ok["reason"] is None and ok["text"] == "a,b,c" and ok["user_name"] is None
    assert ok["ts"] == dt.datetime(2026, 3, 1, 1, 2, 3)
    full = msgs.withColumn("timestamp", F.current_timestamp()).withColumn("timestamp_type", F.lit(0))
    arc = archive_rows(full.unionByName(full)).collect()
    assert len(arc) == 1 and arc[0]["sentiment"] == "neutral"


def test_a_message_is_taken_apart_once_however_it_is_filtered(spark):
    value = F.encode(F.concat(F.col("id").cast("string"), F.lit(",ann,x,1,2,2026-03-01,10:00:00,0.5")), "UTF-8")
    decoded = decode_delimited(spark.range(3).select(value.alias("value"))).where("reason IS NULL")
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("isValid") == 1
    assert decoded.count() == 3
