import datetime as dt

from pyspark.sql import functions as F

from postpulse.functions import parsing as P
from postpulse.functions.rounding import mean4, share2
from postpulse.operators import intake, live
from postpulse.sources.tables import POST_FEED_SCHEMA, read_table

from . import brute

LANDED = dt.datetime(2026, 3, 2, 0, 0, 0)


def _feed(spark, rows):
    full = [("feed/f1.csv", i + 2, LANDED, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, POST_FEED_SCHEMA)


def test_timestamp_parsing_edges(spark):
    texts = [
        "2026-3-4 9:5:7",
        " 2026-03-01 08:01:33  ",
        "2026-02-30 10:00:00",
        "2026-03-01",
        "2026-03-04T09:15:00Z",
        "2026-03-01 24:00:00",
        None,
        "   ",
        "2024-02-29 23:59:59",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "timestamp string")
    got = [r[0] for r in P.with_parsed_timestamp(df).select("_ts").collect()]
    want = [brute.parse_ts(t) for t in texts]
    assert got == want
    assert want[0] == dt.datetime(2026, 3, 4, 9, 5, 7)


def test_strict_long(spark):
    texts = [" 2139309977108480000 ", "n/a", "7.0", "1,204", "many", "", None, "2147483647", "+5", "-3",
             "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(P.strict_long("x")).collect()]
    assert got == [brute.strict_long(t) for t in texts]


def test_reject_reasons_and_headers(spark):
    # Made-up post lines covering each rejection reason.
    rows = [
        ("1", "ann", "good", "1", "2", "2026-03-01 10:00:00"),
        (None, "bob", "x", "1", "2", "2026-03-01 10:00:00"),
        ("  ", "bob", "x", "1", "2", "2026-03-01 10:00:00"),
        ("n/a", "bob", "x", "1", "2", "2026-03-01 10:00:00"),
        ("2", "x" * 41, "x", "1", "2", "2026-03-01 10:00:00"),
        ("3", "x" * 40, "x", "many", "2", "2026-03-01 10:00:00"),
        ("4", "cy", "x", "1", "7.0", "2026-03-01 10:00:00"),
        ("5", "cy", "x", "1", "2", "2026-02-30 10:00:00"),
        ("Tweet_ID", "Username", "Text", "Retweets", "Likes", "Timestamp"),
        ("6", None, None, "0", "0", "2026-3-1 1:2:3"),
    ]
    feed = _feed(spark, rows)
    rejects = {r["line_no"]: r["reason"] for r in intake.reject_posts(feed).collect()}
    assert rejects == {3: "null_id", 4: "null_id", 5: "bad_id", 6: "long_name", 7: "bad_retweets",
                       8: "bad_likes", 9: "bad_timestamp"}
    summary = {r["reason"]: r["line_count"] for r in intake.reject_summary(feed).collect()}
    assert summary["header"] == 1 and summary["null_id"] == 2
    accepted = intake.accepted_lines(feed).collect()
    assert sorted(r["post_id"] for r in accepted) == [1, 6]
    assert len(accepted) + sum(summary.values()) == feed.count()


def test_copies_collapse_and_expand(spark):
    rows = [("1", "ann", "good", "1", "2", "2026-03-01 10:00:00")]
    base = _feed(spark, rows)
    feed = base.unionByName(base).unionByName(base)
    lines = intake.accepted_lines(feed).collect()
    assert len(lines) == 1 and lines[0]["copies"] == 3
    expanded = intake.expand_copies(intake.accepted_lines(feed), chunk=2)
    assert expanded.count() == 3


def test_seq_and_batches(spark, sf_small):
    feed = read_table(spark, sf_small, "post_feed")
    order = live.line_order(feed).collect()
    seqs = sorted(r["seq"] for r in order)
    assert seqs == list(range(1, len(seqs) + 1))
    by_key = sorted(order, key=lambda r: (r["batch_id"], r["line_no"]))
    assert [r["seq"] for r in by_key] == seqs
    files = feed.select("landed_at", "src_file").distinct().count()
    assert max(r["batch_id"] for r in order) <= files - 1


def test_rounding_is_exact(spark):
    df = spark.createDataFrame([(0.0001, 1), (0.0002, 1), (-0.0001, 1), (-0.0002, 1)], "s double, w long")
    row = df.agg(mean4("s").alias("all"), mean4(F.when(F.col("s") > 0, F.col("s"))).alias("pos")).first()
    assert row["all"] == 0.0
    assert row["pos"] == 0.0002  # mean 0.00015 rounds half away from zero
    neg = df.filter("s < 0").agg(mean4("s")).first()[0]
    assert neg == -0.0002
    shares = spark.createDataFrame([(1, 3), (2, 3), (1, 8)], "p long, w long").select(share2("p", "w")).collect()
    assert [r[0] for r in shares] == [33.33, 66.67, 12.5]
