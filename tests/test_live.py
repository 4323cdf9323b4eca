import datetime as dt

import pytest

from postpulse.operators import live, reports
from postpulse.operators.compare import compare
from postpulse.operators.ranking import row_number_by

T = dt.datetime

# Made-up scored post versions (scores given, not computed); seq 8 is a later version of post 1.
VERSIONS = [
    (1, 0, 1, "ann", "great day", 2, 10, T(2023, 1, 1, 9, 15), 0.6, "positive"),
    (2, 0, 2, "bob", "bad day", 1, 4, T(2023, 1, 1, 9, 59, 59), -0.5, "negative"),
    (3, 0, 3, "ann", "edge up", 0, 10, T(2023, 1, 1, 10, 0), 0.05, "positive"),
    (4, 0, 4, "cy", "edge down", 5, 0, T(2023, 1, 1, 10, 30), -0.05, "negative"),
    (5, 0, 5, "cy", "just under", 3, 3, T(2023, 1, 1, 10, 45), 0.0499, "neutral"),
    (6, 0, 6, "bob", "nice", 4, 6, T(2023, 1, 1, 10, 50), 0.4003, "positive"),
    (7, 1, 7, "dee", "plain", 0, 0, T(2023, 1, 2, 0, 0), 0.0, "neutral"),
    (8, 1, 1, "zed", "edited", 9, 20, T(2023, 1, 2, 0, 10), -0.3, "negative"),
    (9, 1, 8, "ann", "love it", 1, 7, T(2023, 1, 2, 0, 20), 0.8, "positive"),
]
SCHEMA = ("seq long, batch_id long, post_id long, user_name string, text string, retweets long, likes long, "
          "ts timestamp, score double, sentiment string")


def _lines(spark):
    return spark.createDataFrame(VERSIONS, SCHEMA)


def test_current_posts_keep_first_author_and_text(spark):
    cur = {r["post_id"]: r for r in live.current_posts_from_lines(_lines(spark)).collect()}
    assert len(cur) == 8
    p1 = cur[1]
    assert (p1["user_name"], p1["text"], p1["retweets"], p1["likes"], p1["score"], p1["sentiment"]) == (
        "ann", "great day", 9, 20, -0.3, "negative")
    assert (p1["first_seq"], p1["last_seq"], p1["versions"]) == (1, 8, 2)


def test_fold_does_not_depend_on_batches(spark):
    lines = _lines(spark)
    whole = sorted(live.current_posts_from_lines(lines).collect())
    snap = None
    for b in (0, 1):
        snap = live.fold_snapshot(snap, lines.filter(f"batch_id = {b}"))
    assert sorted(snap.collect()) == whole
    reverse = live.fold_snapshot(live.fold_snapshot(None, lines.filter("batch_id = 1")), lines.filter("batch_id = 0"))
    assert sorted(reverse.collect()) == whole


def test_per_batch_reports(spark):
    lines = _lines(spark)
    dist = {(r["batch_id"], r["sentiment"]): (r["post_count"], r["percentage"])
            for r in reports.sentiment_distribution(lines, by=("batch_id",)).collect()}
    assert dist[(0, "positive")] == (3, 50.0)
    assert dist[(0, "negative")] == (2, 33.33)
    assert dist[(0, "neutral")] == (1, 16.67)
    assert dist[(1, "neutral")] == (1, 33.33)
    users = reports.popular_users(lines, 10, by=("batch_id",)).collect()
    b0 = [(r["user_name"], r["avg_sentiment"], r["total_tweets"], r["total_engagement"]) for r in users
          if r["batch_id"] == 0]
    assert sorted(b0, key=lambda x: -x[3]) == [("ann", 0.325, 2, 22), ("bob", -0.0499, 2, 15), ("cy", -0.0001, 2, 11)]
    hourly = {(r["batch_id"], r["hour"], r["sentiment"]): (r["post_count"], r["avg_score"])
              for r in reports.hourly_sentiment(lines, by=("batch_id",)).collect()}
    assert hourly[(0, T(2023, 1, 1, 10), "positive")] == (2, 0.2252)


def test_archive_reports_and_comparison(spark):
    lines = _lines(spark)
    arc = lines.withColumn("date", lines["ts"].cast("date"))
    counts = reports.class_counts(arc).first()
    assert (counts["positive_count"], counts["negative_count"], counts["neutral_count"]) == (4, 3, 2)
    eng = {r["sentiment"]: tuple(r)[1:] for r in reports.engagement_by_class(arc).collect()}
    assert eng["positive"] == (8.25, 1.75, 33, 7)
    assert eng["neutral"] == (1.5, 1.5, 3, 3)
    trend = [tuple(r) for r in reports.daily_trend(arc).collect()]
    assert [t[:2] for t in trend] == [(dt.date(2023, 1, 1), 3), (dt.date(2023, 1, 2), 1)]
    assert reports.most_active_users(arc).collect()[0]["user_name"] == "ann"
    live_posts = live.current_posts_from_lines(lines)
    metrics = {r["metric"]: (r["batch_value"], r["stream_value"]) for r in compare(arc, live_posts).collect()}
    assert metrics["Total Engagement (Likes + Retweets)"] == (85.0, 73.0)
    assert metrics["Average Tweets Per User"] == (1.8, 2.0)
    assert metrics["Avg Tweets per Active User"] == (1.8, 2.0)
    assert metrics["Avg Engagement for Negative Tweets"] == (13.0, 13.0)
    empty = arc.limit(0)
    rows = compare(empty, empty).collect()
    assert len(rows) == 8 and all(r["batch_value"] is None and r["stream_value"] is None for r in rows)


def test_null_author_counts_as_group(spark):
    rows = [(1, 0, 1, "ann", "a", 0, 0, T(2023, 1, 1), 0.1, "positive"),
            (2, 0, 2, "ann", "b", 0, 0, T(2023, 1, 1), 0.1, "positive"),
            (3, 0, 3, None, "c", 0, 0, T(2023, 1, 1), 0.1, "positive")]
    df = spark.createDataFrame(rows, SCHEMA)
    m = {r["metric"]: r["batch_value"] for r in compare(df, df).collect()}
    assert m["Average Tweets Per User"] == 3.0
    assert m["Avg Tweets per Active User"] == 1.5


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def wide_shuffles(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield 40
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_few_rows_are_numbered_by_few_tasks(spark, wide_shuffles):
    numbered = row_number_by(spark.range(500, 0, -1, 8), ["id"], "place")
    assert numbered.rdd.getNumPartitions() < wide_shuffles / 4
    assert sorted(numbered.collect()) == [(i, i) for i in range(1, 501)]
    parted = row_number_by(spark.range(500, 0, -1, 8), ["id"], "place", partitions=7)
    assert sorted(parted.collect()) == [(i, i) for i in range(1, 501)]
