import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.messages import decode_delimited, encode_delimited
from postpulse.plans import archive_jobs, live_jobs
from postpulse.sources.tables import read_table


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_intake_partitions_every_line(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    feed = read_table(spark, folder, "post_feed")
    headers = feed.filter(F.col("tweet_id") == "Tweet_ID").count()
    accepted = live_jobs.validate_posts(spark, folder).count()
    rejected = live_jobs.reject_posts(spark, folder).count()
    assert accepted + rejected + headers == feed.count()


@pytest.mark.parametrize("sf", ["odd"])
def test_routing_gives_one_class_per_line(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    routed = live_jobs.route_posts(spark, folder)
    rows = routed.groupBy("topic").count().collect()
    assert {r["topic"] for r in rows} <= {"positive", "negative", "neutral"}
    assert sum(r["count"] for r in rows) == routed.select("seq").distinct().count()


@pytest.mark.parametrize("sf", ["odd"])
def test_classes_partition_the_archive(spark, data_root, sf):
    folder = os.path.join(data_root, sf)
    whole = archive_jobs.archive(spark, folder)
    parts = [archive_jobs.class_filter(spark, folder, c) for c in ("positive", "negative", "neutral")]
    assert sum(p.count() for p in parts) == whole.count()
    by_class = archive_jobs.daily_trend_by_class(spark, folder).filter("sentiment = 'positive'")
    assert sorted(by_class.drop("sentiment").collect()) == sorted(archive_jobs.daily_trend(spark, folder).collect())


# Made-up message texts: commas, quotes and any other printable characters.
texts = st.text(alphabet=st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=25, deadline=None)
@given(texts=st.lists(texts, min_size=1, max_size=8))
def test_delimited_codec_round_trips(spark, texts):
    rows = [(i, "u", t, 1, 2, dt.datetime(2026, 3, 1, 1, 2, 3), 0.1234, "positive") for i, t in enumerate(texts)]
    posts = spark.createDataFrame(
        rows,
        "post_id long, user_name string, text string, retweets long, likes long, ts timestamp, score double, topic string",
    )
    msgs = encode_delimited(posts).select("topic", F.lit(0).alias("partition"),
                                          F.monotonically_increasing_id().alias("offset"), "value")
    got = {r["post_id"]: r for r in decode_delimited(msgs).collect()}
    for i, t in enumerate(texts):
        assert got[i]["reason"] is None
        assert got[i]["text"] == t
        assert got[i]["score"] == 0.1234


def test_approximations_stay_within_tolerance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    cur = live_jobs.current_posts(spark, folder)
    arc = archive_jobs.archive(spark, folder)
    est = {r["store"]: r["distinct_authors"] for r in archive_jobs.approx_distinct_authors(spark, folder).collect()}
    for store, df in (("archive", arc), ("live", cur)):
        exact = df.filter(F.col("user_name").isNotNull()).select("user_name").distinct().count()
        assert abs(est[store] - exact) <= 0.05 * exact

    posts = cur.select("sentiment", (F.col("likes") + F.col("retweets")).alias("e")).collect()
    for row in archive_jobs.approx_engagement_quantiles(spark, folder).collect():
        values = sorted(p["e"] for p in posts if p["sentiment"] == row["sentiment"])
        n = len(values)
        assert row["n_posts"] == n
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            lo = sum(1 for v in values if v < row[col])
            hi = sum(1 for v in values if v <= row[col])
            target = q * n
            assert row[col] in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n

    lines = live_jobs.validate_posts(spark, folder)
    total = lines.count()
    counts = {r["user_name"]: r["count"] for r in lines.filter(F.col("user_name").isNotNull()).groupBy("user_name").count().collect()}
    heavy = {r["user_name"]: r["line_count"] for r in archive_jobs.approx_top_authors(spark, folder).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * total} <= set(heavy)
    assert all(counts[u] >= 0.005 * total and abs(c - counts[u]) <= 0.001 * total for u, c in heavy.items())
