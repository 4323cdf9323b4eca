import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.operators.archive import archive_rows, missing_lines, rescore
from postpulse.operators.class_model import fit_class_model, predict_classes
from postpulse.operators.hashtags import hashtags, trending_hashtags
from postpulse.operators.influence import mention_influence, mentions
from postpulse.operators.intake import accepted_lines, expand_copies
from postpulse.operators.terms import tracked_terms
from postpulse.plans import insight_jobs, live_jobs
from postpulse.sources.tables import Tables


def _one(spark, column, text):
    return spark.createDataFrame([(text,)], "text string").select(column).first()[0]


def test_hashtags_and_mentions_of_odd_texts(spark):
    assert _one(spark, hashtags(), "#Sun #sun x#no http://a/#no ##été_1! # #") == ["sun", "été_1"]
    assert _one(spark, hashtags(), None) is None
    assert _one(spark, mentions(), "@Ann.b.. me@no.com @ @... (@ann.b) _@C_3") == ["ann.b", "c_3"]


def test_trend_compares_only_with_the_day_before(spark):
    day = lambda d: dt.datetime(2024, 1, d, 12)
    posts = [(day(1), 0.5, "#a #a #b"), (day(2), 0.1, "#a"), (day(2), 0.2, "#A"), (day(4), 0.0, "#a"), (day(4), 0.0, None)]
    rows = trending_hashtags(spark.createDataFrame(posts, "ts timestamp, score double, text string"), 1)
    assert sorted(tuple(r)[1:] for r in rows.collect()) == [(1, "a", 1, 0, 0.0), (1, "a", 1, 0, 0.5), (1, "a", 2, 1, 0.15)]


def test_influence_solves_its_equation(spark):
    posts = [("Ann ", "@bob @cy @bob"), ("ann", "@bob @ann"), ("bob", "@cy"), ("cy", "@ann @dee"), ("eve", None), (" ", "@bob"), (None, "@bob")]
    rows = mention_influence(spark.createDataFrame(posts, "user_name string, text string")).collect()
    names = ["ann", "bob", "cy", "dee", "eve"]
    w = np.zeros((5, 5))
    for a, b, n in ((0, 1, 2), (0, 2, 1), (1, 2, 1), (2, 0, 1), (2, 3, 1)):
        w[a, b] = n
    step = np.where(w.sum(1, keepdims=True) > 0, w / np.maximum(1, w.sum(1, keepdims=True)), 1 / 5)
    want = np.linalg.solve(np.eye(5) - 0.85 * step.T, np.full(5, 0.15 / 5))
    got = {r.handle: (r.mentions, r.influence) for r in rows}
    assert sorted(got) == names
    assert [got[n][0] for n in names] == w.sum(0).tolist()
    assert np.allclose([got[n][1] for n in names], want, rtol=0.002)
    assert mention_influence(spark.createDataFrame([], "user_name string, text string")).collect() == []


def test_rescoring_keeps_all_rows_and_settles(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    before = archive_rows(t.topic_messages)
    after = rescore(before, t.lexicon, t.modifiers).cache()
    same = ["topic", "partition", "offset", "post_id", "user_name", "text", "retweets", "likes", "date", "time"]
    assert sorted(map(str, after.select(same).collect())) == sorted(map(str, before.select(same).collect()))
    again = rescore(after, t.lexicon, t.modifiers)
    assert again.where("score <> old_score or sentiment <> old_sentiment").isEmpty()
    wrong = "sentiment = 'positive' and score <= 0 or sentiment = 'negative' and score >= 0 or sentiment = 'neutral' and abs(score) > 0.1"
    assert after.where(wrong).isEmpty()


def test_stores_answer_any_select(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = insight_jobs.sql_stored_tables(spark, folder).collect()
    posts = {}
    for r in live_jobs.latest_posts(spark, folder).collect():
        n, engagement = posts.get(r.user_name, (0, 0))
        posts[r.user_name] = n + 1, engagement + r.likes + r.retweets
    assert rows and all((r.live_posts, r.live_engagement) == posts.get(r.user_name, (0, 0)) for r in rows)
    assert len({r.user_name for r in rows}) == len(rows)
    assert spark.sql("SELECT count(*) FROM performance_metrics").first()[0] > 0


def test_class_model_learns_words_and_takes_empty_texts(spark):
    words = {"positive": "lovely day", "negative": "awful rain", "neutral": "train leaves"}
    learned = spark.createDataFrame([(f"{text} {i}", c) for c, text in words.items() for i in range(20)], "text string, sentiment string")
    new = spark.createDataFrame([("A LOVELY walk",), ("awful",), ("the train",), (None,), ("",)], "text string")
    got = [r.predicted for r in predict_classes(new, fit_class_model(learned)).collect()]
    assert got[:3] == ["positive", "negative", "neutral"] and got[3] == got[4] is not None
    assert predict_classes(new, fit_class_model(learned.limit(0))).where("predicted is null").isEmpty()


@pytest.mark.parametrize("batches", [0, 2, 10**6])
def test_snapshot_catches_up_with_recomputation(spark, sf_small, scratch, batches):
    rows = insight_jobs.live_scored_incremental(spark, sf_small, batches, scratch)
    assert spark.read.parquet(f"{scratch}/differences").isEmpty()
    log = spark.read.parquet(f"{scratch}/log")
    anew = live_jobs.live_scored(spark, sf_small)
    assert sorted(map(str, log.select(anew.columns).collect())) == sorted(map(str, anew.collect()))
    assert rows.where(F.col("snapshot_versions") > F.col("versions")).isEmpty()
    assert rows.where("snapshot_versions > 0").isEmpty() == (batches == 0)


def test_backfilled_archive_lacks_no_post(spark, sf_small, scratch):
    t = Tables(spark, sf_small)
    rows = insight_jobs.archive_backfill(spark, sf_small, f"{scratch}/archive").cache()
    again = insight_jobs.archive_backfill(spark, sf_small, f"{scratch}/archive")
    assert sorted(map(str, again.collect())) == sorted(map(str, rows.collect()))
    received = archive_rows(t.topic_messages)
    known = {r[0] for r in received.select("post_id").collect()}
    lines = expand_copies(accepted_lines(t.post_feed).select("post_id", "likes", "copies")).collect()
    added = rows.where("added")
    assert rows.where("not added").count() == received.count()
    assert sorted(map(tuple, added.select("post_id", "likes").collect())) == sorted(tuple(r) for r in lines if r[0] not in known)
    assert added.where("text rlike '[\\r\\n]'").isEmpty()
    assert missing_lines(rows, t.post_feed, t.lexicon, t.modifiers).isEmpty()


def test_terms_are_whole_words_side_by_side(spark):
    # Posts made up for this test.
    day = dt.datetime(2026, 3, 1, 10)
    texts = ["#Coffee, the GAME!", "coffeehouse the big game", None, "coffee coffee", "caf\u00e9 the-game"]
    posts = [(day, text, 0.5, "positive", 1, 2) for text in texts]
    posts = spark.createDataFrame(posts, "ts timestamp, text string, score double, sentiment string, likes long, retweets long")
    rows = tracked_terms(posts, ["Coffee", "coffee", "the game", "cafe", "!"]).orderBy("term").collect()
    assert [tuple(r)[1:] for r in rows] == [("coffee", 2, 0.4, 2, 0, 0, 0.5, 6), ("the game", 2, 0.4, 2, 0, 0, 0.5, 6)]
