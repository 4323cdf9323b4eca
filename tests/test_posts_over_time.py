import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from postpulse.operators import live
from postpulse.operators.forecast import fit_forecast, forecast
from postpulse.operators.history import STATE_COLUMNS, posts_as_of
from postpulse.plans import insight_jobs
from postpulse.sources.tables import Tables


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_history_gives_the_posts_of_any_moment(spark, data_root, scratch, part):
    folder = os.path.join(data_root, part)
    insight_jobs.current_posts_history(spark, folder, scratch)
    states = spark.read.parquet(scratch)
    t = Tables(spark, folder)
    times = sorted(r[0] for r in t.post_feed.select("landed_at").distinct().collect())
    for moment in (times[len(times) // 3], times[-1], times[0] - dt.timedelta(hours=1)):
        landed = t.post_feed.where(F.col("landed_at") <= F.lit(moment))
        want = live.current_posts_from_lines(live.arrived_lines(landed, t.lexicon, t.modifiers)).select(*STATE_COLUMNS)
        got = posts_as_of(states, moment)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    latest = states.where("valid_to IS NULL")
    assert latest.count() == latest.select("post_id").distinct().count() == states.select("post_id").distinct().count()


def test_forecast_knows_authors_and_takes_unknown_ones(spark):
    # Authors made up for this test.
    schema = "user_name string, likes long, retweets long"
    posts = [("Star", 900, 100)] * 30 + [("quiet", 1, 0)] * 30 + [(None, 5, 5), ("odd", -7, None)]
    model = fit_forecast(spark.createDataFrame(posts, schema))
    new = spark.createDataFrame([("star ", 0, 0), ("quiet", 0, 0), ("new", 0, 0), (None, 0, 0), ("odd", 0, 0)], schema)
    star, quiet, unknown, nobody, odd = (r.predicted for r in forecast(new, model).orderBy(F.expr("array_position(array('star ', 'quiet', 'new', '-', 'odd'), coalesce(user_name, '-'))")).collect())
    assert star > 200 > 50 > unknown > quiet >= 0 and unknown == nobody > odd >= 0
    empty = fit_forecast(spark.createDataFrame([], schema))
    assert {r.predicted for r in forecast(new, empty).collect()} == {0.0}


def test_forecast_beats_the_median(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = insight_jobs.engagement_forecast(spark, folder)
    posts = spark.read.parquet(folder + "/post_feed.parquet")
    assert posts.count() > 10_000
    off = lambda guess: F.avg(F.abs(F.log1p(guess) - F.log1p("engagement")))
    # The later posts' own median is at least as good as that of the earlier ones.
    median = rows.select(F.median("engagement")).scalar()
    ours, plain = rows.select(off(F.col("predicted")), off(median)).first()
    print(ours, plain)
    assert ours <= 0.96 * plain
