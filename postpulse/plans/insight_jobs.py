"""Jobs that look further into stored posts: trends, influence, repair, SQL access and learned classes."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CLASSES
from ..operators import archive, class_model, forecast, hashtags, history, influence, intake, live, monitoring, reports
from ..operators import terms as term_reports
from ..sources.sinks import run_folder, stored, stored_batches
from . import live_jobs


def trending_hashtags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per day, the hashtags in most current posts, their count the day before and the posts' mood."""
    return hashtags.trending_hashtags(live_jobs.latest_posts(spark, folder), k)


def mention_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with the posts that mention them and their influence through mentions."""
    lines = intake.accepted_lines(live_jobs._tables(spark, folder).post_feed)
    first = F.min_by(F.struct("user_name", "text"), F.struct("landed_at", *intake.LINE_KEY))
    return influence.mention_influence(lines.groupBy("post_id").agg(first.alias("first")).select("first.*"))


def interval_performance(spark: SparkSession, folder: str) -> DataFrame:
    """How the live job performs at each batch interval."""
    t = live_jobs._tables(spark, folder)
    return monitoring.interval_performance(t.batch_progress, t.resource_samples)


def archive_rescore(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The archive scored anew, each row in the class it belongs to now.

    Written to `target`, partitioned by the new class, in place of what that held;
    the archive itself is only read.
    """
    t = live_jobs._tables(spark, folder)
    repaired = archive.rescore(archive.archive_rows(t.topic_messages), t.lexicon, t.modifiers)
    return stored(repaired, "archive-rescored", ["sentiment"], target, whole=True)


def archive_backfill(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The archive with all lines added of posts that never reached it; `added` marks those.

    Under `target`, `received` holds what came as messages and `added` the missing
    lines, both partitioned by class.  A rerun replaces the added lines as a whole,
    so a stop in between adds none twice.
    """
    t = live_jobs._tables(spark, folder)
    root = target or run_folder(spark, "archive-backfill")
    columns = ["post_id", "user_name", "text", "retweets", "likes", "date", "time", "score", "sentiment"]
    rows = archive.archive_rows(t.topic_messages).select(*columns)
    received = stored(rows, "received", ["sentiment"], f"{root}/received", whole=True)
    missing = archive.missing_lines(received, t.post_feed, t.lexicon, t.modifiers)
    added = stored(missing, "added", ["sentiment"], f"{root}/added", whole=True)
    return received.withColumn("added", F.lit(False)).unionByName(added.withColumn("added", F.lit(True)))


#: Terms followed by default.
TERMS = ("coffee", "train", "city", "the game")


def tracked_terms(spark: SparkSession, folder: str, terms: Sequence[str] = TERMS) -> DataFrame:
    """How many current posts name each term per day, in which mood and with how much engagement."""
    return term_reports.tracked_terms(live_jobs.latest_posts(spark, folder), terms)


def current_posts_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every state of every post with the time it held, stored in `target`.

    `history.posts_as_of` reads from it the current posts of any past moment.
    """
    return stored(history.post_states(live_jobs._arrived(spark, folder)), "post-history", target=target)


def engagement_forecast(
    spark: SparkSession, folder: str, split_day: datetime.date | None = None, target: str | None = None
) -> DataFrame:
    """Engagement of posts from `split_day` on, beside what a model of all earlier posts expects.

    The default is six days before the latest post.  The model is stored in `target`
    and read from there.
    """
    posts = stored(live_jobs.latest_posts(spark, folder).select("post_id", "user_name", "text", "ts", "likes", "retweets"), "posts")
    day = reports.day_of()
    split = F.lit(split_day) if split_day else posts.select(F.date_sub(F.max(day), 6)).scalar()
    model = stored(forecast.fit_forecast(posts.where(day < split)), "forecast-model", target=target)
    later = forecast.forecast(posts.where(day >= split), model)
    return later.select("post_id", forecast.received().alias("engagement"), "predicted")


def open_stores(spark: SparkSession, folder: str) -> list[str]:
    """Store all posts, reports and metrics, and open them to SQL as views of this session.

    `positive`, `negative` and `neutral` hold the archive by class, `tweets` the
    current posts, `sentiment_summary`, `popular_users` and `hourly_sentiment` the
    reports per batch, and `performance_metrics` the runs.  Returns these names.
    """
    t = live_jobs._tables(spark, folder)
    lines = stored(live.live_lines(t.post_feed, t.lexicon, t.modifiers), "scored-lines")
    archived = stored(archive.archive_rows(t.topic_messages), "archive", ["sentiment"])
    by_batch = ("batch_id",)
    stores = {name: archived.where(F.col("sentiment") == name) for name in CLASSES} | {
        "tweets": stored(live.current_posts_from_lines(lines), "tweets"),
        "sentiment_summary": stored(reports.sentiment_distribution(lines, by=by_batch), "summary"),
        "popular_users": stored(reports.popular_users(lines, 10, by=by_batch), "popular-users"),
        "hourly_sentiment": stored(reports.hourly_sentiment(lines, by=by_batch), "hourly"),
        "performance_metrics": stored(monitoring.batch_metrics(t.batch_progress, t.resource_samples), "metrics"),
    }
    for name, store in stores.items():
        store.createOrReplaceTempView(name)
    return list(stores)


#: How present each author of the batches' top lists is in every store.
AUTHOR_PRESENCE = """
WITH top AS (
  SELECT user_name, count(DISTINCT batch_id) AS top_batches FROM popular_users GROUP BY user_name
), live AS (
  SELECT user_name, count(*) AS posts, sum(CAST(likes AS BIGINT) + CAST(retweets AS BIGINT)) AS engagement
  FROM tweets GROUP BY user_name
), archived AS (
  SELECT user_name, count(*) AS posts
  FROM (SELECT user_name FROM positive UNION ALL SELECT user_name FROM negative UNION ALL SELECT user_name FROM neutral)
  GROUP BY user_name
)
SELECT top.user_name, top_batches, coalesce(live.posts, 0) AS live_posts,
       coalesce(live.engagement, 0) AS live_engagement, coalesce(archived.posts, 0) AS archived_posts
FROM top LEFT JOIN live ON top.user_name <=> live.user_name
         LEFT JOIN archived ON top.user_name <=> archived.user_name
"""


def sql_stored_tables(spark: SparkSession, folder: str, statement: str = AUTHOR_PRESENCE) -> DataFrame:
    """Answer a SELECT over the stores that :func:`open_stores` names."""
    open_stores(spark, folder)
    return spark.sql(statement)


def learned_classes(
    spark: SparkSession, folder: str, split_day: datetime.date | None = None, target: str | None = None
) -> DataFrame:
    """Classes of archived posts from `split_day` on, predicted by a model of all earlier ones.

    The default is six days before the archive's latest date.  The model is
    stored in `target` and read from there.
    """
    rows = archive.archive_rows(live_jobs._tables(spark, folder).topic_messages)
    rows = stored(rows.select(*archive.MESSAGE_KEY, "text", "date", "sentiment"), "labelled-posts")
    split = F.lit(split_day) if split_day else rows.select(F.date_sub(F.max("date"), 6)).scalar()
    path = target or run_folder(spark, "class-model")
    class_model.fit_class_model(rows.where(F.col("date") < split)).write().overwrite().save(path)
    later = class_model.predict_classes(rows.where(F.col("date") >= split), PipelineModel.load(path))
    return later.select(*archive.MESSAGE_KEY, "sentiment", "predicted")


def live_scored_incremental(
    spark: SparkSession, folder: str, batches: int | None = None, target: str | None = None
) -> DataFrame:
    """Current posts of a snapshot over the first `batches` batches, brought up to date with the later ones.

    Half of all batches by default.  Under `target`, `log` holds the scored lines by
    batch (a batch added again replaces itself), `snapshot` and `current` the posts
    before and after, and `differences` the ids of posts that a full
    recomputation gives otherwise; it should be empty.
    """
    t = live_jobs._tables(spark, folder)
    root = target or run_folder(spark, "incremental")
    files = live.file_batches(t.post_feed)
    batches = files.count() // 2 if batches is None else batches
    feed = t.post_feed.join(files, ["landed_at", "src_file"])

    def log(lines: DataFrame) -> DataFrame:
        return stored_batches(lines, "log", f"{root}/log")

    first = log(live.live_scored(feed.where(F.col("batch_id") < batches), t.lexicon, t.modifiers))
    first = first.where(F.col("batch_id") < batches)
    snapshot = stored(live.fold_snapshot(None, first), "snapshot", target=f"{root}/snapshot")

    last = snapshot.agg(F.max("last_seq")).first()[0] or 0
    later = live.live_scored(feed.where(F.col("batch_id") >= batches), t.lexicon, t.modifiers)
    later = log(later.withColumns({"seq": F.col("seq") + last, "batch_id": F.col("batch_id") + batches}))
    later = later.where(F.col("batch_id") >= batches)
    current = stored(live.fold_snapshot(snapshot, later), "current", target=f"{root}/current")

    anew = live.current_posts(t.post_feed, t.lexicon, t.modifiers).select(*current.columns)
    differences = current.exceptAll(anew).union(anew.exceptAll(current)).select("post_id").distinct()
    differences.write.mode("overwrite").parquet(f"{root}/differences")

    before = snapshot.select("post_id", F.col("versions").alias("snapshot_versions"))
    return current.join(before, "post_id", "left").select(
        "post_id", "user_name", "text", "retweets", "likes", "ts", "score", "sentiment", "versions",
        F.coalesce("snapshot_versions", F.lit(0)).cast("bigint").alias("snapshot_versions"),
    )


# DuckDB statements over the input tables that state the same results.

TRENDING_HASHTAGS_SQL = live_jobs.SCORED_LINES_CTE + rf""", tagged AS (
  SELECT CAST(ts AS DATE) AS day, score, unnest(list_distinct(regexp_extract_all(
    lower(text), '(?:^|[^\p{{L}}\p{{M}}\p{{Nd}}_/])#([\p{{L}}\p{{M}}\p{{Nd}}_]+)', 1))) AS hashtag
  FROM current_posts
), counts AS (
  SELECT day, hashtag, count(*) AS post_count, {live_jobs._mean4_sql('score')} AS avg_score FROM tagged GROUP BY 1, 2
)
SELECT day, rank, hashtag, post_count, previous_count, avg_score FROM (
  SELECT c.*, coalesce(p.post_count, 0) AS previous_count,
         row_number() OVER (PARTITION BY c.day ORDER BY c.post_count DESC, c.hashtag) AS rank
  FROM counts c LEFT JOIN counts p ON p.hashtag = c.hashtag AND p.day = c.day - 1
) WHERE rank <= 10
"""

INTERVAL_PERFORMANCE_SQL = """
WITH latest AS (
  SELECT batch_id, json_extract(progress, '$.trigger.intervalMs')::BIGINT // 1000 AS batch_interval,
         json_extract(progress, '$.durationMs.triggerExecution')::DOUBLE / 1000 AS seconds,
         json_extract(progress, '$.numInputRows')::BIGINT AS n
  FROM batch_progress
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY trigger_at DESC, run_id DESC) = 1
), runs AS (
  SELECT batch_interval, count(*) AS batches, sum(n)::BIGINT AS record_count,
         sum(n) / nullif(sum(seconds), 0) AS records_per_second, avg(seconds) AS avg_execution_time,
         max(seconds) AS max_execution_time, count(*) FILTER (WHERE seconds > batch_interval) AS overrun_batches
  FROM latest WHERE n > 0 GROUP BY 1
), load AS (
  SELECT batch_interval, avg(cpu) AS avg_cpu, max(cpu)::DOUBLE AS max_cpu, avg(memory) AS avg_memory,
         max(memory)::DOUBLE AS max_memory
  FROM latest JOIN resource_samples USING (batch_id) WHERE n > 0 GROUP BY 1
)
SELECT runs.*, avg_cpu, max_cpu, avg_memory, max_memory
FROM runs LEFT JOIN load ON runs.batch_interval IS NOT DISTINCT FROM load.batch_interval
"""
