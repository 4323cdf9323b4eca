"""Jobs over class-topic messages, the archive they build, and archive-versus-live comparisons.

Each function takes a SparkSession and the folder holding the input tables
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import POSITIVE
from ..functions.messages import decode_json, encode_delimited, encode_json
from ..functions.parsing import strip_newlines
from ..operators import archive as A
from ..operators import compare as C
from ..operators import monitoring as M
from ..operators import reports as R
from ..operators.intake import LINE_KEY, accepted_lines, expand_copies
from ..operators.intake import reject_posts as intake_rejects
from ..session import prepare
from ..sources.sinks import publish_messages, run_folder, stored, stored_batches
from ..sources.tables import Tables
from . import live_jobs


def _tables(spark: SparkSession, folder: str) -> Tables:
    return live_jobs._tables(spark, folder)


def archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive built from the class-topic messages (one row per message identity)."""
    return A.archive_rows(_tables(spark, folder).topic_messages)


# ----------------------------------------------------------------- messages


def message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (topic, partition, offset) of the captured message stream."""
    return A.dedup_messages(_tables(spark, folder).topic_messages)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered message decoded into typed fields, or its rejection reason."""
    return A.decode_messages(_tables(spark, folder).topic_messages)


def label_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted message labelled by its own score, with agreement to its topic."""
    return A.label_messages(_tables(spark, folder).topic_messages)


def class_append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages (copies kept) as archive rows classed by topic."""
    t = _tables(spark, folder)
    decoded = A.decode_messages(t.topic_messages).filter(F.col("reason").isNull())
    return decoded.select(
        "post_id", "user_name", "text", "retweets", "likes", "date", "time", "score",
        A.class_of_topic().alias("sentiment"),
    )


def _scored_for_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, scored lines (copies repeated) with their class as topic."""
    t = _tables(spark, folder)
    from ..operators import live

    lines = live.scored_lines(t.post_feed, t.lexicon, t.modifiers)
    return expand_copies(
        lines.select("post_id", "user_name", "text", "retweets", "likes", "ts", "score",
                     F.col("sentiment").alias("topic"), "copies")
    )


def message_publish(spark: SparkSession, folder: str) -> DataFrame:
    """(topic, value): every accepted line as a JSON message on its class topic."""
    t = _tables(spark, folder)
    posts = _scored_for_messages(spark, folder)
    root = run_folder(spark, "publish")
    stored(intake_rejects(t.post_feed), "quarantine")
    publish_messages(encode_json(posts, strip_newlines("text", " ")), f"{root}/topics")
    return spark.read.parquet(f"{root}/topics").select("topic", "value")


def encode_messages_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """(topic, value): every accepted line in the eight-field comma-joined format."""
    return encode_delimited(_scored_for_messages(spark, folder))


def message_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines encoded as JSON messages and decoded back."""
    t = _tables(spark, folder)
    lines = expand_copies(
        accepted_lines(t.post_feed).select(
            "post_id", "user_name", "text", "retweets", "likes", "ts", F.lit(None).cast("double").alias("score"),
            F.lit("neutral").alias("topic"), "copies",
        )
    )
    decoded = decode_json(encode_json(lines))
    return decoded.select("post_id", "user_name", "text", "retweets", "likes", "ts")


# ---------------------------------------------------------- archive reports


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per class of the archive, in one wide row."""
    return R.class_counts(archive(spark, folder))


def engagement_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and total likes and reposts per class; always three rows."""
    return R.engagement_by_class(archive(spark, folder))


def daily_trend(spark: SparkSession, folder: str, sentiment: str = POSITIVE) -> DataFrame:
    """Daily rows and mean score of one archived class."""
    return R.daily_trend(archive(spark, folder), sentiment)


def daily_trend_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows and mean score of every archived class."""
    return R.daily_trend_by_class(archive(spark, folder))


def user_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Archived rows per author."""
    return R.user_post_counts(archive(spark, folder))


def most_active_users(spark: SparkSession, folder: str, sentiment: str = POSITIVE, k: int = 5) -> DataFrame:
    """Authors with the most archived rows in one class."""
    return R.most_active_users(archive(spark, folder), sentiment, k)


def most_active_users_by_class(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every class, the authors with the most archived rows."""
    return R.most_active_users_by_class(archive(spark, folder), k)


def top_posts(spark: SparkSession, folder: str, sentiment: str = POSITIVE, k: int = 5) -> DataFrame:
    """Most-liked archived rows of one class."""
    return R.top_posts(archive(spark, folder), sentiment, k)


def audit_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Archived positive rows scored zero or below."""
    return R.audit(archive(spark, folder), "positive")


def audit_neutral(spark: SparkSession, folder: str) -> DataFrame:
    """Archived neutral rows scored outside plus or minus 0.1."""
    return R.audit(archive(spark, folder), "neutral")


def audit_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Archived negative rows scored zero or above."""
    return R.audit(archive(spark, folder), "negative")


def label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """All three audits, each violation tagged with its check."""
    return R.label_audit(archive(spark, folder))


def class_filter(spark: SparkSession, folder: str, sentiment: str = POSITIVE) -> DataFrame:
    """Archived rows of one class."""
    return R.class_filter(archive(spark, folder), sentiment)


def archive_duplicate_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts archived more than once and how their copies disagree."""
    return A.duplicate_posts(archive(spark, folder))


def archive_report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The eight archive report statements as one long result (report, key, value).

    The messages are decoded once, into a stored archive from which each report is
    computed and flattened to (report, item, measure, value) rows.
    """
    arc = stored(archive(spark, folder), "archive", ["sentiment"])

    def melt(name: str, df: DataFrame, item_cols: list[str], measures: list[str]) -> DataFrame:
        item = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in item_cols]) if item_cols else F.lit("")
        stacked = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        return df.select(F.lit(name).alias("report"), item.alias("item"), F.inline(stacked))

    parts = [
        melt("class_counts", R.class_counts(arc), [], ["positive_count", "negative_count", "neutral_count"]),
        melt("engagement_by_class", R.engagement_by_class(arc), ["sentiment"],
             ["avg_likes", "avg_retweets", "total_likes", "total_retweets"]),
        melt("audit", R.label_audit(arc), ["check", "topic", "partition", "offset"], ["score"]),
        melt("daily_trend", R.daily_trend(arc), ["date"], ["tweet_count", "avg_score"]),
        melt("most_active_users", R.most_active_users(arc), ["user_name"], ["tweet_count"]),
        melt("top_posts", R.top_posts(arc), ["post_id", "user_name"], ["likes"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------- archive vs. live


def _stores(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return archive(spark, folder), live_jobs.latest_posts(spark, folder)


def comparison_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Total engagement, mean score and posts per author: archive against live."""
    return C.comparison_overview(*_stores(spark, folder))


def comparison_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Per-post likes, reposts, class engagement and posts per active author."""
    return C.comparison_engagement(*_stores(spark, folder))


def archive_live_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """All eight comparison metrics in one pass."""
    return C.compare(*_stores(spark, folder))


def store_post_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Posts present in only one of the two stores."""
    posts = accepted_lines(_tables(spark, folder).post_feed)
    return C.store_post_diff(archive(spark, folder), posts)


def score_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose archive class differs from their live class."""
    return C.score_disagreement(*_stores(spark, folder))


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors in the archive and among current posts."""
    t = _tables(spark, folder)
    first = F.min_by("user_name", F.struct("landed_at", *LINE_KEY))
    live = accepted_lines(t.post_feed).groupBy("post_id").agg(first.alias("user_name"))
    return M.approx_distinct_authors({"archive": A.archive_rows(t.topic_messages), "live": live})


# --------------------------------------------------------------- monitoring


def resource_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and peak CPU and memory per micro-batch."""
    t = _tables(spark, folder)
    return M.resource_summary(t.resource_samples, t.batch_progress)


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One metrics row per non-empty batch (latest attempt), with host load."""
    t = _tables(spark, folder)
    return stored_batches(M.batch_metrics(t.batch_progress, t.resource_samples), "metrics")


def approx_hourly_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: accepted lines and estimated distinct authors."""
    t = _tables(spark, folder)
    return M.approx_hourly_distinct_authors(accepted_lines(t.post_feed))


def approx_engagement_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate engagement percentiles per class over current posts."""
    return M.approx_engagement_quantiles(live_jobs.latest_posts(spark, folder))


def approx_top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Authors writing at least one percent of accepted lines."""
    t = _tables(spark, folder)
    return M.heavy_hitters(accepted_lines(t.post_feed))


# ------------------------------------------------------ DuckDB statements
# DuckDB statements over the input tables (registered as views under their
# table names) that state what some of the jobs above return.

MESSAGE_IDENTITIES_SQL = """
SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp", any_value(value) AS value
FROM topic_messages
GROUP BY topic, "partition", "offset"
"""

BATCH_LOAD_SQL = """
WITH ids AS (
  SELECT batch_id FROM resource_samples UNION SELECT batch_id FROM batch_progress
), agg AS (
  SELECT batch_id, avg(cpu) AS avg_cpu, max(cpu) AS max_cpu, avg(memory) AS avg_memory, max(memory) AS max_memory
  FROM resource_samples GROUP BY batch_id
)
SELECT ids.batch_id,
       coalesce(avg_cpu, 0)::DOUBLE AS avg_cpu, coalesce(max_cpu, 0)::DOUBLE AS max_cpu,
       coalesce(avg_memory, 0)::DOUBLE AS avg_memory, coalesce(max_memory, 0)::DOUBLE AS max_memory
FROM ids LEFT JOIN agg USING (batch_id)
"""

BATCH_RUN_METRICS_SQL = """
WITH latest AS (
  SELECT * FROM batch_progress
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY trigger_at DESC, run_id DESC) = 1
), load AS (
  SELECT batch_id, avg(cpu) AS avg_cpu, max(cpu) AS max_cpu, avg(memory) AS avg_memory, max(memory) AS max_memory
  FROM resource_samples GROUP BY batch_id
)
SELECT l.batch_id, l.run_id, l.trigger_at,
       (json_extract(l.progress, '$.trigger.intervalMs')::BIGINT // 1000) AS batch_interval,
       json_extract(l.progress, '$.durationMs.triggerExecution')::DOUBLE / 1000 AS execution_time,
       json_extract(l.progress, '$.numInputRows')::BIGINT AS record_count,
       coalesce(avg_cpu, 0)::DOUBLE AS avg_cpu, coalesce(max_cpu, 0)::DOUBLE AS max_cpu,
       coalesce(avg_memory, 0)::DOUBLE AS avg_memory, coalesce(max_memory, 0)::DOUBLE AS max_memory
FROM latest l LEFT JOIN load USING (batch_id)
WHERE json_extract(l.progress, '$.numInputRows')::BIGINT > 0
"""

# Decoded message identities: one row per (topic, partition, offset) with the
# parsed fields and the rejection reason (NULL when accepted).
DECODED_MESSAGES_CTE = """
WITH m_ids AS (
  SELECT topic, "partition", "offset", any_value(value) AS value
  FROM topic_messages GROUP BY topic, "partition", "offset"
), m_s AS (
  SELECT *, TRY(decode(value)) AS str FROM m_ids
), m_p AS (
  SELECT *, string_split(str, ',') AS parts FROM m_s
), m_f AS (
  SELECT *, len(parts) AS n,
         regexp_replace(parts[1], '^\\s+|\\s+$', '', 'g') AS id_t,
         parts[2] AS author,
         CASE WHEN len(parts) >= 8 THEN array_to_string(parts[3:len(parts) - 5], ',') END AS body,
         regexp_replace(parts[len(parts) - 4], '^\\s+|\\s+$', '', 'g') AS rt_t,
         regexp_replace(parts[len(parts) - 3], '^\\s+|\\s+$', '', 'g') AS lk_t,
         regexp_replace(parts[len(parts) - 2], '^\\s+|\\s+$', '', 'g') AS d_t,
         regexp_replace(parts[len(parts) - 1], '^\\s+|\\s+$', '', 'g') AS t_t,
         regexp_replace(parts[len(parts)], '^\\s+|\\s+$', '', 'g') AS sc_t
  FROM m_p
), m_v AS (
  SELECT *,
    CASE WHEN regexp_full_match(id_t, '[+-]?[0-9]+') THEN TRY_CAST(id_t AS BIGINT) END AS pid,
    CASE WHEN regexp_full_match(rt_t, '[+-]?[0-9]+') THEN TRY_CAST(rt_t AS BIGINT) END AS rt,
    CASE WHEN regexp_full_match(lk_t, '[+-]?[0-9]+') THEN TRY_CAST(lk_t AS BIGINT) END AS lk,
    CASE WHEN regexp_full_match(d_t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY(make_date(CAST(split_part(d_t, '-', 1) AS INT), CAST(split_part(d_t, '-', 2) AS INT),
                            CAST(split_part(d_t, '-', 3) AS INT))) END AS dd,
    CASE WHEN regexp_full_match(t_t, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
          AND CAST(split_part(t_t, ':', 1) AS INT) <= 23 AND CAST(split_part(t_t, ':', 2) AS INT) <= 59
          AND CAST(split_part(t_t, ':', 3) AS INT) <= 59
         THEN CAST(split_part(t_t, ':', 1) AS INT) * 3600 + CAST(split_part(t_t, ':', 2) AS INT) * 60
              + CAST(split_part(t_t, ':', 3) AS INT) END AS secs,
    CASE WHEN regexp_full_match(sc_t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(sc_t AS DOUBLE) END AS sc
  FROM m_f
), decoded AS (
  SELECT topic, "partition", "offset",
    CASE WHEN str IS NULL THEN 'bad_utf8'
         WHEN n < 8 THEN 'short'
         WHEN parts[1] = 'Tweet_ID' THEN 'header'
         WHEN pid IS NULL THEN 'bad_id'
         WHEN length(author) > 40 THEN 'long_name'
         WHEN rt IS NULL THEN 'bad_retweets'
         WHEN lk IS NULL THEN 'bad_likes'
         WHEN dd IS NULL OR secs IS NULL THEN 'bad_date_time'
         WHEN sc IS NULL THEN 'bad_score' END AS reason,
    pid, NULLIF(author, '') AS author, body, rt, lk, dd, secs, sc
  FROM m_v
), archive AS (
  SELECT topic, "partition", "offset", pid AS post_id, author AS user_name, body AS text,
         rt AS retweets, lk AS likes, dd AS date,
         printf('%02d:%02d:%02d', secs // 3600, (secs % 3600) // 60, secs % 60) AS time,
         CAST(dd AS TIMESTAMP) + to_seconds(secs) AS ts, sc AS score,
         CASE WHEN topic IN ('positive', 'negative', 'neutral') THEN topic ELSE 'neutral' END AS sentiment
  FROM decoded WHERE reason IS NULL
)
"""

ARCHIVE_CLASS_COUNTS_SQL = DECODED_MESSAGES_CTE + """
SELECT count(*) FILTER (WHERE sentiment = 'positive') AS positive_count,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_count
FROM archive
"""

ARCHIVE_ENGAGEMENT_BY_CLASS_SQL = DECODED_MESSAGES_CTE + """
SELECT c.sentiment, avg(a.likes) AS avg_likes, avg(a.retweets) AS avg_retweets,
       sum(a.likes)::BIGINT AS total_likes, sum(a.retweets)::BIGINT AS total_retweets
FROM (VALUES ('positive'), ('negative'), ('neutral')) c(sentiment)
LEFT JOIN archive a USING (sentiment)
GROUP BY c.sentiment
"""

ARCHIVE_POSITIVE_DAILY_TREND_SQL = DECODED_MESSAGES_CTE + """
SELECT date, count(*) AS tweet_count, avg(score) AS avg_score
FROM archive WHERE sentiment = 'positive' GROUP BY date
"""

ARCHIVE_DAILY_TREND_BY_CLASS_SQL = DECODED_MESSAGES_CTE + """
SELECT sentiment, date, count(*) AS tweet_count, avg(score) AS avg_score
FROM archive GROUP BY sentiment, date
"""

ARCHIVE_ROWS_PER_AUTHOR_SQL = DECODED_MESSAGES_CTE + """
SELECT user_name, count(*) AS tweet_count FROM archive GROUP BY user_name
"""

ARCHIVE_MOST_ACTIVE_POSITIVE_AUTHORS_SQL = DECODED_MESSAGES_CTE + """
SELECT user_name, count(*) AS tweet_count FROM archive WHERE sentiment = 'positive'
GROUP BY user_name ORDER BY tweet_count DESC, user_name ASC NULLS LAST LIMIT 5
"""

ARCHIVE_TOP_POSITIVE_POSTS_SQL = DECODED_MESSAGES_CTE + """
SELECT post_id, user_name, text, likes FROM archive WHERE sentiment = 'positive'
ORDER BY likes DESC NULLS LAST, post_id, "partition", "offset" LIMIT 5
"""

ARCHIVE_LABEL_AUDIT_SQL = DECODED_MESSAGES_CTE + """
SELECT topic, "partition", "offset", post_id, sentiment, score,
       CASE WHEN sentiment = 'positive' THEN 'positive_not_above_zero'
            WHEN sentiment = 'negative' THEN 'negative_not_below_zero'
            ELSE 'neutral_outside_0.1' END AS "check"
FROM archive
WHERE (sentiment = 'positive' AND score <= 0) OR (sentiment = 'negative' AND score >= 0)
   OR (sentiment = 'neutral' AND (score > 0.1 OR score < -0.1))
"""

ARCHIVE_DUPLICATE_POSTS_SQL = DECODED_MESSAGES_CTE + """
SELECT post_id, count(*) AS row_count, count(DISTINCT score) AS distinct_scores, count(DISTINCT sentiment) AS classes
FROM archive GROUP BY post_id HAVING count(*) > 1
"""

MESSAGE_SCORE_LABELS_SQL = DECODED_MESSAGES_CTE + """
SELECT topic, "partition", "offset", sc AS score,
       CASE WHEN sc >= 0.05 THEN 'positive' WHEN sc <= -0.05 THEN 'negative' ELSE 'neutral' END AS sentiment,
       (CASE WHEN sc >= 0.05 THEN 'positive' WHEN sc <= -0.05 THEN 'negative' ELSE 'neutral' END) = topic AS agrees
FROM decoded WHERE reason IS NULL
"""

ARCHIVE_COLUMNS_SQL = """topic, "partition", "offset", post_id, user_name, text, retweets, likes, date, time, ts, score,
       sentiment"""

ARCHIVE_POSITIVE_NOT_ABOVE_ZERO_SQL = DECODED_MESSAGES_CTE + f"""
SELECT {ARCHIVE_COLUMNS_SQL} FROM archive WHERE sentiment = 'positive' AND score <= 0
"""

ARCHIVE_NEUTRAL_OUTSIDE_TOLERANCE_SQL = DECODED_MESSAGES_CTE + f"""
SELECT {ARCHIVE_COLUMNS_SQL} FROM archive WHERE sentiment = 'neutral' AND (score > 0.1 OR score < -0.1)
"""

ARCHIVE_NEGATIVE_NOT_BELOW_ZERO_SQL = DECODED_MESSAGES_CTE + f"""
SELECT {ARCHIVE_COLUMNS_SQL} FROM archive WHERE sentiment = 'negative' AND score >= 0
"""

ARCHIVE_POSITIVE_ROWS_SQL = DECODED_MESSAGES_CTE + f"""
SELECT {ARCHIVE_COLUMNS_SQL} FROM archive WHERE sentiment = 'positive'
"""

ARCHIVE_MOST_ACTIVE_AUTHORS_BY_CLASS_SQL = DECODED_MESSAGES_CTE + """
SELECT sentiment, rank, user_name, tweet_count FROM (
  SELECT sentiment, user_name, count(*) AS tweet_count,
         row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, user_name ASC NULLS LAST) AS rank
  FROM archive GROUP BY sentiment, user_name
) WHERE rank <= 5
"""

# Both stores in one statement: the archive CTE followed by the scored-lines CTE.
_BOTH_STORES_CTE = DECODED_MESSAGES_CTE.rstrip() + ",\n" + live_jobs.SCORED_LINES_CTE.lstrip()[len("WITH"):]


def _metric_sql(store: str) -> dict[str, str]:
    eng = "(likes + retweets)"
    return {
        "Total Engagement (Likes + Retweets)": f"(SELECT sum({eng})::DOUBLE FROM {store})",
        "Average Sentiment Score": f"(SELECT avg(score) FROM {store})",
        "Average Tweets Per User": f"(SELECT count(*) / NULLIF(count(DISTINCT user_name), 0) FROM {store})",
        "Average Likes Per Tweet": f"(SELECT avg(likes) FROM {store})",
        "Average Retweets Per Tweet": f"(SELECT avg(retweets) FROM {store})",
        "Avg Engagement for Positive Tweets": f"(SELECT avg({eng}) FROM {store} WHERE sentiment = 'positive')",
        "Avg Engagement for Negative Tweets": f"(SELECT avg({eng}) FROM {store} WHERE sentiment = 'negative')",
        "Avg Tweets per Active User": f"(SELECT avg(n) FROM (SELECT count(*) AS n FROM {store} GROUP BY user_name))",
    }


def _comparison_sql(metrics) -> str:
    a, b = _metric_sql("archive"), _metric_sql("current_posts")
    rows = "\nUNION ALL\n".join(
        f"SELECT '{m}' AS metric, {a[m]}::DOUBLE AS batch_value, {b[m]}::DOUBLE AS stream_value" for m in metrics
    )
    return _BOTH_STORES_CTE + rows


ARCHIVE_LIVE_COMPARISON_SQL = _comparison_sql(C.OVERVIEW + C.ENGAGEMENT)
COMPARISON_OVERVIEW_SQL = _comparison_sql(C.OVERVIEW)
COMPARISON_ENGAGEMENT_SQL = _comparison_sql(C.ENGAGEMENT)

STORE_POST_DIFF_SQL = _BOTH_STORES_CTE + """
SELECT coalesce(a.post_id, l.post_id) AS post_id, CASE WHEN l.post_id IS NULL THEN 'archive_only' ELSE 'live_only' END AS side
FROM (SELECT DISTINCT post_id FROM archive) a FULL JOIN (SELECT post_id FROM current_posts) l USING (post_id)
WHERE a.post_id IS NULL OR l.post_id IS NULL
"""

SCORE_DISAGREEMENT_SQL = _BOTH_STORES_CTE + """
SELECT a.post_id, a.score AS archive_score, a.sentiment AS archive_sentiment,
       l.score AS live_score, l.sentiment AS live_sentiment
FROM (
  SELECT * FROM archive
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ts DESC, "offset" DESC, "partition" DESC, topic DESC) = 1
) a JOIN current_posts l USING (post_id)
WHERE a.sentiment IS DISTINCT FROM l.sentiment
"""
