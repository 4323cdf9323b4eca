"""Jobs over landed post lines: intake, scoring, current posts and live reports.

Each function takes a SparkSession and the folder holding the input tables
(``post_feed``, ``lexicon``, ``modifiers``, ...) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import intake, live, reports
from ..operators.scoring import load_lexicon
from ..session import prepare
from ..sources.sinks import stored, stored_batches
from ..sources.tables import Tables


def _tables(spark: SparkSession, folder: str) -> Tables:
    prepare(spark)
    return Tables(spark, folder)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return live.live_lines(t.post_feed, t.lexicon, t.modifiers)


def _arrived(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return live.arrived_lines(t.post_feed, t.lexicon, t.modifiers)


def _batched(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return live.batched_lines(t.post_feed, t.lexicon, t.modifiers)


def latest_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Current posts for reports: their first_seq and last_seq are order keys, not numbers."""
    return live.current_posts_from_lines(_arrived(spark, folder))


# ------------------------------------------------------------------- intake


def drop_header(spark: SparkSession, folder: str) -> DataFrame:
    """Post lines without the header lines found anywhere in the files."""
    return intake.drop_header(_tables(spark, folder).post_feed)


def typed_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-header lines with typed id, counts and timestamp (null where they do not convert)."""
    return intake.typed_posts(_tables(spark, folder).post_feed)


def split_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Date text and time text of each non-header line."""
    return intake.split_timestamps(_tables(spark, folder).post_feed)


def parse_date_time(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed date, padded time and UTC timestamp of each non-header line."""
    return intake.parse_dates_times(_tables(spark, folder).post_feed)


def strip_newlines(spark: SparkSession, folder: str, replacement: str = "") -> DataFrame:
    """Post text with line breaks replaced (deleted by default)."""
    return intake.strip_text_newlines(_tables(spark, folder).post_feed, replacement)


def validate_posts(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Accepted lines, typed, with their arrival order `seq` (copies repeated); rejected ones go to a quarantine."""
    t = _tables(spark, folder)
    stored(intake.reject_posts(t.post_feed), "quarantine", target=quarantine)
    lines = intake.accepted_lines(t.post_feed)
    order = live.line_order(t.post_feed)
    keyed = lines.join(order.hint("shuffle_hash"), list(intake.LINE_KEY))
    return intake.expand_copies(
        keyed.select("seq", "src_file", "line_no", "post_id", "user_name", "text", "retweets", "likes", "ts", "copies")
    )


def reject_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines, raw, each with the first check it failed."""
    return stored(intake.reject_posts(_tables(spark, folder).post_feed), "quarantine")


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per rejection reason, plus header lines."""
    return intake.reject_summary(_tables(spark, folder).post_feed)


# ------------------------------------------------------------------ scoring


def load_lexicon_job(spark: SparkSession, folder: str) -> DataFrame:
    """The lexicon as a scoring table: one row per normalised token."""
    return load_lexicon(_tables(spark, folder).lexicon)


def score_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Compound score of every accepted line, one row per seq."""
    return _lines(spark, folder).select("seq", "post_id", "score")


def route_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The one class topic of every accepted, scored line."""
    return _lines(spark, folder).select("seq", "post_id", "score", F.col("sentiment").alias("topic"))


def live_scored(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every accepted line, scored, labelled and stamped with its batch."""
    t = _tables(spark, folder)
    return stored_batches(live.live_scored(t.post_feed, t.lexicon, t.modifiers), "live-scored", target)


def entry_hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and mean score per UTC hour and class, straight from raw post lines.

    Arrival order is not needed here, so the plan skips the ordering step:
    scan, validate, score, aggregate.
    """
    t = _tables(spark, folder)
    lines = live.scored_lines(t.post_feed, t.lexicon, t.modifiers)
    return reports.hourly_sentiment(lines)


# ------------------------------------------------------------ current posts


def current_posts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One current row per post: first author and text, latest everything else (stored whole)."""
    return stored(live.current_posts_from_lines(_lines(spark, folder)), "current-posts", target=target)


def sentiment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current posts per class."""
    return reports.sentiment_distribution(latest_posts(spark, folder))


def user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: mean score, posts and total engagement of current posts."""
    return reports.user_engagement(latest_posts(spark, folder))


def popular_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k authors with the highest engagement over current posts."""
    return reports.popular_users(latest_posts(spark, folder), k)


def hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and mean score per UTC hour and class over current posts."""
    return reports.hourly_sentiment(latest_posts(spark, folder))


def user_sentiment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per author, current posts per class and the positive share."""
    return reports.user_sentiment_mix(latest_posts(spark, folder))


def daily_class_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, count and share of each class among current posts."""
    return reports.daily_class_shares(latest_posts(spark, folder))


def hourly_engagement_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour and class: posts, likes, reposts and engagement of current posts."""
    return reports.hourly_engagement_by_class(latest_posts(spark, folder))


def top_posts_by_class(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every class, the k most-liked current posts."""
    return reports.top_posts_by_class(latest_posts(spark, folder), k)


def popular_users_by_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every UTC day, the k authors with the most engagement on that day's posts."""
    return reports.popular_users_by_day(latest_posts(spark, folder), k)


def post_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each repeatedly delivered post changed between first and last version."""
    return reports.post_version_history(_arrived(spark, folder))


def label_flips(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose class changed between their first and last version."""
    return reports.label_flips(_arrived(spark, folder))


# --------------------------------------------------------- per-batch reports


def batch_sentiment_summary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Per batch, count and share of each class among that batch's lines."""
    return stored_batches(reports.sentiment_distribution(_batched(spark, folder), by=("batch_id",)), "batch-summary", target)


def batch_popular_users(spark: SparkSession, folder: str, k: int = 10, target: str | None = None) -> DataFrame:
    """Per batch, the k authors with the highest engagement in that batch."""
    out = reports.popular_users(_batched(spark, folder), k, by=("batch_id",))
    out = out.select("batch_id", "user_name", "avg_sentiment", "total_tweets", "total_engagement")
    return stored_batches(out, "batch-popular-users", target)


def batch_hourly_sentiment(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Per batch, lines and mean score per UTC hour and class."""
    return stored_batches(reports.hourly_sentiment(_batched(spark, folder), by=("batch_id",)), "batch-hourly", target)


# ------------------------------------------------------ DuckDB statements
# DuckDB statements over the input tables (registered as views under their
# table names) that state what some of the jobs above return.

HEADER_FREE_LINES_SQL = """
SELECT src_file, line_no, landed_at, tweet_id, username, text, retweets, likes, "timestamp"
FROM post_feed
WHERE tweet_id IS DISTINCT FROM 'Tweet_ID'
"""

TIMESTAMP_PARTS_SQL = """
WITH t AS (
  SELECT src_file, line_no, regexp_replace("timestamp", '^\\s+|\\s+$', '', 'g') AS ts_text
  FROM post_feed
  WHERE tweet_id IS DISTINCT FROM 'Tweet_ID'
)
SELECT src_file, line_no,
       CASE WHEN ts_text <> '' THEN string_split_regex(ts_text, '\\s+')[1] END AS date_text,
       CASE WHEN ts_text <> '' THEN string_split_regex(ts_text, '\\s+')[-1] END AS time_text
FROM t
"""

NORMALISED_LEXICON_SQL = """
SELECT lower(trim(token)) AS token, avg(valence) AS valence, count(*) AS source_rows
FROM lexicon
WHERE trim(token) <> ''
GROUP BY 1
"""

# Non-header post lines with typed fields and the rejection reason (NULL when accepted).
TYPED_LINES_CTE = """
WITH lines AS (
  SELECT * FROM post_feed WHERE tweet_id IS DISTINCT FROM 'Tweet_ID'
), t AS (
  SELECT *,
    regexp_replace(tweet_id, '^\\s+|\\s+$', '', 'g') AS id_t,
    regexp_replace(retweets, '^\\s+|\\s+$', '', 'g') AS rt_t,
    regexp_replace(likes, '^\\s+|\\s+$', '', 'g') AS lk_t,
    regexp_replace("timestamp", '^\\s+|\\s+$', '', 'g') AS ts_t
  FROM lines
), u AS (
  SELECT *,
    CASE WHEN ts_t <> '' THEN string_split_regex(ts_t, '\\s+')[1] END AS d_t,
    CASE WHEN ts_t <> '' THEN string_split_regex(ts_t, '\\s+')[-1] END AS t_t
  FROM t
), v AS (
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
              + CAST(split_part(t_t, ':', 3) AS INT) END AS secs
  FROM u
), typed AS (
  SELECT *,
    CASE WHEN dd IS NOT NULL AND secs IS NOT NULL THEN CAST(dd AS TIMESTAMP) + to_seconds(secs) END AS ts,
    CASE WHEN coalesce(id_t, '') = '' THEN 'null_id'
         WHEN pid IS NULL THEN 'bad_id'
         WHEN length(username) > 40 THEN 'long_name'
         WHEN rt IS NULL THEN 'bad_retweets'
         WHEN lk IS NULL THEN 'bad_likes'
         WHEN dd IS NULL OR secs IS NULL THEN 'bad_timestamp' END AS reason
  FROM v
)
"""

TYPED_POSTS_SQL = TYPED_LINES_CTE + """
SELECT src_file, line_no, pid AS post_id, username AS user_name, text, rt AS retweets, lk AS likes, ts FROM typed
"""

PARSED_DATE_TIME_SQL = TYPED_LINES_CTE + """
SELECT src_file, line_no, dd AS date,
       CASE WHEN secs IS NOT NULL THEN printf('%02d:%02d:%02d', secs // 3600, (secs % 3600) // 60, secs % 60) END AS time,
       ts
FROM typed
"""

REJECTED_LINES_SQL = TYPED_LINES_CTE + """
SELECT src_file, line_no, landed_at, tweet_id, username, text, retweets, likes, "timestamp", reason
FROM typed WHERE reason IS NOT NULL
"""

REJECT_COUNTS_SQL = TYPED_LINES_CTE + """
SELECT reason, count(*) AS line_count FROM typed WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'header', count(*) FROM post_feed WHERE tweet_id = 'Tweet_ID' HAVING count(*) > 0
"""

ACCEPTED_LINES_SQL = TYPED_LINES_CTE + """
SELECT dense_rank() OVER (ORDER BY landed_at, src_file, line_no) AS seq,
       src_file, line_no, pid AS post_id, username AS user_name, text, rt AS retweets, lk AS likes, ts
FROM typed WHERE reason IS NULL
"""

TEXT_WITHOUT_LINE_BREAKS_SQL = """
SELECT src_file, line_no, regexp_replace(text, '\\r\\n|\\r|\\n', '', 'g') AS text
FROM post_feed WHERE tweet_id IS DISTINCT FROM 'Tweet_ID'
"""


# Accepted lines scored by the lexicon rules: `scored` holds every accepted
# line (copies included) with seq, batch_id, score and sentiment; `current`
# holds one current row per post.
SCORED_LINES_CTE = TYPED_LINES_CTE + r""", accepted AS (
  SELECT dense_rank() OVER (ORDER BY landed_at, src_file, line_no) AS seq, *
  FROM (SELECT DISTINCT ON (src_file, line_no) * FROM typed WHERE reason IS NULL)
), mods AS (
  SELECT DISTINCT ON (lower(trim(token))) lower(trim(token)) AS token, lower(trim(kind)) AS kind, scalar FROM modifiers
), lex AS (
  SELECT lower(trim(token)) AS token, avg(valence) AS valence FROM lexicon
  WHERE trim(token) <> '' AND lower(trim(token)) NOT IN (SELECT token FROM mods) GROUP BY 1
), toks AS (
  SELECT seq, text,
    list_filter(list_transform(list_filter(regexp_split_to_array(coalesce(text, ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda x: x <> ''),
      lambda x: CASE WHEN length(regexp_replace(x, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) < 2 THEN x
                ELSE regexp_replace(x, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') END), lambda x: length(x) > 1) AS t
  FROM accepted
), flags AS (
  SELECT *, list_bool_or(list_transform(t, lambda x: x = upper(x) AND x <> lower(x)))
            AND list_bool_or(list_transform(t, lambda x: x <> upper(x))) AS mixed
  FROM toks
), rows AS (
  SELECT seq, mixed, unnest(t) AS tok, generate_subscripts(t, 1) AS pos, t FROM flags
), contrast AS (
  SELECT seq, min(pos) AS cpos FROM rows WHERE lower(tok) IN (SELECT token FROM mods WHERE kind = 'contrast') GROUP BY seq
), hits AS (
  SELECT r.seq, r.pos, r.tok, r.mixed, l.valence,
         m1.kind AS k1, m1.scalar AS s1, m2.kind AS k2, m2.scalar AS s2, m3.kind AS k3, m3.scalar AS s3, c.cpos
  FROM rows r JOIN lex l ON l.token = lower(r.tok)
  LEFT JOIN mods m1 ON r.pos > 1 AND m1.token = lower(r.t[r.pos - 1])
  LEFT JOIN mods m2 ON r.pos > 2 AND m2.token = lower(r.t[r.pos - 2])
  LEFT JOIN mods m3 ON r.pos > 3 AND m3.token = lower(r.t[r.pos - 3])
  LEFT JOIN contrast c ON c.seq = r.seq
), v1 AS (
  SELECT *, valence + CASE WHEN tok = upper(tok) AND tok <> lower(tok) AND mixed THEN sign(valence) * 0.733 ELSE 0 END AS v
  FROM hits
), contrib AS (
  SELECT seq,
    (v + sign(v) * (CASE WHEN k1 IN ('booster', 'dampener') THEN coalesce(s1, 0) ELSE 0 END
                    + CASE WHEN k2 IN ('booster', 'dampener') THEN coalesce(s2, 0) * 0.95 ELSE 0 END
                    + CASE WHEN k3 IN ('booster', 'dampener') THEN coalesce(s3, 0) * 0.9 ELSE 0 END))
    * CASE WHEN k1 = 'negator' THEN coalesce(s1, 1) ELSE 1 END * CASE WHEN k2 = 'negator' THEN coalesce(s2, 1) ELSE 1 END
    * CASE WHEN k3 = 'negator' THEN coalesce(s3, 1) ELSE 1 END
    * CASE WHEN cpos IS NULL THEN 1.0 WHEN pos < cpos THEN 0.5 WHEN pos > cpos THEN 1.5 ELSE 0 END AS c
  FROM v1
), sums AS (
  SELECT a.seq, round(coalesce(sum(c.c), 0), 10) AS s,
         least(length(coalesce(any_value(a.text), '')) - length(replace(coalesce(any_value(a.text), ''), '!', '')), 4) AS bangs
  FROM accepted a LEFT JOIN contrib c USING (seq) GROUP BY a.seq
), scores AS (
  SELECT seq, round((s + sign(s) * 0.292 * bangs) / sqrt((s + sign(s) * 0.292 * bangs) ^ 2 + 15), 4) AS score FROM sums
),
files AS (
  SELECT landed_at, src_file, dense_rank() OVER (ORDER BY landed_at, src_file) - 1 AS batch_id
  FROM (SELECT DISTINCT landed_at, src_file FROM post_feed)
), scored AS (
  SELECT a.seq, f.batch_id, t.pid AS post_id, t.username AS user_name, t.text, t.rt AS retweets, t.lk AS likes, t.ts,
         s.score,
         CASE WHEN s.score >= 0.05 THEN 'positive' WHEN s.score <= -0.05 THEN 'negative' ELSE 'neutral' END AS sentiment
  FROM typed t JOIN accepted a USING (src_file, line_no) JOIN scores s USING (seq)
  JOIN files f ON f.landed_at = t.landed_at AND f.src_file = t.src_file
  WHERE t.reason IS NULL
), current AS (
  SELECT post_id,
         arg_min({'user_name': user_name, 'text': text}, seq) AS f,
         arg_max({'retweets': retweets, 'likes': likes, 'ts': ts, 'score': score, 'sentiment': sentiment}, seq) AS l,
         min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS versions
  FROM scored GROUP BY post_id
), current_posts AS (
  SELECT post_id, f.user_name, f.text, l.retweets, l.likes, l.ts, l.score, l.sentiment, first_seq, last_seq, versions
  FROM current
)
"""


def _mean4_sql(score: str) -> str:
    """Mean of four-decimal scores rounded half away from zero, in integer arithmetic."""
    s = f"sum(round({score} * 10000)::BIGINT)"
    n = f"count({score})"
    return f"(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) / 10000.0)"


def _share2_sql(part: str, whole: str) -> str:
    return f"(((2 * ({part}) * 10000 + ({whole})) // (2 * ({whole}))) / 100.0)"


SCORED_LINE_SCORES_SQL = SCORED_LINES_CTE + """
SELECT DISTINCT seq, post_id, score FROM scored
"""

ROUTED_LINES_SQL = SCORED_LINES_CTE + """
SELECT DISTINCT seq, post_id, score, sentiment AS topic FROM scored
"""

LIVE_SCORED_LINES_SQL = SCORED_LINES_CTE + """
SELECT seq, batch_id, post_id, user_name, text, retweets, likes, ts, score, sentiment FROM scored
"""

HOURLY_LINE_SENTIMENT_SQL = SCORED_LINES_CTE + f"""
SELECT date_trunc('hour', ts) AS hour, sentiment, count(*) AS post_count, {_mean4_sql('score')} AS avg_score
FROM scored GROUP BY 1, 2
"""

CURRENT_POSTS_SQL = SCORED_LINES_CTE + """
SELECT * FROM current_posts
"""

CURRENT_CLASS_SHARES_SQL = SCORED_LINES_CTE + f"""
SELECT sentiment, count(*) AS post_count,
       {_share2_sql('count(*)', 'sum(count(*)) OVER ()')} AS percentage
FROM current_posts GROUP BY sentiment
"""

CURRENT_AUTHOR_ENGAGEMENT_SQL = SCORED_LINES_CTE + f"""
SELECT user_name, {_mean4_sql('score')} AS avg_sentiment, count(*) AS total_tweets,
       sum(likes + retweets)::BIGINT AS total_engagement
FROM current_posts GROUP BY user_name
"""

CURRENT_TOP_AUTHORS_SQL = SCORED_LINES_CTE + f"""
SELECT user_name, {_mean4_sql('score')} AS avg_sentiment, count(*) AS total_tweets,
       sum(likes + retweets)::BIGINT AS total_engagement
FROM current_posts GROUP BY user_name
ORDER BY total_engagement DESC NULLS LAST, user_name ASC NULLS LAST LIMIT 10
"""

CURRENT_HOURLY_SENTIMENT_SQL = SCORED_LINES_CTE + f"""
SELECT date_trunc('hour', ts) AS hour, sentiment, count(*) AS post_count, {_mean4_sql('score')} AS avg_score
FROM current_posts GROUP BY 1, 2
"""

BATCH_CLASS_SHARES_SQL = SCORED_LINES_CTE + f"""
SELECT batch_id, sentiment, count(*) AS post_count,
       {_share2_sql('count(*)', 'sum(count(*)) OVER (PARTITION BY batch_id)')} AS percentage
FROM scored GROUP BY batch_id, sentiment
"""

BATCH_TOP_AUTHORS_SQL = SCORED_LINES_CTE + f"""
SELECT batch_id, user_name, avg_sentiment, total_tweets, total_engagement FROM (
  SELECT batch_id, user_name, {_mean4_sql('score')} AS avg_sentiment, count(*) AS total_tweets,
         sum(likes + retweets)::BIGINT AS total_engagement,
         row_number() OVER (PARTITION BY batch_id
                            ORDER BY sum(likes + retweets) DESC NULLS LAST, user_name ASC NULLS LAST) AS r
  FROM scored GROUP BY batch_id, user_name
) WHERE r <= 10
"""

BATCH_HOURLY_SENTIMENT_SQL = SCORED_LINES_CTE + f"""
SELECT batch_id, date_trunc('hour', ts) AS hour, sentiment, count(*) AS post_count, {_mean4_sql('score')} AS avg_score
FROM scored GROUP BY 1, 2, 3
"""

AUTHOR_CLASS_MIX_SQL = SCORED_LINES_CTE + """
SELECT user_name, count(*) FILTER (WHERE sentiment = 'positive') AS positive_posts,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative_posts,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_posts, count(*) AS total_posts,
       count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_share
FROM current_posts GROUP BY user_name
"""

LABEL_FLIPS_SQL = SCORED_LINES_CTE + """
SELECT post_id, f.sentiment AS first_sentiment, l.sentiment AS last_sentiment, f.score AS first_score, l.score AS last_score
FROM (
  SELECT post_id, arg_min({'sentiment': sentiment, 'score': score}, seq) AS f,
         arg_max({'sentiment': sentiment, 'score': score}, seq) AS l, min(seq) AS lo, max(seq) AS hi
  FROM scored GROUP BY post_id
) WHERE lo <> hi AND f.sentiment IS DISTINCT FROM l.sentiment
"""

CURRENT_DAILY_CLASS_SHARES_SQL = SCORED_LINES_CTE + f"""
SELECT CAST(ts AS DATE) AS day, sentiment, count(*) AS post_count,
       {_share2_sql('count(*)', 'sum(count(*)) OVER (PARTITION BY CAST(ts AS DATE))')} AS percentage
FROM current_posts GROUP BY 1, 2
"""

CURRENT_HOURLY_ENGAGEMENT_SQL = SCORED_LINES_CTE + """
SELECT date_trunc('hour', ts) AS hour, sentiment, count(*) AS post_count, sum(likes)::BIGINT AS total_likes,
       sum(retweets)::BIGINT AS total_retweets, (sum(likes) + sum(retweets))::BIGINT AS total_engagement
FROM current_posts GROUP BY 1, 2
"""

CURRENT_TOP_POSTS_BY_CLASS_SQL = SCORED_LINES_CTE + """
SELECT sentiment, rank, post_id, user_name, text, likes FROM (
  SELECT sentiment, post_id, user_name, text, likes,
         row_number() OVER (PARTITION BY sentiment ORDER BY likes DESC NULLS LAST, post_id) AS rank
  FROM current_posts
) WHERE rank <= 5
"""

CURRENT_DAILY_TOP_AUTHORS_SQL = SCORED_LINES_CTE + """
SELECT day, rank, user_name, total_engagement, total_tweets FROM (
  SELECT CAST(ts AS DATE) AS day, user_name, sum(likes + retweets)::BIGINT AS total_engagement,
         count(*) AS total_tweets,
         row_number() OVER (PARTITION BY CAST(ts AS DATE)
                            ORDER BY sum(likes + retweets) DESC NULLS LAST, user_name ASC NULLS LAST) AS rank
  FROM current_posts GROUP BY 1, 2
) WHERE rank <= 10
"""

POST_VERSION_HISTORY_SQL = SCORED_LINES_CTE + """
SELECT post_id, count(*) AS versions, count(DISTINCT text) AS distinct_texts,
       arg_min(likes, seq) AS first_likes, arg_max(likes, seq) AS last_likes,
       arg_max(likes, seq) - arg_min(likes, seq) AS likes_gain,
       arg_min(ts, seq) AS first_ts, arg_max(ts, seq) AS last_ts,
       count(DISTINCT coalesce(user_name, chr(0) || 'null')) > 1 AS author_changed
FROM scored GROUP BY post_id HAVING count(*) >= 2
"""
