import math
import os

import duckdb
import pytest

from postpulse.plans import archive_jobs, insight_jobs, live_jobs

TABLES = ("post_feed", "topic_messages", "lexicon", "modifiers", "batch_progress", "resource_samples")

CASES = [
    (live_jobs.score_posts, live_jobs.SCORED_LINE_SCORES_SQL),
    (live_jobs.route_posts, live_jobs.ROUTED_LINES_SQL),
    (live_jobs.live_scored, live_jobs.LIVE_SCORED_LINES_SQL),
    (live_jobs.entry_hourly_sentiment, live_jobs.HOURLY_LINE_SENTIMENT_SQL),
    (live_jobs.current_posts, live_jobs.CURRENT_POSTS_SQL),
    (live_jobs.sentiment_distribution, live_jobs.CURRENT_CLASS_SHARES_SQL),
    (live_jobs.user_engagement, live_jobs.CURRENT_AUTHOR_ENGAGEMENT_SQL),
    (live_jobs.popular_users, live_jobs.CURRENT_TOP_AUTHORS_SQL),
    (live_jobs.hourly_sentiment, live_jobs.CURRENT_HOURLY_SENTIMENT_SQL),
    (live_jobs.batch_sentiment_summary, live_jobs.BATCH_CLASS_SHARES_SQL),
    (live_jobs.batch_popular_users, live_jobs.BATCH_TOP_AUTHORS_SQL),
    (live_jobs.batch_hourly_sentiment, live_jobs.BATCH_HOURLY_SENTIMENT_SQL),
    (live_jobs.user_sentiment_mix, live_jobs.AUTHOR_CLASS_MIX_SQL),
    (live_jobs.label_flips, live_jobs.LABEL_FLIPS_SQL),
    (live_jobs.daily_class_shares, live_jobs.CURRENT_DAILY_CLASS_SHARES_SQL),
    (live_jobs.hourly_engagement_by_class, live_jobs.CURRENT_HOURLY_ENGAGEMENT_SQL),
    (live_jobs.top_posts_by_class, live_jobs.CURRENT_TOP_POSTS_BY_CLASS_SQL),
    (live_jobs.popular_users_by_day, live_jobs.CURRENT_DAILY_TOP_AUTHORS_SQL),
    (live_jobs.post_version_history, live_jobs.POST_VERSION_HISTORY_SQL),
    (archive_jobs.archive_live_comparison, archive_jobs.ARCHIVE_LIVE_COMPARISON_SQL),
    (archive_jobs.comparison_overview, archive_jobs.COMPARISON_OVERVIEW_SQL),
    (archive_jobs.comparison_engagement, archive_jobs.COMPARISON_ENGAGEMENT_SQL),
    (archive_jobs.store_post_diff, archive_jobs.STORE_POST_DIFF_SQL),
    (archive_jobs.score_disagreement, archive_jobs.SCORE_DISAGREEMENT_SQL),
    (live_jobs.typed_posts, live_jobs.TYPED_POSTS_SQL),
    (live_jobs.parse_date_time, live_jobs.PARSED_DATE_TIME_SQL),
    (live_jobs.reject_posts, live_jobs.REJECTED_LINES_SQL),
    (live_jobs.reject_summary, live_jobs.REJECT_COUNTS_SQL),
    (live_jobs.validate_posts, live_jobs.ACCEPTED_LINES_SQL),
    (live_jobs.strip_newlines, live_jobs.TEXT_WITHOUT_LINE_BREAKS_SQL),
    (live_jobs.drop_header, live_jobs.HEADER_FREE_LINES_SQL),
    (live_jobs.split_timestamp, live_jobs.TIMESTAMP_PARTS_SQL),
    (live_jobs.load_lexicon_job, live_jobs.NORMALISED_LEXICON_SQL),
    (archive_jobs.message_dedup, archive_jobs.MESSAGE_IDENTITIES_SQL),
    (archive_jobs.resource_summary, archive_jobs.BATCH_LOAD_SQL),
    (archive_jobs.batch_metrics, archive_jobs.BATCH_RUN_METRICS_SQL),
    (archive_jobs.class_counts, archive_jobs.ARCHIVE_CLASS_COUNTS_SQL),
    (archive_jobs.engagement_by_class, archive_jobs.ARCHIVE_ENGAGEMENT_BY_CLASS_SQL),
    (archive_jobs.daily_trend, archive_jobs.ARCHIVE_POSITIVE_DAILY_TREND_SQL),
    (archive_jobs.daily_trend_by_class, archive_jobs.ARCHIVE_DAILY_TREND_BY_CLASS_SQL),
    (archive_jobs.user_post_counts, archive_jobs.ARCHIVE_ROWS_PER_AUTHOR_SQL),
    (archive_jobs.most_active_users, archive_jobs.ARCHIVE_MOST_ACTIVE_POSITIVE_AUTHORS_SQL),
    (archive_jobs.top_posts, archive_jobs.ARCHIVE_TOP_POSITIVE_POSTS_SQL),
    (archive_jobs.label_audit, archive_jobs.ARCHIVE_LABEL_AUDIT_SQL),
    (archive_jobs.archive_duplicate_posts, archive_jobs.ARCHIVE_DUPLICATE_POSTS_SQL),
    (archive_jobs.label_by_score, archive_jobs.MESSAGE_SCORE_LABELS_SQL),
    (archive_jobs.audit_positive, archive_jobs.ARCHIVE_POSITIVE_NOT_ABOVE_ZERO_SQL),
    (archive_jobs.audit_neutral, archive_jobs.ARCHIVE_NEUTRAL_OUTSIDE_TOLERANCE_SQL),
    (archive_jobs.audit_negative, archive_jobs.ARCHIVE_NEGATIVE_NOT_BELOW_ZERO_SQL),
    (archive_jobs.class_filter, archive_jobs.ARCHIVE_POSITIVE_ROWS_SQL),
    (archive_jobs.most_active_users_by_class, archive_jobs.ARCHIVE_MOST_ACTIVE_AUTHORS_BY_CLASS_SQL),
    (insight_jobs.trending_hashtags, insight_jobs.TRENDING_HASHTAGS_SQL),
    (insight_jobs.interval_performance, insight_jobs.INTERVAL_PERFORMANCE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_job_matches_duckdb_statement(spark, data_root, job, sql, sf):
    folder = os.path.join(data_root, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    df = job(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    assert len(got) == len(want)
    assert got == want
