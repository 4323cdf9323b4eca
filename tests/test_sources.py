import os

from collections import Counter

from pyspark.sql import functions as F

from postpulse.functions.messages import decode_json
from postpulse.operators import intake
from postpulse.operators.archive import decode_messages
from postpulse.plans import archive_jobs, insight_jobs
from postpulse.operators.live import scored_lines
from postpulse.operators.scoring import label, scorer_tables
from postpulse.sources.sinks import export_jdbc, stored, stored_batches
from postpulse.sources.tables import Tables
from postpulse.streaming import archive_job

SCHEMA = "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary"


def _messages(spark, values, first=0):
    rows = [("positive", 0, first + i, None, 0, None, v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def test_unreadable_messages_are_rejected_with_a_reason(spark):
    # Messages made up for this test, most of them damaged on purpose.
    good = "7,ann,fine, really,1,2,2026-03-01,10:00:00,0.5"
    values = ["", "garbage", "7,ann", good, good.replace("0.5", "1e999"), good.replace("0.5", "nan")]
    rows = decode_messages(_messages(spark, values)).orderBy("offset").collect()
    assert [r["reason"] for r in rows] == ["short", "short", "short", None, "bad_score", "bad_score"]
    assert (rows[3]["text"], rows[3]["score"]) == ("fine, really", 0.5)


def test_messages_delivered_again_later_add_nothing(spark, scratch):
    value = "7,ann,hi,1,2,2026-03-01,10:00:00,0.5"
    source = f"{scratch}/source"
    out = archive_job.ArchiveOutputs(*(f"{scratch}/{name}" for name in ("archive", "quarantine", "counts")))
    for values in (["garbage", value, value], ["garbage", value, value, value]):
        _messages(spark, values).coalesce(1).write.mode("append").parquet(source)
        archive_job.start_archive_consumer(spark, source, out, f"{scratch}/ckpt", available_now=True).awaitTermination()
    assert sorted(r["offset"] for r in archive_job.read_archive(spark, out).collect()) == [1, 2, 3]
    assert spark.read.parquet(out.quarantine).select("offset", "reason").collect() == [(0, "short")]
    counts = {r["sentiment"]: r["row_count"] for r in archive_job.read_class_counts(spark, out).collect()}
    assert counts == {"positive": 3, "neutral": 0, "negative": 0}


def test_consumer_goes_on_after_a_batch_without_rejected_messages(spark, scratch):
    out = archive_job.ArchiveOutputs(*(f"{scratch}/{name}" for name in ("archive", "quarantine", "counts")))
    for first in (0, 10):
        # A message made up for this test.
        _messages(spark, ["7,ann,hi,1,2,2026-03-01,10:00:00,0.5"], first).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        archive_job.start_archive_consumer(spark, f"{scratch}/source", out, f"{scratch}/ckpt", available_now=True).awaitTermination()
    assert sorted(r["offset"] for r in archive_job.read_archive(spark, out).collect()) == [0, 10]


def test_stored_batches_are_replaced_and_keep_their_types(spark, scratch):
    rows = spark.createDataFrame([(0, "a"), (1, "b")], "batch_id long, v string")
    target = f"{scratch}/table"
    stored(rows, "t", ["batch_id"], target)
    again = stored(rows.where("batch_id = 1").withColumn("v", F.lit("c")), "t", ["batch_id"], target)
    assert dict(again.dtypes)["batch_id"] == "bigint"
    assert sorted(map(tuple, again.collect())) == [(0, "a"), (1, "c")]


def test_consumer_looks_back_only_at_its_own_offsets(spark, scratch):
    for first in (0, 100, 200):
        _messages(spark, ["x"] * 5, first).coalesce(1).write.mode("append").parquet(f"{scratch}/stored")
    stored_ = spark.read.parquet(f"{scratch}/stored")
    batch = _messages(spark, ["x"] * 8, 203)
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = stored_.where(archive_job.offset_ranges(batch))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters") :]
    assert "GreaterThanOrEqual(offset,203)" in pushed and "LessThanOrEqual(offset,210)" in pushed
    assert sorted(r["offset"] for r in archive_job.new_messages(batch, [stored_]).collect()) == list(range(205, 211))
    assert archive_job.new_messages(batch.limit(0), [stored_]).collect() == []


def test_one_range_per_topic_if_partitions_are_many(spark, scratch, monkeypatch):
    monkeypatch.setattr(archive_job, "MOST_RANGES", 1)
    held = _messages(spark, ["x"] * 3)
    batch = _messages(spark, ["x"] * 4).union(_messages(spark, ["x"]).withColumn("partition", F.lit(1)))
    assert sorted((r["partition"], r["offset"]) for r in archive_job.new_messages(batch, [held]).collect()) == [(0, 3), (1, 0)]


def test_published_messages_are_on_the_topic_of_their_class(spark, sf_small):
    t = Tables(spark, sf_small)
    posts = decode_json(archive_jobs.message_publish(spark, sf_small))
    assert posts.where(label("score") != F.col("topic")).isEmpty()
    accepted = intake.expand_copies(intake.accepted_lines(t.post_feed).select("post_id", "likes", "copies"))
    assert Counter(posts.select("post_id", "likes").collect()) == Counter(accepted.collect())


def test_export_holds_exactly_the_last_rows(spark):
    schema = "post_id long, text string, likes long"
    for rows in ([(1, "old", 5)], [(-7, "a", 1), (2**62, None, 2), (None, "no id", 3), (5, "b", 4)], [(9, "one", 1)], []):
        back = export_jdbc(spark.createDataFrame(rows, schema), "exported_posts", "post_id", 3)
        assert Counter(map(tuple, back.select("post_id", "text", "likes").collect())) == Counter(rows)


def test_rescoring_again_leaves_no_row_in_an_old_class(spark, scratch):
    # Posts made up for this test.
    values = ["1,ann,good day,1,2,2026-03-01,10:00:00,0.5", "2,bob,bad day,1,2,2026-03-01,10:00:00,-0.5"]
    _messages(spark, values).write.parquet(f"{scratch}/topic_messages.parquet")
    spark.createDataFrame([("not", "negator", -0.74)], "token string, kind string, scalar double").write.parquet(f"{scratch}/modifiers.parquet")
    for good, classes in ((2.0, ["negative", "positive"]), (-2.0, ["negative", "negative"])):
        lexicon = spark.createDataFrame([("good", good), ("bad", -2.0)], "token string, valence double")
        lexicon.write.mode("overwrite").parquet(f"{scratch}/lexicon.parquet")
        rows = insight_jobs.archive_rescore(spark, scratch, f"{scratch}/rescored").collect()
        assert sorted(r["sentiment"] for r in rows) == classes


def test_recomputed_batches_replace_only_themselves_within_few_folders(spark, scratch):
    rows = spark.range(2500).selectExpr("id AS batch_id", "'old' AS v")
    stored_batches(rows, "t", f"{scratch}/table")
    again = stored_batches(rows.where("batch_id IN (7, 1500)").withColumn("v", F.lit("new")), "t", f"{scratch}/table")
    assert Counter(map(tuple, again.collect())) == Counter((n, "new" if n in (7, 1500) else "old") for n in range(2500))
    assert len([name for name in os.listdir(f"{scratch}/table") if "=" in name]) == 3
    assert os.listdir(scratch) == ["table"]
