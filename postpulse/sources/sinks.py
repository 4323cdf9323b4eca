"""Writers: idempotent partitioned Parquet tables, run folders and a JDBC sink."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


#: Neighbouring batches that share a folder.
BATCHES_IN_FOLDER = 1000


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one job's outputs, inside the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/postpulse-{name}-{uuid.uuid4().hex[:12]}"


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write `df`, replacing exactly the partitions it holds (a rerun replaces, never adds)."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def overwrite_batches(df: DataFrame, path: str) -> None:
    """Write `df`, replacing exactly the batches that it holds, as told by `batch_id`.

    Neighbouring batches share a folder, as one folder for each takes far longer to
    write than its few rows.  The other batches of a folder that is replaced
    are kept: they are copied beside the table first, into a folder `<path>-kept-...`
    that is removed once the table is complete.
    """
    spark = df.sparkSession
    rows = df.withColumn("batches", F.expr(f"batch_id div {BATCHES_IN_FOLDER}"))
    old = read_or_none(spark, path)
    if old is None:
        overwrite_partitions(rows, path, ["batches"])
        return
    rows = rows.persist()
    try:
        new = rows.select("batches", "batch_id").distinct()
        shared = old.join(new.select("batches").distinct(), "batches", "left_semi")
        beside = f"{path.rstrip('/')}-kept-{uuid.uuid4().hex[:12]}"
        shared.join(new.select("batch_id"), "batch_id", "left_anti").select(*rows.columns).write.parquet(beside)
        kept = spark.read.schema(rows.schema).parquet(beside)
        overwrite_partitions(rows.unionByName(kept), path, ["batches"])
        _remove(spark, beside)
    finally:
        rows.unpersist()


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def replace_table(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write `df` as a partitioned table in place of all that the table held, partitions without new rows included."""
    whole = df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    whole.partitionBy(*partition_by).parquet(path)


def write_together(tables: list[tuple[DataFrame, str, list[str]]]) -> None:
    """Write (DataFrame, path, partition columns) as :func:`overwrite_partitions` does, all at the same time.

    Small writes leave most of a cluster idle, so they share it.  The first
    failure is raised once all have ended.
    """
    # The writes keep the job group and tags of the caller, so they are cancelled with it.
    write = inheritable_thread_target(tables[0][0].sparkSession)(overwrite_partitions)
    with ThreadPoolExecutor(len(tables)) as pool:
        running = [pool.submit(write, *table) for table in tables]
    for each in running:
        each.result()


def append_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append `df` to a partitioned Parquet table."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def rewrite_table(spark: SparkSession, path: str, change: Callable[[DataFrame], DataFrame], partition_by: list[str] | None = None) -> None:
    """Replace the stored table `path` by what `change` makes of it; nothing of the old rows is left.

    The new rows are written beside the table first, then in its place.  If the
    second write is cut off, they are still whole in the folder `<path>-new-...`,
    which is removed only once the table is complete.
    """
    old = spark.read.parquet(path)
    beside = f"{path.rstrip('/')}-new-{uuid.uuid4().hex[:12]}"
    change(old).select(*old.columns).write.partitionBy(*partition_by or []).parquet(beside)
    new = spark.read.schema(old.schema).parquet(beside)
    if partition_by:
        replace_table(new, path, partition_by)
    else:
        new.write.mode("overwrite").parquet(path)
    _remove(spark, beside)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or None when no rows have been written yet; other failures are raised.

    Writing no rows to a partitioned table leaves a folder without any file to take a schema from.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def jdbc_settings(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """Connection URL and properties from the environment.

    POSTPULSE_JDBC_URL, POSTPULSE_JDBC_USER, POSTPULSE_JDBC_PASSWORD and
    POSTPULSE_JDBC_DRIVER.  Only a local session may do without a URL: it then
    uses an in-memory embedded Derby database, which other processes, such as
    a cluster's executors, cannot see.
    """
    url = os.environ.get("POSTPULSE_JDBC_URL")
    if not url:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set POSTPULSE_JDBC_URL to the database that receives the export")
        url = "jdbc:derby:memory:postpulse;create=true"
    props = {"driver": os.environ.get("POSTPULSE_JDBC_DRIVER", "org.apache.derby.iapi.jdbc.AutoloadedDriver")}
    user = os.environ.get("POSTPULSE_JDBC_USER")
    password = os.environ.get("POSTPULSE_JDBC_PASSWORD")
    if user:
        props["user"] = user
    if password:
        props["password"] = password
    return url, props


def export_jdbc(df: DataFrame, table: str, key: str, connections: int | None = None) -> DataFrame:
    """Replace `table` in the configured database with `df`; return the table read back.

    Executors write their partitions in batches (no row passes through the
    Spark driver); overwrite mode replaces what the table held before.  At
    most `connections` are open at a time, by default as many as the session
    has task slots.  As many tasks read the table, each its own range of the
    whole-number column `key`, which an index on it serves; the first also
    takes the rows without a key.
    """
    spark = df.sparkSession
    url, props = jdbc_settings(spark)
    writer = df.write.mode("overwrite").option("batchsize", "1000")
    if connections:
        writer = writer.option("numPartitions", connections)
    writer.jdbc(url, table, properties=props)
    ends = f'(SELECT MIN("{key}") AS "first", MAX("{key}") AS "last" FROM {table}) ends'
    first, last = spark.read.jdbc(url, ends, properties=props).first()
    if first is None:
        return spark.read.jdbc(url, table, properties=props)
    parts = connections or spark.sparkContext.defaultParallelism
    return spark.read.jdbc(url, table, key, int(first), int(last) + 1, parts, properties=props)


def stored(
    df: DataFrame, name: str, partition_by: list[str] | None = None, target: str | None = None, whole: bool = False
) -> DataFrame:
    """Write `df` to the folder `target` and return the table read back, with the types of `df`.

    A rerun with the same target replaces what the first run wrote; with
    `partition_by`, only the partitions present are replaced, so a recomputed
    batch replaces that batch's rows and nothing else, unless `df` is the `whole`
    table.  Without a target, table `name` goes to a new run folder.
    """
    spark = df.sparkSession
    path = target or run_folder(spark, name)
    if partition_by:
        (replace_table if whole else overwrite_partitions)(df, path, partition_by)
    else:
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def stored_batches(df: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """As :func:`stored`, for rows of batches: a recomputed batch replaces that batch's rows and nothing else."""
    path = target or run_folder(df.sparkSession, name)
    overwrite_batches(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_messages(messages: DataFrame, target: str, kafka_servers: str | None = None) -> None:
    """Publish (topic, value) rows: to Kafka when servers are given, else as a topic-partitioned table.

    The Kafka sink routes each row by its `topic` column; messages carry no
    key.  Without a broker the same rows land in `target`, one folder per
    topic, which a file stream can consume.
    """
    if kafka_servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
    else:
        append_partitioned(messages, target, ["topic"])
