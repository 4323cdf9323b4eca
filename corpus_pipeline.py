"""From raw documents to training sequences, in stages that each write their result.

A stage is a function (spark, docs, folder of tables) -> DataFrame.  All but the
last return documents with the columns they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import cotraining, mixing, packing, signature_join
from postpulse.llm.queries import GOOD, SOURCE_WEIGHTS
from postpulse.llm.tokens import read_ranks
from postpulse.session import ensure_checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = cotraining.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return cotraining.score_quality(docs, model).where(F.col("score") >= GOOD).select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    classes = signature_join.similar_text_classes(docs)
    copies = classes.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.take_mixed(docs, mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, in pieces of training sequences."""
    return packing.pack_documents(docs, read_ranks())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; each stage's result is written and read again."""
    target = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
