"""Ready-to-run jobs over a folder of tables, each a function (spark, folder) -> DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from . import collocations, content_archive, cotraining, embedding_join, licenses, merkle, mixing, packing, perspectives
from . import signature_join, token_sections, toxicity
from .tokens import read_ranks

#: Weights of the sources by name, in turn.
SOURCE_WEIGHTS = (1, 2, 3)
#: Documents are kept from this probability of good quality on.
GOOD = 0.5
#: Documents count as toxic from this probability on.
TOXIC = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and read back what each record says of its payload."""
    archive = f"{ensure_checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    content_archive.write_archive(_table(spark, folder, "pages"), archive)
    return content_archive.read_summaries(spark, archive).select(
        F.col("id").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors by cosine of 0.95 or more."""
    return embedding_join.similar_vectors(_table(spark, folder, "embeddings"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue as a training text for each of its speakers."""
    return perspectives.rotate_perspectives(_table(spark, folder, "conversations"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the corpus's own size takes of each document."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by a similarity of 0.75 or more of their five-word shingles."""
    return signature_join.similar_text_classes(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), read_ranks())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of all documents, and how they tell an edited text from another one."""
    return merkle.fingerprint_edits(_table(spark, folder, "documents"))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every line of every document."""
    return token_sections.section_tokens(_table(spark, folder, "documents"), read_ranks())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, and whether each is good enough to keep."""
    docs = _table(spark, folder, "documents")
    model = cotraining.fit_quality(docs, _table(spark, folder, "labels"))
    scored = cotraining.score_quality(docs, model)
    return scored.select("row.doc_id", "text_score", "metadata_score", "score", (F.col("score") >= GOOD).alias("kept"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a quarter of the labels is held out, to judge the scores by."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def strong_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))
