"""One job per corpus operator, ``(spark, source_dir) -> DataFrame``, each
over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.decontamination import find_leaks
from tapline.llm.embeddings import near_vectors
from tapline.llm.language import identify_languages
from tapline.llm.licenses import scan_licenses
from tapline.llm.line_templates import drop_recurring
from tapline.llm.mixing import mix_sources
from tapline.llm.packing import pack_documents
from tapline.llm.secrets import find_secrets
from tapline.llm.simhash import near_copies
from tapline.llm.token_counts import count_tokens


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix with weights 1, 2, 3 takes of every document."""
    return mix_sources(_table(spark, source_dir, "documents"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 4096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(_table(spark, source_dir, "documents"), model)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones."""
    return identify_languages(_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test items that stand in the documents."""
    return find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets and linked credentials in every document."""
    return find_secrets(_table(spark, source_dir, "documents"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(_table(spark, source_dir, "documents"))


def near_vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors(_table(spark, source_dir, "embeddings"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints lie within four bits."""
    found = near_copies(_table(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without the passages that recur across documents,
    and the number of words dropped."""
    return drop_recurring(_table(spark, source_dir, "documents").select("doc_id", "text"), report="dropped_words")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(_table(spark, source_dir, "documents"), tokenizer)
    return packed.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
