"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it
keeps; :func:`run` writes every stage's result to the cluster's shared folder
and starts the next one from there, so that a failure costs one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.decontamination import without_leaks
from tapline.llm.joins import sized
from tapline.llm.language import UNDETERMINED, held_out, learn_languages, predicted_language
from tapline.llm.line_templates import drop_recurring
from tapline.llm.mixing import apply_mix, mixing_plan, with_draws
from tapline.llm.simhash import near_copies
from tapline.storage import checkpoint_root

#: Share of words in no learned language from which a document is rejected.
MOSTLY_UNKNOWN = 0.8


def whole(docs: DataFrame) -> Column:
    """The documents' columns as one, whose names then can't meet others."""
    return F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a learned language; those without any letter and those
    mostly in no learned language go."""
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    found = docs.select(whole(docs), predicted_language(F.col("text"), model).alias("language"))
    known = (F.col("language.lang") != UNDETERMINED) & (F.col("language.unknown") < MOSTLY_UNKNOWN)
    return found.filter(known).select("document.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines and passages that recur across them."""
    cleaned = drop_recurring(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group of near copies: that with the smallest id.

    A row that repeats another one's id and text goes, too; rows that share an
    id but not the text are told apart.  Documents without an id stay unless
    their text repeats among them.
    """
    row = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    groups = near_copies(docs.select(F.when(F.col("doc_id").isNotNull(), row).alias("doc_id"), "text"))
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id.*").distinct()
    copied = (docs["doc_id"] == copies["id"]) & (F.xxhash64(docs["text"]) == copies["text_hash"])
    kept = docs.join(copies, copied, "left_anti").select(*docs.columns)
    # Only rows with an id that occurs again are shuffled with their texts.
    again = sized(groups.groupBy(F.col("doc_id.id").alias("again_id")).count().filter("count > 1").select("again_id"))
    same = kept["doc_id"].eqNullSafe(again["again_id"])
    single = kept.join(again, same, "left_anti")
    return single.unionByName(kept.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def decontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The training mix: documents with ``copies``, how often each is taken.

    A column of that name in the documents is replaced.  Empty texts are taken
    as often as their source's others, repeated rows together; a null source is
    a source of its own.
    """
    docs = docs.drop("copies")
    drawn = with_draws(docs.select(whole(docs), "doc_id", "text", "source"))
    sizes = drawn.select("source", "mix_size", "mix_draw", "mix_id").checkpoint()
    taken = apply_mix(drawn, mixing_plan(sizes)).filter("mix_copies > 0")
    return taken.select("document.*", F.col("mix_copies").alias("copies"))


STAGES = [
    ("known_language", known_language),
    ("without_boilerplate", without_boilerplate),
    ("one_of_each", one_of_each),
    ("decontaminated", decontaminated),
    ("mixed", mixed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    folder = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
