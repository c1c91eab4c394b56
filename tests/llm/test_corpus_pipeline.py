"""The pipeline over small documents made up for the test, and over tables with
nulls and repeated rows."""

import random

import pytest

import corpus_pipeline

SYLLABLES = ("the", "ing", "and", "ri", "ver", "to", "wn", "mi", "ne", "wa", "ter", "sto", "ne", "hill")
ITEM = "Which of the seven rivers runs north through the old town? The one that the miners call the Grey Water."
NOTICE = "Every visitor of this page accepts the rules that the owner has set for it. Nothing on it may be sold by others. "


def prose(seed: int, words: int = 150) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def test_each_stage_takes_out_its_part(spark, scratch_dir):
    rows = [(i, f"{prose(i)}. {NOTICE}{prose(i + 1000)}", "en", f"s{i % 3}") for i in range(60)]
    rows += [(100, rows[5][1] + " again", "en", "s0"), (101, f"{prose(101)}. {ITEM} {prose(102)}", "en", "s1")]
    rows += [(102, "12 34 !!", None, "s1"), (103, None, None, None), rows[7]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, left = table, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch_dir).checkpoint()
        left[name] = docs.collect()
        if name != "mixed":
            assert docs.columns == table.columns
    ids = {name: sorted(r.doc_id for r in found) for name, found in left.items()}
    assert ids["known_language"] == sorted([*range(60), 7, 100, 101])
    assert ids["without_boilerplate"] == ids["known_language"]
    assert not any("Every visitor" in r.text for r in left["without_boilerplate"])
    assert ids["one_of_each"] == [*range(60), 101]
    assert ids["decontaminated"] == [*range(60)]
    assert ids["mixed"] and all(1 <= r["copies"] <= 3 for r in left["mixed"])


def test_a_copy_goes_without_another_text_of_its_id(spark):
    rows = [(1, prose(1)), (5, prose(1)), (5, prose(2)), (5, prose(2)), (None, prose(3)), (None, prose(3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert {tuple(r) for r in found} == {rows[0], rows[2], rows[4]} and len(found) == 3


def test_documents_may_have_columns_of_any_name(spark, scratch_dir):
    names = ["epochs", "cut", "source_size", "target", "copies", "_language", "language", "document", "mix_size", "mix_source", "id", "a.b", "count"]
    rows = [(i, prose(i), "en", f"s{i % 3}", *range(len(names))) for i in range(30)]
    columns = ", ".join(["doc_id long", "text string", "lang string", "source string", *(f"`{n}` int" for n in names)])
    docs = spark.createDataFrame(rows, columns)
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for stage in (corpus_pipeline.known_language, corpus_pipeline.mixed):
        found = stage(spark, docs, scratch_dir)
        assert sorted(found.columns) == sorted(docs.columns)
        kept = [n for n in names if n != "copies"]
        assert {tuple(r[n] for n in kept) for r in found.collect()} == {tuple(i for i, n in enumerate(names) if n in kept)}


def test_draws_differ_for_every_quality(spark):
    from pyspark.sql import functions as F

    from tapline.llm.mixing import SLICES, draw

    for quality in (0.05, 1.0):
        draws = spark.range(100_000).select(draw(F.col("id"), F.lit(quality)).alias("draw"))
        slices = draws.groupBy(F.floor(F.col("draw") * SLICES)).count()
        assert draws.distinct().count() == 100_000
        assert slices.agg(F.max("count")).first()[0] < 300


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_whole_run(spark, folder, request):
    source_dir = request.getfixturevalue(folder)
    found = corpus_pipeline.run(spark, source_dir)
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    assert found.columns == [*documents.columns, "copies"]
    assert 0 < found.count() <= documents.count()
