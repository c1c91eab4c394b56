"""Mixing sources to target weights.

Every source gets a word budget.  Budgets follow the sources' weights, stop at
``max_epochs`` times what the source holds, and what a full source cannot take
is shared by the others.  A budget is spent on whole passes over the source
first; the rest is a weighted sample without replacement (Efraimidis and
Spirakis): each document draws the exponential key ``-ln(u) / quality`` and the
smallest are taken until their words reach the rest of the budget.

No source is ever sorted as a whole.  Draws are cut into equal slices, the
slices' word totals show in which slice a source's budget ends, and only the
documents of that slice are put in order.  The outcome is one short row per
source, so that applying the mix to the documents needs no further shuffle of
their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.joins import sized
from tapline.llm.text import word_count

#: Slices for each unit of the draws, most of which lie within ten units; each
#: slice is ordered by one task, a source at a time.
SLICES = 512

SYMBOLS = r"[0-9!-/:-@\[-`{-~]+"


def text_quality(text: Column) -> Column:
    """Quality weight from 0.05 to 1 that falls with the share of digits and
    symbols: prose stays near 1, tables, markup and shouting sink."""
    kept = F.length(F.regexp_replace(text, SYMBOLS, ""))
    share = F.lit(1.0) - F.try_divide(kept, F.length(text))
    return F.coalesce(F.greatest(F.lit(0.05), F.lit(1.1) - share * 4), F.lit(0.05))


def draw(doc_id: Column, quality: Column, seed: int = 7) -> Column:
    """Logarithm of the exponential key ``-ln(u) / w``, smallest taken first,
    repeatable for a document.

    The logarithm keeps the order and spreads the keys of any weight evenly
    enough to be cut into slices.  A null or non-positive quality counts as 0.05.
    """
    bits = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 12).cast("double")
    weight = F.when(quality > 0, quality).otherwise(F.lit(0.05))
    return F.ln(-F.ln((bits + 0.5) / F.lit(float(2**52)))) - F.ln(weight)


def with_draws(docs: DataFrame) -> DataFrame:
    """The documents with ``mix_size`` (words), ``mix_draw`` and ``mix_id``."""
    return docs.withColumns(
        {
            "mix_size": word_count(F.col("text")),
            "mix_draw": draw(F.col("doc_id"), F.least(F.lit(1.0), text_quality(F.col("text")))),
            "mix_id": F.coalesce(F.col("doc_id"), F.lit(-(2**63))),
        }
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """``source, source_size, target``: the word budget of every source.

    Sources take the weights in turn, in code point order with the null source
    last.  Together the targets equal all words.  The share per unit of weight
    is found in closed form: with sources ordered by how early they fill up,
    the first one that its share doesn't fill gives the share of all after it.
    """
    sources = sizes.groupBy("source").agg(F.sum("mix_size").alias("source_size"))
    # One row per source from here on; only these rows meet in one task.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(max_epochs)
    sources = sources.withColumn("weight", weight).withColumn("full_at", cap / F.col("weight"))
    every = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = every.rowsBetween(Window.unboundedPreceding, -1)
    after = every.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    shared = sources.withColumn("share", left / F.sum("weight").over(after))
    unfilled = F.max(F.when(F.col("share") <= F.col("full_at"), F.col("share"))).over(everything)
    shared = shared.withColumn("unit", unfilled)
    target = F.least(cap, F.coalesce(F.col("unit") * F.col("weight"), cap))
    return shared.select("source", "source_size", target.alias("target"))


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """One row per source: its size and target, the whole passes over it, and
    the last document of the partial pass as ``(draw, id)``.

    ``sizes`` needs ``source, mix_size, mix_draw, mix_id`` (:func:`with_draws`).
    The partial pass ends at the document that brings it closest to the budget.
    """
    targets = source_targets(sizes, weights, max_epochs)
    epochs = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("long")
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    sliced = sizes.withColumn("slice", F.floor(F.col("mix_draw") * SLICES).cast("int"))
    slices = sliced.groupBy("source", "slice").agg(F.sum("mix_size").alias("words"))
    upto = Window.partitionBy("source").orderBy("slice")
    slices = slices.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    t, s = targets.alias("t"), slices.alias("s")
    last = s.join(t, F.expr("s.source <=> t.source AND s.before < t.rest AND t.rest <= s.before + s.words")).select(
        F.col("s.source").alias("source"), "slice", "before", "rest"
    )
    last = sized(last)
    d, e = sliced.alias("d"), last.alias("e")
    ending = d.join(e, F.expr("d.source <=> e.source AND d.slice = e.slice")).select(
        F.col("d.source").alias("source"), "mix_size", "mix_draw", "mix_id", "before", "rest"
    )
    order = Window.partitionBy("source").orderBy("mix_draw", "mix_id").rowsBetween(Window.unboundedPreceding, 0)
    ending = ending.withColumn("reached", F.col("before") + F.sum("mix_size").over(order))
    # Taken when the budget is nearer to the sum with the document than without it.
    taken = ending.filter(F.col("reached") - F.col("mix_size") / 2.0 <= F.col("rest"))
    cut = taken.groupBy("source").agg(F.max(F.struct("mix_draw", "mix_id")).alias("cut"))
    # A slice may end before its first document is taken: everything below it still counts.
    floor = last.select("source", F.struct((F.col("slice") / F.lit(float(SLICES))).alias("mix_draw"), F.lit(-(2**63)).alias("mix_id")).alias("floor"))
    c, f = cut.alias("c"), floor.alias("f")
    return (
        t.join(f, F.expr("t.source <=> f.source"), "left")
        .join(c, F.expr("t.source <=> c.source"), "left")
        .select(
            F.col("t.source").alias("mix_source"),
            F.col("source_size").alias("mix_source_size"),
            F.col("target").alias("mix_target"),
            F.col("epochs").alias("mix_epochs"),
            F.coalesce("cut", "floor").alias("mix_cut"),
        )
    )


def apply_mix(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``mix_copies``, how often the mix takes each document, to rows of
    :func:`with_draws`, with its source's ``mix_source_size`` and ``mix_target``."""
    extra = F.coalesce(F.struct("mix_draw", "mix_id") <= F.col("mix_cut"), F.lit(False)).cast("long")
    plan = sized(plan)
    joined = drawn.join(plan, drawn["source"].eqNullSafe(plan["mix_source"]))
    return joined.withColumn("mix_copies", F.col("mix_epochs") + extra).drop("mix_source", "mix_epochs", "mix_cut")


def mix_sources(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document.

    ``taken`` counts the words the mix takes of it, repeats included.  Null
    and empty texts have size 0; a null source is a source of its own; rows
    that repeat a ``doc_id`` are taken or left together.  Extra columns are
    ignored, an empty table gives an empty result.
    """
    sizes = with_draws(docs.select("doc_id", "text", "source")).drop("text").checkpoint()
    mixed = apply_mix(sizes, mixing_plan(sizes))
    return mixed.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
    )
