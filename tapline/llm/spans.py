"""Positions of pattern matches, from built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Set around matches. A text's own ones count as the next control character,
#: which has the same length and which no pattern here matches.
MARK, INSTEAD = "\x01", "\x02"

#: Matches handled together, an even number.
BLOCK = 128

SPAN = "struct<start:int,end:int,hit:string>"


def match_spans(text: Column, pattern: Column | str) -> Column:
    """``array<struct<start, end, hit>>`` of all non-overlapping matches, in
    code points from 0, the end exclusive; null for a null text."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(INSTEAD)), pattern, F.lit(f"{MARK}$0{MARK}"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("hit"))
        found = F.when(state["inside"], F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), found.alias("found"))

    def spans(parts: Column) -> Column:
        def next_block(state: Column, block: Column) -> Column:
            # A block is even, so it starts outside of matches, as the text does.
            start = F.struct(state["at"].alias("at"), F.lit(False).alias("inside"), F.array().cast(f"array<{SPAN}>").alias("found"))
            add = lambda s: F.struct(s["at"].alias("at"), F.array_append(state["found"], s["found"]).alias("found"))
            return F.aggregate(F.slice(parts, block * BLOCK + 1, BLOCK), start, step, add)

        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("found"))
        return F.aggregate(_blocks(parts), none, next_block, lambda state: F.flatten(state["found"]))

    return once(F.split(marked, MARK), spans)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(array: Column) -> Column:
    """Numbers from 0 of the blocks of an array; an empty one has one."""
    return F.sequence(F.lit(0), F.floor(F.greatest(F.size(array) - 1, F.lit(0)) / BLOCK).cast("int"))


def with_neighbour(parts: Column, others: Column, related: Callable[[Column, Column], Column], reach: int = 0, negate: bool = False) -> Column:
    """Those of ``parts`` that are ``related(part, other)`` to one of
    ``others``; with ``negate``, the rest.

    Related spans are at most ``reach`` apart.  Each block of parts is compared
    only with the others around it, so that a text with very many findings
    doesn't compare them all with one another.
    """

    def of_block(block: Column, others: Column) -> Column:
        low = F.array_min(F.transform(block, lambda p: p["start"])) - reach
        high = F.array_max(F.transform(block, lambda p: p["end"])) + reach
        around = once(F.struct(low.alias("low"), high.alias("high")), lambda b: F.filter(others, lambda o: (o["end"] >= b["low"]) & (o["start"] <= b["high"])))

        def chosen(near: Column) -> Column:
            return F.filter(block, lambda p: F.exists(near, lambda o: related(p, o)) != F.lit(negate))

        return once(around, chosen)

    def all_blocks(both: Column) -> Column:
        block = lambda k: F.slice(both["parts"], k * BLOCK + 1, BLOCK)
        return F.flatten(F.transform(_blocks(both["parts"]), lambda k: once(block(k), lambda b: of_block(b, both["others"]))))

    return once(F.struct(parts.alias("parts"), others.alias("others")), all_blocks)
