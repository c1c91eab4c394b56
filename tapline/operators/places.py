"""Finding what lies near by, without comparing all positions with each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tapline.functions.geo import EARTH_RADIUS_KM, haversine
from tapline.storage import checkpoint_root


def known_position(lat: str, lon: str) -> Column:
    """Whether a position is given; (0, 0) stands for an unknown one."""
    return F.coalesce((F.col(lat) != 0) | (F.col(lon) != 0), F.lit(False)) & F.col(lat).isNotNull() & F.col(lon).isNotNull()


def _cell(lat: str, lon: str, km: float) -> list[Column]:
    """The cube of ``km`` edge length that holds the position.  Unlike degrees,
    cubes have the same size everywhere."""
    a, b = F.radians(lat), F.radians(lon)
    return [F.floor(F.lit(EARTH_RADIUS_KM / km) * x) for x in (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))]


def pairs_within(
    one: DataFrame, other: DataFrame, km: float, one_position: Sequence[str], other_position: Sequence[str], on: Sequence[str] = ()
) -> DataFrame:
    """Rows of both tables at most ``km`` apart (great-circle), with their
    distance as ``km``.

    Rows meet only within a cube of that edge length and its neighbours, and
    with the same values in the columns ``on``.  The tables share no other
    column names; rows without a position have no pair.
    """
    spread = other.where(known_position(*other_position))
    for name, cell in zip("xyz", _cell(*other_position, km)):
        spread = spread.withColumn(f"__{name}", F.explode(F.array(cell - 1, cell, cell + 1)))
    placed = one.where(known_position(*one_position)).withColumns({f"__{n}": c for n, c in zip("xyz", _cell(*one_position, km))})
    met = placed.join(spread, [*on, "__x", "__y", "__z"]).drop("__x", "__y", "__z")
    return met.withColumn("km", haversine(*one_position, *other_position)).where(F.col("km") <= km)


def linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, group`` for every node: the smallest one it is linked with,
    directly or through others.  ``links`` has both directions (``node, near``).

    In each round a node takes the smallest group among its neighbours', and
    then that group's own; so chains shorten by half.
    """
    checkpoint_root(nodes.sparkSession)
    links = links.checkpoint()
    groups = nodes.select("node", F.col("node").alias("group")).checkpoint()
    while True:
        near = links.join(groups.select(F.col("node").alias("near"), "group"), "near").select("node", "group")
        lowest = groups.unionByName(near).groupBy("node").agg(F.min("group").alias("low"))
        onward = groups.select(F.col("node").alias("low"), F.col("group").alias("further"))
        found = lowest.join(onward, "low").select("node", F.least("low", "further").alias("group")).checkpoint()
        if found.join(groups, ["node", "group"], "left_anti").isEmpty():
            return found
        groups = found
