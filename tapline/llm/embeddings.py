"""Near-duplicate embeddings by counting collisions of one-dimensional
projections.

Two vectors with a high cosine stay close on most random directions.  For a
pair, :data:`COUNTED` directions are looked at, each with a window centred on
the one vector's projection; the pair is a candidate when the other vector
falls into at least :data:`NEEDED` of the windows.  Both numbers are set so
that a pair exactly at the threshold is missed about once in ten thousand
times.  The count needs one byte per direction, so only these bytes are
shuffled for all vectors.  The vectors themselves are fetched for candidates
alone, whose exact cosine decides.

Which pairs are counted at all is decided by ranges of further projections:
a table cuts the order of several projections into ranges of equal width, and
vectors in the same range on each of them meet.  With more vectors, a table
uses more projections (so that the number that meet stays the same) and more
tables are laid (so that :data:`RECALL` of the pairs at the threshold still
meet in one of them).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.graph import connected_components
from tapline.llm.runs import sorted_runs

COUNTED, NEEDED = 32, 19
#: Width of a range, and of half a window, for projections of unit variance.
RANGE = 2.0
WINDOW_SPREADS = 1.5
#: Steps in half a window.  A place on a direction is kept as a number of steps
#: modulo 256; places that far apart are rare and only make a candidate more.
STEPS = 16
#: Share of the pairs at the threshold that meet in a table.
RECALL = 0.995
#: Vectors that meet in one table are cut into blocks of this size, and the
#: pairs of blocks are spread over tasks.
BLOCK = 1024
#: Rows compared with a block at a time.
ROWS = 256


def _spread(min_cosine: float) -> float:
    """How far the projections of a pair at the threshold lie apart (deviation)."""
    return max(math.sqrt(max(2 - 2 * min_cosine, 0.0)), 1e-3)


def layout(vectors: int, min_cosine: float) -> tuple[int, int]:
    """Projections per table and number of tables for this many vectors."""
    meet = 1 - _spread(min_cosine) * math.sqrt(2 / math.pi) / RANGE
    # Vectors at random share a range of this width about 45 times in 100.
    each = max(2, math.ceil(math.log(max(vectors, 2) / 16) / -math.log(0.45)))
    return each, math.ceil(math.log(1 - RECALL) / math.log(1 - meet**each))


@cache
def _directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng((seed, size)).standard_normal((size, count))


def table_keys(unit: np.ndarray, each: int, tables: int) -> np.ndarray:
    """For unit vectors (rows) their key in every table (columns)."""
    size = unit.shape[1]
    shift = np.random.default_rng((3, size)).uniform(0, RANGE, each * tables)
    cells = np.floor((unit @ _directions(size, each * tables, 1) + shift) / RANGE).astype(np.int64)
    keys = np.full((len(unit), tables), size, dtype=np.uint64)
    for column in range(each):
        keys = (keys ^ cells[:, column::each].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _units(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def places(unit: np.ndarray, min_cosine: float) -> np.ndarray:
    """Where unit vectors (rows) lie on the counted directions (columns)."""
    step = WINDOW_SPREADS * _spread(min_cosine) / STEPS
    return np.floor(unit @ _directions(unit.shape[1], COUNTED, 2) / step).astype(np.int64).astype(np.uint8)


def collide(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the vectors of each row of ``a`` and ``b`` share enough windows."""
    near = a - b + np.uint8(STEPS) <= 2 * STEPS
    return np.count_nonzero(near, axis=1) >= NEEDED


def _places(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["places"].to_pylist()), dtype=np.uint8).reshape(-1, COUNTED)


def candidates(at: np.ndarray, side: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which rows collide often enough with another one of their group.

    Groups lie one after the other, each from one of ``starts`` to the next.
    Every row is compared with the one after it, then with the second after
    it, and so on, in all groups at once.
    """
    end = np.repeat(starts[1:], np.diff(starts))
    some = np.zeros(len(at), dtype=bool)
    row, distance = np.arange(len(at)), 1
    while len(row := row[row + distance < end[row]]):
        other = row + distance
        hit = collide(at[row], at[other]) & ((side[row] != side[other]) | (side[row] == 2))
        some[row[hit]] = some[other[hit]] = True
        distance += 1
    return some


def _forest(near: np.ndarray) -> list[tuple[int, int]]:
    """Edges of a spanning forest of a symmetric matrix of links."""
    edges, left = [], near.any(axis=1)
    while left.any():
        reach = [int(np.argmax(left))]
        left[reach[0]] = False
        while reach and left.any():
            at = reach.pop()
            found = np.flatnonzero(near[at] & left)
            left[found] = False
            edges += [(at, int(x)) for x in found]
            reach += found.tolist()
    return edges


def _met(rows: pa.Table, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``a, b, links`` for the candidates that meet under one key: each vector's
    number of links found here first, and links that connect them."""
    # Two groups may share a key by chance.
    kind = rows["embedding"].combine_chunks().value_lengths().to_numpy() * 4096 + rows["place"].to_numpy()
    if (kind != kind[0]).any():
        for one in np.unique(kind):
            yield from _met(rows.filter(pa.array(kind == one)), min_cosine)
        return
    unit, at = _units(rows["embedding"].combine_chunks()), _places(rows)
    keys = np.stack(rows["keys"].to_numpy())
    ids, copies, side = (rows[c].to_numpy() for c in ("id", "copies", "side"))
    found = np.zeros((len(ids), len(ids)), dtype=bool)
    for start in range(0, len(ids), ROWS):
        row, column = np.nonzero(unit[start : start + ROWS] @ unit.T >= min_cosine)
        row += start
        # Two blocks of a large group meet with their sides 0 and 1; a group or a block by itself has side 2.
        counts = (row != column) & ((side[row] != side[column]) | (side[row] == 2)) & collide(at[row], at[column])
        # A pair that already met in an earlier table was counted there.
        for table in range(rows["place"][0].as_py()):
            counts &= keys[row, table] != keys[column, table]
        found[row[counts], column[counts]] = True
    links = found @ copies
    some = np.flatnonzero(links)
    yield ids[some], ids[some], links[some]
    if edges := _forest(found):
        a, b = np.array(edges).T
        yield ids[a], ids[b], np.zeros(len(a), dtype=np.int64)


def _hashed(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """The vectors with their ``places`` on the counted directions and their
    ``keys`` in the tables."""
    each, tables = layout(distinct.count(), min_cosine)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                unit = _units(part["embedding"])
                at = pa.array([row.tobytes() for row in places(unit, min_cosine)], pa.binary())
                keys = pa.array(list(table_keys(unit, each, tables)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, at, keys], [*part.schema.names, "places", "keys"])

    vectors = distinct.select("id", "copies", "embedding")
    columns = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(hashed, f"{columns}, places binary, keys array<long>").checkpoint()


def _meetings(hashed: DataFrame) -> DataFrame:
    """A row for every vector and table: ``pair`` names the group that it meets
    there.  It carries no vector.

    In large groups, every pair of blocks is a group of its own.
    """
    met = hashed.select("id", "places", F.posexplode("keys").alias("place", "key")).withColumn("key", F.xxhash64("place", "key"))
    crowded = met.groupBy("key").count().filter(F.col("count") > BLOCK)
    crowded = crowded.select("key", F.ceil(F.col("count") / BLOCK).cast("long").alias("blocks"))
    met = met.join(crowded, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    met = met.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int"))
    pair = F.when(F.col("blocks") == 1, F.col("key")).otherwise(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    )
    return met.select(pair.alias("pair"), side.cast("int").alias("side"), "place", "id", "places")


def _links(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """``a, b, links``: numbers of links per vector (``a`` = ``b``), to be
    summed, and links that connect the vectors of a group."""
    hashed = _hashed(distinct, min_cosine)

    def colliding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in sorted_runs(batches, "pair"):
            some = candidates(_places(rows), rows["side"].to_numpy(), starts)
            yield from rows.select(["pair", "side", "place", "id"]).filter(pa.array(some)).to_batches()

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in sorted_runs(batches, "pair"):
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                for a, b, links in _met(rows.slice(start, end - start), min_cosine):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(links)], ["a", "b", "links"])

    met = _meetings(hashed).repartition("pair").sortWithinPartitions("pair")
    chosen = met.mapInArrow(colliding, "pair long, side int, place int, id long").join(hashed, "id")
    return chosen.repartition("pair").sortWithinPartitions("pair").mapInArrow(verified, "a long, b long, links long").checkpoint()


def near_vectors(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    ``n_links`` counts the other rows found with a cosine of at least
    ``min_cosine``; ``component_id`` is the smallest ``vec_id`` that links
    reach and ``kept`` marks the row that bears it.  Null, empty and zero
    vectors and those with null or non-finite components link with nothing,
    nor do vectors of different lengths.  Equal vectors are compared once and
    counted as often as they occur.  Rows are told apart by their vectors: those
    that share a ``vec_id`` but not the vector have links of their own.  Rows
    without a ``vec_id`` link like others, but name a component only where no
    row in it has one.  Extra columns are ignored.
    """
    value = F.col("embedding")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, value).alias("embedding"))
    groups = rows.filter("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("smallest"), F.count("*").alias("copies"))
    distinct = groups.withColumn("id", F.monotonically_increasing_id()).checkpoint()

    found = _links(distinct, min_cosine)
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.filter("a != b").select("a", "b")).withColumnRenamed("node", "id")
    components = roots.join(distinct.select("id", "smallest"), "id").groupBy("root").agg(F.min("smallest").alias("component"))
    known = (
        distinct.join(links, "id", "left")
        .join(roots.join(components, "root"), "id", "left")
        .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "smallest").alias("component_id"))
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
