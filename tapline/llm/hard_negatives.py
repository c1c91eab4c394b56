"""Hard negatives: for an anchor and one of its positives, the rows of other
labels that score nearly as high.

Finding the highest inner products means ruling out most rows unseen.  Rows are
put into buckets of similar length, which are cut into blocks; a block keeps,
for every coordinate of the directions, its rows in sorted order.  A score to
beat limits the angle between an anchor and a row, and with it the range in
which the row's value on each coordinate can lie.  The ranges on the anchor's
largest coordinates are read from the sorted lists.  Rows in all of them stay if
their values there, with the best that the other coordinates could add, reach
the score; only these are scored exactly.

Anchors meet blocks by key, as rows of one table, so neither side has to fit
into a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Positives of an anchor, and negatives of each of them.
POSITIVES, NEGATIVES = 5, 3
#: A negative's score, in percent of the positive's.
LOWEST, HIGHEST = 50, 95

#: Rows of a block, and anchors that visit it at once.
BLOCK, VISITORS = 4096, 8192
#: Longest length in a bucket as a multiple of the shortest.
SPREAD = 1.25
#: Coordinates looked up for an anchor, and rows scored first to have a score to beat.
FOCUS, FIRST = 8, 64
#: Share of a block up to which a range of values is worth reading.
SELECTIVE = 0.5

ROW = "vec_id long, label long, vector array<long>"


class Block:
    """Rows of similar length with a sorted list for each coordinate."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = (rows[name].to_numpy() for name in ("vec_id", "label"))
        self.vectors = matrix(rows["vector"])
        lengths = np.linalg.norm(self.vectors.astype(np.float64), axis=1)
        self.longest = lengths.max()
        #: A row for each coordinate.
        self.directions = (self.vectors / np.where(lengths > 0, lengths, 1)[:, None]).T.copy()
        self.squares = np.square(self.directions)
        self.order = np.argsort(self.directions, axis=1, kind="stable")
        self.sorted = np.take_along_axis(self.directions, self.order, axis=1)

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products."""
        if anchor.dtype != self.vectors.dtype:
            return self.vectors[rows].astype(np.int64) @ anchor.astype(np.int64)
        # Picking out most rows takes longer than scoring all.
        return (self.vectors @ anchor)[rows] if 4 * len(rows) > len(self.ids) else self.vectors[rows] @ anchor

    def candidates(self, anchor: np.ndarray, allowed: np.ndarray, to_beat: Callable[[np.ndarray], int]) -> np.ndarray:
        """The allowed rows that may reach the score that ``to_beat`` derives
        from those of the most promising ones."""
        length = math.sqrt(float(anchor @ anchor))
        focus = np.argpartition(-np.abs(anchor), min(FOCUS, len(anchor) - 1))[:FOCUS]
        own = anchor[focus] / (length or 1)
        partial = own @ self.directions[focus]
        rows = np.flatnonzero(allowed)
        first = rows[np.argpartition(-partial[rows], FIRST)[:FIRST]] if len(rows) > FIRST else rows
        least = to_beat(self.scores(first, anchor))
        if least <= 0:
            return rows
        cosine = least / (length * self.longest) if length * self.longest > 0 else 2.0
        if cosine > 1 + 1e-9:
            return rows[:0]
        angle = math.acos(min(cosine, 1.0)) + 1e-6
        for c, value in zip(focus.tolist(), own.tolist()):
            turn = math.acos(max(-1.0, min(1.0, value)))
            low, high = math.cos(min(math.pi, turn + angle)), math.cos(max(0.0, turn - angle))
            begin, end = np.searchsorted(self.sorted[c], [low - 1e-9, high + 1e-9])
            if end - begin < len(allowed) * SELECTIVE:
                within = np.zeros(len(allowed), bool)
                within[self.order[c, begin:end]] = True
                allowed = allowed & within
        others = np.sqrt(np.clip((1 - own @ own) * (1 - self.squares[focus].sum(axis=0)), 0, None))
        return np.flatnonzero(allowed & (partial + others >= cosine - 1e-6))

    def highest(self, rows: np.ndarray, scores: np.ndarray, wanted: int) -> Iterator[tuple[int, int]]:
        """Ids and scores of the ``wanted`` highest rows, equal scores by
        smaller id."""
        top = scores >= to_beat(scores, wanted, 0) if len(scores) > wanted else slice(None)
        ids, scores = self.ids[rows[top]], scores[top]
        for place in np.lexsort((ids, -scores))[:wanted]:
            yield int(ids[place]), int(scores[place])


def to_beat(scores: np.ndarray, wanted: int, otherwise: int) -> int:
    """The score that a row needs to be among the ``wanted`` highest."""
    return int(np.partition(scores, -wanted)[-wanted]) if len(scores) >= wanted else otherwise


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows, in doubles where every inner product of two such
    vectors is a whole number that a double holds exactly."""
    flat = vectors.combine_chunks()
    numbers = flat.flatten().to_numpy().reshape(len(flat), -1)
    most = int(np.abs(numbers.astype(np.float64)).max(initial=0))
    return numbers.astype(np.float64) if most**2 * numbers.shape[1] < 2**52 else numbers


def positives_in(rows: pa.Table, anchors: pa.Table, wanted: int) -> Iterator[tuple]:
    blocks = {label: Block(rows.filter(pc.field("label") == label)) for label in set(anchors["label"].to_pylist()) & set(rows["label"].to_pylist())}
    for anchor, vec_id, label, vector in zip(*(anchors[n].to_pylist() for n in ("anchor", "vec_id", "label")), matrix(anchors["vector"])):
        if label in blocks:
            block = blocks[label]
            found = block.candidates(vector, block.ids != vec_id, lambda scores: to_beat(scores, wanted, 0))
            yield from ((anchor, *row) for row in block.highest(found, block.scores(found, vector), wanted))


def negatives_in(rows: pa.Table, anchors: pa.Table, wanted: int, lowest: int, highest: int) -> Iterator[tuple]:
    block = Block(rows)
    for anchor, label, positives, vector in zip(*(anchors[n].to_pylist() for n in ("anchor", "label", "positives")), matrix(anchors["vector"])):
        limits = [(-(-lowest * p["score"] // 100), highest * p["score"] // 100) for p in positives]

        def least(scores: np.ndarray) -> int:
            return min(to_beat(scores[(scores >= low) & (scores <= high)], wanted, low) for low, high in limits)

        found = block.candidates(vector, block.labels != label, least)
        scores = block.scores(found, vector)
        for p, (low, high) in zip(positives, limits):
            fits = (scores >= low) & (scores <= high)
            yield from ((anchor, p["vec_id"], p["score"], *row) for row in block.highest(found[fits], scores[fits], wanted))


def search(search_block: Callable, names: list[str], *options: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = list(search_block(rows, anchors, *options)) if rows.num_rows and anchors.num_rows else []
        values = list(zip(*found)) or [()] * len(names)
        return pa.table([pa.array(v, pa.int64()) for v in values], names)

    return run


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score`` from ``vec_id, label, vector``, vectors being arrays of
    whole numbers of one length.

    An anchor's positives are the rows of its label with the highest inner
    products; a positive's negatives are the highest rows of other labels whose
    score lies between ``lowest`` and ``highest`` percent of the positive's.
    Equal scores go by smaller id.  Anchors without a positive, and positives
    without a negative, have no row.

    Rows with a null id, label, vector or component take no part, exact repeats
    count once, extra columns are ignored.  A row is never a positive of its
    own id.  Inner products must fit 64-bit numbers.
    """
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    used = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector", is_anchor.alias("is_anchor"))
    used = used.filter(whole & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).distinct()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    bucket = F.coalesce(F.floor(F.log(length) / math.log(SPREAD)), F.lit(-1)).cast("int")
    used = used.withColumns({"anchor": F.xxhash64("vec_id", "label", "vector"), "bucket": bucket}).checkpoint()

    # Lengths of doubles fill some hundred buckets at most, whatever the number of rows.
    counts = {r.bucket: math.ceil(r["count"] / BLOCK) for r in used.groupBy("bucket").count().collect()}
    groups = max(1, math.ceil(used.filter("is_anchor").count() / VISITORS))
    if not counts:
        return used.selectExpr("vec_id anchor_id", "vec_id positive_id", "0 rank", "vec_id negative_id", "label positive_score", "label negative_score")
    blocks_of = F.create_map(*(F.lit(x) for pair in counts.items() for x in pair))
    every_block = F.array(*(F.struct(F.lit(b).alias("bucket"), F.lit(n).alias("blocks")) for b, n in counts.items()))

    # Every group of anchors meets every block once.
    blocks = used.select(
        "vec_id",
        "label",
        "vector",
        "bucket",
        F.pmod("anchor", blocks_of[F.col("bucket")]).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("visitors"),
    )
    place = ["bucket", "block", "visitors"]

    def visit(anchors: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], columns: str) -> DataFrame:
        sent = anchors.withColumn("to", F.explode(every_block))
        sent = sent.select("*", "to.bucket", F.explode(F.sequence(F.lit(0), F.col("to.blocks") - 1)).alias("block")).drop("to")
        sent = sent.withColumn("visitors", F.pmod("anchor", F.lit(groups)).cast("int"))
        return blocks.groupBy(*place).cogroup(sent.groupBy(*place)).applyInArrow(find, columns)

    # Aliases tell the anchors' columns from those of the blocks.
    anchors = used.filter("is_anchor").select(*(F.col(name).alias(name) for name in ("anchor", "vec_id", "label", "vector")))
    scored = visit(anchors, search(positives_in, ["anchor", "vec_id", "score"], positives), "anchor long, vec_id long, score long")
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id")
    scored = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= positives)
    paired = scored.groupBy("anchor").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))

    names = ["anchor", "positive_id", "positive_score", "negative_id", "negative_score"]
    find = search(negatives_in, names, negatives, lowest, highest)
    mined = visit(anchors.join(paired, "anchor"), find, ", ".join(f"{name} long" for name in names))
    best = Window.partitionBy("anchor", "positive_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    mined = mined.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
    return mined.join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
