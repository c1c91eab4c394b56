"""The tree of shared beginnings of conversations.

A node stands for the first turns of one or more conversations.  Trainers use
it to compute a shared beginning once, and data teams to see where sampled
conversations branch off.

Conversations are sorted by their turns, so that those with a common beginning
stand together, and each is linked to the one before it by the number of turns
both share.  Taking these links from the deepest to the root and joining their
sides with union-find makes a branching node per merge; between two merges a
node has one child.

Every task does so for blocks of its rows.  Only the beginnings of a block's
first and last conversation can go on in a neighbouring block; these few nodes
are merged across blocks.  Every figure of a node is a sum over its links, so
merging adds them up.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.text import word_count

#: Bytes of the digest that stands for a conversation up to one of its turns.
WIDTH = 16

PATHS = "conv_id long, path binary, words binary"
LINKS = "part int, shared long, branches boolean"
#: What a block knows of a node.  ``before`` are the words of the turns above
#: it, ``ending`` the ids of conversations that end there.  An ``open`` node
#: may go on in other blocks, and a child of one doesn't know its parent's id.
NODES = (
    "node binary, parent binary, block long, open boolean, depth long, before long, conv_id long, parent_conv_id long, "
    "n_convs long, links long, branches long, leaves long, saved long, n_ending long, ending string"
)


TYPES = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}


def rows_of(rows: list[tuple], columns: str) -> pa.RecordBatch:
    schema = pa.schema([(name, TYPES[kind]) for name, kind in map(str.split, columns.split(","))])
    values = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)


def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation a digest for every beginning, one after the other, and
    the running number of words."""
    for batch in batches:
        rows = []
        for conv_id, turns in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist()):
            state, path = b"", []
            for turn in turns or ():
                state = hashlib.md5(state + turn["said"]).digest()
                path.append(state)
            words = np.cumsum([turn["words"] for turn in turns or ()], dtype=np.int64)
            rows.append((conv_id, b"".join(path), words.tobytes()))
        yield rows_of(rows, PATHS)


def shared_depth(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common.  Digests are chained: where they
    are the same, all turns up to there are."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        at = slice((middle - 1) * WIDTH, middle * WIDTH)
        low, high = (middle, high) if a[at] == b[at] else (low, middle - 1)
    return low


def link(before: bytes, path: bytes) -> tuple[int, bool]:
    """Turns shared with the conversation before, and whether that one has
    more, so that it is a leaf or leads to one of its own."""
    shared = shared_depth(before, path)
    return shared, shared * WIDTH < len(before)


def task_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last path of a task's rows."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = first or batch.slice(0, 1)
            last = batch.slice(batch.num_rows - 1)
    if first:
        yield pa.RecordBatch.from_arrays([first["part"], first["path"], last["path"]], ["part", "first", "last"])


def task_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The link of a task's first conversation to the last of the task before."""
    for batch in batches:
        rows = zip(*(batch[name].to_pylist() for name in ("part", "before", "first")))
        yield rows_of([(part, *link(before, first)) for part, before, first in rows], LINKS)


class Forest:
    """The nodes of one block of sorted conversations.

    Union-find joins neighbouring conversations to runs.  A run is known by its
    first row, whose own link leads out of it.
    """

    def __init__(self, ids: list[int], paths: list[bytes], words: list[np.ndarray], first_link: tuple[int, bool]):
        self.ids, self.paths, self.words = ids, paths, words
        links = [first_link, *map(link, paths, paths[1:])]
        self.shared, self.branches = zip(*links)
        self.joined_to = list(range(len(ids)))
        self.size, self.lowest = [1] * len(ids), list(ids)
        #: Sums over a run's links: the words they share, and the leaves before them.
        self.saved, self.leaves = [0] * len(ids), [0] * len(ids)

    def run(self, row: int) -> int:
        while self.joined_to[row] != row:
            self.joined_to[row] = row = self.joined_to[self.joined_to[row]]
        return row

    def words_to(self, row: int, depth: int) -> int:
        return int(self.words[row][depth - 1]) if depth > 0 else 0

    def join(self, row: int) -> int:
        """Joins the run that starts at ``row`` to the one before it."""
        left = self.run(row - 1)
        self.joined_to[row] = left
        self.size[left] += self.size[row]
        self.lowest[left] = min(self.lowest[left], self.lowest[row])
        self.saved[left] += self.saved[row] + self.words_to(row, self.shared[row])
        self.leaves[left] += self.leaves[row] + self.branches[row]
        return left

    def nodes(self, block: int) -> Iterator[tuple]:
        """Every node as a row of :data:`NODES`, the deepest first."""
        links, ends = defaultdict(list), defaultdict(list)
        for row in range(len(self.ids) - 1, 0, -1):
            links[self.shared[row]].append(row)
        for row, path in enumerate(self.paths):
            ends[len(path) // WIDTH].append(row)
        runs: set[int] = set()
        children: list[tuple[int, tuple, tuple]] = []
        for depth in range(max(ends), -1, -1):
            runs.update(ends[depth])
            merges: dict[int, int] = defaultdict(int)
            for row in links[depth]:
                runs.discard(row)
                merges[self.join(row)] += merges.pop(row, 0) + 1
            for run, above, below in children:
                parent = self.run(run)
                yield *above, None if self.is_open(parent, depth) else self.lowest[parent], *below
            ending = defaultdict(list)
            for row in ends[depth]:
                ending[self.run(row)].append(self.ids[row])
            children = [(run, *self.node(run, depth, block, merges[run], ending[run])) for run in runs]
        for _, above, below in children:
            yield *above, None, *below

    def is_open(self, run: int, depth: int) -> bool:
        return self.shared[run] >= depth or run + self.size[run] == len(self.ids)

    def node(self, run: int, depth: int, block: int, merges: int, ending: list[int]) -> tuple[tuple, tuple]:
        """The columns before and after the parent's id."""
        path, shared = self.paths[run], self.shared[run]
        joins = shared >= depth  # the first row's link lies within the node, too
        key = path[(depth - 1) * WIDTH : depth * WIDTH] if depth else b""
        parent = path[(depth - 2) * WIDTH : (depth - 1) * WIDTH] if depth > 1 else b""
        above = (key, parent if depth else None, block, self.is_open(run, depth), depth, self.words_to(run, depth - 1), self.lowest[run])
        return above, (
            self.size[run],
            self.size[run] - 1 + joins,
            merges + (shared == depth),
            self.leaves[run] + (joins and self.branches[run]),
            self.saved[run] + (self.words_to(run, shared) if joins else 0),
            len(ending),
            ",".join(map(str, ending)),
        )


def forests(first_links: dict[int, tuple[int, bool]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for number, batch in enumerate(b for b in batches if b.num_rows):
            part = batch["part"][0].as_py()
            paths = batch["path"].to_pylist()
            words = [np.frombuffer(w, np.int64) for w in batch["words"].to_pylist()]
            first = first_links.get(part, (-1, False)) if last is None else link(last, paths[0])
            forest = Forest(batch["conv_id"].to_pylist(), paths, words, first)
            yield rows_of(list(forest.nodes(part << 32 | number)), NODES)
            last = paths[-1]

    return build


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node, from rows sorted by node and block."""
    names = [column.split()[0] for column in NODES.split(",")]
    rows = (dict(zip(names, row)) for batch in batches for row in zip(*(batch[name].to_pylist() for name in names)))
    for _, parts in groupby(rows, key=lambda row: row["node"]):
        total, listed = next(parts), hashlib.sha256()
        listed.update(total["ending"].encode())
        for part in parts:
            if part["ending"]:
                listed.update(("," if total["n_ending"] else "").encode() + part["ending"].encode())
            for name in ("n_convs", "links", "branches", "leaves", "saved", "n_ending"):
                total[name] += part[name]
            total["conv_id"] = min(total["conv_id"], part["conv_id"])
        total["ending"] = listed.hexdigest()
        yield rows_of([tuple(total.values())], NODES)


def figures(nodes: DataFrame, ends_sha256) -> DataFrame:
    return nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        (F.col("branches") - F.col("n_ending") + 1).alias("n_children"),
        (F.col("leaves") + 1).alias("n_leaves"),
        (F.col("saved") - F.col("links") * F.col("before")).alias("saved_tokens"),
        ends_sha256.alias("ends_sha256"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one
    included.

    ``conv_id`` (its smallest member), ``depth`` (turns), ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` below or at
    the node, ``saved_tokens`` (words that needn't be read again below it) and
    ``ends_sha256``, a digest of the conversations that end there.

    Turns are compared by role and text, null counting as empty, and ordered by
    ``turn``, null first; among turns with the same number the order is fixed
    but arbitrary.  Repeated rows are turns of their own.  Rows without a
    ``conv_id`` take no part, extra columns are ignored, and without any
    conversation there is no node.  ``conversations`` names further ones by
    ``conv_id``, which may have no turns.

    A conversation's turns meet in one row, with 16 bytes for each text.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    said = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", said.alias("said"), word_count(text).alias("words"))
    rows = turns.select("conv_id", turn.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    listed = rows.filter("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("said")).alias("turns"))
    paths = listed.mapInArrow(chained, PATHS).orderBy("path", "conv_id").withColumn("part", F.spark_partition_id()).checkpoint()

    ends = paths.select("part", "path").mapInArrow(task_ends, "part int, first binary, last binary")
    earlier = ends.withColumn("before", F.lag("last").over(Window.orderBy("part"))).filter("before IS NOT NULL")
    # Three numbers per task.
    links = {row.part: (row.shared, row.branches) for row in earlier.mapInArrow(task_links, LINKS).collect()}

    nodes = paths.mapInArrow(forests(links), NODES).checkpoint()
    across = nodes.filter("open")
    whole = across.repartition("node").sortWithinPartitions("node", "block").mapInArrow(merged, NODES).drop("parent_conv_id").checkpoint()
    lowest = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    within = nodes.filter("NOT open")
    digest = F.sha2("ending", 256)
    # A block has few open nodes, so no parent gathers more children here than a block has.
    parents = across.select("block", F.col("node").alias("parent")).join(lowest, "parent")
    under_open = within.filter("parent_conv_id IS NULL").drop("parent_conv_id").join(parents, ["block", "parent"])
    return (
        figures(within.filter("parent_conv_id IS NOT NULL"), digest)
        .unionByName(figures(under_open, digest))
        .unionByName(figures(whole.join(lowest, "parent", "left"), F.col("ending")))
    )
