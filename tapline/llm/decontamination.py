"""Finding benchmark items in training documents.

The test items form an inverted index with BM25 weights.  Every passage of
every document is a query against it.  A weight is divided by the score that
the item gives itself, so that one threshold fits short and long items alike.

Items are kept in blocks, and the index holds for each term and block the
largest weight.  The sums of these bounds over a passage show which blocks can
reach the threshold at all; only items of such blocks are scored, and all of
them that reach it are retrieved.  A retrieved item is a leak if both its
parts, the question and the answer, stand in the passage: at least
:data:`OVERLAP` of the five-word sequences of each.

The last sentence of an item is its answer, what comes before is the question;
an item of one sentence is a question only.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
#: Share of an item's score for itself at which it is retrieved.
THRESHOLD = 0.7
OVERLAP = 0.8
SHINGLE = 5
#: Items in a block, and items in one index; more items make more indexes.
BLOCK = 8
INDEXED = 4000
#: Words of a text taken at a time.
CHUNK = 1 << 17

WORD = re.compile(r"\w+")
LAST_SENTENCE = re.compile(r"[.!?]\s+(?=[^.!?]*[^\s.!?][^.!?]*[.!?]*\s*$)")

FOUND = "array<struct<item_id:long,score:double,question:double,answer:double,word:long>>"


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Five-word sequences, or the whole of a shorter list."""
    if len(words) <= SHINGLE:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(SHINGLE))))


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    cut = LAST_SENTENCE.search(text)
    if cut is None:
        return words_of(text), []
    return words_of(text[: cut.end()]), words_of(text[cut.end() :])


class ItemIndex:
    """BM25 index of ``(item_id, text)`` with block maxima."""

    def __init__(self, items: list[tuple[int, str]]):
        counted = [(i, Counter(words_of(t)), question_and_answer(t)) for i, t in items if words_of(t)]
        self.ids = [i for i, _, _ in counted]
        self.parts = [(shingles(q), shingles(a)) for _, _, (q, a) in counted]
        self.longest = max((c.total() for _, c, _ in counted), default=1)
        n, mean = len(counted), sum(c.total() for _, c, _ in counted) / max(1, len(counted))
        documents = Counter(t for _, c, _ in counted for t in c)
        self.terms = {t: k for k, t in enumerate(documents)}
        self.weights: list[dict[int, float]] = []
        self.bounds = np.zeros((len(self.terms), -(-n // BLOCK)), dtype=np.float32)
        for place, (_, counts, _) in enumerate(counted):
            norm = K1 * (1 - B + B * counts.total() / mean)
            score = {self.terms[t]: math.log(1 + (n - documents[t] + 0.5) / (documents[t] + 0.5)) * c * (K1 + 1) / (c + norm) for t, c in counts.items()}
            own = sum(score.values())
            self.weights.append({t: s / own for t, s in score.items()})
            for t, s in self.weights[-1].items():
                self.bounds[t, place // BLOCK] = max(self.bounds[t, place // BLOCK], s)

    def search(self, text: str | None) -> list[tuple[int, float, float, float, int]]:
        """``(item_id, score, question, answer, word)`` for every leak: the
        passage's score, the shares found of both parts and where it starts."""
        words = words_of(text)
        found: dict[int, tuple[int, float, float, float, int]] = {}
        # A passage is two steps long: wherever an item stands, one passage holds all of it.
        step = self.longest
        for at in range(0, max(1, len(words) - step), CHUNK // step * step or step):
            self._search(words, at, at + (CHUNK // step * step or step) + step, found)
        return sorted(found.values())

    def _search(self, words: list[str], start: int, end: int, found: dict) -> None:
        step, get = self.longest, self.terms.get
        terms = np.fromiter(map(get, words[start:end], repeat(-1)), dtype=np.int64)
        known = np.flatnonzero(terms >= 0)
        if not len(known):
            return
        # Each term counts once in a step.
        steps, once = np.divmod(np.unique(known // step * len(self.terms) + terms[known]), len(self.terms))
        starts = np.flatnonzero(np.diff(steps, prepend=-1))
        sums = np.zeros((int(steps[-1]) + 2, self.bounds.shape[1]), dtype=np.float32)
        sums[steps[starts]] = np.add.reduceat(self.bounds[once], starts, axis=0)
        for passage, block in zip(*np.nonzero(sums[:-1] + sums[1:] >= THRESHOLD), strict=True):
            low = int(passage) * step
            query = set(terms[low : low + 2 * step].tolist())
            inside = None
            for place in range(int(block) * BLOCK, min(len(self.ids), (int(block) + 1) * BLOCK)):
                weights = self.weights[place]
                score = sum(map(weights.get, weights.keys() & query))
                if score < THRESHOLD or found.get(place, (0, 0.0))[1] > score:
                    continue
                if inside is None:
                    inside = shingles(words[start + low : start + low + 2 * step])
                    joined = f" {' '.join(words[start + low : start + low + 2 * step])} "
                question, answer = (self._share(part, inside, joined) for part in self.parts[place])
                if question >= OVERLAP and answer >= OVERLAP:
                    found[place] = (self.ids[place], score, question, answer, start + low)

    @staticmethod
    def _share(part: set[tuple[str, ...]], inside: set[tuple[str, ...]], joined: str) -> float:
        if not part:
            return 1.0
        if len(part) == 1:
            return float(f" {' '.join(next(iter(part)))} " in joined)
        return len(part & inside) / len(part)


def item_indexes(items: DataFrame) -> list[ItemIndex]:
    """Indexes of all items, each of bounded size.

    ``items`` is a set of test questions (``item_id, text``), which is small
    beside any training corpus.  A set too large for one index is cut by the
    hash of the text, and every document is searched for each part.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id is not null and text is not null").distinct()
    parts = max(1, -(-items.count() // INDEXED))
    return [ItemIndex(sorted(tuple(r) for r in items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).collect())) for k in range(parts)]


def leaked_items(text: Column, index: ItemIndex) -> Column:
    """Array of the items of the index that a text holds; empty if none."""

    @F.pandas_udf(FOUND)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[dict(zip(("item_id", "score", "question", "answer", "word"), x, strict=True)) for x in index.search(t)] for t in batch], dtype=object)

    # Otherwise the optimiser would search a second time to leave out empty arrays.
    return search.asNondeterministic()(text)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, question, answer, word`` for every document
    and each test item that stands in it.

    Null and empty texts hold nothing, on either side; an item shorter than
    five words must stand there as a whole.  Repeated documents are reported
    as often as they occur, equal items once.  Extra columns are ignored.
    """
    found = None
    for index in item_indexes(items):
        part = docs.select("doc_id", leaked_items(F.col("text"), index).alias("found")).select("doc_id", F.inline("found"))
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item, with their columns as they were."""
    for index in item_indexes(items):
        docs = docs.filter(F.size(leaked_items(F.col("text"), index)) == 0)
    return docs
