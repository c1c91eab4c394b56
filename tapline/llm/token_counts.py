"""Token counts under a byte-pair vocabulary, without producing token ids.

A text starts as one symbol per character.  A heap holds every adjacent pair
that the vocabulary can merge; the pair of the lowest rank (leftmost on ties)
is popped and merged in a linked list until none is left.  Each merge removes
one symbol, so the count is the number of initial symbols minus the merges,
plus what characters outside the vocabulary cost as single bytes.

No vocabulary piece has a character before a word-start mark, so merges never
reach across the start of a word: words are counted apart, and a worker keeps
the counts of words it has seen in a cache of fixed size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose counts one Python worker remembers.
CACHED_WORDS = 500_000
#: Longer stretches are counted without being remembered.
CACHED_LENGTH = 40

MARK = "▁"
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")

#: Bits for a piece's number and for a position in a word.
PIECE_BITS, PLACE_BITS = 24, 40
PLACES = (1 << PLACE_BITS) - 1


class PieceCounter:
    """Counts tokens as the vocabulary file's own library would.

    Pieces are numbered by rank, so that the smallest number on the heap is
    the best merge, and the leftmost one among equals.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.normalize = sentencepiece.SentencePieceNormalizer(model_file=model_file).normalize
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        ids = [i for i in range(model.get_piece_size()) if not any(kind(i) for kind in special)]
        ids.sort(key=model.get_score, reverse=True)
        number = {model.id_to_piece(i): n for n, i in enumerate(ids, 1)}
        if any(MARK in p.lstrip(MARK) for p in number):
            raise ValueError("the vocabulary has pieces that reach across words")
        self.symbols = {p: n for p, n in number.items() if len(p) == 1}
        #: Two neighbours' numbers in one integer, and the piece they merge into.
        self.merged = {
            number[p[:k]] << PIECE_BITS | number[p[k:]]: n << PLACE_BITS
            for p, n in number.items()
            for k in range(1, len(p))
            if p[:k] in number and p[k:] in number
        }
        self.first = {p: n << PLACE_BITS for p, n in number.items() if len(p) == 2 and p[0] in number and p[1] in number}
        self.remembered = lru_cache(CACHED_WORDS)(self.count_word)

    def count_word(self, word: str) -> int:
        """Initial symbols minus merges; a character that is no piece costs
        its bytes and merges with nothing."""
        n = len(word)
        parts = list(map(self.symbols.get, word))
        count = n if None not in parts else sum(1 if p else len(c.encode()) for p, c in zip(parts, word))
        #: The heap entry that holds for the pair starting at each place.
        pairs = [p and p | i for i, p in enumerate(map(self.first.get, map(add, word, word[1:])))]
        heap = [p for p in pairs if p]
        heapify(heap)
        merged = self.merged.get
        parts.append(0)  # stands after the last symbol and merges with nothing
        pairs.append(None)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        while heap:
            top = heappop(heap)
            i = top & PLACES
            if pairs[i] != top:
                continue  # one side has merged with another symbol meanwhile
            count -= 1
            parts[i] = new = top >> PLACE_BITS
            j = after[i]
            pairs[j] = None
            after[i] = k = after[j]
            before[k] = i
            if wider := merged(new << PIECE_BITS | (parts[k] or 0)):
                wider |= i
                heappush(heap, wider)
            pairs[i] = wider
            if (h := before[i]) >= 0:
                if wider := merged((parts[h] or 0) << PIECE_BITS | new):
                    wider |= h
                    heappush(heap, wider)
                pairs[h] = wider
        return count

    def count(self, text: str) -> int:
        if not text:
            return 0
        words = WORDS.findall(self.normalize(text))
        if max(map(len, words), default=0) <= CACHED_LENGTH:
            return sum(map(self.remembered, words))
        return sum(self.remembered(w) if len(w) <= CACHED_LENGTH else self.count_word(w) for w in words)


@cache
def counter(model_file: str) -> PieceCounter:
    """One counter per worker and vocabulary file."""
    return PieceCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``model_file`` must be readable on every executor.  Null texts count as
    empty: no bytes, no tokens.  Rows are neither dropped nor merged, so
    repeated rows are repeated; extra columns are ignored.
    """

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(model_file).count
        for batch in texts:
            yield pd.Series([count(t) if t else 0 for t in batch], dtype="int64")

    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
