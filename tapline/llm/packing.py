"""Documents packed into training sequences of one length.

Every document is turned into token ids, closed by an end id and cut into
pieces of at most one sequence.  The pieces are dealt out evenly to groups,
and each group packs its own: longest first, each into the first sequence that
has room.  A tournament tree over the room left in the sequences finds that
one in logarithmic time.

What first fit leaves half empty, usually the last sequence of a group, is cut
into sequences whose lengths are powers of two.  Those need no padding.
"""

from __future__ import annotations

import itertools
import re
import struct
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType
from tokenizers import Tokenizer

#: Tokens of a sequence, and the id that closes a document.
SEQUENCE, END = 2048, 1
#: Pieces packed together; memory per task follows from it.
GROUP = 4096
#: Padding above which a sequence is cut at powers of two instead.
SPARE = SEQUENCE // 16

#: Bytes of text whose words are looked up together.
TOGETHER = 1 << 21
#: Words kept with their ids by each worker, and the longest that is kept.
KEPT_WORDS, KEPT_LENGTH = 300_000, 32
#: Latin letters, and marks that no token of its own starts with.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(f"([{LETTERS}]+)([.,;:!?&%$*#]*)")

#: Pieces sent on together.
SENT = 256

PIECES = "start long, doc_tokens long, ids binary"
PACKED = "start long, doc_tokens long, ids binary, sequence_id long, offset long"


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds:
    """The ids of texts as bytes, from a tokenizer that looks few words up.

    Most tokenizers with word ends take plain letters as one word in lower case
    and nothing else with them.  Where this one does, such words go to its
    merges directly, without the marks behind them, and all forms of a word
    share what is kept of it.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merged_by = self.tokenizer.model.tokenize
        self.kept = lru_cache(KEPT_WORDS)(self.looked_up)
        letters = re.findall(f"[{LETTERS}]", "".join(map(chr, range(256))))
        self.spelling = str.maketrans({letter: self.spelled(letter) for letter in letters})
        self.letters_apart = all(self.encoded(a + "b,;") == self.merged(a.lower() + "b") + self.encoded(",;") for a in letters)

    def spelled(self, letter: str) -> str:
        """The letter as the merges know it, often one character per byte."""
        split = self.tokenizer.pre_tokenizer
        return "".join(part for part, _ in split.pre_tokenize_str(letter)) if split else letter

    def encoded(self, text: str) -> bytes:
        return as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def merged(self, word: str) -> bytes:
        return as_bytes([token.id for token in self.merged_by(word.translate(self.spelling))])

    def looked_up(self, part: str) -> bytes:
        """The ids of lower-case letters, of marks, or of a word that isn't plain."""
        return self.merged(part) if self.letters_apart and PLAIN.fullmatch(part) else self.encoded(part)

    def of_word(self, word: str) -> bytes:
        look_up = self.kept if len(word) <= KEPT_LENGTH else self.looked_up
        plain = self.letters_apart and PLAIN.fullmatch(word)
        if not plain:
            return look_up(word)
        letters, marks = plain.groups()
        return look_up(letters.lower()) + look_up(marks) if marks else look_up(letters.lower())

    def of(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text; a word that they repeat is looked up once."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        found = words.flatten().dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(map(self.of_word, distinct), pa.large_binary()).take(found.indices)
        # The words' ids lie side by side, as the texts have them.
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[words.offsets].tolist()
        return [data[start:end].to_pybytes() for start, end in itertools.pairwise(ends)]


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One table of words per worker and tokenizer."""
    return WordIds(tokenizer_file)


def first_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every length: longest first, each into the first bin with
    room for it."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # of a node's roomiest bin; node 1 is the root
    bins = np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            node += room[node] < need
        bins[item] = node - leaves
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def sequence_ends(filled: int, length: int) -> list[int]:
    """Where to cut a bin's tokens into sequences: at the end only, or at
    powers of two if too much padding would follow."""
    if length - filled <= length * SPARE // SEQUENCE:
        return [filled]
    ends, done = [], 0
    while done < filled:
        done += 1 << (filled - done).bit_length() - 1
        ends.append(done)
    return ends


def pack_group(lengths: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``piece, from, to, sequence, offset`` for every part of a piece that
    lies in one sequence, sequences numbered from 0."""
    bins = first_fit(lengths, length)
    order = np.argsort(bins, kind="stable")
    filled = np.bincount(bins, lengths).astype(np.int64).tolist()
    sequence, at, current, ends = -1, 0, -1, []
    for piece in order.tolist():
        if bins[piece] != current:
            current, at = bins[piece], 0
            begin, sequence = 0, sequence + 1
            ends = sequence_ends(filled[current], length)[::-1]
        done, size = 0, int(lengths[piece])
        while done < size:
            if at == ends[-1]:
                begin, sequence = ends.pop(), sequence + 1
            part = min(size - done, ends[-1] - at)
            yield piece, done, done + part, sequence, at - begin
            done, at = done + part, at + part


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of about :data:`TOGETHER` bytes of text."""
    part = np.cumsum(pc.binary_length(batch["text"]).fill_null(0), dtype=np.int64) // TOGETHER
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(start, end - start) for start, end in itertools.pairwise(starts))


def in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of :data:`GROUP` rows, the last one smaller."""
    held, count = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, GROUP - count)
            batch = batch.slice(part.num_rows)
            held, count = [*held, part], count + part.num_rows
            if count == GROUP:
                yield pa.Table.from_batches(held)
                held, count = [], 0
    if held:
        yield pa.Table.from_batches(held)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE, end_id: int = END) -> DataFrame:
    """``doc_id, start, doc_tokens, ids, sequence_id, offset``: one row per
    piece of a document.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit
    numbers, as ``numpy.frombuffer`` reads them; ``start`` counts the
    document's ids before the piece, ``doc_tokens`` all of them with the end
    id.  A piece stands at ``offset`` of its sequence, without gaps.
    ``length`` is a power of two.

    ``tokenizer_file`` must be readable on every executor and belong to a
    tokenizer that drops white space, so that words keep their ids wherever
    they stand.  A null or empty text has the end id only.  Repeated rows and
    ids are packed like any others; extra columns are ignored.
    """
    key = docs.schema["doc_id"]

    def schema(columns: str) -> StructType:
        return StructType([StructField("doc_id", key.dataType), *StructType.fromDDL(columns)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = word_ids(tokenizer_file).of, as_bytes([end_id])
        for batch in batches:
            for rows in in_parts(batch):
                found = [ids + end for ids in ids_of(rows["text"])]
                places = [(row, start) for row, ids in enumerate(found) for start in range(0, len(ids) // 4, length)]
                cut_rows = pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"].take(pa.array([row for row, _ in places], pa.int64())),
                        pa.array([start for _, start in places], pa.int64()),
                        pa.array([len(found[row]) // 4 for row, _ in places], pa.int64()),
                        pa.array([found[row][4 * start : 4 * (start + length)] for row, start in places], pa.binary()),
                    ],
                    ["doc_id", "start", "doc_tokens", "ids"],
                )
                yield from (cut_rows.slice(i, SENT) for i in range(0, cut_rows.num_rows, SENT))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 40
        for pieces in in_groups(batches):
            ids = pieces["ids"].to_pylist()
            parts = np.array(list(pack_group(np.array([len(i) // 4 for i in ids]), length)), np.int64)
            piece, begin, end, sequence, offset = parts.T
            rows = pieces.take(pa.array(piece))
            columns = {
                "doc_id": rows["doc_id"],
                "start": pa.array(rows["start"].to_numpy() + begin),
                "doc_tokens": rows["doc_tokens"],
                "ids": pa.array([ids[p][4 * a : 4 * b] for p, a, b in zip(piece, begin, end)], pa.binary()),
                "sequence_id": pa.array(sequences + sequence),
                "offset": pa.array(offset),
            }
            yield from pa.table(columns).to_batches()
            sequences += int(sequence[-1]) + 1

    pieces = docs.select("doc_id", "text").mapInArrow(cut, schema(PIECES))
    # Pieces go round robin to tasks of even size; sorted, a repeated task packs the same.
    dealt = pieces.hint("rebalance").sortWithinPartitions("doc_id", "start", "ids")
    return dealt.mapInArrow(pack, schema(PACKED))
