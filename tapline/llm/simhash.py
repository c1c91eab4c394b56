"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits; documents whose fingerprints differ in few bits are
linked, and the components of the links are the groups of near copies.

Finding the links needs keys that survive a few wrong bits.  The binary Golay
code has 4096 codewords of 23 bits, and every 23-bit word lies within three
bits of exactly one.  Taking all codewords within *four* bits gives a word one
key or six, and two words that differ in up to two bits always share a key.
With at most four wrong bits in the fingerprint

* one of five segments of 12 or 13 bits has none, and
* of the other 51 or 52 bits, one half has at most two,

so that segment's bits together with a codeword of that half form a key that
both fingerprints have.  Fingerprints that share a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.graph import connected_components
from tapline.llm.runs import sorted_runs

MAX_BITS = 4
SEED = 42
#: First bit and width of the segments that must agree as they are.
SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code.
GENERATOR = 0b110001110101
#: Shingles whose bits are counted at a time.
CHUNK = 1 << 16


def fingerprint(text: str | None, words_each: int = 4) -> int:
    """SimHash over word shingles, repeats included; 0 without any word."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    if len(words) <= words_each:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_each))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def _remainder(word: np.ndarray) -> np.ndarray:
    """23-bit words modulo the generator: 0 for codewords."""
    for bit in range(22, 10, -1):
        word = np.where(word >> bit & 1, word ^ GENERATOR << bit - 11, word)
    return word


@cache
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of low 12 and high 11 bits, and by remainder the one or six
    patterns of up to four wrong bits with their number."""
    patterns = [0, *(sum(1 << b for b in bits) for n in range(1, 5) for bits in combinations(range(23), n))]
    by_remainder: dict[int, list[int]] = {}
    for p, r in zip(patterns, _remainder(np.array(patterns)).tolist(), strict=True):
        by_remainder.setdefault(r, []).append(p)
    table = np.array([(by_remainder[r] * 6)[:6] for r in range(2048)])
    number = np.array([len(by_remainder[r]) for r in range(2048)])
    return _remainder(np.arange(4096)), _remainder(np.arange(2048) << 12), table, number


def codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords within four bits of 23-bit words: ``(row,
    index)``, one or six for each row."""
    low, high, table, number = _golay()
    remainder = low[words & 4095] ^ high[words >> 12]
    row = np.repeat(np.arange(len(words)), number[remainder])
    place = np.arange(len(row)) - np.repeat(np.cumsum(number[remainder]) - number[remainder], number[remainder])
    return row, (words[row] ^ table[remainder[row], place]) >> 11


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, key)`` for 64-bit fingerprints; two that differ in up to four
    bits share a key."""
    rows, keys = [], []
    for s, (start, width) in enumerate(SEGMENTS):
        exact = prints >> np.uint64(start) & np.uint64((1 << width) - 1)
        rest = prints & np.uint64((1 << start) - 1) | (prints >> np.uint64(start + width)) << np.uint64(start)
        for half in range(2):
            # The bits beyond 23 of a half are left out; they can only hide errors.
            word = (rest >> np.uint64(26 * half) & np.uint64((1 << 23) - 1)).astype(np.int64)
            row, index = codewords(word)
            rows.append(row)
            keys.append((exact.astype(np.int64)[row] << 12 | index) << 4 | s * 2 + half)
    return np.concatenate(rows), np.concatenate(keys)


def tree_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``max_bits`` of one another: at
    most one fewer than there are fingerprints, however many pairs match."""
    links, left = [], prints
    while len(left) > 1:
        reach, left = [left[0]], left[1:]
        while reach and len(left):
            at = reach.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found = left[near]
                links += [(int(at), int(x)) for x in found]
                reach += list(found)
                left = left[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links between distinct fingerprints (long column
    ``fingerprint``) that connect every pair within ``max_bits``."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys are made for up to {MAX_BITS} differing bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(values), 2048):
                part = values[at : at + 2048]
                row, key = fuzzy_keys(part)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[row].view(np.int64))], ["key", "fingerprint"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in sorted_runs(batches, "key"):
            values = rows["fingerprint"].to_numpy().view(np.uint64)
            size = np.diff(starts)
            pair = starts[:-1][size == 2]
            near = pair[np.bitwise_count(values[pair] ^ values[pair + 1]) <= max_bits]
            found = [np.stack([values[near], values[near + 1]], axis=1).view(np.int64)]
            for start, end in zip(starts[:-1][size > 2], starts[1:][size > 2], strict=True):
                if tree := tree_links(values[start:end], max_bits):
                    found.append(np.array(tree, dtype=np.uint64).view(np.int64))
            links = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0].copy()), pa.array(links[:, 1].copy())], ["a", "b"])

    keys = prints.select("fingerprint").mapInArrow(keyed, "key long, fingerprint long")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "a long, b long")


def near_copies(docs: DataFrame, words_each: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` is a long holding the 64 bits; ``component_id`` is the
    smallest ``doc_id`` that links reach.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Repeated rows are repeated;
    a null ``doc_id`` is kept but names no component unless all its members
    lack one.  Extra columns are ignored.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words_each) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"
    marked = docs.select("doc_id", "text").mapInArrow(prints, schema).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(near_links(distinct, max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
