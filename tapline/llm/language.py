"""Language identification for documents that may mix languages.

Every learned language is a distribution over character trigrams within
words.  A document is a mixture: each of its words comes from one of the
languages, or from none of them.  Expectation-maximisation estimates the
proportions; a language enters the document's set only if it raises the
likelihood by more than a penalty that grows with the logarithm of the number
of words.  The largest proportion in the set names the document's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.joins import sized

#: Trigrams are counted in this many hashed slots, which bounds the model.
SLOTS = 1 << 15
#: Labelled documents learned from, per language: about this many, chosen by
#: the hashes of their ids.  This bounds the training, not what is predicted.
LEARNED_DOCS = 1000
#: Characters taken at a time, which bounds memory for very long texts.
CHUNK = 1 << 18
#: Rounds of expectation-maximisation.
ROUNDS = 12
#: Penalty for one more language, in units of log(words).
PENALTY = 3.0

UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """By code point: whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def word_trigrams(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(slots, starts)`` for parts of a text: the slot of the trigram around
    every letter, and where each word starts among them."""
    letters = _letters()
    at = 0
    while at < len(text):
        end = at + CHUNK
        while end < len(text) and text[end].isalpha() and end < at + 2 * CHUNK:
            end += 1
        codes = np.frombuffer(f" {text[at:end].lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        at = end
        inside = letters[codes]
        codes = np.where(inside, codes, 32).astype(np.uint64)
        place = np.flatnonzero(inside)
        if len(place):
            mixed = codes[place - 1] * 0x9E3779B1 ^ codes[place] * 0x85EBCA77 ^ codes[place + 1] * 0xC2B2AE3D
            mixed = (mixed ^ mixed >> np.uint64(15)) * np.uint64(0x2C1B3C6D)
            slots = (mixed >> np.uint64(12) & np.uint64(SLOTS - 1)).astype(np.int64)
            yield slots, np.flatnonzero(np.diff(place, prepend=-2) > 1)


@dataclass(frozen=True)
class LanguageModel:
    """Names of the learned languages and log-probabilities by trigram slot;
    the last column is a text in none of them, where all slots are alike."""

    names: tuple[str, ...]
    logs: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, its share of the document, and the share of words in no
        learned language; ``("und", 0, 1)`` without any letter."""
        parts = [np.add.reduceat(self.logs[slots], starts, axis=0) for slots, starts in word_trigrams(text or "")]
        if not parts or not self.names:
            return UNDETERMINED, 0.0, 1.0
        words = np.concatenate(parts).astype(np.float64)
        top = words.max(axis=1, keepdims=True)
        likely, base = np.exp(words - top), float(top.sum())
        totals = words.sum(axis=0)
        share = self._shares(likely)
        order = np.argsort(-(share + 1e-9 * totals / abs(totals).max()), kind="stable")
        best, chosen = float(totals.max()), {int(totals.argmax()): 1.0}
        for size in range(2, len(order) + 1):
            part = likely[:, order[:size]]
            mix = self._shares(part)
            reached = base + float(np.log(np.maximum(part @ mix, 1e-300)).sum())
            if reached - (size - 1) * PENALTY * np.log(len(words) + 1) <= best - (len(chosen) - 1) * PENALTY * np.log(len(words) + 1):
                break
            best, chosen = reached, dict(zip(order[:size].tolist(), mix.tolist(), strict=True))
        unknown = chosen.pop(len(self.names), 0.0)
        if not chosen:
            return self.names[int(totals[:-1].argmax())], 0.0, unknown
        name, part = max(chosen.items(), key=lambda x: (x[1], -x[0]))
        return self.names[name], min(1.0, part), unknown

    @staticmethod
    def _shares(likely: np.ndarray) -> np.ndarray:
        share = np.full(likely.shape[1], 1 / likely.shape[1])
        for _ in range(ROUNDS):
            share = share * (likely / np.maximum(likely @ share, 1e-300)[:, None]).mean(axis=0)
            share /= share.sum()
        return share


def learn_languages(labelled: DataFrame, docs_each: int = LEARNED_DOCS) -> LanguageModel:
    """Model of every non-null ``lang`` in ``doc_id, text, lang``.

    The trigrams are counted on the executors; what reaches the driver is at
    most :data:`SLOTS` counts for each language.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("lang is not null")
    # The share that is learned follows from the languages' counts, so that no task has to order a language's documents.
    shares = sized(labelled.groupBy("lang").agg((F.lit(docs_each) / F.count("*")).alias("share")))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.join(shares, "lang").filter(place < F.col("share"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                total = totals.setdefault(lang.as_py(), np.zeros(SLOTS, dtype=np.int64))
                for slots, _ in word_trigrams(text.as_py() or ""):
                    total += np.bincount(slots, minlength=SLOTS)
        for lang, total in totals.items():
            slot = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot), pa.string()), pa.array(slot), pa.array(total[slot])], ["lang", "slot", "count"])

    counts = sample.select("text", "lang").mapInArrow(counted, "lang string, slot long, count long")
    rows = counts.groupBy("lang", "slot").agg(F.sum("count").alias("count")).toPandas()
    names = tuple(sorted(rows["lang"].unique()))
    table = np.zeros((SLOTS, len(names)))
    table[rows["slot"], [names.index(x) for x in rows["lang"]]] = rows["count"]
    smooth = table + 0.05
    logs = np.log(smooth / smooth.sum(axis=0))
    return LanguageModel(names, np.column_stack([logs, np.full(SLOTS, -np.log(SLOTS))]).astype(np.float32))


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score, unknown>`` of a text; see :class:`LanguageModel`."""

    @F.pandas_udf("lang string, score double, unknown double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang", "score", "unknown"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Every fifth document by the checksum of its id: never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, unknown`` for every document.

    Learns from documents that aren't held out and have a language.  A text
    that is null or has no letter gets ``und`` with score 0.  If no row can be
    learned from, every text gets ``und``.  Extra columns are ignored.
    """
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.unknown")
