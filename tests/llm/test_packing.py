"""Packed documents read back, against the tokenizer itself."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tapline.llm.packing import WordIds, first_fit, pack_documents, pack_group

# Made up for the test.
TEXTS = [None, "", "  \n", "Hello  world,\n\nhello!", "It's <|endoftext|> inside", "\x1ca\x85b　c", "日本語のテキスト 😀", "é ́x", "a" * 5000, "long text " * 4000]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_sequences_are_filled_without_gaps(spark, tokenizer_file):
    rows = [(i % 7 if i % 50 == 0 else i, TEXTS[i % len(TEXTS)], "x") for i in range(300)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    total = sum(len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for _, text, _ in rows)

    sequences = defaultdict(list)
    for r in pack_documents(docs, tokenizer_file, length=256).collect():
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    filled = [sum(size for _, size in pieces) for pieces in sequences.values()]
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == np.cumsum([0] + [size for _, size in pieces])[:-1].tolist()
    assert sum(filled) == total and max(filled) <= 256
    assert sum(256 - n for n in filled if n & (n - 1)) < 0.02 * total


def test_a_document_reads_back_from_its_pieces(spark, tokenizer_file):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = pack_documents(docs, tokenizer_file, length=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for i, text in enumerate(TEXTS):
        pieces = sorted((r.start, r.ids) for r in found if r.doc_id == i)
        ids = np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [start for start, _ in pieces] == np.cumsum([0] + [len(ids) // 4 for _, ids in pieces])[:-1].tolist()


def test_all_forms_of_a_word_are_merged_once(tokenizer_file):
    # Made up for the test.
    texts = ["Été été, ÉTÉ!", None, "été.\tété%%% it's", "J\u030c. e\u0301, ß×. 12. a-b. <|endoftext|>. a<|endoftext|>, クa. \u0958.", "Σ ΑΣ. İ Été's"]
    ids, merged = WordIds(tokenizer_file), []
    merges = ids.merged_by
    ids.merged_by = lambda word: merged.append(word) or merges(word)
    found = [np.frombuffer(i, "<u4").tolist() for i in ids.of(pa.array(texts))]
    assert len(merged) == 1
    assert found == [ids.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_no_documents(spark, tokenizer_file):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 100):
        lengths = rng.integers(1, 65, size)
        room, want = [64] * size, np.zeros(size, int)
        for item in np.argsort(-lengths, kind="stable"):
            want[item] = next(b for b in range(size) if room[b] >= lengths[item])
            room[want[item]] -= lengths[item]
        assert (first_fit(lengths, 64) == want).all()


def test_a_half_empty_sequence_is_cut_at_powers_of_two():
    parts = list(pack_group(np.array([40, 3]), 64))
    assert parts == [(0, 0, 32, 0, 0), (0, 32, 40, 1, 0), (1, 0, 2, 2, 0), (1, 2, 3, 3, 0)]
