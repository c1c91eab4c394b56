"""Mixing, token counts, languages, near copies, leaks and embeddings against
brute force and held-out rows, on small tables made up for the tests."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tapline.llm.decontamination import ItemIndex, find_leaks
from tapline.llm.embeddings import near_vectors
from tapline.llm.graph import connected_components
from tapline.llm.language import identify_languages
from tapline.llm.mixing import mix_sources
from tapline.llm.simhash import codewords, fingerprint, fuzzy_keys, near_copies
from tapline.llm.token_counts import PieceCounter

ODD_TEXTS = ["", "  ", " a", "a  b", "<s> hi </s>", "<0x0A>\n\n\t x", "日本語のテキスト 😀😀 𝒳", "▁▁a▁b", "\x00a\x01", "é ﬁ", "    in\n   more", "a" * 3000, "ab" * 2000 + " " * 50]


def smallest_reachable(near):
    label = np.arange(len(near))
    while True:
        new = np.array([min(label[i], *label[near[i]]) if near[i].any() else label[i] for i in range(len(near))])
        if (new == label).all():
            return label
        label = new


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def test_mix_reaches_its_targets(spark):
    rng = random.Random(1)
    sizes = {"a": 900, "b": 300, "c": 40, None: 60}
    rows = [(i, "word " * rng.randint(0, 30), s, "x") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(10_000, None, "a", "x"), (10_001, "", "empty", "x")]
    found = mix_sources(docs(spark, rows)).collect()
    assert len(found) == len(rows)
    held, taken, target = defaultdict(int), defaultdict(int), {}
    source = {r[0]: r[2] for r in rows}
    for r in found:
        s = source[r.doc_id]
        held[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        assert r.taken <= 3 * r.size and r.taken % max(r.size, 1) == 0
    # Targets by repeated resharing.
    order = ["a", "b", "c", "empty", None]
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full, want = set(), {}
    while True:
        left = sum(held.values()) - sum(3 * held[s] for s in full)
        want = {s: 3 * held[s] if s in full else left * weight[s] / sum(weight[o] for o in order if o not in full) for s in order}
        over = {s for s in order if s not in full and want[s] > 3 * held[s]}
        if not over:
            break
        full |= over
    assert all(target[s] == pytest.approx(want[s]) for s in order)
    assert all(abs(taken[s] - want[s]) <= 30 for s in order)


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_file=model), PieceCounter(model)
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choice("abcdeé ,.▁日\n<>/s") for _ in range(60)) for _ in range(200)]
    assert [own.count(t) for t in texts] == [len(library.encode(t)) for t in texts]


def test_languages_of_held_out_rows(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 + 3!", None), (-3, "", "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(table.select("doc_id", "text", "lang").unionByName(odd)).collect()}
    truth = [(found[r.doc_id], r.lang) for r in table.collect() if r.lang and found[r.doc_id].held_out]
    assert len(truth) > 100 and sum(f.lang_pred == lang for f, lang in truth) >= 0.97 * len(truth)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (-1, -2, -3))
    assert all(0 <= r.score <= 1 for r in found.values())


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, 4, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    keys = [set(zip(*(x.tolist() for x in fuzzy_keys(p)), strict=True)) for p in (a, b)]
    assert len({row for row, _ in keys[0] & keys[1]}) == len(a)
    row, _ = codewords(np.arange(1 << 12))
    assert set(np.bincount(row)) == {1, 6}


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(20):
        text = rng.choices(words, k=200)
        for copy in range(rng.choice([1, 1, 3, 8])):
            changed = list(text)
            if copy:
                changed[rng.randrange(200)] = rng.choice(words)
            rows.append((len(rows), " ".join(changed), "s", "x"))
    rows += [(len(rows) + k, t, "s", "x") for k, t in enumerate([None, "", " \n", "one", "ONE"])]
    found = {r.doc_id: r for r in near_copies(docs(spark, rows)).collect()}
    prints = np.array([fingerprint(t) for _, t, _, _ in rows], dtype=np.uint64)
    expected = smallest_reachable(np.bitwise_count(prints[:, None] ^ prints[None]) <= 4)
    assert [found[i].component_id for i in range(len(rows))] == expected.tolist()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    roots = dict(connected_components(links).collect())
    assert set(roots) == {*range(61), 100, 101} and {roots[i] for i in range(61)} == {0} and roots[101] == 100


ITEM = "Which of the seven rivers runs north through the old town? The one that the miners call the Grey Water."


def test_leaks(spark):
    filler = "nothing here has to do with any test at all and it goes on for quite some time " * 20
    rows = [(1, filler + ITEM + filler, "s", "x"), (2, filler, "s", "x"), (3, None, "s", "x"), (4, ITEM.split("?")[0] + "? Nobody knows which one.", "s", "x"), (5, ITEM.upper(), "s", "x")]
    items = spark.createDataFrame([(7, ITEM), (8, None), (9, "")] + [(i, f"Another question {i} about thing {i * i}? Answer {i}.") for i in range(10, 60)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs(spark, rows), items).collect()) == [(1, 7), (5, 7)]
    assert find_leaks(docs(spark, rows), items.limit(0)).count() == 0
    assert ItemIndex([]).search("any text") == []


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((120, 32))
    near = base[:40].repeat(3, axis=0) + 0.02 * rng.standard_normal((120, 32))
    vectors = np.concatenate([base, near, base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [1.0] * 31 + [None], [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, links int")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [found[i].component_id for i in range(len(vectors))] == smallest_reachable(linked).tolist()
    assert [found[i].n_links for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_near_vectors_at_the_threshold_and_in_a_large_group(spark):
    """Pairs a hair above the threshold, and a group larger than a block."""
    rng = np.random.default_rng(6)
    base = rng.standard_normal((1500, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    away = rng.standard_normal((1500, 32))
    away -= (away * base).sum(axis=1, keepdims=True) * base
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    pairs = 0.9501 * base + np.sqrt(1 - 0.9501**2) * away
    group = base[0] + 0.01 * rng.standard_normal((1300, 32))
    vectors = np.concatenate([base, pairs, group])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors(frame).collect()}
    assert sum(found[1500 + i].component_id == i for i in range(1500)) >= 0.98 * 1500
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert all(found[i].n_links <= links[i] for i in found)
    assert sum(found[i].n_links for i in range(3000, 4300)) >= 0.99 * links[3000:].sum()
    assert {found[i].component_id for i in range(3000, 4300)} == {0}


def test_near_vectors_with_missing_and_shared_ids(spark):
    one, other = [1.0, 2.0, 3.0, 4.0], [4.0, -3.0, 2.0, -1.0]
    close = [1.0, 2.0, 3.0, 4.01]
    rows = [(None, one), (7, close), (5, one), (5, other), (None, [0.0, 0.0, 0.0, 1.0]), (9, [8.0, -6.0, 4.0, -2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in near_vectors(frame).collect())
    assert found == [(0, 0, 0, True), (0, 2, 5, False), (5, 1, 5, True), (5, 2, 5, True), (7, 2, 5, False), (9, 1, 5, False)]
    assert near_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("operator", [mix_sources, near_copies])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(docs(spark, [(1, "x", "s", "x")]).limit(0)).count() == 0
