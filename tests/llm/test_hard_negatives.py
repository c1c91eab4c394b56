"""Hard negatives against scoring everything."""

import numpy as np
from pyspark.sql import functions as F

from tapline.llm import hard_negatives as mining
from tapline.llm.hard_negatives import hard_negatives

ROWS = "vec_id long, label int, vector array<long>, anchor string"


def scored_all(rows):
    ids, labels, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    found = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [r for r in order if labels[r] == labels[a] and ids[r] != ids[a]][:5]:
            fits = [r for r in order if labels[r] != labels[a] and 50 * scores[p] <= 100 * scores[r] <= 95 * scores[p]]
            found |= {(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits[:3], 1)}
    return found


def made_up(rng, count):
    """Groups of near vectors of very different lengths, with ties and zeros."""
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, count)] + rng.normal(size=(count, 16)) * 0.3
    vectors *= rng.choice([3, 40, 41, 900], (count, 1))
    vectors[:20] = 0
    vectors[30:60] = vectors[30]
    return [(i, int(rng.integers(0, 3)), [int(x) for x in v], "x") for i, v in enumerate(vectors)]


def test_every_row_counts_whatever_the_blocks(spark, monkeypatch):
    rows = made_up(np.random.default_rng(3), 700)
    odd = [(None, 1, [9] * 16, "x"), (5000, None, [9] * 16, "x"), (5010, 1, None, "x"), (5020, 1, [None, *[9] * 15], "x"), rows[100], rows[101]]
    table = spark.createDataFrame(rows + odd, ROWS)
    want = scored_all(rows)
    assert want
    assert set(map(tuple, hard_negatives(table, F.col("vec_id") % 10 == 0).collect())) == want
    monkeypatch.setattr(mining, "BLOCK", 50)
    monkeypatch.setattr(mining, "VISITORS", 20)
    found = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_pruning_keeps_all_that_reach_the_score():
    import pyarrow as pa

    rows = made_up(np.random.default_rng(4), 400)
    table = pa.table({"vec_id": [r[0] for r in rows], "label": [r[1] for r in rows], "vector": [r[2] for r in rows]})
    block = mining.Block(table)
    everything, pruned = np.ones(len(rows), bool), 0
    for anchor in block.vectors[::20]:
        scores = block.vectors @ anchor
        for least in np.quantile(scores, [0.5, 0.9, 0.99, 1.0]).astype(int):
            kept = block.candidates(anchor, everything, lambda _: int(least))
            assert set(np.flatnonzero(scores >= least)) <= set(kept)
            pruned += len(rows) - len(kept)
    assert pruned > 0


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") % 10 == 0).count() == 0
