"""Hard negatives against a plain search through all pairs, over made-up vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from fieldlens.llm.hard_negatives import bit_planes, mine_hard_negatives, scores

COLUMNS = "vec_id long, label int, embedding array<double>, score double, rank int"


def all_pairs(rows):
    vectors = {}
    for i, label, vector, *_ in rows:
        if None in (i, label, vector) or not vector or not all(x is not None and math.isfinite(x) for x in vector) or max(map(abs, vector)) > 1e9:
            continue
        vectors[i] = min(vectors.get(i, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in vectors.items()}
    found = []
    for anchor, (label, own) in whole.items():
        if anchor % 10:
            continue
        score = {i: sum(x * y for x, y in zip(own, v, strict=True)) for i, (_, v) in whole.items() if len(v) == len(own)}
        best = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in best if i != anchor and whole[i][0] == label][:5]:
            least, most = 30 * score[positive], 90 * score[positive]
            hard = [i for i in best if whole[i][0] != label and least <= 100 * score[i] <= most][:10]
            found += [(anchor, positive, k + 1, i, score[positive], score[i]) for k, i in enumerate(hard)]
    return sorted(found)


def test_look_ups_give_exact_inner_products():
    rng = np.random.default_rng(3)
    for low, high in ((-300, 300), (0, 1), (-1, 0), (-(2**26), 2**26)):
        anchors, rows = rng.integers(low, high + 1, (5, 24)), rng.integers(low, high + 1, (50, 24))
        assert (scores(anchors, bit_planes(rows)) == rows @ anchors.T).all()


def test_negatives_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 20))
    # rounding makes ties; every 17th row has no label
    rows = [(k, k % 4 if k % 17 else None, np.round(centres[k % 3] + rng.normal(scale=0.8, size=20), 1).tolist()) for k in range(400)]
    rows += [(500 + k, 1, rows[20][2]) for k in range(30)]  # copies of one anchor
    rows += [(3, 1, [0.5] * 20), (10, 2, rows[10][2]), (1000, 1, None), (1010, 2, []), (1020, 1, [None] * 20), (1030, 1, [math.nan] * 20),
             (1040, 1, [math.inf] * 20), (1050, 1, [1.0, 2.0]), (1051, 1, [1.0, 2.0]), (1052, 0, [1.0, 1.0]), (1060, 0, [0.0] * 20),
             (1070, 0, [1e300] * 20), (None, 0, [1.0] * 20)]
    rows = [(*row, 0.5, 1) for row in rows]
    table = spark.createDataFrame(rows, COLUMNS)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, anchor_rows=13, block_rows=100)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows)


def test_nothing_to_mine(spark):
    table = spark.createDataFrame([(1, 1, [1.0], 0.5, 1), (10, 2, [1.0], 0.5, 1)], COLUMNS)
    for rows, anchors in ((table.limit(0), F.lit(True)), (table, F.lit(False)), (table, F.lit(True)), (table, F.lit(None).cast("boolean"))):
        assert mine_hard_negatives(rows, anchors).collect() == []
