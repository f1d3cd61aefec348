"""Hard negatives against a plain search over all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tillpoint.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute(rows, is_anchor):
    good = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label, _ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for i, v, label in good:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in good)
        for s, j, _ in [x for x in scored if x[2] == label and x[1] != i][:5]:
            near = [(t, k) for t, k, other in scored if other != label and 50 * -s <= 100 * -t <= 95 * -s]
            out += [(i, j, rank, k, -s, -t) for rank, (t, k) in enumerate(near[:3], 1)]
    return sorted(out)


def invented(rng, n):
    f32 = lambda x: float(np.float32(x))
    rows = [(i, [f32(rng.gauss(0.1, 0.2)) for _ in range(9)], rng.randrange(3), "x") for i in range(n)]
    rows += [(n + i, rows[0][1], i % 3, None) for i in range(40)]  # many ties
    nan, inf = float("nan"), float("inf")
    odd = [(None, [1.0], 1), (900, None, 1), (901, [1.0], None), (902, [nan], 1), (903, [-inf], 1), (904, [None, 1.0], 1), (905, [], 1), (910, [0.5], 2)]
    return rows + [(*r, None) for r in odd]


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    rows = invented(rng, 230)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = brute(rows, lambda i: i % 10 == 0)
    assert len(want) > 100
    for per_block in (hn.ANCHORS_PER_BLOCK, 9):
        got = hn.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, anchors_per_block=per_block)
        assert sorted(map(tuple, got.collect())) == want


def test_no_rows_and_no_anchors(spark):
    frame = spark.createDataFrame([(1, [1.0], 1, None), (1, [1.0], 1, None), (2, [0.5], 2, None)], SCHEMA)
    assert hn.mine_hard_negatives(frame, F.lit(False)).count() == 0
    assert hn.mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert hn.mine_hard_negatives(frame, F.lit(True)).count() == 0  # no other row shares a label


def test_product_of_uneven_matrices():
    rng = np.random.default_rng(2)
    for shape in ((1, 1, 1), (17, 33, 18), (70, 64, 101), (0, 5, 7)):
        a, b = rng.integers(-(2**20), 2**20, shape[:2]), rng.integers(-(2**20), 2**20, shape[1:])
        assert (hn.strassen(a, b) == a @ b).all()
