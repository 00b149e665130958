"""Hard negatives against a comparison of all pairs, on vectors drawn for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm.negatives import mine_negatives


def plain(rows):
    fine = {}
    for vec_id, vector, label, _ in rows:
        if None in (vec_id, vector, label) or not vector or None in vector or not np.isfinite(vector).all() or max(vector) > 1e6:
            continue
        new = (label, [math.floor(256 * x) for x in vector])
        fine[vec_id] = min(new, fine.get(vec_id, new))
    out = []
    for anchor in [i for i in fine if i % 10 == 0]:
        label, vector = fine[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, (other, v) in fine.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            fit = [s for s in scored if not s[2] and -80 * score <= -100 * s[0] <= -100 * score][:5]
            out += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [1 << 15, 400])
def test_negatives_match_all_pairs(spark, shard_rows):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 8))
    vectors = centres[rng.integers(0, 12, 1500)] + rng.standard_normal((1500, 8)) * 0.4
    vectors[300:400] = vectors[300]  # ties
    rows = [(i, np.float32(v).tolist(), int(rng.integers(0, 3)), "x") for i, v in enumerate(vectors)]
    nan = float("nan")
    rows += [(2000 + 10 * i, v, 1, "x") for i, v in enumerate([None, [], [nan] * 8, [None] * 8, [0.0] * 8, [1e30] * 8])]
    rows += [rows[10], (20, rows[30][1], 0, "x"), (None, rows[0][1], 1, "x"), (2100, rows[0][1], None, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, rank string")
    found = mine_negatives(frame, F.col("vec_id") % 10 == 0, shard_rows=shard_rows).collect()
    assert sorted(map(tuple, found)) == plain(rows)
    assert mine_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
