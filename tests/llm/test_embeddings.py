"""Near duplicates among embeddings against all pairs, on vectors drawn for the tests."""

import numpy as np
import pytest

from staylens.llm.embeddings import Shard, duplicate_embeddings, unit_rows


def vectors(n, dims=24, seed=1):
    """Random vectors, some in groups of near copies, exact copies or chains."""
    rng = np.random.default_rng(seed)
    out = rng.standard_normal((n, dims))
    out[n // 4 : n // 2] = out[0] + rng.standard_normal((n // 2 - n // 4, dims)) * 0.15
    out[n // 2 : n // 2 + n // 8] = out[1]
    for i in range(n // 2 + n // 8, n // 2 + n // 4):
        out[i] = out[i - 1] + rng.standard_normal(dims) * 0.3 * np.abs(out[i - 1]).mean()
    return rng.permutation(out)


def plain(rows):
    """Links and smallest reachable id of each row, by comparing all pairs."""
    links = {i: [] for i in range(len(rows))}
    usable = lambda r: r[0] is not None and r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])
    for i, a in enumerate(rows):
        for j in range(i):
            b = rows[j]
            if usable(a) and usable(b) and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], float), np.array(b[1], float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                    links[i].append(j)
                    links[j].append(i)
    group, changed = {r[0]: r[0] for r in rows}, True
    while changed:
        changed = False
        for i, near in links.items():
            for j in near:
                low = min(group[rows[i][0]], group[rows[j][0]])
                changed |= group[rows[i][0]] != low
                group[rows[i][0]] = low
    return [(r[0], len(links[i]), group[r[0]]) for i, r in enumerate(rows)]


@pytest.mark.parametrize("shard_rows", [1 << 16, 40])
def test_links_match_all_pairs(spark, shard_rows):
    rows = [(i * 3 % 301, v.tolist(), [1, 1, 1, 2, None][i % 5], "x") for i, v in enumerate(vectors(300))]
    nan, inf = float("nan"), float("inf")
    rows += [(900 + i, v, 1, "x") for i, v in enumerate([None, [], [0.0] * 24, [nan] * 24, [inf, *[1.0] * 23], [None, *[1.0] * 23], [1.0, 2.0], [1.0, 2.0]])]
    rows += [rows[0], (None, rows[0][1], 1, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, row string")
    found = duplicate_embeddings(frame, shard_rows=shard_rows).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found), key=key) == sorted(plain(rows), key=key)


def test_empty_table(spark):
    assert duplicate_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_a_large_graph_finds_nearly_all_links():
    units = unit_rows(vectors(6000, 48))
    shard = Shard(units)
    found = np.concatenate([shard.links_of(units[i : i + 500])[0] for i in range(0, 6000, 500)])
    want = (units @ units.T >= 0.93).sum(axis=1)
    assert (found <= want).all() and found.sum() > 0.995 * want.sum() and (found == want).mean() > 0.99
    assert shard.nodes < 5000  # copies take no nodes of their own
