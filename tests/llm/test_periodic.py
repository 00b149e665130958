"""Periodic runs against a plain search, on words made up for the tests."""

import hashlib
import random

import numpy as np

from staylens.llm.periodic import find_runs, frequent_segments, scan_lags, summarise_runs


def plain_runs(words):
    """Every longest stretch with a smallest period, by comparing at each lag."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(6, 4 * period):
                runs.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted((at, length, period) for (at, length), period in runs.items())


def looped(rng):
    words = []
    for _ in range(rng.randrange(6)):
        part = [rng.choice("abcdefghijkl"[: rng.choice([2, 3, 12])]) for _ in range(rng.randrange(1, 12))]
        length = rng.randrange(1, 90) if rng.random() < 0.5 else len(part)
        words += (part * length)[:length]
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(4)
    for _ in range(300):
        texts = [looped(rng) for _ in range(3)] + [["z"]]
        words = np.array([ord(w) for t in texts for w in t])
        owner = np.repeat(np.arange(4), [len(t) for t in texts])
        found = scan_lags(words, *frequent_segments(words, owner)).tolist()
        starts = np.cumsum([0, *map(len, texts)])
        assert found == [[a + start, n, p] for start, t in zip(starts, texts) for a, n, p in plain_runs(t)]


def test_long_loops_take_time_in_proportion():
    for part in (1, 7, 5000):
        words = np.tile(np.random.default_rng(part).permutation(part), 400_000 // part)
        assert scan_lags(words, np.array([0]), np.array([len(words)])).tolist() == [[0, len(words), part]]


def test_documents_with_odd_rows(spark):
    rng = random.Random(6)
    texts = [" \t".join(looped(rng)) for _ in range(40)] + ["", None, " \n ", "é é\x0bé é é é ", "a" * 30000, " a b" * 9000]
    texts += texts[:3]
    rows = [(i if i % 9 else None, t, "kept apart") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        words = [w.decode() for w in words]
        runs = plain_runs(words) if len(words) < 5000 else [(0, len(words), 2)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        figures = (*top, 1000 * top[1] // top[2]) if top else (None,) * 4
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((doc_id, len(runs), *figures, sha("".join(f"{a},{n},{p}\n" for a, n, p in runs)), sha(left)))
    key = lambda row: (row[0] is None, row[0] or 0, row[6:])
    assert sorted(map(tuple, summarise_runs(find_runs(docs)).collect()), key=key) == sorted(want, key=key)
    assert find_runs(docs.limit(0)).count() == 0
