"""Toxicity scores from a small recurrent network trained in numpy.

A document is read as overlapping windows of words.  Each word enters the
network as a word vector beside the largest entries of its character n-grams'
vectors, so spellings that were never seen still carry a signal.  Two gated recurrent
layers read a window in opposite directions, attention pools their states, and
the pooled state gives the window's log odds.  A document is as toxic as its
worst window, which is also how the network learns from whole-document labels:
each pass trains on the window that the network finds worst so far.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.text import hashed_sample, slices, texts
from staylens.session import checkpoint_root

WINDOW, STRIDE = 24, 16
HIDDEN, WIDTH, BUCKETS = 8, 6, 1 << 15
# Labelled documents of either class that a model is fitted on, and the length
# up to which they are preferred: short texts say more about which words matter.
FIT_ROWS, FIT_CHARS = 2_000, 4_000
# Longer texts that a class with too few short ones gets at least, if need be in part.
LONG_ROWS = 50
PASSES = 6

# Letters of any script and digits are kept, A-Z in lower case; the rest parts words.
LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Reading:
    """Texts as numbered words: each distinct word once, and the ids in order."""

    words: list[bytes]
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: list[bytes]) -> Reading:
        index: defaultdict[bytes, int] = defaultdict(count().__next__)
        parts = []
        for row in rows:
            words = row.translate(LETTERS).split()
            parts.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        return cls(list(index), np.concatenate([*parts, np.zeros(0, np.int32)]), offsets)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word ids of all windows (WINDOW x windows, -1 past the end) and each one's row.

        Every row has one window at least, an empty one if it has no words.
        """
        size = np.diff(self.offsets)
        n = 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE))
        row = np.repeat(np.arange(len(size)), n)
        number = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        place = self.offsets[row] + number * STRIDE + np.arange(WINDOW)[:, None]
        inside = place < self.offsets[row + 1]
        ids = np.append(self.ids, -1)
        return np.where(inside, ids[np.minimum(place, len(self.ids))], -1), row


# Distinct words whose grams are worked out at once.
WORDS_AT_ONCE = 1 << 14


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of each word, and of its 3- to 5-byte grams with their offsets."""
    parts = [_grams(words[at : at + WORDS_AT_ONCE]) for at in range(0, len(words), WORDS_AT_ONCE)] or [_grams([])]
    spelled, codes, sizes = map(np.concatenate, zip(*parts))
    return spelled, codes, np.append(0, np.cumsum(sizes))


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``grams``, with the number of each word's grams."""
    flat = np.frombuffer(b"".join(b"<" + w + b">" for w in words) + bytes(8), np.uint8).astype(np.uint64)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(size)
    word = np.repeat(np.arange(len(words)), size)
    place = np.arange(len(word))
    left = ends[word] - place
    codes, owners = [], []
    code = flat[: len(word)].copy()
    for n in range(2, 6):
        code = code * np.uint64(257) + flat[n - 1 : n - 1 + len(word)]
        if n > 2:
            whole = left >= n
            codes.append(code[whole] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49))
            owners.append(word[whole])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    offsets = np.searchsorted(owner[order], np.arange(len(words) + 1))
    spelled = np.zeros(len(words), np.uint64)
    power = np.cumprod(np.full(int(size.max(initial=1)), 0x100000001B3, np.uint64))
    if len(words):
        spelled = np.add.reduceat(flat[: len(word)] * power[place - (ends - size)[word]], ends - size)
    return (
        (spelled * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int32),
        np.concatenate(codes)[order].astype(np.int32),
        np.diff(offsets),
    )


@dataclass
class Network:
    """The weights.  ``gates`` and ``recur`` hold both directions, forward first."""

    word: np.ndarray
    gram: np.ndarray
    gates: np.ndarray
    bias: np.ndarray
    recur: np.ndarray
    attend: np.ndarray
    out: np.ndarray
    shift: np.ndarray

    @classmethod
    def start(cls, seed: int = 0) -> Network:
        r = np.random.default_rng(seed)
        draw = lambda *shape, scale: (r.standard_normal(shape) * scale).astype(np.float32)
        return cls(
            draw(BUCKETS, WIDTH, scale=0.05), draw(BUCKETS, WIDTH, scale=0.05),
            draw(2, 2 * WIDTH, 3 * HIDDEN, scale=0.3), np.zeros((2, 3 * HIDDEN), np.float32),
            draw(2, HIDDEN, 3 * HIDDEN, scale=0.3), draw(2 * HIDDEN, scale=0.3),
            draw(2 * HIDDEN, scale=0.3), np.zeros(1, np.float32),
        )

    def inputs(self, hashed: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """Word vector and pooled character vector of each distinct word."""
        word, gram, offsets = hashed
        if not len(word):
            return np.zeros((0, 2 * WIDTH), np.float32)
        pooled = [
            np.maximum.reduceat(self.gram[gram[part[0] : part[-1]]], part[:-1] - part[0])
            for part in (offsets[at : at + WORDS_AT_ONCE + 1] for at in range(0, len(word), WORDS_AT_ONCE))
        ]
        return np.hstack([self.word[word], np.concatenate(pooled)])

    def read(self, x: np.ndarray, inside: np.ndarray, keep: bool = False):
        """States of one direction pair over projected inputs (2, time, windows, gates)."""
        time, n = inside.shape
        states = np.zeros((2, time, n, HIDDEN), np.float32)
        saved = []
        for way in (0, 1):
            h = np.zeros((n, HIDDEN), np.float32)
            for t in range(time) if way == 0 else range(time - 1, -1, -1):
                back = h @ self.recur[way]
                g = x[way][t]
                zr = 1 / (1 + np.exp(-(g[:, : 2 * HIDDEN] + back[:, : 2 * HIDDEN])))
                z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
                new = np.tanh(g[:, 2 * HIDDEN :] + r * back[:, 2 * HIDDEN :])
                after = np.where(inside[t][:, None], new + z * (h - new), h)
                if keep:
                    saved.append((way, t, h, z, r, new, back[:, 2 * HIDDEN :]))
                h = states[way, t] = after
        return np.concatenate([states[0], states[1]], axis=2), saved

    def pool(self, states: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = np.where(inside, states @ self.attend, -1e9)
        weight = np.exp(weight - weight.max(axis=0)) * inside
        weight = weight / np.maximum(weight.sum(axis=0), 1e-9)
        return (weight[:, :, None] * states).sum(axis=0), weight

    def log_odds(self, reading: Reading, at_once: int = 4096) -> np.ndarray:
        """Each row's worst window (its log odds, and which of all windows it is)."""
        ids, row = reading.windows()
        x = self.inputs(grams(reading.words))
        gates = [np.vstack([x @ self.gates[k] + self.bias[k], np.zeros((1, 3 * HIDDEN), np.float32)]) for k in (0, 1)]
        odds = np.empty(len(row), np.float32)
        for at in range(0, len(row), at_once):
            some = ids[:, at : at + at_once]
            inside = some >= 0
            states, _ = self.read([g[some] for g in gates], inside)
            odds[at : at + at_once] = self.pool(states, inside)[0] @ self.out + self.shift
        return odds

    def gradient(self, x: np.ndarray, inside: np.ndarray, y: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean log loss by weight, and by input (time, windows, features)."""
        states, saved = self.read([x @ self.gates[k] + self.bias[k] for k in (0, 1)], inside, keep=True)
        pooled, weight = self.pool(states, inside)
        error = ((_sigmoid(pooled @ self.out + self.shift) - y) / len(y)).astype(np.float32)
        down = error[:, None] * self.out
        inner = (states * down).sum(axis=2)
        slope = weight * (inner - (weight * inner).sum(axis=0))
        by_state = weight[:, :, None] * down + slope[:, :, None] * self.attend
        out = {
            "out": pooled.T @ error, "shift": error.sum(keepdims=True),
            "attend": np.einsum("tn,tnh->h", slope, states),
            "gates": np.zeros_like(self.gates), "bias": np.zeros_like(self.bias), "recur": np.zeros_like(self.recur),
        }
        by_input = np.zeros_like(x)
        carried = np.zeros((2, len(y), HIDDEN), np.float32)
        for way, t, h, z, r, new, back in reversed(saved):
            full = carried[way] + by_state[t][:, way * HIDDEN : (way + 1) * HIDDEN]
            d = np.where(inside[t][:, None], full, 0)
            dn = d * (1 - z) * (1 - new * new)
            dz = d * (h - new) * z * (1 - z)
            dr = dn * back * r * (1 - r)
            by_gate = np.hstack([dz, dr, dn])
            by_recur = np.hstack([dz, dr, dn * r])
            carried[way] = np.where(inside[t][:, None], d * z + by_recur @ self.recur[way].T, full)
            out["recur"][way] += h.T @ by_recur
            out["gates"][way] += x[t].T @ by_gate
            out["bias"][way] += by_gate.sum(axis=0)
            by_input[t] += by_gate @ self.gates[way].T
        return out, by_input


def _prime(net: Network, reading: Reading, hashed, y: np.ndarray) -> None:
    """Set the vectors' first entries to how much more often toxic texts hold a word or gram."""
    word, gram, offsets = hashed
    row = np.repeat(np.arange(len(y)), np.diff(reading.offsets))
    pair = np.unique(row * np.int64(len(word)) + reading.ids)
    rows, ids = pair // len(word), pair % len(word)
    share = max(y.mean(), 1e-6)
    for table, bucket, owner in (
        (net.word, word[ids], rows),
        (net.gram, _subset(hashed, ids)[1], np.repeat(rows.astype(np.int32), np.diff(offsets)[ids])),
    ):
        once = np.unique(owner * np.int64(BUCKETS) + bucket)
        seen = np.bincount(once % BUCKETS, minlength=BUCKETS)
        toxic = np.bincount(once % BUCKETS, weights=y[once // BUCKETS], minlength=BUCKETS)
        table[:, 0] = np.log((toxic + 2 * share) / (seen - toxic + 2 * (1 - share)) * (1 - share) / share) / 2


def train(rows: list[bytes], y: np.ndarray, passes: int = PASSES, seed: int = 0) -> Network:
    """Fit the network on whole texts with 0/1 labels."""
    net, random = Network.start(seed), np.random.default_rng(seed)
    reading = Reading.of(rows)
    hashed = grams(reading.words)
    _prime(net, reading, hashed, y)
    ids, row = reading.windows()
    weights = vars(net)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    # before the first pass the primed entries alone say which window is worst
    prior = np.append(net.inputs(hashed)[:, [0, WIDTH]].sum(axis=1), -9)
    odds, step = prior[ids].max(axis=0), 0
    for turn in range(passes):
        order = np.lexsort([-odds, row])
        worst = order[np.r_[True, np.diff(row[order]) > 0]]
        clean = np.flatnonzero(y[row] == 0)
        chosen = np.concatenate([worst, random.choice(clean, min(len(clean), len(worst) // 2), replace=False)])
        random.shuffle(chosen)
        for at in range(0, len(chosen), 128):
            some = chosen[at : at + 128]
            inside = ids[:, some] >= 0
            used, place = np.unique(ids[:, some], return_inverse=True)
            place = place.reshape(inside.shape)
            pad = int(used[0] < 0)
            used = used[pad:]
            part = _subset(hashed, used)
            x = np.vstack([np.zeros((pad, 2 * WIDTH), np.float32), net.inputs(part)])[place]
            slopes, by_input = net.gradient(x, inside, y[row[some]])
            by_word = np.zeros((len(used) + pad, 2 * WIDTH), np.float32)
            np.add.at(by_word, place, by_input)
            by_word = by_word[pad:]
            slopes["word"], slopes["gram"] = np.zeros_like(net.word), np.zeros_like(net.gram)
            np.add.at(slopes["word"], part[0], by_word[:, :WIDTH])
            # only the grams that gave an entry its largest value learn from it
            spread = lambda a: np.repeat(a, np.diff(part[2]), axis=0)
            largest = net.gram[part[1]] == spread(np.maximum.reduceat(net.gram[part[1]], part[2][:-1]))
            np.add.at(slopes["gram"], part[1], largest * spread(by_word[:, WIDTH:]))
            step += 1
            for name, slope in slopes.items():
                first, second = moments[name]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                rate = 0.02 * (1 - turn / (passes + 1))
                weights[name] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        if turn + 1 < passes:
            odds = net.log_odds(reading)
    return net


def _subset(hashed, used: np.ndarray):
    """The hashes of some of the words."""
    word, gram, offsets = hashed
    length = np.diff(offsets)[used]
    ends = np.cumsum(length)
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[used] - (ends - length), length)
    return word[used], gram[place], np.append(0, ends)


@dataclass(frozen=True)
class ToxicityModel:
    """A network, and the line from a document's worst log odds to its own."""

    network: Network | None
    slope: float
    intercept: float

    def score(self, rows: list[bytes]) -> np.ndarray:
        """How likely each text is toxic, between 0 and 1."""
        if self.network is None:
            return np.full(len(rows), _sigmoid(np.array(self.intercept)))
        reading = Reading.of(rows)
        worst = np.full(len(rows), -np.inf)
        np.maximum.at(worst, reading.windows()[1], self.network.log_odds(reading))
        return _sigmoid(self.slope * worst + self.intercept)


def fit(rows: list[bytes], y: np.ndarray, share: float) -> ToxicityModel:
    """Fit on texts and 0/1 labels.  ``share``: how many of all documents are toxic.

    A fifth of the texts is kept from training and sets the calibration, in
    which each class weighs as much as it does among all documents.
    """
    prior = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    if min((y == 0).sum(), (y == 1).sum()) < 5:
        return ToxicityModel(None, 0.0, prior)
    held = np.zeros(len(y), bool)
    for k in (0, 1):
        held[np.flatnonzero(y == k)[::5]] = True
    net = train([r for r, h in zip(rows, held) if not h], y[~held])
    raw = ToxicityModel(net, 1.0, 0.0).score([r for r, h in zip(rows, held) if h])
    odds, target = np.log(raw + 1e-9) - np.log(1 - raw + 1e-9), y[held]
    weight = np.where(target == 1, share / max(target.mean(), 1e-9), (1 - share) / max(1 - target.mean(), 1e-9))
    x, beta = np.column_stack([odds, np.ones(len(odds))]), np.array([1.0, 0.0])
    for _ in range(40):
        p = _sigmoid(x @ beta)
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, x.T @ (weight * (target - p)) - 0.05 * (beta - [1, 0])), -1, 1)
    return ToxicityModel(net, max(float(beta[0]), 0.05), float(beta[1]))


def _drawn(sized: DataFrame, fit_rows: int, fit_chars: int) -> DataFrame:
    """The documents of one class to fit on, and the characters that each has ``room`` for."""
    short = sized.where(F.col("size") <= fit_chars)
    missing = fit_rows - short.count()
    drawn = hashed_sample(short, "doc_id", fit_rows).withColumn("room", F.lit(fit_chars))
    if missing <= 0:
        return drawn.drop("size")
    longer = sized.where(F.col("size") > fit_chars).orderBy("size", "doc_id").limit(missing)
    held = np.cumsum([r["size"] for r in longer.select("size").collect()], dtype=np.int64)
    whole = int((held <= missing * fit_chars).sum())
    taken = max(whole, min(len(held), missing, LONG_ROWS))
    room = F.col("size") if taken == whole else F.lit(missing * fit_chars // taken)
    return drawn.unionByName(longer.orderBy("size", "doc_id").limit(taken).withColumn("room", room)).drop("size")


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, fit_chars: int = FIT_CHARS) -> ToxicityModel:
    """Fit a toxicity model on labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; other values are left out).  Of either class about
    ``fit_rows`` documents of up to ``fit_chars`` characters are drawn by their
    hashed ids.  A class with fewer is filled up with longer ones, the shortest
    first, so what reaches the driver is bounded.  With fewer than five texts of
    a class every document scores the share of toxic labels.
    """
    checkpoint_root(docs.sparkSession)
    clean = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    counts = {r["toxic"]: r["n"] for r in clean.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    sizes = docs.groupBy("doc_id").agg(F.max(F.length("text")).alias("size")).where("size is not null")
    sized = clean.join(sizes, "doc_id").checkpoint()
    drawn = [_drawn(sized.where(F.col("toxic") == k), fit_rows, fit_chars) for k in (0, 1)]
    # the broadcast side has about 2 * fit_rows rows
    found = docs.select("doc_id", "text").where("text is not null").join(
        F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id"
    )
    # of a text that is too long, a piece from anywhere
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - F.col("room"), F.lit(0)) + 1) + 1
    piece = F.col("text").substr(start.cast("int"), F.col("room").cast("int"))
    sample = found.select("doc_id", piece.alias("text"), "toxic").toPandas().sort_values(["doc_id", "text"], kind="stable")
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit([t.encode() for t in sample["text"]], sample["toxic"].to_numpy(np.float32), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row's ``doc_id`` and ``score``: how likely the text is toxic.

    All windows of the whole text are read, in one pass without a shuffle.  A
    null text is scored as an empty one; repeated rows are scored each for itself.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "score": model.score(texts(batch.column("text")))}
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
