"""Document quality by a regularised quadratic discriminant.

Every document is reduced to about twenty statistics of its characters, words
and lines, transformed so that each is roughly normal.  Good and poor documents
get one Gaussian each.  Their covariances are shrunk towards the pooled one and
towards a diagonal, which keeps them well conditioned when a statistic is
almost constant within a class.  A document's score is the difference of its
two log densities, computed with the cached Cholesky factors and calibrated to
a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.text import hashed_sample, slices, texts, utf8

# Labelled rows that a model is fitted on, about; chosen by their hashed ids.
FIT_ROWS = 20_000

# Character classes, counted as shares of a document's bytes.
CLASSES = ("lower", "upper", "digit", "blank", "newline", "stop", "symbol", "other")
STATISTICS = (
    "bytes", "words", "word_bytes", "word_spread", "distinct_words", "top_word", "lines", "line_words",
    "distinct_lines", "doubled_words", "symbol_ends", *CLASSES,
)


def _class_table() -> np.ndarray:
    table = np.full(256, CLASSES.index("other"), np.uint8)
    table[33:127] = CLASSES.index("symbol")
    for name, members in {
        "lower": b"abcdefghijklmnopqrstuvwxyz",
        "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "digit": b"0123456789",
        "blank": b" \t\r\v\f",
        "newline": b"\n",
        "stop": b".,;:?'\"()-",
    }.items():
        table[list(members)] = CLASSES.index(name)
    return table


CLASS_OF = _class_table()


def statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text of an Arrow column."""
    flat, offsets = utf8(column)
    n = len(column)
    size = np.diff(offsets)
    kind = CLASS_OF[flat]
    row = np.repeat(np.arange(n, dtype=np.int32), size)
    counts = np.bincount(row * np.int64(len(CLASSES)) + kind, minlength=n * len(CLASSES)).reshape(n, -1)
    share = np.log((counts + 0.5) / (size[:, None] - counts + 0.5))
    # symbols that end a word: the next byte is a blank, or the text ends
    apart = np.isin(kind, [CLASSES.index("blank"), CLASSES.index("newline")])
    closes = np.append(apart[1:], True)
    closes[offsets[1:][size > 0] - 1] = True
    ends = np.bincount(row[closes & (kind == CLASSES.index("symbol"))], minlength=n)
    shape = np.zeros((n, len(STATISTICS) - len(CLASSES)))
    for i, text in enumerate(texts(column)):
        words = text.split()
        seen = Counter(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
        lines = [line for line in text.split(b"\n") if line]
        shape[i] = (
            np.log1p(len(text)),
            np.log1p(len(words)),
            np.log1p(lengths.mean()),
            np.log1p(lengths.std()),
            np.log((len(seen) + 0.5) / (len(words) + 1)),
            np.log((max(seen.values(), default=0) + 0.5) / (len(words) + 1)),
            np.log1p(len(lines)),
            np.log1p(len(words) / (len(lines) + 1)),
            np.log((len(set(lines)) + 0.5) / (len(lines) + 1)),
            np.log((sum(map(eq, words, words[1:])) + 0.5) / (len(words) + 1)),
            np.log((ends[i] + 0.5) / (len(words) + 1)),
        )
    return np.hstack([shape, share])


@dataclass(frozen=True)
class QualityModel:
    """Two shrunk Gaussians over standardised statistics, and a calibration line."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    inverse_factors: np.ndarray
    log_scales: np.ndarray
    slope: float
    intercept: float

    def standardise(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -8, 8)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log density as a good document less that as a poor one."""
        z = self.standardise(x)
        density = [
            -0.5 * np.square((z - mean) @ factor.T).sum(axis=1) - log_scale
            for mean, factor, log_scale in zip(self.means, self.inverse_factors, self.log_scales)
        ]
        return density[1] - density[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.log_odds(x) + self.intercept, -30, 30)))


def _gaussians(x: np.ndarray, y: np.ndarray, pooled_share: float, diagonal_share: float) -> QualityModel:
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = np.clip((x - centre) / scale, -8, 8)
    groups = [z[y == k] for k in (0, 1)]
    scatter = [np.cov(g, rowvar=False, bias=True) if len(g) > 1 else np.zeros((z.shape[1],) * 2) for g in groups]
    pooled = sum(len(g) * s for g, s in zip(groups, scatter)) / len(z)
    factors, log_scales = [], []
    for s in scatter:
        s = (1 - pooled_share) * s + pooled_share * pooled
        s = (1 - diagonal_share) * s + diagonal_share * (np.diag(np.diag(s)) + 0.05 * np.eye(len(s)))
        lower = np.linalg.cholesky(s + 1e-6 * np.eye(len(s)))
        factors.append(np.linalg.inv(lower))
        log_scales.append(np.log(np.diag(lower)).sum())
    return QualityModel(
        centre, scale, np.array([g.mean(axis=0) for g in groups]), np.array(factors), np.array(log_scales), 1.0, 0.0
    )


def _calibrate(odds: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic line through log odds, by Newton's method."""
    spread = odds.std() + 1e-9
    x = np.column_stack([odds / spread, np.ones(len(odds))])
    beta = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, x.T @ (y - p) - 1e-3 * beta), -2, 2)
    return max(beta[0], 0.0) / spread, beta[1]


def _loss(p: np.ndarray, y: np.ndarray) -> float:
    return -float(np.mean(np.where(y == 1, np.log(p + 1e-9), np.log(1 - p + 1e-9))))


def fit(x: np.ndarray, y: np.ndarray) -> QualityModel | float:
    """Fit on statistics and 0/1 labels; without both classes, the share of good rows.

    A fifth of the rows chooses the two shrinkage shares and the calibration.
    """
    if min((y == 0).sum(), (y == 1).sum()) < 5:
        return float((y.sum() + 1) / (len(y) + 2))
    held = np.arange(len(y)) % 5 == 0
    if len(set(y[held])) < 2 or min(np.bincount(y[~held], minlength=2)) < 2:
        held = np.zeros(len(y), bool)
    check = held if held.any() else ~held
    best = None
    for shares in product((0.0, 0.1, 0.3, 0.6), (0.01, 0.1, 0.3)):
        model = _gaussians(x[~held], y[~held], *shares)
        odds = model.log_odds(x[check])
        slope, intercept = _calibrate(odds, y[check])
        loss = _loss(1 / (1 + np.exp(-np.clip(slope * odds + intercept, -30, 30))), y[check])
        if best is None or loss < best[0]:
            best = loss, QualityModel(**{**vars(model), "slope": slope, "intercept": intercept})
    return best[1]


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel | float:
    """Fit a quality model on labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1; other values are left out).  About ``fit_rows``
    labelled rows are used, so what reaches the driver is bounded.  Without
    five labels of either class the result is the plain share of good rows.
    """
    chosen = hashed_sample(
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")),
        "doc_id", fit_rows,
    )
    # the broadcast side has about fit_rows rows
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = statistics(batch.column("text"))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "quality": batch.column("quality"),
                "x": pa.array(list(x), pa.list_(pa.float64())),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    sample = rows.mapInArrow(reduce_rows, f"doc_id {kind}, quality int, x array<double>").toPandas()
    if sample.empty:
        return 0.5
    sample = sample.sort_values("doc_id", kind="stable")
    return fit(np.vstack(sample["x"].to_list()), sample["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel | float) -> DataFrame:
    """Every row with its ``score``: how likely the text is a good one.

    All columns are kept; a column ``score`` is replaced.  It takes one pass
    without a shuffle.  A null text is scored as an empty one, and repeated rows
    are scored each for itself.
    """

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        if isinstance(model, float):
            return pa.array(np.full(len(column), model))
        parts = slices([pa.RecordBatch.from_arrays([column], names=["text"])])
        return pa.array(np.concatenate([np.zeros(0), *(model.score(statistics(p.column("text"))) for p in parts)]))

    return docs.withColumn("score", score("text"))
