"""Hard negatives for training embeddings: near misses with another label.

For an anchor vector and one of its positives (close vectors of the same label),
hard negatives score almost as high as the positive, yet have another label.
Candidates are dealt to shards of bounded size.  Each shard keeps them in a cover
tree: every node covers its candidates by a ball, in a space with one dimension
more that gives all vectors the same length, where a large inner product means a
small distance.  So a ball bounds the scores inside, and a search opens only nodes
that can hold a score it still needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.embeddings import matrix, same_keys, usable
from staylens.session import checkpoint_root

# Components are scored as whole multiples of 1 / SCALE.
SCALE = 256
POSITIVES, NEGATIVES = 5, 5
# A negative scores between this percentage of the positive's score and all of it.
LEAST_PERCENT = 80
# Candidates of one tree, the fewest that make a node of their own, balls tried in a
# node, and the ratio of radii from level to level.
SHARD_ROWS, NODE_ROWS, BALLS, SHRINK = 1 << 15, 128, 64, 0.85
# Whole numbers below this are exact as doubles.
EXACT = 2.0**53


class CoverTree:
    """Candidates (whole-numbered rows) in an order in which each node's lie together."""

    def __init__(self, values: np.ndarray):
        square = np.einsum("ij,ij->i", values, values)
        self.length = square.max()  # of all vectors, squared, with the further component
        lifted = np.concatenate([values, np.sqrt(self.length - square)[:, None]], axis=1)
        self.order = np.arange(len(values))
        centres, radii, spans, self.children = [], [], [], []

        def add(start: int, end: int, centre: int) -> int:
            rows = self.order[start:end]
            away = np.sqrt(np.maximum(0, 2 * (self.length - lifted[rows] @ lifted[centre])))
            centres.append(centre)
            radii.append(away.max())
            spans.append((start, end))
            self.children.append([])
            return len(centres) - 1

        waiting = [add(0, len(values), 0)]
        while waiting:
            node = waiting.pop()
            (start, end), reach = spans[node], radii[node] * SHRINK
            # balls around the node's own centre and then around what no ball covers yet
            rows, centre, at, apart = self.order[start:end].copy(), centres[node], start, []
            for _ in range(BALLS if reach > 0 and end - start >= 2 * NODE_ROWS else 0):
                away = 2 * (self.length - lifted[rows] @ lifted[centre])
                inside = (away <= reach * reach) | (rows == centre)
                ball, rows = rows[inside], rows[~inside]
                if len(ball) >= NODE_ROWS:
                    self.order[at : at + len(ball)] = ball
                    self.children[node].append((at, at + len(ball), centre))
                    at += len(ball)
                else:
                    apart.append(ball)
                if not len(rows):
                    break
                centre = rows[0]
            if not self.children[node]:
                continue
            # what lies apart stays together in a last node, which isn't split
            if at < end:
                self.order[at:end] = np.concatenate([*apart, rows])
            rest = [add(at, end, centres[node])] if at < end else []
            self.children[node] = [add(*child) for child in self.children[node]]
            waiting += self.children[node]
            self.children[node] += rest
        self.spans, self.radii, self.children = spans, np.array(radii), [np.array(c, np.int64) for c in self.children]
        self.centres, self.values = values[centres], values[self.order]

    def bounds(self, anchor: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that the nodes' candidates can have with ``anchor``."""
        own = anchor @ anchor
        away = np.sqrt(np.maximum(0, own + self.length - 2 * (self.centres[nodes] @ anchor)))
        score = lambda distance: (own + self.length - distance * distance) / 2
        slack = 1 + 1e-9 * (own + self.length)
        return score(away + self.radii[nodes]) - slack, score(np.maximum(0, away - self.radii[nodes])) + slack

    def best(self, anchor: np.ndarray, ids: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], n: int):
        """For each window of scores, the first ``n`` allowed candidates in it: pairs of score and place.

        Higher scores come first, then smaller ``ids``.  Nodes are opened by their greatest possible score.
        """
        found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in windows]
        need = np.array([low for low, _ in windows], float)
        high = np.array([high for _, high in windows], float)
        least, most = self.bounds(anchor, np.array([0]))
        heap = [(-most[0], least[0], 0)]
        while heap:
            most, least, node = heappop(heap)
            if -most < need.min():
                break
            if not ((-most >= need) & (least <= high)).any():
                continue
            children = self.children[node]
            if len(children):
                for low, up, child in zip(*self.bounds(anchor, children), children):
                    heappush(heap, (-up, low, int(child)))
                continue
            start, end = self.spans[node]
            score = self.values[start:end] @ anchor
            fit = np.flatnonzero(allowed[start:end] & (score >= need.min()) & (score <= high.max()))
            for i in range(len(windows)) if len(fit) else []:
                new = fit[(score[fit] >= need[i]) & (score[fit] <= high[i])]
                if len(new):
                    scores, places = np.r_[found[i][0], score[new]], np.r_[found[i][1], start + new]
                    first = np.lexsort((ids[places], -scores))[:n]
                    found[i] = scores[first], places[first]
                    if len(first) == n:
                        need[i] = scores[first[-1]]
        return found


def _search(asked: DataFrame, trees: DataFrame, shards: int, same_label: bool, n: int) -> DataFrame:
    """The first ``n`` candidates of each shard for every window of every row of ``asked``.

    ``asked`` has ``anchor_id``, ``label``, ``scaled`` and ``windows``, an array of
    ``name``, ``low`` and ``high``.  Returns ``anchor_id``, ``name``, ``found_id`` and ``score``.
    """
    rows = trees.select("shard", F.lit(False).alias("asks"), F.col("vec_id").alias("id"), "label", "scaled",
                        F.lit(None).cast("array<struct<name: long, low: double, high: double>>").alias("windows"))
    questions = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"),
                             F.col("anchor_id").alias("id"), "label", "scaled", "windows")
    partitions = max(int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(shards, 1 << 15))
    dealt = rows.unionByName(questions).repartition(partitions, "shard").sortWithinPartitions("shard", "asks")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pieces in groupby(same_keys(batches, "shard", "asks"), lambda item: item[0][0]):
            held, tree = [], None
            for (_, asks), piece in pieces:
                if not asks:
                    held.append(piece)
                    continue
                if not held:
                    break  # an empty shard
                if tree is None:
                    table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    tree = CoverTree(matrix(table, "scaled"))
                    ids, labels = (table.column(c).to_numpy()[tree.order] for c in ("id", "label"))
                out = []
                anchors = zip(piece.column("id").to_pylist(), piece.column("label").to_pylist(),
                              matrix(piece, "scaled"), piece.column("windows").to_pylist())
                for anchor, label, vector, windows in anchors:
                    allowed = (labels == label) & (ids != anchor) if same_label else labels != label
                    limits = [(w["low"], w["high"]) for w in windows]
                    for window, (scores, places) in zip(windows, tree.best(vector, ids, allowed, limits, n)):
                        out += [(anchor, window["name"], int(ids[p]), int(s)) for s, p in zip(scores, places)]
                columns = list(zip(*out)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["anchor_id", "name", "found_id", "score"]
                )

    return dealt.mapInArrow(answer, "anchor_id long, name long, found_id long, score long")


def _first(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """The first ``n`` rows of each group, ranked by score and then id; groups hold ``n`` rows per shard at most."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_negatives(
    rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``rows`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``;
    ``anchors`` says of a ``vec_id`` whether it is an anchor.  A component x counts
    as floor(SCALE * x), and a score is the inner product of such components.  An
    anchor's positives are the first others of its label.  Negatives are the first
    rows of other labels that score from ``LEAST_PERCENT`` of the positive's score
    to all of it.  Higher scores come first, then smaller ids.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows take no part if the id, label
    or vector is null, the vector is empty or holds null or non-finite components,
    or its components are so large that scores wouldn't be exact.  Of rows that
    share an id, the one with the smallest label and vector counts.  All vectors
    must have the same length.
    """
    checkpoint_root(rows.sparkSession)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    square = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)
    vectors = (
        rows.select("vec_id", "label", "embedding").where("vec_id IS NOT NULL AND label IS NOT NULL").where(usable("embedding"))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("scaled"))
        .where(square < EXACT / 4)
        .groupBy("vec_id").agg(F.min(F.struct("label", F.col("scaled").cast("array<int>").alias("scaled"))).alias("first"))
        .select("vec_id", "first.*").checkpoint()
    )
    shards = max(1, -(-vectors.count() // shard_rows))
    trees = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    asked = vectors.where(anchors).withColumnRenamed("vec_id", "anchor_id")
    window = lambda name, low, high: F.struct(
        F.col(name).alias("name"), low.cast("double").alias("low"), high.cast("double").alias("high")
    )
    anything = F.array(window("anchor_id", F.lit(-EXACT), F.lit(EXACT)))
    near = _first(_search(asked.withColumn("windows", anything), trees, shards, True, positives), positives, "anchor_id").select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    ).checkpoint()
    # scores are whole numbers, so the lower limit is rounded up
    low = F.ceil(F.col("positive_score") * LEAST_PERCENT / 100)
    windows = near.groupBy("anchor_id").agg(F.collect_list(window("positive_id", low, F.col("positive_score"))).alias("windows"))
    found = _search(asked.join(windows, "anchor_id"), trees, shards, False, negatives)
    return _first(found, negatives, "anchor_id", "name").withColumnRenamed("name", "positive_id").join(
        near, ["anchor_id", "positive_id"]
    ).select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
             F.col("score").alias("negative_score"))
