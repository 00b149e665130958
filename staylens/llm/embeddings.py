"""Near duplicates among embeddings, found through navigable small-world graphs.

The vectors of a label are dealt to shards of bounded size, each shard builds a
graph with several layers, and every vector of the label is looked up in every
shard.  Vectors very close to a graph's node become its members, so a large group
of near copies takes one node and is counted whole wherever angles allow it.  All
other links are checked by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.graph import connected_components
from staylens.session import checkpoint_root

MIN_COSINE = 0.93
# Vectors that share one graph.
SHARD_ROWS = 1 << 16
# Links per node, places kept while building, and how much thinner each layer is than the one below.
LINKS, BUILD_WIDTH, THINNING = 16, 32, 16
# Vectors taken through a graph at once.
BLOCK = 512
# Queries planted to audit a graph, the share that must be found, and the widths tried.
# Walks wider than the last take longer than comparing with every node.
AUDITS, RECALL, WIDTHS = 1024, 0.999, (32, 64, 128)
# Single precision guides the search; angles this close to a limit are checked in double precision.
SLACK = 1e-3


def walk(vectors: np.ndarray, links: np.ndarray, asked: np.ndarray, entry: np.ndarray, width: int):
    """The ``width`` nodes most like each row of ``asked`` on paths from ``entry``, best first.

    Returns nodes (-1: none) and their cosines.
    """
    n = len(asked)
    node, like = np.full((n, width), -1), np.full((n, width), -np.inf, np.float32)
    node[:, 0], like[:, 0] = entry, np.einsum("ij,ij->i", vectors[entry], asked)
    waiting = node >= 0
    seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for no link
    seen[:, -1] = True
    seen[np.arange(n), entry] = True
    live = np.arange(n)
    while len(live):
        best = np.where(waiting[live], like[live], -np.inf).argmax(axis=1)
        more = waiting[live, best]
        live, best = live[more], best[more]
        waiting[live, best] = False
        near = links[node[live, best]]
        fresh = ~seen[live[:, None], near]
        seen[live[:, None], near] = True
        found = np.matmul(vectors[near], asked[live, :, None])[..., 0]
        found[~fresh] = -np.inf
        all_like = np.concatenate([like[live], found], axis=1)
        keep = np.argpartition(-all_like, width - 1, axis=1)[:, :width]
        take = lambda kept, new: np.take_along_axis(np.concatenate([kept[live], new], axis=1), keep, 1)
        node[live], waiting[live] = take(node, near), take(waiting, fresh)
        like[live] = np.take_along_axis(all_like, keep, 1)
        node[live[:, None], np.arange(width)] = np.where(like[live] > -np.inf, node[live], -1)
    order = np.argsort(-like, axis=1)
    return np.take_along_axis(node, order, 1), np.take_along_axis(like, order, 1)


def spread(vectors: np.ndarray, node: np.ndarray, like: np.ndarray) -> np.ndarray:
    """``LINKS`` of each row's candidates: first those nearer to the row than to one taken before, then the rest."""
    order = np.argsort(-like, axis=1)[:, : 2 * LINKS]
    node, like = np.take_along_axis(node, order, 1), np.take_along_axis(like, order, 1)
    among = np.matmul(vectors[node], vectors[node].transpose(0, 2, 1))
    taken = np.zeros(node.shape, bool)
    for i in range(node.shape[1]):
        taken[:, i] = ~((among[:, i] > like[:, i, None]) & taken).any(axis=1)
    first = np.argsort(np.where(like > -np.inf, ~taken, 2), axis=1, kind="stable")[:, :LINKS]
    out = np.full((len(node), LINKS), -1)
    out[:, : first.shape[1]] = np.where(np.take_along_axis(like, first, 1) > -np.inf, np.take_along_axis(node, first, 1), -1)
    return out


def united(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that links ``a``, ``b`` reach from each of ``n``."""
    label = np.arange(n)
    while (label[a] != label[b]).any():
        np.minimum.at(label, np.maximum(label[a], label[b]), np.minimum(label[a], label[b]))
        while (label[label] != label).any():
            label = label[label]
    return label


class Shard:
    """A layered graph over unit vectors (rows of ``units``), and what hangs on its nodes."""

    def __init__(self, units: np.ndarray, min_cosine: float = MIN_COSINE):
        self.units, self.limit, self.min_cosine = units, np.arccos(min_cosine), min_cosine
        n = len(units)
        self.vectors = np.zeros((n, units.shape[1]), np.float32)  # of nodes, in the order of joining
        self.leader, self.owner, self.nodes = np.zeros(n, np.int64), np.zeros(n, np.int64), 0
        self.layers: list[np.ndarray] = []  # from the thinnest to the one of all nodes
        order = np.random.default_rng(n).permutation(n)
        sizes = [n]
        while sizes[0] > BLOCK:
            sizes.insert(0, sizes[0] // THINNING)
        done = 0
        for size in sizes:
            self._add_layer(order[done:size])
            done = size
        self.members = np.argsort(self.owner, kind="stable")
        self.first = np.searchsorted(self.owner[self.members], np.arange(self.nodes + 1))
        angle = np.arccos(np.clip(np.einsum("ij,ij->i", units, units[self.leader[self.owner]]), -1, 1))
        self.radius = np.zeros(self.nodes)
        np.maximum.at(self.radius, self.owner, angle)
        # the least cosine with a node behind which there may be a link
        self.least = np.cos(np.minimum(np.pi, self.limit + self.radius + SLACK)).astype(np.float32)
        self.root = np.arange(self.nodes)
        self.width = self._audited_width()

    def _enter(self, asked: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        entry = np.zeros(len(asked), np.int64)
        for links in layers:
            entry = walk(self.vectors, links, asked, entry, 4)[0][:, 0]
        return entry

    def _add_layer(self, rows: np.ndarray) -> None:
        """Link the nodes of the layer above anew, then add ``rows``: as nodes or as members of one."""
        links = np.full((self.nodes + len(rows), LINKS), -1)
        known, linked, at = self.nodes, 0, 0
        while linked < known or at < len(rows):
            step = min(BLOCK, max(LINKS, linked))  # few at first, so that early nodes link far
            if linked < known:
                block = self.vectors[linked : min(known, linked + step)]
            else:
                part = rows[at : at + step]
                at += len(part)
                block = self.units[part].astype(np.float32)
            near, like = np.full((len(block), 1), -1), np.full((len(block), 1), -np.inf, np.float32)
            if linked:
                entry = self._enter(block, self.layers) if linked >= known else np.zeros(len(block), np.int64)
                near, like = walk(self.vectors, links[:linked], block, entry, BUILD_WIDTH)
            if linked >= known:
                new = self._leaders(part, block, near, like)
                block, near, like = block[new], near[new], like[new]
            self._link(links, linked, block, near, like)
            linked += len(block)
        self.layers.append(links[:linked])

    def _leaders(self, part: np.ndarray, block: np.ndarray, near: np.ndarray, like: np.ndarray) -> np.ndarray:
        """Make rows members of a node within half the limit, and new nodes of the others; returns these."""
        close = np.cos(self.limit / 2) + 1e-6
        self.owner[part] = np.where(like[:, 0] >= close, near[:, 0], -1)
        free = np.flatnonzero(like[:, 0] < close)
        alike = block[free] @ block[free].T >= close
        new = []
        waiting = np.ones(len(free), bool)
        for i in range(len(free)):
            if waiting[i]:
                joined = alike[i] & waiting
                joined[i] = True
                waiting &= ~joined
                self.owner[part[free[joined]]] = self.nodes
                self.leader[self.nodes], self.vectors[self.nodes] = part[free[i]], block[free[i]]
                self.nodes += 1
                new.append(free[i])
        return np.array(new, np.int64)

    def _link(self, links: np.ndarray, start: int, block: np.ndarray, near: np.ndarray, like: np.ndarray) -> None:
        """Link new nodes, numbered from ``start``, with those found and with each other, both ways."""
        if not len(block):
            return
        among = block @ block.T
        np.fill_diagonal(among, -np.inf)
        names = np.broadcast_to(np.arange(start, start + len(block)), among.shape)
        links[start : start + len(block)] = spread(
            self.vectors, np.concatenate([near, names], axis=1), np.concatenate([like, among], axis=1)
        )
        source, slot = np.nonzero(links[start : start + len(block)] >= 0)
        target = links[start + source, slot]
        source += start
        strength = np.einsum("ij,ij->i", self.vectors[target], self.vectors[source])
        order = np.lexsort((-strength, target))
        source, target = source[order], target[order]
        changed, begin = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(begin, np.diff(np.r_[begin, len(target)]))
        offered = np.full((len(changed), LINKS), -1)
        kept = rank < LINKS
        offered[np.searchsorted(changed, target[kept]), rank[kept]] = source[kept]
        # a node may be offered what it links to already
        offered[(offered[:, :, None] == links[changed][:, None, :]).any(axis=2)] = -1
        both = np.concatenate([links[changed], offered], axis=1)
        likes = np.matmul(self.vectors[both], self.vectors[changed][:, :, None])[..., 0]
        likes[both < 0] = -np.inf
        links[changed] = spread(self.vectors, both, likes)

    def _audited_width(self) -> int | None:
        """The width that finds nodes again from places as far off as a link may reach.

        None stands for comparing with every node, if no width passes.
        """
        rng = np.random.default_rng(self.nodes)
        node = rng.permutation(self.nodes)[:AUDITS]
        away = rng.standard_normal((len(node), self.vectors.shape[1]))
        away -= np.einsum("ij,ij->i", away, self.vectors[node])[:, None] * self.vectors[node]
        away /= np.maximum(np.linalg.norm(away, axis=1), 1e-30)[:, None]
        angle = (self.limit + self.radius[node])[:, None]
        planted = (np.cos(angle) * self.vectors[node] + np.sin(angle) * away).astype(np.float32)
        for width in WIDTHS:
            if width < self.nodes and (self._nearest(planted, width)[0] == node[:, None]).any(axis=1).mean() >= RECALL:
                return width
        return None

    def _nearest(self, asked: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        parts = [asked[i : i + BLOCK] for i in range(0, len(asked), BLOCK)]
        found = [walk(self.vectors, self.layers[-1], p, self._enter(p, self.layers[:-1]), width) for p in parts]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def links_of(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row: how many of the shard's vectors it links with, and a node it links to (-1: none)."""
        count, joined = np.zeros(len(units), np.int64), np.full(len(units), -1)
        asked, left = units.astype(np.float32), np.arange(len(units))
        for width in [w for w in WIDTHS if self.width and self.width <= w < self.nodes]:
            node, like = self._nearest(asked[left], width)
            hit = (like >= self.least[node]) & (node >= 0)
            # a row with many hits looks again, further around them
            many = 4 * hit.sum(axis=1) > width
            which, place = np.nonzero(hit & ~many[:, None])
            self._settle(units, left[which], node[which, place], like[which, place], count, joined)
            left = left[many]
            if not len(left):
                break
        for start in range(0, len(left), BLOCK // 4):
            part = left[start : start + BLOCK // 4]
            like = asked[part] @ self.vectors[: self.nodes].T
            which, node = np.nonzero(like >= self.least)
            self._settle(units, part[which], node, like[which, node], count, joined)
        return count, joined

    def _settle(self, units, row, node, like, count, joined) -> None:
        """Count the links behind the hits: a node's members at once where angles prove it, else one by one."""
        angle = np.arccos(np.clip(like, -1, 1))
        size = np.diff(self.first)[node]
        linked = np.where((size > 1) & (angle + self.radius[node] <= self.limit - SLACK), size, 0)
        unsure = np.flatnonzero(linked == 0)
        total = np.cumsum(size[unsure])
        for part in np.split(unsure, np.searchsorted(total, np.arange(1 << 16, size[unsure].sum(), 1 << 16))):
            pair = np.repeat(part, size[part])
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
            member = self.members[self.first[node[pair]] + nth]
            cosine = np.einsum("ij,ij->i", units[row[pair]], self.units[member])
            np.add.at(linked, pair[cosine >= self.min_cosine], 1)
        row, node, linked = row[linked > 0], node[linked > 0], linked[linked > 0]
        np.add.at(count, row, linked)
        joined[row] = node
        self.root = united(self.nodes, self.root[node], self.root[joined[row]])[self.root]


def same_keys(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slices of sorted batches within which the named columns are equal, with their values."""
    for batch in batches:
        columns = [batch.column(name) for name in names]
        change = np.zeros(batch.num_rows, bool)
        for column in columns if batch.num_rows else []:
            change[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        cuts = [0, *np.flatnonzero(change), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield tuple(column[start].as_py() for column in columns), batch.slice(start, end - start)


def matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column of equally long arrays without nulls as rows of a matrix of doubles."""
    return pc.list_flatten(batch.column(name)).to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)


def unit_rows(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max(axis=1)[:, None]  # keeps squares in range
    return values / np.linalg.norm(values, axis=1)[:, None]


def usable(vector: str) -> F.Column:
    """Whether a vector has components, and all of them are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def duplicate_embeddings(rows: DataFrame, min_cosine: float = MIN_COSINE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Every row's number of near duplicates and the group it is in.

    ``rows`` has ``vec_id`` (a whole number), ``embedding`` and ``label``.  Two
    rows link if their labels are equal and not null and the cosine of their
    vectors is ``min_cosine`` or more.  Returns ``vec_id``, ``n_links`` and
    ``component_id``, the smallest ``vec_id`` that links reach.  Vectors that are
    null, empty, zero, or hold null or non-finite components link with nothing,
    nor do vectors of different lengths.  Rows that share an id are counted each
    for itself and share a component; rows without an id link with nothing.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    ready = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable("embedding")
    ready &= F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    chosen = rows.select("vec_id", "label", "embedding", F.coalesce(ready, F.lit(False)).alias("ready"))
    vectors = chosen.where("ready").select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding",
        F.size("embedding").alias("dims"), F.monotonically_increasing_id().alias("row"),
    )
    # a row for each label, of which only counts are read
    labels = vectors.groupBy("label", "dims").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards")).checkpoint()
    shards = labels.agg(F.sum("shards")).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), min(shards, 1 << 15))
    dealt = (
        vectors.join(labels, ["label", "dims"])
        .withColumn("home", F.pmod(F.xxhash64("vec_id", "row"), F.col("shards")).cast("int"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .select("label", "dims", "shard", (F.col("home") != F.col("shard")).alias("guest"), "vec_id", "row", "embedding")
        .repartition(partitions, "label", "dims", "shard")
        .sortWithinPartitions("label", "dims", "shard", "guest")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(shard: Shard, names: np.ndarray, piece: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for start in range(0, piece.num_rows, BLOCK):
                part = piece.slice(start, BLOCK)
                count, joined = shard.links_of(unit_rows(matrix(part, "embedding")))
                yield pa.RecordBatch.from_pydict({
                    "row": part.column("row"), "vec_id": part.column("vec_id"), "found": count,
                    "other": pa.array(names[joined], mask=joined < 0),
                })

        # a shard's own vectors come first, then the label's others
        for _, pieces in groupby(same_keys(batches, "label", "dims", "shard", "guest"), lambda item: item[0][:3]):
            own, shard = [], None
            for (*_, guest), piece in pieces:
                if not guest:
                    own.append(piece)
                    continue
                if shard is None:
                    shard, names = _build(own, min_cosine)
                yield from answer(shard, names, piece)
            if shard is None:
                shard, names = _build(own, min_cosine)
            for piece in own:
                yield from answer(shard, names, piece)
            merged = np.flatnonzero(shard.root != np.arange(shard.nodes))
            yield pa.RecordBatch.from_pydict({
                "row": pa.nulls(len(merged), pa.int64()), "vec_id": names[merged],
                "found": np.zeros(len(merged), np.int64), "other": names[shard.root[merged]],
            })

    found = dealt.mapInArrow(search, "row long, vec_id long, found long, other long").checkpoint()
    links = found.where("vec_id != other").select(F.col("vec_id").alias("src"), F.col("other").alias("dst")).distinct()
    linked = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    components = connected_components(linked, links).withColumnRenamed("id", "vec_id")
    # every vector finds itself once
    counts = found.where("row IS NOT NULL").groupBy("row").agg(
        F.first("vec_id").alias("vec_id"), (F.sum("found") - 1).alias("n_links")
    ).select("vec_id", "n_links")
    alone = chosen.where("NOT ready").select(F.col("vec_id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links"))
    return counts.unionByName(alone).join(components, "vec_id", "left").select(
        "vec_id", "n_links", F.coalesce("component", "vec_id").alias("component_id")
    )


def _build(own: list[pa.RecordBatch], min_cosine: float) -> tuple[Shard, np.ndarray]:
    """The graph of a shard's own vectors, and the ids of its nodes."""
    shard = Shard(unit_rows(np.concatenate([matrix(piece, "embedding") for piece in own])), min_cosine)
    ids = np.concatenate([piece.column("vec_id").to_numpy() for piece in own])
    return shard, ids[shard.leader[: shard.nodes]]
