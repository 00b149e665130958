"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by their counts.  Each sample draws one word
with a level below its weight, using gamma variates that depend on the word and
the sample's number alone.  Two texts draw the same with a probability equal to
their generalised Jaccard similarity: the sum of the smaller weights over the
sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.text import partitions_for, slices
from staylens.session import checkpoint_root

SAMPLES = 64
# Weighted words whose draws are compared at once.
BLOCK = 1 << 10
# Text in a partition of neighbouring documents.
PARTITION_BYTES = 64 << 20
_LEAST = -(1 << 63)


def _draws(words: np.ndarray, weights: np.ndarray, samples: int) -> np.ndarray:
    """Every sample's rank and draw for weighted words, as numbers whose smallest wins.

    The upper half of a number ranks the draw, the lower half names it.
    """
    salt = np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    seed = words[:, None] + salt

    def bits(turn: int) -> np.ndarray:
        h = (seed + np.uint64(turn)) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(29)
        h *= np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(32)
        return h

    def uniform(h: np.ndarray, start: int, width: int) -> np.ndarray:
        part = (h >> np.uint64(start)).astype(np.uint32) & np.uint32((1 << width) - 1)
        return (part.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-width)

    # -log of two uniform numbers' product is a gamma variate with shape 2
    h = bits(1)
    shape = -np.log(uniform(h, 0, 21) * uniform(h, 21, 21))
    offset = uniform(h, 42, 21)
    h = bits(2)
    size = -np.log(uniform(h, 0, 24) * uniform(h, 32, 24))
    level = np.floor(np.log(weights.astype(np.float32))[:, None] / shape + offset)
    rank = np.log(size) - shape * (level - offset + 1)
    # a float's bits, turned so that they order like the numbers
    raw = rank.view(np.int32)
    ordered = (raw ^ ((raw >> 31) | np.int32(-(1 << 31)))).view(np.uint32).astype(np.uint64)
    name = (seed + level.astype(np.int64).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0xA0761D6478BD642F)
    return ordered << np.uint64(32) | name >> np.uint64(32)


def weighted_samples(rows: list[str], samples: int = SAMPLES) -> np.ndarray:
    """The draws of each text, one 16-bit number per sample; all 0 for a text without words."""
    index: defaultdict[bytes, int] = defaultdict(count().__next__)
    parts = []
    for row in rows:
        words = row.encode().lower().split()
        parts.append(np.fromiter(map(index.__getitem__, words), np.int64, len(words)))
    out = np.zeros((len(rows), samples), np.uint16)
    if not index:
        return out
    row = np.repeat(np.arange(len(rows)), [len(p) for p in parts])
    terms, weights = np.unique(row * len(index) + np.concatenate(parts), return_counts=True)
    row, word = terms // len(index), terms % len(index)
    # a word's draws depend on its weight, so each such pair is drawn once
    pairs, pair = np.unique(word << 32 | weights, return_inverse=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in index), np.uint64, len(index))
    drawn = np.concatenate([
        _draws(hashes[pairs[at : at + BLOCK] >> 32], pairs[at : at + BLOCK] & 0xFFFFFFFF, samples)
        for at in range(0, len(pairs), BLOCK)
    ])
    least = np.full((len(rows), samples), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(row), BLOCK):
        some = row[at : at + BLOCK]
        starts = np.flatnonzero(np.r_[True, some[1:] != some[:-1]])
        lows = np.minimum.reduceat(drawn[pair[at : at + BLOCK]], starts, axis=0)
        least[some[starts]] = np.minimum(least[some[starts]], lows)
    some = np.unique(row)
    out[some] = least[some].astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal draws: an estimate of the generalised Jaccard similarity."""
    return (a == b).mean(axis=1)


def fingerprint_texts(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Every row with its ``fingerprint``, the draws in hexadecimal; equal texts have equal ones.

    All columns are kept; a column ``fingerprint`` is replaced.  Null is an
    empty text, whose fingerprint is all zeros.
    """

    @F.arrow_udf("string")
    def fingerprint(column: pa.Array) -> pa.Array:
        out: list[str] = []
        for part in slices([pa.RecordBatch.from_arrays([column], names=["text"])]):
            drawn = weighted_samples([t or "" for t in part.column("text").to_pylist()], samples)
            out.extend(d.tobytes().hex() for d in drawn.astype(">u2"))
        return pa.array(out, pa.string())

    return docs.withColumn("fingerprint", fingerprint("text"))


def in_order(docs: DataFrame) -> DataFrame:
    """Documents range-partitioned and sorted by id, each partition with its successor.

    Returns ``doc_id``, ``text`` and ``successor``.  The rows marked so come last
    in a partition and repeat the first ones of the next partition (of the first,
    after the last), so every document's next one is in the same task.  Null ids
    come first; rows that share an id are ordered by their text.
    """
    checkpoint_root(docs.sparkSession)
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LEAST))
    wanted = partitions_for(docs, PARTITION_BYTES)
    # Only ids are sorted for the cuts; a cut per partition comes to the driver.
    firsts = (
        docs.select(order.alias("order")).repartitionByRange(wanted, "order")
        .groupBy(F.spark_partition_id().alias("part")).agg(F.min("order").alias("first")).collect()
    )
    cuts = np.array(sorted(r["first"] for r in firsts), np.int64)
    last = len(cuts) - 1

    @F.arrow_udf("array<int>")
    def parts(column: pa.Array) -> pa.Array:
        ids = column.to_numpy(zero_copy_only=False)
        own = np.searchsorted(cuts, ids, side="right") - 1
        return pa.array(
            [[p, (p - 1) % (last + 1)] if first else [p] for p, first in zip(own.tolist(), (cuts[own] == ids).tolist())],
            pa.list_(pa.int32()),
        )

    return (
        docs.select("doc_id", "text", order.alias("order"))
        .select("doc_id", "text", "order", F.posexplode(parts("order")).alias("successor", "part"))
        .repartitionById(max(1, len(cuts)), F.col("part"))
        .sortWithinPartitions("successor", "order", "text")
        .select("doc_id", "text", (F.col("successor") == 1).alias("successor"))
    )


def compare_with_next(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """How fingerprints react when half a text is replaced by the next document's beginning.

    The edited text has the last half (rounded down) of a text's characters
    replaced by as many from the start of the document with the next higher id,
    or all if it is shorter; the first document follows the last.  Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the fingerprint to the edited
    text's (``near_edited``) and to the next document's (``near_next``).
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, copies = [], [], []
        for batch in slices(batches):
            ids += batch.column("doc_id").to_pylist()
            rows += [t or "" for t in batch.column("text").to_pylist()]
            copies += batch.column("successor").to_pylist()
            edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(rows, rows[1:])]
            # together, since an edited text has the words of its two sources
            drawn = weighted_samples(rows + edited, samples)
            own, other = drawn[: len(rows)], drawn[len(rows) :]
            keep = [n for n in range(len(edited)) if not copies[n]]
            hexed = lambda drawn: [drawn[n].astype(">u2").tobytes().hex() for n in keep]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([ids[n] for n in keep], batch.schema.field("doc_id").type),
                "n_chars": pa.array([len(rows[n]) for n in keep], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(edited[n].encode()).hexdigest() for n in keep], pa.string()),
                "fingerprint": pa.array(hexed(own), pa.string()),
                "edited_fingerprint": pa.array(hexed(other), pa.string()),
                "near_edited": likeness(own[:-1], other)[keep],
                "near_next": likeness(own[:-1], own[1:])[keep],
            })
            ids, rows, copies = ids[-1:], rows[-1:], copies[-1:]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_order(docs).mapInArrow(
        compare,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
