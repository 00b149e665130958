"""Near-duplicate documents by SimHash, with candidates from a ring of segments.

A 64-bit fingerprint is read as a ring of eight segments.  If two fingerprints
differ in at most d bits, then from some segment onwards every chain of l
segments differs in at most l*d/8 bits.  The first such chains must therefore
agree exactly, and the next may hold one differing segment, which gives the keys
that candidates share.  All chain budgets are then checked before the full
distance.  Only distinct fingerprints take part, and a key's group yields the
links that connect it, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.text import slices, texts
from staylens.operators.graph import connected_components
from staylens.session import checkpoint_root

SHINGLE_WORDS, MAX_DISTANCE = 3, 3
SEGMENTS, SEGMENT_BITS = 8, 8
# Pairs of fingerprints compared at once.
BLOCK_PAIRS = 1 << 20


def fingerprints(rows: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: a bit is set if it is set in over half the shingles' hashes."""
    digests, counts = [], []
    for row in rows:
        words = row.lower().split()
        text = b" ".join(words)
        ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size, initial=-1))
        starts = [end + 1 for end in ends[: max(1, len(words) - shingle_words + 1)]] if words else []
        pieces = map(text.__getitem__, map(slice, starts, ends[shingle_words:] or repeat(None)))
        digests.extend(map(xxhash.xxh64_digest, pieces, repeat(42)))
        counts.append(len(starts))
    counts = np.array(counts)
    out = np.zeros(len(rows), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
        starts = np.cumsum(counts[full]) - counts[full]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * ones > counts[full, None], axis=1).view(">u8")[:, 0]
    return out


def simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every row's ``doc_id`` and ``fingerprint`` (a signed 64-bit number) of its whole text."""

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = fingerprints(texts(batch.column("text")), shingle_words)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": found.view(np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hash_rows, f"doc_id {kind}, fingerprint long")


def chain_budgets(max_distance: int) -> list[int]:
    """How many bits a chain of 1, 2, ... segments may differ in."""
    return [n * max_distance // SEGMENTS for n in range(1, SEGMENTS + 1)]


def candidate_masks(max_distance: int) -> list[int]:
    """Bits that are equal in two turned fingerprints within all budgets, one of these masks at least.

    The exact part is the chain with a budget of 0.  Of the further segments in
    the chain with a budget of 1, at most one differs: each mask leaves one out.
    """
    budgets = chain_budgets(max_distance)
    exact, loose = budgets.count(0), sum(b <= 1 for b in budgets)
    if exact == SEGMENTS:
        return [(1 << 64) - 1]
    segment = lambda i: ((1 << SEGMENT_BITS) - 1) << (64 - SEGMENT_BITS * (i + 1))
    whole = sum(map(segment, range(loose)))
    return [whole - segment(i) for i in range(exact, loose)] or [whole]


def _within(a: np.ndarray, b: np.ndarray, budgets: list[int]) -> np.ndarray:
    """Which pairs of turned fingerprints keep to the budget of every chain."""
    differ = a[:, None] ^ b[None, :]
    ok = np.bitwise_count(differ) <= budgets[-1]
    for n, budget in enumerate(budgets[:-1], 1):
        if ok.any():
            ok &= np.bitwise_count(differ >> np.uint64(64 - SEGMENT_BITS * n)) <= budget
    return ok


def connect(values: np.ndarray, budgets: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Links (two arrays of positions) that connect all values within the budgets.

    Grows one component at a time.  A value leaves the open ones as soon as it
    is reached, so a group of close copies takes few comparisons and gives one
    link per member; memory holds a block of comparisons.
    """
    waiting = np.arange(len(values))
    sources, targets = [], []
    while len(waiting):
        front, waiting = waiting[:1], waiting[1:]
        while len(front) and len(waiting):
            step = max(1, BLOCK_PAIRS // len(waiting))
            now, front = front[:step], front[step:]
            near = _within(values[now], values[waiting], budgets)
            reached = near.any(axis=0)
            sources.append(now[near.argmax(axis=0)[reached]])
            targets.append(waiting[reached])
            front, waiting = np.concatenate([front, waiting[reached]]), waiting[~reached]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *sources]), np.concatenate([none, *targets])


def similar_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``src``, ``dst`` that connect all fingerprints within ``max_distance`` bits.

    ``distinct`` has one row per ``fingerprint`` with a number ``id``.
    """
    budgets, masks = chain_budgets(max_distance), candidate_masks(max_distance)
    # one numbered row per start segment and mask: the fingerprint turned to the start, and its masked part
    turn = lambda i: F.expr(
        f"(shiftleft(fingerprint, {SEGMENT_BITS * i}) | shiftrightunsigned(fingerprint, {64 - SEGMENT_BITS * i}))"
        if i else "fingerprint"
    )
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = F.array(*(
        F.struct(
            F.lit(i * len(masks) + k).alias("slot"), turn(i).alias("turned"),
            turn(i).bitwiseAND(F.lit(signed(mask))).alias("part"),
        )
        for i in range(SEGMENTS if max_distance else 1) for k, mask in enumerate(masks)
    ))
    rows = distinct.select("id", F.inline(keys))
    dealt = rows.repartition("slot", "part").sortWithinPartitions("slot", "part")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in _and_end(batches):
            columns = None if batch is None else [
                batch.column(c).to_numpy(zero_copy_only=False) for c in ("slot", "part", "turned", "id")
            ]
            if kept is not None:
                columns = kept if columns is None else [np.concatenate(pair) for pair in zip(kept, columns)]
            if columns is None:
                continue
            slot, part, turned, ids = columns
            cuts = np.flatnonzero((slot[1:] != slot[:-1]) | (part[1:] != part[:-1])) + 1
            edges = np.r_[0, cuts, len(slot)]
            if batch is not None:  # the last group may go on in the next batch
                kept, edges = [c[edges[-2] :] for c in columns], edges[:-1]
            src, dst = [], []
            for k in np.flatnonzero(np.diff(edges) > 1):
                group = slice(edges[k], edges[k + 1])
                a, b = connect(turned[group].view(np.uint64), budgets)
                src.append(ids[group][a])
                dst.append(ids[group][b])
            if src:
                yield pa.RecordBatch.from_pydict({"src": np.concatenate(src), "dst": np.concatenate(dst)})

    return dealt.mapInArrow(link, "src long, dst long").distinct()


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Two documents link if their fingerprints differ in at most ``max_distance``
    bits; a component's id is the smallest ``doc_id`` (a whole number) that links
    reach.  Equal texts always share a component.  A text without words (or null)
    has the fingerprint 0 and links like any other.  Rows with a null id get the
    component that their fingerprint belongs to, null if only they have it.
    """
    checkpoint_root(docs.sparkSession)
    hashed = simhash(docs, shingle_words).checkpoint()
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("id")).checkpoint()
    links = similar_fingerprints(distinct.where(F.col("id").isNotNull()), max_distance).checkpoint()
    linked = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    components = connected_components(linked, links)
    classes = distinct.join(components, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return hashed.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
