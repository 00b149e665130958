"""Finding benchmark passages in documents, also slightly edited ones.

A passage of m characters that is changed by at most k edits still shares
m + 1 - q - k*q of its character q-grams with the original, all on nearly one
diagonal.  Shared q-grams are therefore counted in overlapping bands of
diagonals; bands that reach this number are checked by an alignment that stays
within the band.  Texts are compared without regard to case, in any script, and
with single blanks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.text import slices, texts

GRAM = 12
# Edits allowed for each byte of a passage.
EDIT_SHARE = 0.07
# Bytes of benchmark text that are looked for in one reading of the documents.
# The index sent to the tasks takes about 24 times as much.
BLOCK_BYTES = 4 << 20
_FILTER_BITS = 24


def normal(text: bytes) -> bytes:
    """A text without differences of case and blanks; bytes that are not UTF-8 stay."""
    folded = text.decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")
    return b" ".join(folded.split())


def gram_codes(flat: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A 64-bit hash of the q-gram of ``gram`` bytes at each place of a byte array."""
    n = len(flat) - gram + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if gram < 8:
        flat = np.append(flat, np.zeros(8 - gram, np.uint8))
    at = lambda start: np.ndarray((n,), "<u8", buffer=flat, offset=start, strides=(1,))
    if gram < 8:
        return (at(0) << np.uint64(64 - 8 * gram)) * np.uint64(0x9E3779B97F4A7C15)
    return at(0) * np.uint64(0x9E3779B97F4A7C15) + at(gram - 8) * np.uint64(0xC2B2AE3D27D4EB4F)


def best_end(pattern: np.ndarray, text: np.ndarray, first: int, width: int, budget: int) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into a piece of ``text``, and where the piece ends.

    Only alignments on diagonals ``first`` to ``first + width`` are tried.  The
    edits are above ``budget`` if there is no better one.
    """
    padded = np.full(len(pattern) + width, 0, np.uint8)
    low, high = max(first, 0), min(len(text), first + len(padded))
    padded[low - first : max(low, high) - first] = text[low:high]
    outside = (np.arange(width) + first < 0) | (np.arange(width) + first > len(text))
    steps = np.arange(width)
    row = np.where(outside, budget + 1, 0)
    for i, byte in enumerate(pattern):
        changed = row + (padded[i : i + width] != byte)
        changed[:-1] = np.minimum(changed[:-1], row[1:] + 1)
        row = np.minimum.accumulate(changed - steps) + steps
        if row.min() > budget:
            return budget + 1, 0
    place = int(row.argmin())
    return int(row[place]), min(len(text), first + place + len(pattern))


# Shared q-grams looked at together.
HITS = 1 << 21


class PassageIndex:
    """A set of passages, ready to be looked up.

    With all its edits, a passage must still share a q-gram with its original.
    Those too short for that with ``GRAM`` bytes are looked for by shorter q-grams.
    """

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        # equal passages are looked for once, under their smallest id
        unique: dict[bytes, int] = {}
        for item, text in sorted(items, key=lambda x: (x[0] is None, x[0])):
            passage = normal((text or "").encode())
            if len(passage) >= GRAM:
                unique.setdefault(passage, item)
        longest = {p: min(GRAM, len(p) // (int(edit_share * len(p)) + 1)) for p in unique}
        usual = {p: item for p, item in unique.items() if longest[p] == GRAM}
        short = {p: item for p, item in unique.items() if longest[p] < GRAM}
        self.parts = [GramIndex(part, edit_share, min(map(longest.get, part))) for part in (usual, short) if part]

    def find(self, rows: list[bytes]) -> list[tuple[int, int, int, int, int]]:
        """Row, item, edits, first word and end word of each passage found, its best place only."""
        rows = [normal(row) for row in rows]
        return [hit for part in self.parts for hit in part.find(rows)]


class GramIndex:
    """The q-grams of passages by their hashes."""

    def __init__(self, items: dict[bytes, int], edit_share: float, gram: int):
        self.gram, self.ids = gram, list(items.values())
        self.passages = [np.frombuffer(p, np.uint8) for p in items]
        size = np.array([len(p) for p in self.passages], np.int64)
        self.budget = (edit_share * size).astype(np.int64)
        self.needed = size + 1 - gram - self.budget * gram
        codes = [gram_codes(p, gram) for p in self.passages]
        code = np.concatenate([*codes, np.zeros(0, np.uint64)])
        order = np.argsort(code, kind="stable")
        self.item = np.repeat(np.arange(len(codes), dtype=np.int32), [len(c) for c in codes])[order]
        self.place = np.concatenate([*(np.arange(len(c), dtype=np.int32) for c in codes), np.zeros(0, np.int32)])[order]
        self.code, self.start = np.unique(code[order], return_index=True)
        self.start = np.append(self.start, len(code))
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[self.code >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, rows: list[bytes]) -> list[tuple[int, int, int, int, int]]:
        """What ``PassageIndex.find`` returns, for texts in normal form."""
        # parted by more zero bytes than a q-gram has, so that none crosses rows
        flat = np.frombuffer(bytes(GRAM).join(rows) + bytes(GRAM), np.uint8)
        starts = np.cumsum([0] + [len(row) + GRAM for row in rows])
        codes = gram_codes(flat, self.gram)
        spots = np.flatnonzero(self.known[codes >> np.uint64(64 - _FILTER_BITS)])
        if not len(spots) or not len(self.code):
            return []
        entry = np.minimum(np.searchsorted(self.code, codes[spots]), len(self.code) - 1)
        same = self.code[entry] == codes[spots]
        spots, entry = spots[same], entry[same]
        times = self.start[entry + 1] - self.start[entry]
        # a repetitive text meets a repetitive passage at very many places, so these are counted in parts
        total = np.cumsum(times)
        cuts = np.searchsorted(total, np.arange(HITS, total[-1] if len(total) else 0, HITS))
        reach, found = 2 * len(flat) + 2, []
        for spot, code, n in zip(*(np.split(a, cuts) for a in (spots, entry, times))):
            ends = np.cumsum(n)
            hit = np.repeat(self.start[code] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)
            spot, item = np.repeat(spot, n), self.item[hit].astype(np.int64)
            row = np.searchsorted(starts, spot, side="right") - 1
            # bands of 2 * step diagonals, each beginning in the middle of the one before
            band = np.floor_divide(spot - starts[row] - self.place[hit], self.budget[item] + 1) + len(flat) + 1
            pair = (row * len(self.ids) + item) * reach + band
            found.append(np.unique(np.concatenate([pair, pair - 1]), return_counts=True))
        keys, which = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        counts = np.bincount(which, np.concatenate([c for _, c in found]), len(keys))
        pair, band = np.divmod(keys, reach)
        bands = np.column_stack([*np.divmod(pair, len(self.ids)), band - len(flat) - 1])
        tried: set[tuple[int, int, bytes]] = set()
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for r, i, b in bands[counts >= self.needed[bands[:, 1]]].tolist():
            if best.get((r, i), (1,))[0] == 0:
                continue
            budget, first = int(self.budget[i]), b * (int(self.budget[i]) + 1)
            # a place that reads like an earlier one is no better
            reads = rows[r][max(0, first - budget) : first + 4 * (budget + 1) + len(self.passages[i])]
            if (r, i, reads) in tried:
                continue
            if first >= budget:
                tried.add((r, i, reads))
            found = self._align(rows[r], i, first)
            if found and found < best.get((r, i), (len(rows[r]) + 1,)):
                best[r, i] = found
        return [
            (r, self.ids[i], edits, rows[r][:start].count(b" "), rows[r][:end].rstrip().count(b" ") + 1)
            for (r, i), (edits, start, end) in best.items()
        ]

    def _align(self, row: bytes, i: int, first: int) -> tuple[int, int, int] | None:
        """Edits, start and end of a passage in the band from diagonal ``first``, if within its budget."""
        passage, budget = self.passages[i], int(self.budget[i])
        width = 2 * (budget + 1) + 2 * budget
        at = row.find(passage.tobytes(), max(0, first), max(0, first) + width + len(passage))
        if at >= 0:
            return 0, at, at + len(passage)
        text = np.frombuffer(row, np.uint8)
        edits, end = best_end(passage, text, first - budget, width, budget)
        if edits > budget:
            return None
        # the same alignment from its end backwards tells where it starts
        _, length = best_end(passage[::-1], text[:end][::-1], -budget, 2 * budget + 1, budget)
        return edits, end - length, end


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark passages that stand in documents.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns a row for each document and passage found in it:
    ``doc_id``, ``item_id``, ``edits`` and the words it covers, from
    ``first_word`` to before ``end_word``.  A passage counts if it stands there
    whole with at most ``edit_share`` edits a byte.  Equal passages appear under
    their smallest id; those below twelve bytes are ordinary words and match
    nothing, like null and empty ones.  A large benchmark is looked for in
    blocks of about ``block_bytes``, so what the tasks are sent is bounded.
    """
    id_kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_kind}, item_id {item_kind}, edits int, first_word int, end_word int"
    found = None
    for index in passage_indexes(benchmark, edit_share, block_bytes):

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                hits = index.value.find(texts(batch.column("text")))
                if hits:
                    row, item, *numbers = zip(*hits)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch.column("doc_id").take(pa.array(row)), "item_id": pa.array(item, _arrow(item_kind)),
                        **{k: pa.array(v, pa.int32()) for k, v in zip(("edits", "first_word", "end_word"), numbers)},
                    })

        part = docs.select("doc_id", "text").mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def passage_indexes(benchmark: DataFrame, edit_share: float, block_bytes: int) -> list[Broadcast]:
    """The benchmark's passages in blocks of about ``block_bytes``, each sent to the tasks as an index."""
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    return [
        benchmark.sparkSession.sparkContext.broadcast(PassageIndex(
            [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()], edit_share
        ))
        for block in range(blocks)
    ]


def _arrow(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Each row is judged by its own text, in one pass without a shuffle.
    """
    for index in passage_indexes(benchmark, edit_share, block_bytes):
        docs = docs.where(~_holds_passage(index)("text"))
    return docs


def _holds_passage(index: Broadcast):
    """A column function: whether a text holds a passage of the index."""

    @F.arrow_udf("boolean")
    def holds_passage(column: pa.Array) -> pa.Array:
        flags = [np.zeros(0, bool)]
        for part in slices([pa.RecordBatch.from_arrays([column], names=["text"])]):
            flag = np.zeros(part.num_rows, bool)
            flag[[hit[0] for hit in index.value.find(texts(part.column("text")))]] = True
            flags.append(flag)
        return pa.array(np.concatenate(flags))

    return holds_passage
