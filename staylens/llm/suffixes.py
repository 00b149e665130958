"""Removing every long byte string that occurs more than once in a corpus.

A full suffix array of a large corpus holds an entry per byte.  Here only some
suffixes are kept, chosen by content: among the half-length strings inside any
window, the one with the smallest hash marks where a suffix starts.  Equal
windows choose equal places, so each repeated window contains two suffixes that
begin alike.  Most begin like no other and are dropped by their hash.  Those
left whose surroundings differ are range-partitioned by their leading bytes with
sampled splitters and sorted; neighbours that begin alike are then compared in
both directions, which gives the exact bytes that repeat.  Where very many begin
alike, as with a common line, hashes of their windows are counted instead, so no
task has to hold them all.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.text import slices, utf8
from staylens.session import workspace_dir

LENGTH = 200
# Places of a text that are hashed at once.
CHUNK = 1 << 20
# Different surroundings of suffixes that begin alike which one task compares, at about 7 KB each.
GROUP_ROWS = 10_000

_BASE = 0x9E3779B97F4A7C15 | 5
_POWERS: dict[str, np.ndarray] = {}


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _POWERS:
        size = 2 * CHUNK
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            _POWERS[name] = np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
    return _POWERS["up"], _POWERS["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def smallest_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(flat: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The chosen suffixes of texts that lie end to end.

    Returns for each its row, its place in the row, a hash of the ``length / 2``
    bytes it begins with, and one of all bytes that windows around these can hold.
    """
    up, down = _powers()
    half = length // 2
    reach = length - half  # how far a window may begin before the place
    found = []
    for first in range(0, max(0, len(flat) - length + 1), CHUNK):
        low = max(0, first - reach)
        part = flat[low : first + CHUNK + 2 * length].astype(np.uint64) + np.uint64(1)
        sums = np.r_[np.uint64(0), np.cumsum(part * up[: len(part)])]
        gram = mixed((sums[half:] - sums[:-half]) * down[: len(part) - half + 1])
        # the place stands in the low bits, so the smallest also says where it is
        bits = np.uint64(22)
        marked = (gram >> bits << bits) | np.arange(len(gram), dtype=np.uint64)
        chosen = smallest_of_next(marked, reach + 1)
        starts = np.arange(first, min(first + CHUNK, len(flat) - length + 1))
        row = np.searchsorted(offsets, starts, side="right") - 1
        starts = starts[starts + length <= offsets[row + 1]]
        place = np.unique(chosen[starts - low] & np.uint64((1 << 22) - 1)).astype(np.int64)
        row = np.searchsorted(offsets, place + low, side="right") - 1
        begin = np.maximum(offsets[row] - low, place - reach)
        end = np.minimum(offsets[row + 1] - low, place + length)
        around = (sums[end] - sums[begin]) * down[begin]
        sides = ((place - begin) * 1024 * length + (end - place)).astype(np.uint64)
        found.append((row, place + low - offsets[row], gram[place], mixed(around + mixed(sides))))
    if not found:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    row, place, gram, around = map(np.concatenate, zip(*found))
    # a place at the seam of two chunks is found from both sides
    keep = np.unique(np.column_stack([row, place]), axis=0, return_index=True)[1]
    return row[keep], place[keep], gram[keep], around[keep]


def window_codes(contexts: list[bytes], left: np.ndarray, group: np.ndarray, length: int = LENGTH):
    """Each window around some suffixes: the suffix's row, the window's start counted back from it, and a hash.

    ``contexts`` hold the bytes around suffixes that start at ``left``; suffixes
    of a ``group`` begin alike.  Windows of a group with one hash are equal.
    """
    up, down = _powers()
    reach = length - length // 2
    size = np.array([len(c) for c in contexts])
    width = length + reach
    table = np.frombuffer(b"".join(c.ljust(width, b"\0") for c in contexts), np.uint8).reshape(-1, width)
    sums = np.zeros((len(contexts), width + 1), np.uint64)
    np.cumsum((table.astype(np.uint64) + np.uint64(1)) * up[:width], axis=1, out=sums[:, 1:])
    windows = (sums[:, length:] - sums[:, : reach + 1]) * down[: reach + 1]
    back = left[:, None] - np.arange(reach + 1)
    inside = (back >= 0) & (np.arange(reach + 1) + length <= size[:, None])
    row, back = np.nonzero(inside)[0], back[inside]
    return row, back, mixed(windows[inside] + mixed(group[row] + mixed(back.astype(np.uint64))))


def repeated_starts(contexts: list[bytes], left: np.ndarray, group: np.ndarray, length: int = LENGTH):
    """First and last window start, counted back from each suffix, that another of its group shares.

    Takes what ``window_codes`` does.  Without a shared window the first is -1.
    """
    row, back, codes = window_codes(contexts, left, group, length)
    order = np.argsort(codes, kind="stable")
    same = codes[order][1:] == codes[order][:-1]
    shared = np.zeros(len(codes), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    first, last = np.full(len(contexts), -1), np.full(len(contexts), length)
    np.maximum.at(first, row[shared], back[shared])
    np.minimum.at(last, row[shared], back[shared])
    return first, last


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted rows in tables that never part the rows of one key."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(values[::-1] != values[-1], True)) if values[0] != values[-1] else len(values)
        cut = len(values) - cut
        if kept and kept[-1].column(key)[-1].as_py() != values[0]:
            yield pa.Table.from_batches(kept)
            kept = []
        if cut:
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)


def repeated_spans(docs: DataFrame, length: int = LENGTH, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Byte spans covered by strings of ``length`` bytes that start anywhere else too.

    Returns ``doc_id``, ``text_key`` (a hash of the text) and ``spans``, a list
    of ``first`` and ``end`` that may overlap.  Texts are UTF-8 bytes.  Up to
    ``group_rows`` surroundings of suffixes that begin alike are compared in one
    task; the windows of larger groups are counted over all tasks.
    """
    folder = workspace_dir(docs.sparkSession, "suffixes", uuid.uuid4().hex)
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    reach = length - length // 2
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, place, gram, around = anchors(*utf8(batch.column("text")), length)
            row = pa.array(row)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(row), "text_key": batch.column("text_key").take(row),
                "place": place.astype(np.int32), "gram": gram.view(np.int64), "around": around.view(np.int64),
            })

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "gram"):
            gram, around = (table.column(c).to_numpy() for c in ("gram", "around"))
            new_gram = np.r_[True, gram[1:] != gram[:-1]]
            new_around = new_gram | np.r_[True, around[1:] != around[:-1]]
            by_gram, by_around = np.cumsum(new_gram) - 1, np.cumsum(new_around) - 1
            whole = np.bincount(by_around)[by_around] > 1
            different = np.bincount(by_gram[new_around])[by_gram]
            several = different > 1
            keep = whole | several
            out = table.append_column("whole", pa.array(whole)).append_column("sample", pa.array(several & new_around))
            out = out.append_column("large", pa.array(different > group_rows))
            yield from out.filter(pa.array(keep)).combine_chunks().to_batches()

    schema = f"doc_id {id_kind}, text_key long, place int, gram long, around long"
    chosen = _stored(
        rows.mapInArrow(choose, schema).repartition("gram").sortWithinPartitions("gram", "around")
        .mapInArrow(repeated, schema + ", whole boolean, sample boolean, large boolean"),
        folder, "chosen",
    )

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            flat, offsets = utf8(batch.column("text"))
            found = batch.column("found")
            row = found.value_parent_indices().to_numpy() if hasattr(found, "value_parent_indices") else np.repeat(
                np.arange(len(found)), found.value_lengths().to_numpy(zero_copy_only=False))
            place, gram, around, large = (a.to_numpy(zero_copy_only=False) for a in found.flatten().flatten())
            begin, end = np.maximum(0, place - reach), np.minimum(np.diff(offsets)[row], place + length)
            data, at = flat.tobytes(), offsets[row]
            yield pa.RecordBatch.from_pydict({
                "gram": gram, "around": around, "large": large, "at": (place - begin).astype(np.int32),
                "bytes": pa.array([data[a:b] for a, b in zip((at + begin).tolist(), (at + end).tolist())], pa.binary()),
            })

    samples = chosen.where("sample").groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("place", "gram", "around", "large")).alias("found")
    )
    same_row = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])
    contexts = _stored(
        rows.join(samples, same_row(rows, samples)).select("text", "found")
        .mapInArrow(surround, "gram long, around long, large boolean, at int, bytes binary"),
        folder, "contexts",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "gram"):
            first, last = repeated_starts(
                table.column("bytes").to_pylist(), table.column("at").to_numpy(),
                table.column("gram").to_numpy().view(np.uint64), length,
            )
            some = first >= 0
            yield pa.RecordBatch.from_pydict({
                "gram": table.column("gram").to_numpy()[some], "around": table.column("around").to_numpy()[some],
                "first": first[some].astype(np.int32), "last": last[some].astype(np.int32),
            })

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, back, codes = window_codes(
                batch.column("bytes").to_pylist(), batch.column("at").to_numpy(),
                batch.column("gram").to_numpy().view(np.uint64), length,
            )
            yield pa.RecordBatch.from_pydict({
                "gram": batch.column("gram").take(pa.array(row)), "around": batch.column("around").take(pa.array(row)),
                "back": back.astype(np.int32), "code": codes.view(np.int64),
            })

    # Suffixes that begin alike fall in one range, since the splitters are their leading bytes.
    lead = F.expr(f"substring(bytes, at + 1, {length // 2})")
    compared = (
        contexts.where("not large").withColumn("lead", lead).repartitionByRange("lead").sortWithinPartitions("lead", "gram")
        .select("gram", "around", "at", "bytes").mapInArrow(compare, "gram long, around long, first int, last int")
    )
    windows = contexts.where("large").select("gram", "around", "at", "bytes").mapInArrow(
        hashed, "gram long, around long, back int, code long"
    )
    # the count adds up before its shuffle, and the join passes a common window's rows one by one
    counted = windows.join(windows.groupBy("code").count().where("count > 1").select("code"), "code", "left_semi").select(
        "gram", "around", F.col("back").alias("first"), F.col("back").alias("last")
    )
    shared = compared.unionByName(counted).groupBy("gram", "around").agg(
        F.max("first").alias("first"), F.min("last").alias("last")
    )
    place = F.col("place")
    # around a suffix whose surroundings repeat as a whole, every window does
    whole = chosen.where("whole").select("doc_id", "text_key", (place - reach).alias("first"), (place + length).alias("end"))
    partly = chosen.where("not whole").join(shared, ["gram", "around"]).select(
        "doc_id", "text_key", (place - F.col("first")).alias("first"), (place - F.col("last") + length).alias("end")
    )
    return whole.unionByName(partly).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("first", "end")).alias("spans")
    )


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Every document without the bytes that repeated strings of ``length`` bytes cover.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the bytes left in order; they may part a character.  All copies of
    a string go, the first included, and matches may lie in one document and
    overlap.  Null is an empty text.  Repeated rows are copies of each other.
    ``group_rows`` bounds what one task compares, and doesn't change the result.
    """
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    spans = repeated_spans(docs, length, group_rows).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            flat, offsets = utf8(batch.column("text"))
            kept, removed, runs = [], [], []
            for n, found in enumerate(batch.column("spans").to_pylist()):
                text = flat[offsets[n] : offsets[n + 1]]
                gone = np.zeros(len(text) + 1, np.int32)
                for span in found or ():
                    gone[max(0, span["first"])] += 1
                    gone[min(len(text), span["end"])] -= 1
                covered = np.cumsum(gone[:-1]) > 0
                kept.append(text[~covered].tobytes())
                removed.append(int(covered.sum()))
                runs.append(int((covered & ~np.r_[False, covered[:-1]]).sum()) if len(text) else 0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets), "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary()),
            })

    return (
        docs.select("doc_id", "text")
        .join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(cut, f"doc_id {id_kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    )
