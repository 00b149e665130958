"""Finding stretches of a text that repeat themselves word for word.

Generated and scraped texts often end in a loop: one phrase over and over.  Such
a run holds each of its words at least ``MIN_REPEATS`` times, so a word that is
rarer than that in its segment can't be part of one and splits the segment.  This
recurs until no segment changes, which leaves little of an ordinary text.  What
is left is compared with itself at every lag that fits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.text import slices

# A run repeats its period this often at least, and has this many words.
MIN_REPEATS, MIN_WORDS = 4, 6
# Splitting stops after so many rounds; the scan of lags is exact on any segment.
SPLIT_ROUNDS = 64
# Places compared at once, and single words compared before whole stretches are.
BLOCK, PROBES = 1 << 20, 16


def frequent_segments(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the segments that may hold runs.

    ``words`` are numbered words of texts that lie end to end, ``text`` says whose each is.
    """
    at = np.arange(len(words))
    done = []
    for step in range(SPLIT_ROUNDS + 1):
        if not len(at):
            break
        parted = np.r_[True, (np.diff(at) > 1) | (text[at[1:]] != text[at[:-1]])]
        segment = np.cumsum(parted) - 1
        long = np.bincount(segment) >= MIN_WORDS
        at, segment = at[long[segment]], segment[long[segment]]
        if not len(at):
            break
        _, word, count = np.unique(segment * (int(words.max()) + 1) + words[at], return_inverse=True, return_counts=True)
        rare = count[word] < MIN_REPEATS
        split = np.bincount(segment[rare], minlength=segment[-1] + 1) > 0
        if step == SPLIT_ROUNDS:
            split[:] = False
        stable = ~split[segment]
        whole, of = at[stable], segment[stable]
        first = np.flatnonzero(np.diff(of, prepend=-1))
        done.append(np.stack([whole[first], whole[np.r_[first[1:], len(whole)][: len(first)] - 1] + 1]))
        at = at[~stable & ~rare]
    starts, ends = np.concatenate([np.zeros((2, 0), np.int64), *done], axis=1)
    order = np.argsort(starts)
    return starts[order], ends[order]


def _ragged(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` items: its group, and its number within the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def _agreement(words: np.ndarray, at: int, lag: int, end: int) -> int:
    """How many words from ``at`` on equal the word ``lag`` later, before ``end``."""
    found, step = 0, 64
    while True:
        a, b = words[at + found : at + found + step], words[at + found + lag : min(end, at + found + lag + step)]
        differ = np.flatnonzero(a[: len(b)] != b)
        if len(differ):
            return found + int(differ[0])
        found += len(b)
        if len(b) < step:
            return found
        step *= 2


def scan_lags(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All runs in the segments, as rows of start, length and smallest period.

    A run of period q agrees with itself, moved by q, over three periods or more.
    So it is enough to look at places half as far apart, and in all the work
    grows with n log n.  Lags are taken in doubling ranges: a run's multiples lie
    in later ranges and are left out by what is known by then.
    """
    found = []
    covered = np.zeros(len(words) + 1, np.int64)  # where the run that covers a word ends
    backwards = words[::-1]
    lag = 1
    while len(starts):
        long = ends - starts >= max(MIN_WORDS, MIN_REPEATS * lag)
        starts, ends = starts[long], ends[long]
        most = np.minimum((ends - starts) // MIN_REPEATS, 2 * lag - 1)
        segment, q = _ragged(most - lag + 1)
        q += lag
        half = (np.maximum(MIN_WORDS - q, (MIN_REPEATS - 1) * q) + 1) // 2
        count = ((ends - starts)[segment] - q) // half
        total = np.cumsum(count)
        cuts = np.unique(np.searchsorted(total, np.arange(BLOCK, count.sum(), BLOCK)))
        hits = []
        for part in np.split(np.arange(len(q)), cuts):
            pair, k = _ragged(count[part])
            pair = part[pair]
            at = starts[segment[pair]] + k * half[pair]
            open_ = covered[at] < at + half[pair] + q[pair]
            pair, at = pair[open_], at[open_]
            for n in range(PROBES):
                same = words[at + np.minimum(n, half[pair] - 1)] == words[at + np.minimum(n, half[pair] - 1) + q[pair]]
                pair, at = pair[same], at[same]
            for n in range(1, PROBES):
                probe = at + (half[pair] - 1) * n // (PROBES - 1)
                same = words[probe] == words[probe + q[pair]]
                pair, at = pair[same], at[same]
            hits.append(np.stack([q[pair], at, half[pair], starts[segment[pair]], ends[segment[pair]]], axis=1))
        hits = np.concatenate([np.zeros((0, 5), np.int64), *hits])
        for period, at, need, start, end in hits[np.lexsort((hits[:, 1], hits[:, 0]))].tolist():
            if covered[at] >= at + need + period:
                continue
            after = _agreement(words, at, period, end)
            if after < need:
                continue
            # the same backwards, from the word before
            n = len(words)
            before = _agreement(backwards, n - (at + period), period, n - start) if at > start else 0
            length = before + after + period
            if length >= max(MIN_WORDS, MIN_REPEATS * period):
                found.append((at - before, length, period))
                stretch = covered[at - before : at + after + period]
                np.maximum(stretch, at + after + period, out=stretch)
        lag *= 2
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words stand in a run after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:-1] > 0


def find_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs, and its text with each run cut to one period.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  A run is a
    longest stretch of words in which words ``period`` apart are equal, with the
    smallest such period, at least ``MIN_REPEATS`` periods and ``MIN_WORDS``
    words long.  Words are what ASCII blanks part.  Returns ``doc_id``, ``runs``
    (an array of ``start``, ``length`` and ``period``, counted in words, by start
    and then period) and ``collapsed`` (the words left, joined by one blank).  A
    null or empty text has no runs and an empty ``collapsed``.  Rows that share an
    id, or have none, are treated each for itself.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column = pc.fill_null(batch.column("text").cast(pa.string()), "")
            split = pc.ascii_split_whitespace(column)
            flat = pc.list_flatten(split)
            text = pc.list_parent_indices(split).to_numpy()
            real = pc.not_equal(flat, "")  # blanks at either end give empty words
            flat, text = flat.filter(real), text[real.to_numpy(zero_copy_only=False)]
            words = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
            first = np.searchsorted(text, np.arange(batch.num_rows + 1))
            runs = scan_lags(words, *frequent_segments(words, text)) if len(words) else np.zeros((0, 3), np.int64)
            of = text[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
            kept = ~repeated_words(runs, len(words))
            ends = np.r_[0, np.cumsum(kept)][first].astype(np.int32)
            joined = pc.binary_join(pa.ListArray.from_arrays(ends, flat.filter(pa.array(kept))), " ")
            rows = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - first[of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"]
            )
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "runs": pa.ListArray.from_arrays(np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32), rows),
                "collapsed": joined,
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row of figures for each row of ``find_runs``.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths
    of periods) of the longest run, the first of equals, null without a run; and
    the SHA-256 of all runs (a line ``start,length,period`` each) and of the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")
    )))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(F.expr("1000 * longest.length div -longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
