"""Removing runs of lines that stand in the corpus already.

At every line, the shortest run that begins there and holds enough words forms
a window, and so does the shortest that ends there.  Of each window the line
with the smallest hash is selected (winnowing).  Equal windows select the same
line, so two places with the same long run are sure to share a selected line.
Only where a selected line stands at several places is it extended both ways, to
the windows that selected it.  Equal windows are matches, and each line of a
repeated run lies in one.  The first place keeps its lines, later ones lose theirs.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.text import slices, texts, unused
from staylens.session import checkpoint_root

# Words that a repeated run must hold to be removed.
MIN_WORDS = 50


def windows(text: bytes, min_words: int = MIN_WORDS) -> list[tuple[int, int, int, int, int]]:
    """Hash and number of the selected line, then hash, first line and end line of each window.

    Of equal lines in a window the last is selected.  Blank lines are passed over, and blanks
    around a line don't count.
    """
    lines = [(n, line.strip()) for n, line in enumerate(text.split(b"\n"))]
    lines = [(n, line) for n, line in lines if line]
    held = [0, *accumulate(len(line.split()) for _, line in lines)]
    digests = [xxhash.xxh64_digest(line) for _, line in lines]
    spans, start = {}, 0  # a dict keeps them in order
    for end in range(1, len(held)):
        # up to here, runs from these lines are the shortest to hold enough
        while held[end] - held[start] >= min_words:
            spans[start, end] = None
            start += 1
        # and the last line from which one that ends here does
        if start:
            spans[start - 1, end] = None
    # neither starts nor ends ever fall, so the smallest hash is found in one sweep
    found, smallest, seen = [], deque(), 0
    for start, end in spans:
        while seen < end:
            while smallest and digests[smallest[-1]] >= digests[seen]:
                smallest.pop()
            smallest.append(seen)
            seen += 1
        while smallest[0] < start:
            smallest.popleft()
        mark = smallest[0]
        run = xxhash.xxh64_intdigest(b"".join(digests[start:end])) - (1 << 63)
        found.append((
            int.from_bytes(digests[mark], "big", signed=True), lines[mark][0], run, lines[start][0], lines[end - 1][0] + 1,
        ))
    return found


def _identity() -> Column:
    """Tells rows with one id but different texts apart."""
    return F.xxhash64("text")


def _repeated(rows: DataFrame, key: str, line: str) -> DataFrame:
    """The values of ``key`` that stand at several places, with the first of them."""
    place = F.struct("doc_id", line)
    places = rows.groupBy(key).agg(F.min(place).alias("first"), F.max(place).alias("last"))
    return places.where(~F.col("first").eqNullSafe(F.col("last"))).drop("last")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Line spans that repeat an earlier place: ``doc_id``, ``text_key``, ``first_line``, ``end_line``.

    Earlier means a smaller ``doc_id``, or a line further up in the same
    document.  Spans of one document may overlap.
    """
    kinds = pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [windows(text, min_words) for text in texts(batch.column("text"))]
            row = np.repeat(np.arange(len(found)), [len(f) for f in found])
            parts = list(zip(*(w for f in found for w in f))) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), batch.column("text_key").take(pa.array(row)),
                 *(pa.array(p, kind) for p, kind in zip(parts, kinds))],
                names=["doc_id", "text_key", "mark", "line", "run", "first_line", "end_line"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    # kept: it is read several times, and takes a few bytes where the texts take hundreds
    marked = docs.select("doc_id", "text", _identity().alias("text_key")).mapInArrow(
        select, f"doc_id {kind}, text_key long, mark long, line int, run long, first_line int, end_line int"
    ).checkpoint()
    extended = marked.join(_repeated(marked, "mark", "line"), "mark").drop("mark", "line", "first")
    return (
        extended.join(_repeated(extended, "run", "first_line"), "run")
        .where(~F.struct("doc_id", "first_line").eqNullSafe(F.col("first")))
        .select("doc_id", "text_key", "first_line", "end_line")
    )


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document without the lines of runs that stand earlier in the corpus.

    A run is removed if it holds ``min_words`` words or more and repeats one of
    a smaller ``doc_id``, or one further up in the same document.  All columns
    are kept; ``text`` is replaced, and ``n_lines`` and ``n_removed`` are added
    (columns of these names are replaced).  A document that repeats others in
    full keeps its row with an empty text.  Null and empty texts stay as they
    are.  Rows that share an id are one document and don't repeat each other.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.drop("n_lines", "n_removed")
    name, key, gaps, end, left = unused(rows, "same_id", "same_text", "gaps", "last_end", "kept_lines")
    # the stretches that no span covers lie between a span and the furthest end before it
    before = Window.partitionBy("doc_id", "text_key").orderBy("first_line").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.when(F.col("first_line") > F.col("covered"), F.struct(F.col("covered").alias("from"), F.col("first_line").alias("to")))
    spans = (
        repeated_runs(docs, min_words)
        .withColumn("covered", F.coalesce(F.max("end_line").over(before), F.lit(0)))
        .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(gap)).alias(gaps), F.max("end_line").alias(end))
        .withColumnsRenamed({"doc_id": name, "text_key": key})
    )
    lines = F.split("text", "\n")
    rest = F.array(F.struct(F.col(end).alias("from"), F.size(lines).alias("to")))
    kept = F.flatten(F.transform(F.concat(gaps, rest), lambda g: F.slice(lines, g["from"] + 1, g["to"] - g["from"])))
    return (
        rows.join(spans, F.col("doc_id").eqNullSafe(F.col(name)) & (_identity() == F.col(key)), "left")
        .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)))
        .withColumn(left, F.when(F.col(end).isNotNull(), kept))
        .withColumn("n_removed", F.when(F.col(left).isNotNull(), F.col("n_lines") - F.size(left)).otherwise(0))
        .withColumn("text", F.coalesce(F.array_join(left, "\n"), "text"))
        .select(*rows.columns, "n_lines", "n_removed")
    )
