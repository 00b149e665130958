"""Helpers shared by the text operators: rows, folds and UTF-8 buffers in tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.sources.files import total_bytes

# Text handled at once inside a task.  Temporary arrays take up to about fifty
# bytes per byte of text, so this bounds a task's memory whatever its share.
SLICE_BYTES = 2 << 20

WORD = r"[^\x20\x09-\x0D]+"


def fold(doc_id: str | Column, folds: int) -> Column:
    """Which of ``folds`` equal parts a document falls in, by its id alone."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(key.cast("string").cast("binary")) % folds


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, with underscores added until no column of ``df`` has them."""
    taken = {c.lower() for c in df.columns}
    return [next(n for n in (name + "_" * i for i in count()) if n.lower() not in taken) for name in names]


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, chosen by their hashed keys; all rows if there are no more."""
    total = rows.count()
    return rows if total <= size else rows.where(F.pmod(F.xxhash64(key), F.lit(total)) < size)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that each holds about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes end to end, and the offsets of its rows; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def texts(column: pa.Array) -> list[bytes]:
    """The rows of a text column as UTF-8 bytes; null is empty."""
    return pc.fill_null(column, "").cast(pa.large_binary()).to_pylist()


def partitions_for(df: DataFrame, bytes_each: int, source: str | None = None) -> int:
    """How many shuffle partitions keep each at about ``bytes_each`` of input.

    Taken from the byte size of ``df``'s files (or of the folder ``source``),
    and never fewer than the session's own setting.  It sets how finely the
    work is cut, never which rows take part.
    """
    spark = df.sparkSession
    paths = [source] if source else df.inputFiles()
    size = sum(total_bytes(spark, path) for path in paths)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // bytes_each))
