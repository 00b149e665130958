"""Counting tokens by section without cutting the text before encoding.

A token may span the border of two lines, so encoding lines one by one gives
other counts than the model will see.  Here a document is encoded once as a
whole, each token keeps the bytes it stands for, and these spans are joined to
the sections they overlap.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from staylens.llm.text import slices, utf8

# How the byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern gives up on far longer runs of blanks, so runs from this length on are encoded apart from the rest.
BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@cache
def encoder(ranks: bytes, pattern: str = PATTERN) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file's content, and how many bytes each token stands for."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    size = np.zeros(max(table.values()) + 1, np.int64)
    size[list(table.values())] = list(map(len, table))
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={}), size


def encode(encoding: tiktoken.Encoding, text: str) -> Iterator[list[int]]:
    """The tokens of a text, in parts.

    The pattern parts a run of blanks from what stands before it, and from its own
    last blank if more text follows.  Cutting there changes no token.
    """
    start = 0
    for run in BLANKS.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        yield encoding.encode_ordinary(text[start : run.start()])
        yield encoding._encode_single_piece(text[run.start() : end])
        start = end
    yield encoding.encode_ordinary(text[start:])


def lines(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where sections start in texts that lie end to end: each text, and each line after a line break."""
    after = np.flatnonzero(flat == 10) + 1
    return np.unique(np.concatenate([offsets[:-1], after[after < len(flat)]]))


def owners(token_ends: np.ndarray, section_starts: np.ndarray) -> np.ndarray:
    """The section that each token counts for: the one that holds most of it, the first of equals.

    Tokens follow each other without a gap, from 0; so do sections.
    """
    starts = np.r_[0, token_ends[:-1]]
    first = np.searchsorted(section_starts, starts, side="right") - 1
    last = np.searchsorted(section_starts, token_ends, side="left") - 1
    crossing = np.flatnonzero(last > first)
    if not len(crossing):
        return first
    # a row for each section that such a token overlaps
    times = (last - first)[crossing] + 1
    token = np.repeat(crossing, times)
    section = first[token] + np.arange(len(token)) - np.repeat(np.cumsum(times) - times, times)
    ends = np.r_[section_starts[1:], token_ends[-1]]
    held = np.minimum(ends[section], token_ends[token]) - np.maximum(section_starts[section], starts[token])
    order = np.lexsort((section, -held, token))
    best = order[np.r_[True, np.diff(token[order]) > 0]]
    first[token[best]] = section[best]
    return first


def count_tokens(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """Tokens of every line of every document.

    ``docs`` has ``doc_id`` and ``text``; ``ranks`` is the content of a
    byte-level vocabulary file (a base64 token and its rank in each line).
    Returns a row for each line: ``doc_id``, ``section`` (from 0), its characters
    from ``first_char`` to before ``end_char`` with the line break, ``n_tokens``
    and ``doc_tokens``, the whole document's.  A token that spans lines counts
    for the one that holds most of its bytes, the first of equals, so the lines
    of a document add up to it.  An empty or null text has one empty line.  Rows
    that share an id are counted each for itself.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)  # a file of fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, size = encoder(vocabulary.value, pattern)
        for batch in slices(batches):
            flat, offsets = utf8(batch.column("text"))
            encoded = [part for text in batch.column("text").to_pylist() if text for part in encode(encoding, text)]
            ends = np.cumsum(size[np.concatenate([np.zeros(0, np.int64), *map(np.asarray, encoded)]).astype(np.int64)])
            filled = np.flatnonzero(np.diff(offsets))
            starts = lines(flat, offsets) if len(filled) else np.zeros(0, np.int64)
            starts = starts[starts < len(flat)]
            tokens = np.bincount(owners(ends, starts), minlength=len(starts)) if len(filled) else starts
            # empty texts have no bytes of their own; their line is added beside the others
            empty = np.flatnonzero(np.diff(offsets) == 0)
            row = np.concatenate([np.searchsorted(offsets, starts, side="right") - 1, empty])
            chars = np.r_[0, np.cumsum((flat & 0xC0) != 0x80)]
            begin = np.concatenate([chars[starts], chars[offsets[empty]]]) - chars[offsets[row]]
            end = np.concatenate([chars[np.r_[starts[1:], len(flat)][: len(starts)]], chars[offsets[empty]]]) - chars[offsets[row]]
            tokens = np.concatenate([tokens, np.zeros(len(empty), np.int64)])
            order = np.argsort(row, kind="stable")
            row, begin, end, tokens = row[order], begin[order], end[order], tokens[order]
            first = np.searchsorted(row, np.arange(batch.num_rows))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "section": (np.arange(len(row)) - first[row]).astype(np.int32),
                "first_char": begin, "end_char": end, "n_tokens": tokens, "doc_tokens": np.add.reduceat(tokens, first)[row],
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, section int, first_char long, end_char long, n_tokens long, doc_tokens long"
    )
