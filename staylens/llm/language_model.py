"""Scoring documents with a bigram language model whose tables stay spread out.

The model mixes how often a word follows another with how likely it is at all.
The pairs don't fit into a table that every task could get, so they are dealt
out: by their first word as a rule, and by both words if the first is so frequent
that one part could not hold all that follows it.  Only the frequent words' counts
are sent to every task, to tell which these are.

Tasks number the distinct pairs of a pack of texts and ask for each pair once.
Each part builds a trie of its training pairs and answers all packs; the packs
then add up their texts.  So a pair costs a part one entry per pack, however
often texts repeat it.  Every word of a text begins a pair, so the answers hold
each word's count, and with it how likely the word is at all.

A trie's levels are Elias-Fano sequences: keys and pointers rise, so the upper
parts are kept in unary and the lower parts in whole bytes.  Probabilities are
quantised to 16 bits.  The levels lie in a memory-mapped file of the task.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.text import partitions_for, slices, texts
from staylens.session import checkpoint_root

# Words drawn by the words' own probabilities are added to those seen after each
# word: PRIOR_WORDS * (count + 1) ** GROWTH.  Common words are followed by more different ones.
PRIOR_WORDS = 8.0
GROWTH = 0.65
# Words whose counts every task gets, 16 bytes each.
FREQUENT_WORDS = 1 << 18
# Tokens that a task packs together, and input bytes for each part of the pairs.
BATCH_TOKENS = 1_000_000
PART_BYTES = 6 << 20
# log10 probabilities are kept in steps of 1/STEPS, down to -65535/STEPS.
STEPS = 2048
# Stands for a pair that has no probability of its own.
UNSEEN = 65535


def added_words(totals: np.ndarray, prior_words: float) -> np.ndarray:
    """How many words drawn by their own probabilities are added to those seen after a word."""
    return prior_words * (totals + 1.0) ** GROWTH


def quantised(log_probability: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-STEPS * log_probability), 0, 65535).astype(np.uint16)


class EliasFano:
    """A rising sequence of 64-bit numbers that can be searched where it lies."""

    def __init__(self, values: np.ndarray, file):
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        width = max(0, (top // max(1, self.size)).bit_length())
        self.low_bytes = -(-width // 8)
        upper = self._upper(values)
        bits = np.zeros((int(upper[-1]) if self.size else 0) + self.size + 65 & ~63, np.uint8)
        bits[upper.astype(np.int64) + np.arange(self.size)] = 1
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = np.cumsum(np.r_[0, 64 - np.bitwise_count(words[:-1]).astype(np.int64)])
        planes = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, : self.low_bytes]
        self.words, self.zeros, self.planes = (mapped(file, a) for a in (words, zeros, planes))
        self.buckets = int(upper[-1]) + 1 if self.size else 0

    def _upper(self, values: np.ndarray) -> np.ndarray:
        return values >> np.uint64(8 * self.low_bytes) if self.low_bytes < 8 else np.zeros_like(values)

    def _below(self, bucket: np.ndarray) -> np.ndarray:
        """How many numbers have an upper part below ``bucket``: from the place of a zero bit."""
        k = np.maximum(bucket.astype(np.int64) - 1, 0)
        word = np.searchsorted(self.zeros, k, side="right") - 1
        left, x, place = k - self.zeros[word], ~self.words[word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            low = x & np.uint64((1 << width) - 1)
            zeros = np.bitwise_count(low).astype(np.int64)
            over = left >= zeros
            left, place = np.where(over, left - zeros, left), place + np.where(over, width, 0)
            x = np.where(over, x >> np.uint64(width), low)
        return np.where(bucket > 0, place - k, 0)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first number not below each value, and whether it equals the value."""
        if not self.size:
            return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        upper = self._upper(values)
        past = upper >= self.buckets
        bucket = np.minimum(upper, np.uint64(self.buckets - 1))
        low, high = self._below(bucket), np.minimum(self._below(bucket + np.uint64(1)), self.size)
        high = np.where(bucket + np.uint64(1) >= self.buckets, self.size, high)
        end = high.copy()
        wanted = values & np.uint64((1 << 8 * self.low_bytes) - 1)
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            middle = (low + high) // 2
            less = (low < high) & (self.lower(np.minimum(middle, self.size - 1)) < wanted)
            low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(middle, high))
        found = ~past & (low < end)
        found[found] = self.lower(low[found]) == wanted[found]
        return np.where(past, self.size, low), found

    def lower(self, place: np.ndarray) -> np.ndarray:
        out = np.zeros(len(place), np.uint64)
        for n in range(self.low_bytes):
            out |= self.planes[place, n].astype(np.uint64) << np.uint64(8 * n)
        return out

    def __getitem__(self, place: np.ndarray) -> np.ndarray:
        """The numbers at some places, for small sequences and tests."""
        ones = np.flatnonzero(np.unpackbits(np.ascontiguousarray(self.words).view(np.uint8), bitorder="little"))
        upper = (ones - np.arange(len(ones)))[place].astype(np.uint64)
        return self.lower(place) | (upper << np.uint64(8 * self.low_bytes) if self.low_bytes < 8 else np.uint64(0))


def mapped(file, array: np.ndarray) -> np.ndarray:
    """An array written to the end of a file and mapped from there."""
    if not array.size:
        return array
    start = file.seek(-file.seek(0, 2) % 8, 2)
    file.write(np.ascontiguousarray(array).tobytes())
    file.flush()
    return np.memmap(file, array.dtype, "r", start, array.shape)


class PairTrie:
    """Training pairs by their first word, each with its own share of what follows that word."""

    def __init__(
        self, heads: np.ndarray, totals: np.ndarray, node: np.ndarray, second: np.ndarray, counts: np.ndarray,
        prior_words: float,
    ):
        """``heads`` are first words in rising order, with how often each occurs in training.

        Distinct pairs, sorted, have a head's place as ``node``, the second word
        and their count.
        """
        share = counts / (totals + added_words(totals, prior_words))[node]
        with tempfile.TemporaryFile() as file:  # the maps outlive its name
            self.words = EliasFano(heads, file)
            self.pairs = EliasFano(node.astype(np.uint64) << np.uint64(32) | second, file)
            self.totals = mapped(file, totals.astype(np.int64))
            self.shares = mapped(file, quantised(np.log10(share)))

    def look_up(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first word's count, and the pair's own share, quantised; ``UNSEEN`` if it has none.

        A pair is searched among the first word's own successors, which follow
        each other in the second level.
        """
        node, known = self.words.successor(first)
        total, share = np.zeros(len(first), np.int64), np.full(len(first), UNSEEN, np.uint16)
        total[known] = self.totals[node[known]]
        place, seen = self.pairs.successor(node.astype(np.uint64) << np.uint64(32) | second)
        seen &= known
        share[seen] = self.shares[place[seen]]
        return total, share


def log_probabilities(share: np.ndarray, total: np.ndarray, prior: np.ndarray, prior_words: float) -> np.ndarray:
    """log10 of how likely a word follows another.

    ``share`` is the pair's own, quantised, ``total`` the first word's count and
    ``prior`` how likely the second word is at all.
    """
    added = added_words(total, prior_words)
    own = np.where(share == UNSEEN, 0.0, 10 ** (share / -STEPS))
    return np.log10(own + added / (total + added) * prior)


@dataclass(frozen=True)
class WordModel:
    """The frequent words' counts.  ``total`` and ``distinct`` count all training tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int

    @property
    def weight(self) -> float:
        """All counts with half a count added to each; all unknown words count as one."""
        return self.total + 0.5 * (self.distinct + 1)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's count if it is frequent, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, self.counts[place], -1)


class Tokens:
    """Texts as numbered words; number 0 stands for the end of a text, and its start."""

    def __init__(self):
        self.index: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.index[b""]
        self.rows: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        words = text.lower().split()
        self.rows.append(np.fromiter(map(self.index.__getitem__, words), np.int64, len(words)))
        self.size += len(words) + 1

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, self.index), np.uint64, len(self.index))


def fit_words(training: DataFrame, frequent_words: int = FREQUENT_WORDS) -> WordModel:
    """Count the words of all training texts and keep the frequent ones' counts."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _gathered(batches):
            times = np.bincount(np.concatenate(tokens.rows), minlength=len(tokens.index))
            times[0] = len(tokens.rows)
            yield pa.RecordBatch.from_pydict({"word": tokens.hashes().view(np.int64), "n": times})

    counts = training.select("text").mapInArrow(tally, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")
    ).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The count from which on at most frequent_words words are left, by steps of
    # under two percent: a few thousand rows tell it for any corpus.
    level = F.floor(F.log("n") * 64)
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    held = np.cumsum([n for _, n in levels])
    least = next((at for (at, _), n in zip(reversed(levels), held[::-1]) if n <= frequent_words), 1 << 30)
    words = counts.where(level >= least).toPandas()
    hashes = words["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return WordModel(hashes[order], words["n"].to_numpy(np.int64)[order], total, distinct)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Tokens, list[pa.RecordBatch]]]:
    """The texts of a task in packs of about ``BATCH_TOKENS`` tokens, with their rows' other columns."""
    tokens, rows = Tokens(), []
    for batch in slices(batches):
        for text in texts(batch.column("text")):
            tokens.add(text)
        rows.append(batch.drop_columns(["text"]))
        if tokens.size >= BATCH_TOKENS:
            yield tokens, rows
            tokens, rows = Tokens(), []
    if tokens.rows:
        yield tokens, rows


# What a part is told about a pack's pairs, and what stays for adding up its texts.
_PAIRS = {"heads": np.uint64, "head_totals": np.int64, "sizes": np.uint32, "seconds": np.uint32, "learned": np.uint32}
_TEXTS = {"places": np.uint32, "docs": np.int64, "lengths": np.uint32}
_ANSWERS = {"totals": np.int64, "shares": np.uint16}


def packed(values: np.ndarray, kind: type) -> bytes:
    """Numbers as bytes, first all lowest ones, then all second ones: the many zeros compress well."""
    return np.ascontiguousarray(values, kind).view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpacked(data, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def _fields(kinds: dict) -> str:
    return ", ".join(f"{name} binary" for name in kinds)


def score_documents(docs: DataFrame, prior_words: float = PRIOR_WORDS, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Score whole texts with a model of the training texts among them.

    ``docs`` has ``doc_id`` (a whole number), ``text`` and ``training`` (whether
    the model learns from it; null: no).  A-Z is put in lower case, words are
    parted by ASCII blanks, and a text's end counts as a token.  Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens`` (all of those), ``base_score`` and ``score``: log10
    probabilities of the text by word counts with half a count added, and by the
    model.  A null text is empty.  Rows that share an id add up to one document.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    model = fit_words(docs.where("training"), frequent_words)
    words = spark.sparkContext.broadcast(model)  # frequent_words entries at most
    parts = partitions_for(docs, PART_BYTES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, (tokens, rows) in enumerate(_gathered(batches)):
            ids, training = (np.concatenate([r.column(c).to_numpy(zero_copy_only=False) for r in rows]) for c in ("doc_id", "training"))
            yield from _dealt(n, tokens, ids, training.astype(bool), words.value, parts)

    def answer(table: pa.Table) -> pa.Table:
        return _answers(table, prior_words)

    weight = model.weight

    def add(table: pa.Table) -> pa.Table:
        return _added(table, prior_words, weight)

    sums = (
        docs.where(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("training", F.lit(False)).alias("training"))
        .mapInArrow(deal, f"part int, pack long, first int, {_fields(_PAIRS | _TEXTS)}")
        .groupBy("part").applyInArrow(answer, f"pack long, first int, {_fields(_ANSWERS | _TEXTS)}")
        .groupBy("pack").applyInArrow(add, "doc_id long, n_tokens long, n_known long, base double, score double")
        .groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")))
    )
    each = float(np.log10(weight))
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * each).alias("base_score"), "score",
    )


def _row(kinds: dict, values: dict, **plain) -> pa.RecordBatch:
    """One row with arrays as bytes; those not among ``values`` are null."""
    arrays = {
        name: pa.array([packed(values[name], kind) if name in values else None], pa.binary()) for name, kind in kinds.items()
    }
    return pa.RecordBatch.from_pydict({name: pa.array([value], kind) for name, (value, kind) in plain.items()} | arrays)


def _dealt(
    number: int, tokens: Tokens, ids: np.ndarray, training: np.ndarray, words: WordModel, parts: int
) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of a pack of texts, dealt to the parts, and a row that says where they stand in the texts."""
    hashes = tokens.hashes()
    total = words.look_up(hashes)
    order = np.argsort(hashes)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    hashes, total = hashes[order], total[order]
    stop = rank[:1]
    lengths = np.array([len(r) + 1 for r in tokens.rows])
    first = np.concatenate([x for r in tokens.rows for x in (stop, rank[r])])
    second = np.roll(first, -1)
    second[np.cumsum(lengths) - 1] = stop
    pairs, place = np.unique(first * len(order) + second, return_inverse=True)
    learned = np.bincount(place[np.repeat(training, lengths)], minlength=len(pairs))
    head, second = pairs // len(order), pairs % len(order)
    both = hashes[head] * np.uint64(0x9E3779B97F4A7C15) + hashes[second]
    # a word that begins an eighth of a part's share of all pairs is one too many for a part
    key = np.where(total[head] * 8 * parts > words.total, both, hashes[head])
    part = ((key >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    by_part = np.argsort(part, kind="stable")
    part, head, second, learned = part[by_part], head[by_part], second[by_part], learned[by_part]
    moved = np.empty(len(by_part), np.uint32)
    moved[by_part] = np.arange(len(by_part))
    place = moved[place]
    # The number depends on the contents, so a repeated task that meets its rows in
    # another order can't be given the answers meant for the first attempt.
    digest = xxhash.xxh64(place.tobytes() + ids.tobytes(), seed=number)
    digest.update(str(TaskContext.get().partitionId()))
    pack = digest.intdigest() - (1 << 63)
    kinds = _PAIRS | _TEXTS
    cuts = np.searchsorted(part, np.arange(parts + 1))
    # second words rise after each first one, so their upper halves compress better than the lower
    for n in np.flatnonzero(np.diff(cuts)):
        a, b = cuts[n], cuts[n + 1]
        starts = a + np.flatnonzero(np.r_[True, head[a + 1 : b] != head[a : b - 1]])
        yield _row(kinds, {
            "heads": hashes[head[starts]], "head_totals": total[head[starts]], "sizes": np.diff(np.r_[starts, b]),
            "seconds": hashes[second[a:b]] >> np.uint64(32), "learned": learned[a:b],
        }, part=(n, pa.int32()), pack=(pack, pa.int64()), first=(a, pa.int32()))
    yield _row(kinds, {"places": place, "docs": ids, "lengths": lengths},
               part=(pack % parts, pa.int32()), pack=(pack, pa.int64()), first=(-1, pa.int32()))


def _arrays(table: pa.Table, kinds: dict) -> dict[str, list[np.ndarray]]:
    return {name: [unpacked(value.as_buffer(), kind) for value in table.column(name)] for name, kind in kinds.items()}


def _answers(table: pa.Table, prior_words: float) -> pa.Table:
    """For each pack's pairs in one part: the first word's count, and the pair's own share of what follows it.

    Rows about texts pass unchanged.
    """
    asks = pc.greater_equal(table.column("first"), 0)
    passed = table.filter(pc.invert(asks)).select(["pack", "first", *_TEXTS])
    table = table.filter(asks)
    if not table.num_rows:
        return _with_nulls(passed)
    blocks = _arrays(table, _PAIRS)
    heads, sizes, given, second, learned = (
        np.concatenate(blocks[name]) for name in ("heads", "sizes", "head_totals", "seconds", "learned")
    )
    words, at, node = np.unique(heads, return_index=True, return_inverse=True)
    node = np.repeat(node, sizes)
    # a word without a given count has all its pairs here, so they tell it
    totals = np.where(given[at] >= 0, given[at], np.bincount(node, learned, len(words)).astype(np.int64))
    some = np.flatnonzero(learned)
    keys, inverse = np.unique(node[some].astype(np.uint64) << np.uint64(32) | second[some], return_inverse=True)
    trie = PairTrie(
        words, totals, (keys >> np.uint64(32)).astype(np.int64), keys & np.uint64(0xFFFFFFFF),
        np.bincount(inverse, learned[some], len(keys)), prior_words,
    )
    first, start, found = np.repeat(heads, sizes), 0, {name: [] for name in _ANSWERS}
    for seconds in blocks["seconds"]:
        end = start + len(seconds)
        for name, values in zip(_ANSWERS, trie.look_up(first[start:end], seconds.astype(np.uint64))):
            found[name].append(packed(values, _ANSWERS[name]))
        start = end
    answered = table.select(["pack", "first"])
    for name in _ANSWERS:
        answered = answered.append_column(name, pa.array(found[name], pa.binary()))
    return pa.concat_tables([_with_nulls(answered), _with_nulls(passed)])


def _with_nulls(table: pa.Table) -> pa.Table:
    """A part's reply with all its columns."""
    for name in _ANSWERS | _TEXTS:
        if name not in table.column_names:
            table = table.append_column(name, pa.nulls(table.num_rows, pa.binary()))
    return table.select(["pack", "first", *_ANSWERS, *_TEXTS])


def _added(table: pa.Table, prior_words: float, weight: float) -> pa.Table:
    """The sums of each text in a pack over its pairs.

    ``weight`` is what all words' counts, with half a count added, sum up to.
    """
    table = table.sort_by("first")
    pack = _arrays(table.slice(0, 1), _TEXTS) if table.column("first")[0].as_py() < 0 else None
    total, share = (np.concatenate(a or [np.zeros(0)]) for a in _arrays(table.slice(1), _ANSWERS).values())
    if pack is None or int(pack["places"][0].max()) + 1 != len(total):
        raise RuntimeError("The documents came in another order when a task was repeated; store them before scoring.")
    (place,), (docs,), (lengths,) = pack.values()
    cuts = np.cumsum(lengths, dtype=np.int64) - lengths
    add = lambda values: np.add.reduceat(values, cuts)
    total, share = total[place], share[place]
    # a pair's second word begins the next pair; the last pair of a text leads back to the first
    after = np.roll(total, -1)
    after[cuts + lengths - 1] = total[cuts]
    score = log_probabilities(share, total, (after + 0.5) / weight, prior_words)
    return pa.Table.from_pydict({
        "doc_id": docs, "n_tokens": lengths.astype(np.int64), "n_known": add((total > 0).astype(np.int64)),
        "base": add(np.log10(total + 0.5)), "score": add(score),
    })
