"""The text operators against plain versions, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import tempfile
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from staylens.llm import decontamination, language_model, lines, mixing, quality, sampling, simhash, suffixes, tokens, toxicity

WORDS = "amber birch cedar delta ember fjord grove harbor iris juniper kelp lagoon maple north ocean pine".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, repeated passages, ties, odd blanks, and texts that are empty, null or long."""
    rng = random.Random(7)
    passage = "\n".join(sentence(rng, 20) for _ in range(4))
    texts = [sentence(rng, rng.randrange(1, 120)) for _ in range(40)]
    texts += [f"{sentence(rng, 9)}\n{passage}\n{sentence(rng, 12)}" for _ in range(5)]
    texts += [texts[3], texts[3], texts[41], "", None, " \t\n", "é", "x" * 450, "ab " * 300, sentence(rng, 9000), "A b\nc"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns, some named like those that operators add."""
    data = [(i, t, "ABC"[i % 3] if i % 7 else None, -1, "kept") for i, t in rows]
    return spark.createDataFrame(data, "doc_id long, text string, source string, size int, spans string")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def components(values, distance):
    parent = list(range(len(values)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return [find(i) for i in range(len(values))]


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs, rows):
    values = [plain_simhash(t) for _, t in rows]
    found = by_id(simhash.near_duplicates(docs))
    assert [found[i]["fingerprint"] % 2**64 for i, _ in rows] == values
    assert [found[i]["component_id"] for i, _ in rows] == components(values, 3)


@pytest.mark.parametrize("distance", range(0, 8))
def test_chains_of_segments_lose_no_link(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(12)]
    for v in list(values):
        for _ in range(6):
            values.append(v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(distance + 2))))
    values = sorted(set(values))
    frame = spark.createDataFrame([(v - (v >> 63 << 64), i) for i, v in enumerate(values)], "fingerprint long, id long")
    parent = components(values, distance)
    links = [(r["src"], r["dst"]) for r in simhash.similar_fingerprints(frame, distance).collect()]
    assert all((values[a] ^ values[b]).bit_count() <= distance for a, b in links)
    label = list(range(len(values)))
    for _ in values:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == parent


@pytest.mark.parametrize("group_rows", [suffixes.GROUP_ROWS, 2])
def test_repeated_bytes_match_brute_force(spark, rows, group_rows):
    rng = random.Random(13)
    # one common line among different texts, some of which also share what stands beside it
    line, beside = sentence(rng, 20), [sentence(rng, 15) for _ in range(3)]
    common = [f"{sentence(rng, 30)} {rng.choice(beside)}\n{line}\n{rng.choice(beside)} {sentence(rng, 30)}" for _ in range(12)]
    common += [f"{sentence(rng, 40)}\n{line}\n{sentence(rng, 40)}" for _ in range(12)]
    data = [(t or "").encode() for t in [*(t for _, t in rows), *common]]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    docs = spark.createDataFrame([*rows, *enumerate(common, len(rows))], "doc_id long, text string")
    found = by_id(suffixes.remove_repeated_bytes(docs, group_rows=group_rows))
    for i, d in enumerate(data):
        gone = {p for s in range(len(d) - 199) if seen[d[s : s + 200]] > 1 for p in range(s, s + 200)}
        assert found[i]["n_bytes"] == len(d) and found[i]["n_removed"] == len(gone)
        assert found[i]["n_spans"] == sum(p - 1 not in gone for p in gone)
        assert bytes(found[i]["kept"]) == bytes(b for p, b in enumerate(d) if p not in gone)


def test_later_line_runs_go_and_the_first_stays(docs, rows):
    found = by_id(lines.remove_repeated_lines(docs))
    texts = dict(rows)
    seen = set()
    for i, text in rows:
        split = (text or "").split("\n")
        count = [len(x.split()) for x in split]
        gone = set()
        for a in range(len(split)):
            for b in range(a + 1, len(split) + 1):
                if count[a] and count[b - 1] and sum(count[a:b]) >= 50:
                    run = tuple(x.strip() for x in split[a:b] if x.strip())
                    if run in seen:
                        gone |= set(range(a, b))
                    seen.add(run)
        want = None if text is None else "\n".join(x for n, x in enumerate(split) if n not in gone)
        assert found[i]["text"] == want and found[i]["n_removed"] == len(gone) and found[i]["spans"] == "kept"
    assert found[40]["text"] == texts[40] and found[41]["text"] == "\n".join([texts[41].split("\n")[0], texts[41].split("\n")[-1]])


def test_a_repeated_run_goes_to_its_last_line(spark):
    rng = random.Random(11)
    run = "\n".join(sentence(rng, n) for n in (60, 10, 10, 10, 10))
    texts = [run, run, f"{sentence(rng, 8)}\n{run}\n\n{sentence(rng, 7)}"]
    found = by_id(lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    first, *_, last = texts[2].split("\n")
    assert [found[i]["text"] for i in range(3)] == [run, "", f"{first}\n\n{last}"]


def test_windows_select_their_line_of_smallest_hash():
    rng = random.Random(12)
    split = [rng.choice(["", "  ", sentence(rng, 3), sentence(rng, 20), "one line again and again"]) for _ in range(400)]
    hashed = lambda line: xxhash.xxh64_digest(line.strip().encode())
    found = lines.windows("\n".join(split).encode())
    for mark, line, _, first, end in found:
        least = min(hashed(x) for x in split[first:end] if x.strip())
        assert mark == int.from_bytes(least, "big", signed=True)
        assert line == max(n for n in range(first, end) if split[n].strip() and hashed(split[n]) == least)
    assert len({line for _, line, *_ in found}) < len(found) / 2


def test_mix_fills_every_source(docs, rows):
    out = mixing.mix_sources(docs).collect()
    assert len(out) == len(rows)
    by_source = {}
    for r in out:
        assert r["size"] == len((r["text"] or "").split()) and r["taken"] <= 3 * r["size"]
        by_source.setdefault(r["source"], []).append(r)
    assert abs(sum(r[0]["target"] for r in by_source.values()) - sum(r["size"] for r in out)) < 1e-6
    for group in by_source.values():
        assert {r["source_size"] for r in group} == {sum(r["size"] for r in group)}
        assert abs(sum(r["taken"] for r in group) - group[0]["target"]) <= 0.5
    assert sorted((r["doc_id"], r["taken"]) for r in out) == sorted((r["doc_id"], r["taken"]) for r in mixing.mix_sources(docs).collect())
    read = mixing.mixed_texts(mixing.mix_sources(docs)).collect()
    assert all(len(r["text"].split()) == r["words"] for r in read)
    assert sum(r["words"] for r in read) == sum(r["taken"] for r in out)


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 1), ("b", 1000), ("c", 10), (None, 89)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # weights 1, 2, 3 and 1: a, c and the nameless source are full, b gets the rest
    assert found == {"a": 3.0, "c": 30.0, None: 267.0, "b": 800.0}


def poured(sizes, weights=(1, 2, 3), most=3):
    """Targets by sharing out what is left among the sources that aren't full, until none is above its limit."""
    weight = {name: weights[i % len(weights)] for i, name in enumerate(sorted(sizes))}
    full = {}
    while True:
        left, rest = sum(sizes.values()) - sum(full.values()), sum(w for n, w in weight.items() if n not in full)
        shares = {n: left * w / rest for n, w in weight.items() if n not in full} if rest else {}
        above = {n: most * sizes[n] for n, share in shares.items() if share > most * sizes[n]}
        if not above:
            return full | shares
        full |= above


def test_targets_match_plain_sharing_also_on_ties(spark):
    rng = random.Random(8)
    cases = [[100, 200, 300, 100], [10, 20], [0, 5, 0], [7], [0, 0]]
    cases += [[rng.choice([0, 1, 10, 20, 30, rng.randrange(1000)]) for _ in range(rng.randrange(1, 8))] for _ in range(12)]
    for case in cases:
        sizes = dict(zip("abcdefgh", case))
        found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
        assert {r["source"]: r["target"] for r in found.collect()} == pytest.approx(poured(sizes))


def test_mix_keeps_columns_that_sound_like_its_own(spark):
    data = [(i, "a b c", "s", "k", "r") for i in range(4)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, key string, Range string")
    out = mixing.mix_sources(docs)
    assert out.columns == [*docs.columns, "size", "source_size", "target", "taken"]
    assert {(r["key"], r["Range"], r["taken"]) for r in out.collect()} == {("k", "r", 3)}


def test_edited_passages_are_found(spark):
    rng = random.Random(3)
    items = [(i, sentence(rng, 30)) for i in range(20)] + [(20, ""), (21, None), (22, "short"), (23, None)]
    texts = []
    for i, item in items[:20]:
        edited = list(item)
        for n in rng.sample([n for n, c in enumerate(item) if c != " "], int(0.05 * len(item))):
            edited[n] = rng.choice("xyz")
        texts.append((i, f"{sentence(rng, 25)}\n{''.join(edited).upper()}  {sentence(rng, 25)}"))
    texts += [(100 + i, sentence(rng, 200)) for i in range(20)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 500):  # in one block and in several
        found = decontamination.find_passages(docs, bench, block_bytes=block).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(20)}
        assert all(abs(r["first_word"] - 25) <= 1 and abs(r["end_word"] - 55) <= 1 for r in found)
    left = decontamination.remove_contaminated(docs, bench)
    assert {r["doc_id"] for r in left.collect()} == {i for i, _ in texts if i >= 100}


def test_passages_in_accented_capitals_are_found(spark):
    item = "été déjà là où señor núñez comió piñón más allá del río "
    docs = spark.createDataFrame([(1, f"amber {item.upper()} birch"), (2, item[:30])], "doc_id long, text string")
    for passage in (item, item.upper()):
        bench = spark.createDataFrame([(5, passage)], "item_id long, text string")
        assert [tuple(r) for r in decontamination.find_passages(docs, bench).collect()] == [(1, 5, 0, 1, 13)]
        assert [r["doc_id"] for r in decontamination.remove_contaminated(docs, bench).collect()] == [2]


@pytest.mark.parametrize("frequent_words", [0, 8, 10000])
def test_language_model_matches_a_plain_one(spark, docs, rows, frequent_words):
    held = [i % 5 == 1 for i, _ in rows]
    found = by_id(language_model.score_documents(
        docs.withColumn("training", F.col("doc_id") % 5 != 1), frequent_words=frequent_words))
    count = Counter()
    tokenised = [(t or "").lower().encode().split() + [b""] for _, t in rows]
    for words, h in zip(tokenised, held):
        count.update([] if h else words)
    total = sum(count.values())
    for i, words in enumerate(tokenised):
        r = found[i]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(count[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(base)
    follows = Counter()
    for words, h in zip(tokenised, held):
        follows.update([] if h else zip([b"", *words], words))
    alone = lambda w: (count[w] + 0.5) / (total + 0.5 * (len(count) + 1))
    added = lambda w: language_model.PRIOR_WORDS * (count[w] + 1) ** language_model.GROWTH
    for i, words in enumerate(tokenised):
        score = sum(math.log10((follows[v, w] + added(v) * alone(w)) / (count[v] + added(v)))
                    for v, w in zip([b"", *words], words))
        assert found[i]["score"] == pytest.approx(score, abs=len(words) / language_model.STEPS)


def test_probabilities_after_a_word_sum_to_one():
    prior = np.array([0.5, 0.25, 0.125, 0.125])
    heads, second = np.array([7, 9], np.uint64), np.array([0, 2, 1], np.uint64)
    trie = language_model.PairTrie(heads, np.array([4, 5]), np.array([0, 0, 1]), second, np.array([3.0, 1.0, 5.0]), 0.5)
    for word, total in ((7, 4), (8, 0), (9, 5)):
        counts, shares = trie.look_up(np.full(4, word, np.uint64), np.arange(4, dtype=np.uint64))
        scores = language_model.log_probabilities(shares, counts, prior, 0.5)
        assert set(counts) == {total} and (10**scores).sum() == pytest.approx(1, abs=2e-3)


@pytest.mark.parametrize("n, top", [(0, 1), (1, 1), (1, 2**63), (900, 1000), (5000, 2**62), (3000, 40000)])
def test_elias_fano_finds_successors(n, top):
    rng = np.random.default_rng(n)
    values = np.unique(rng.integers(0, top, n, dtype=np.uint64))
    with tempfile.TemporaryFile() as file:
        packed = language_model.EliasFano(values, file)
    ask = np.concatenate([values, rng.integers(0, top + 5, 500, dtype=np.uint64)])
    place, found = packed.successor(ask)
    assert (place == np.searchsorted(values, ask)).all() and (found == np.isin(ask, values)).all()
    assert not n or (packed[np.arange(len(values))] == values).all()


def test_fingerprints_estimate_weighted_likeness(docs, rows):
    found = by_id(sampling.compare_with_next(docs))
    texts = [t or "" for _, t in rows]
    for i, text in enumerate(texts):
        after = texts[(i + 1) % len(texts)]
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = (Counter(t.lower().split()) for t in (text, edited))
        if a or b:
            assert abs(found[i]["near_edited"] - sum((a & b).values()) / sum((a | b).values())) < 0.3
    assert found[3]["fingerprint"] == found[45]["fingerprint"] == found[46]["fingerprint"]
    rng = random.Random(1)
    a, b = Counter({w: rng.randrange(1, 30) for w in WORDS[:12]}), Counter({w: rng.randrange(1, 30) for w in WORDS[4:]})
    drawn = sampling.weighted_samples([" ".join(c.elements()) for c in (a, b)], samples=4000)
    assert (drawn[0] == drawn[1]).mean() == pytest.approx(sum((a & b).values()) / sum((a | b).values()), abs=0.04)


def test_tokens_of_lines_add_up(docs, rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encoding, _ = tokens.encoder(ranks)
    found = {}
    for r in tokens.count_tokens(docs, ranks).collect():
        found.setdefault(r["doc_id"], []).append(r)
    for i, text in rows:
        parts = sorted(found[i], key=lambda r: r["section"])
        assert "".join((text or "")[r["first_char"] : r["end_char"]] for r in parts) == (text or "")
        assert sum(r["n_tokens"] for r in parts) == parts[0]["doc_tokens"] == len(encoding.encode_ordinary(text or ""))
    # a token over two borders goes to the section that holds most of it, then to the first
    assert tokens.owners(np.array([3, 9, 11]), np.array([0, 4, 8, 10])).tolist() == [0, 1, 2]


def test_long_runs_of_blanks_change_no_token():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding, _ = tokens.encoder(file.read())
    whole = lambda text: [t for part in tokens.encode(encoding, text) for t in part]
    for blank in (" ", "\n", "\t ", "\u3000"):
        run = blank * 12000
        for text in (run, f"a{run}", f"{run}b", f"a b{run}'s c{run}\n{run}é"):
            assert whole(text) == encoding.encode_ordinary(text)
    assert encoding.decode(whole(f"a{' ' * 5_000_000}b")) == f"a{' ' * 5_000_000}b"


def labelled(spark, spoil, column):
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(300):
        label = i % 4 == 0
        text = " ".join(sentence(rng, 12) for _ in range(rng.randrange(1, 9)))
        texts.append((i, spoil(rng, text) if label else text))
        labels.append((i, int(label) if column == "toxic" else int(not label)))
    texts += [(900, None), (901, "")]
    labels += [(902, None), (903, 7), (0, None)]
    return spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, f"doc_id long, {column} int")


def accuracy(scored, labels, column):
    both = scored.join(labels.where(f"{column} in (0, 1) and doc_id % 3 = 0"), "doc_id").collect()
    assert all(0 <= r["score"] <= 1 for r in scored.collect())
    return np.mean([(r["score"] >= 0.3) == r[column] for r in both])


def test_quality_on_held_out_texts(spark):
    docs, labels = labelled(spark, lambda rng, t: "".join(w + rng.choice(["###", "&&", "$$"]) + " " for w in t.split()), "quality")
    model = quality.fit_quality(docs, labels.where("doc_id % 3 > 0"))
    scored = quality.score_quality(docs, model)
    assert scored.count() == 302 and accuracy(scored, labels, "quality") > 0.95


def test_toxicity_on_held_out_texts(spark):
    # "grumbleworth" and the like are made-up insults
    def spoil(rng, text):
        words = text.split()
        words[rng.randrange(len(words))] = "grumble" + rng.choice(["worth", "ton", "wick", "ford"])
        return " ".join(words)

    docs, labels = labelled(spark, spoil, "toxic")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 3 > 0"))
    scored = toxicity.score_toxicity(docs, model)
    assert scored.count() == 302 and accuracy(scored, labels, "toxic") > 0.95


def test_toxicity_learns_from_long_texts_if_short_ones_are_few(spark):
    # "grumbleworth" is a made-up insult
    docs, labels = labelled(spark, lambda rng, t: f"{t} grumbleworth {t}", "toxic")
    assert docs.where("length(text) <= 20").count() <= 2
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 3 > 0"), fit_chars=20)
    assert model.network is not None
    scores = model.score([b"amber birch cedar grumbleworth delta ember", b"amber birch cedar delta ember"])
    assert scores[0] > scores[1]


def test_models_without_labels_give_a_constant(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r["score"] for r in quality.score_quality(docs, quality.fit_quality(docs, none)).collect()} == {0.5}
    assert len({r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).collect()}) == 1


def test_repeated_and_null_ids_and_empty_tables(spark):
    odd = spark.createDataFrame(
        [(1, "a b c", "s"), (1, "a b c", "s"), (1, "other text", None), (None, "a b c", "s"), (None, None, None)],
        "doc_id long, text string, source string",
    )
    bench = spark.createDataFrame([], "item_id long, text string")
    for frame, n in ((odd, 5), (odd.limit(0), 0)):
        assert simhash.near_duplicates(frame).count() == n
        assert suffixes.remove_repeated_bytes(frame).count() == n
        assert lines.remove_repeated_lines(frame).count() == n
        assert mixing.mix_sources(frame).count() == n
        assert sampling.compare_with_next(frame).count() == n
        assert decontamination.remove_contaminated(frame, bench).count() == n
        assert language_model.score_documents(frame.withColumn("training", F.lit(True))).count() == min(n, 1)


def test_pipeline_on_the_sample(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    out = corpus_pipeline.run(spark, source)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    assert out.columns == [*docs.columns, "epoch", "words"]
    assert out.select("doc_id", "epoch").distinct().count() == out.count() > 0
    assert len(corpus_pipeline.STAGES) == 5


def test_pipeline_with_clashing_columns_and_empty_tables(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet").limit(60)
    odd = docs.withColumns({name: F.lit("own") for name in ("score", "epoch", "words", "size")})
    for name, frame in (("odd", odd), ("none", odd.limit(0))):
        frame.write.parquet(f"{scratch}/{name}/documents.parquet")
        for table in ("labels", "benchmark"):
            spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{scratch}/{name}/{table}.parquet")
        out = corpus_pipeline.run(spark, f"{scratch}/{name}")
        assert out.columns == [*docs.columns, "score", "size", "epoch", "words"]
        rows = out.collect()
        assert {(r["score"], r["size"]) for r in rows} == ({("own", "own")} if name == "odd" else set())


def test_passages_of_any_length_are_found_with_all_their_edits():
    rng = random.Random(21)
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = lambda n: "".join(rng.choices(letters, k=n))
    for size in range(12, 120):
        passage = word(size)
        edited = list(passage)
        for at in sorted(rng.sample(range(1, size - 1), int(0.07 * size)), reverse=True):
            edited[at : at + 1] = rng.choice(["", "0", edited[at] + "0"])
        text = f"{word(rng.randrange(300))} {''.join(edited)} {word(40)}"
        (hit,) = decontamination.PassageIndex([(7, passage)]).find([word(500).encode(), text.encode()])
        assert hit[:2] == (1, 7) and hit[2] <= int(0.07 * size)


def test_repetitive_texts_take_time_in_proportion(spark):
    # made-up documents of one short line over and over, and a passage of dashes in a text of dashes
    loop = "\n".join(["amber birch cedar delta ember fjord"] * 60_000)
    docs = spark.createDataFrame([(1, loop), (2, loop)], "doc_id long, text string")
    found = by_id(lines.remove_repeated_lines(docs))
    assert found[2]["text"] == "" and found[2]["n_removed"] == 60_000 and found[1]["n_removed"] == 59_999
    dashes = decontamination.PassageIndex([(5, "-" * 80), (6, "-" * 90 + "+")])
    assert [hit[:3] for hit in dashes.find([b"-" * 300_000, b"-" * 70])] == [(0, 5, 0), (0, 6, 1)]
