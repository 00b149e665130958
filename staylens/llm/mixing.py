"""Mixing a corpus so that each source supplies a set number of words.

Every document gets a random key by hashing its id.  Within its source it is
taken in the order of these keys until the source's budget is spent; a source
whose budget exceeds its size is repeated whole first.  The running word counts
behind the cut are prefix sums in two steps: over equal ranges of the keys, then
over the documents of one range, so no task ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.text import WORD, unused
from staylens.session import checkpoint_root

# Source weights, dealt in the order of the sources' names and then again.
WEIGHTS = (1, 2, 3)
# How often a source may be repeated.
MOST_EPOCHS = 3
# Each source's keys are cut into 2**RANGE_BITS equal ranges.
RANGE_BITS = 12
SEED = 20


def word_count(text: str | Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD + "+")).cast("long"), F.lit(0).cast("long"))


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS
) -> DataFrame:
    """Words to take from each source, in all as many as there are.

    ``sizes`` has a row per source: ``source`` (null sorts last) and
    ``source_size``.  Weights are dealt in the order of the names.  A source
    gives ``most_epochs`` times its size at most; what is above is shared among
    the others by weight.  Adds ``target``.  Its windows see one row per source.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    dealt = F.array(*map(F.lit, weights))
    limits = sizes.select(
        "source", "source_size",
        F.element_at(dealt, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * most_epochs).alias("most"),
        F.sum("source_size").over(everything).alias("total"),
    ).withColumn("full_at", F.col("most") / F.col("weight"))
    # Sources reach their limits in the order of full_at.  If all before a source
    # are full, the rest share what is left at this level of words per weight; the
    # first source that isn't full at its level sets the level for all.
    filling = everything.orderBy("full_at", F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = limits.withColumn("level", level)
    # Sources further on would take no more than this level, so it is the greatest that keeps within its source.
    chosen = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.select(
        "source", "source_size",
        F.least(F.col("most").cast("double"), F.coalesce(chosen, F.lit(0.0)) * F.col("weight")).alias("target"),
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = SEED
) -> DataFrame:
    """Every document with the words that the mix takes from it.

    ``docs`` has ``doc_id``, ``text`` and ``source``; all its columns are kept,
    and ``size``, ``source_size``, ``target`` and ``taken`` are added (columns
    of these names are replaced).  ``taken`` counts repeats: a document read
    twice and then to its half has 2.5 times its size.  Each source's sum is its
    target, rounded; the document at the cut is taken in part.  A null text has
    no words, a null source is a source of its own, and the same rows give the
    same mix.  Rows that share an id are taken one after the other.
    """
    checkpoint_root(docs.sparkSession)
    own = docs.drop("size", "source_size", "target", "taken")
    name, key, part, begin = unused(own, "source_name", "key", "range", "range_start")
    hashed = F.xxhash64(F.lit(seed), "doc_id")
    sized = own.withColumns({
        "size": word_count("text"),
        name: F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
        key: hashed,
        part: F.shiftrightunsigned(hashed, 64 - RANGE_BITS),
    })
    # one short row per source and range, kept so that the texts are counted once for it
    ranges = sized.groupBy(name, part).agg(F.sum("size").alias("range_size")).checkpoint()
    sizes = ranges.groupBy(name).agg(F.sum("range_size").alias("source_size")).select(
        F.when(F.col(name) != "", F.substring(name, 2, 1 << 30)).alias("source"), "source_size"
    )
    targets = source_targets(sizes, weights, most_epochs).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias(name), "source_size", "target"
    )
    earlier = Window.partitionBy(name).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        name, part, F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias(begin)
    ).join(targets, name)
    within = Window.partitionBy(name, part).orderBy(key, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budget = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    before = F.col(begin) + F.coalesce(F.sum("size").over(within), F.lit(0))
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", budget - before))
    return sized.join(starts, [name, part]).withColumn("taken", taken.cast("long")).select(
        *own.columns, "size", "source_size", "target", "taken"
    )


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per reading of a document.

    Takes the rows of ``mix_sources``.  ``epoch`` counts a document's readings
    from 1 and ``words`` is what the reading takes; a text taken in part ends
    after its last word taken.  Documents of which nothing is taken are left out.
    """
    words = F.least(F.col("size"), F.col("taken") - (F.col("epoch") - 1) * F.col("size"))
    # a text parted before each word; blanks before the first word are a part of their own
    blank = r"[\x20\x09-\x0D]"
    parts = F.split("text", f"(?<={blank})(?!{blank})")
    lead = F.when(F.col("text").rlike(f"^{blank}"), 1).otherwise(0)
    cut = F.regexp_replace(F.array_join(F.slice(parts, 1, F.col("words").cast("int") + lead), ""), f"{blank}+$", "")
    return (
        mixed.where(F.col("taken") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))))
        .withColumn("words", words)
        .withColumn("text", F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("text")))
    )
