"""Temperature mixing: how often each source's documents appear in the training stream.

Raising the sources' token shares to a power below one lifts small sources. The power is found
by bisection, so that the mix reaches a target entropy or repeats no source more than a given
number of times. The stream is as long as the source repeated least allows when each of its
documents appears once: no document is left out, and all other sources are repeated.

Each source is laid out as permutations of its documents, one after the other, until its budget
of tokens is used up; the last permutation stops at the document where the budget ends. The
permutations of all sources are stretched over the same stream and cut into blocks, so every
block holds the target mix.

A document's place in a permutation is a hash of its key. The cut in the last permutation is
found from token counts per hash range, then within one range, so no source is ever gathered or
sorted in one task. Repeated rows share a hash and their fate. A null source is a source of its
own; null and empty texts hold no tokens and follow their source. Tokens are counted as words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvia.llm.columns import read_table, stored, unused_name, words

#: No source appears more often than this for each time the least repeated source does.
MAX_REPEATS = 2.0
#: Tokens in a block of the stream.
BLOCK_TOKENS = 1_000_000
#: Hash ranges in which a source's tokens are counted.
RANGES = 4096
SEED = 17
#: Exponents tried in one pass over the shares: as many as five halvings.
TRIES = 31


def _exponent(shares: DataFrame, max_repeats: float, entropy: float) -> float:
    """The smallest exponent up to 1 whose mix keeps both limits; a larger one gives a less even mix."""
    low, high = 0.0, 1.0
    for _ in range(6):
        tries = [low + (high - low) * k / (TRIES + 1) for k in range(TRIES + 1)]
        sums = [F.expr(f"struct(sum(exp({a}D * log_share)) AS z, sum(exp({a}D * log_share) * {a}D * log_share) AS y)") for a in tries]
        n, least, most, *found = shares.agg(F.count("*"), F.min("log_share"), F.max("log_share"), *sums).first()
        for a, (z, y) in zip(tries, found):
            if n < 2 or (math.exp((1 - a) * (most - least)) <= max_repeats and math.log(z) - y / z <= entropy * math.log(n) + 1e-12):
                high = a
                break
            low = a
        if high == low:
            break
    return high


def _plan(docs: DataFrame, source: str, place: Column, tokens: Column, max_repeats: float, entropy: float) -> DataFrame:
    """For each source the times it appears, and where in the last permutation its budget ends."""
    rows = stored(docs.select(F.col(source).cast("string").alias("source"), place.alias("place"), tokens.alias("tokens")), "mix-tokens")
    ranges = stored(rows.groupBy("source", F.shiftrightunsigned("place", 51).alias("range")).agg(F.sum("tokens").alias("tokens")), "mix-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("tokens").alias("total"))
    shares = stored(sizes.where("total > 0").select("source", "total", F.log("total").alias("log_share")), "mix-shares")
    a = _exponent(shares.withColumn("log_share", F.col("log_share") - math.log(max(1, shares.agg(F.sum("total")).first()[0] or 1))), max_repeats, entropy)
    most = shares.agg(F.max("log_share")).first()[0] or 0.0
    times = shares.select(F.col("source").alias("of"), F.exp((1 - a) * (most - F.col("log_share"))).alias("times"), "total").withColumn(
        "budget", (F.col("times") - F.floor("times")) * F.col("total"))
    end = F.sum("tokens").over(Window.partitionBy("source").orderBy("range"))
    last = (ranges.join(times, F.col("source").eqNullSafe(F.col("of"))).withColumn("end", end)
            .where((F.col("end") > F.col("budget")) & (F.col("end") - F.col("tokens") <= F.col("budget")))
            .select("of", "times", "total", "range", (F.col("budget") - F.col("end") + F.col("tokens")).alias("left")))
    last = stored(last, "mix-budgets")
    so_far = F.sum("tokens").over(Window.partitionBy("source").orderBy("place"))
    cuts = (rows.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.shiftrightunsigned("place", 51) == F.col("range")))
            .withColumn("past", so_far > F.col("left")).where("past").groupBy("source").agg(F.min("place").alias("cut")))
    return stored(last.join(cuts, F.col("of").eqNullSafe(F.col("source"))).select("of", "times", "total", "cut"), "mix-plan")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                max_repeats: float = MAX_REPEATS, entropy: float = 1.0, into: str = "mix") -> DataFrame:
    """Each document as often as the mix has it, with the struct ``into``: the number of the
    ``copy``, its ``position`` in the stream (from 0 to 1) and the ``block`` that it falls in.

    The mix is the most even one that repeats no source more than ``max_repeats`` times and
    whose entropy is at most the share ``entropy`` of the highest possible.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), key, text), 1)
    plan = _plan(docs, source, place, F.size(words(F.col(text))).cast("long"), max_repeats, entropy)
    blocks = math.ceil((plan.agg(F.sum(F.col("times") * F.col("total"))).first()[0] or 0) / BLOCK_TOKENS)
    names = [unused_name(docs, c) for c in plan.columns]
    at, copy = unused_name(docs, "place"), unused_name(docs, "copy")
    times = F.greatest(F.coalesce(F.col(names[1]), F.lit(1.0)), F.lit(1.0))
    copies = F.floor(times) + F.when(F.col(at) < F.col(names[3]), 1).otherwise(0)
    position = F.least((F.col(copy) + F.col(at) / F.lit(2.0**63)) / times, F.lit(1 - 1e-12))
    return (docs.withColumn(at, place).join(plan.toDF(*names), F.col(source).cast("string").eqNullSafe(F.col(names[0])), "left")
            .withColumn(copy, F.explode(F.sequence(F.lit(0), copies.cast("int") - 1)))
            .withColumn(into, F.struct(F.col(copy).alias("copy"), position.alias("position"),
                                       F.floor(position * blocks).alias("block")))
            .drop(*({at, copy, *names} - {into})))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, repeated ones as several rows, with the columns they came with."""
    into = unused_name(docs, "mix")
    return mix_sources(docs, into=into).drop(into)


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training stream over all documents: who appears, how often, and in which block."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "source", "mix.copy", "mix.block", "mix.position")
