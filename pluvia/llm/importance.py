"""Importance resampling: draw the documents that look most like a target text.

Runs of words are hashed into a fixed number of buckets. A bucket's gain is high if the target
uses it more than the corpus does; a document's weight is the sum of gains over its runs. Noise
that only depends on the document's key turns the highest scores into a sample by weight.

Each batch of texts interns its runs in an open-addressed table, so a run that occurs often is
put into its bucket once. Slots are found by hash and confirmed by comparing bytes. Occurrences
keep the number of their slot, and fetch the bucket's gain through it.

Only counts by bucket reach the Spark driver. Documents are ranked in ranges of their score, so
no task sorts them all. Null, empty and wordless texts have no runs and weigh nothing. A null key
is written as an empty one. Repeated rows score alike and have ranks next to each other. Only the
key and the text are read, so no other column can clash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvia.llm.columns import read_table, stored
from pluvia.llm.decontamination import split_words

#: Words in the longest run.
LONGEST = 1
BUCKETS = 10_000
SEED = 2024
#: Shorter documents are never drawn.
LEAST_WORDS = 20
#: Documents drawn of a hundred.
PERCENT = 10
#: Bytes of text interned together; a longer text is interned alone.
TABLE_BYTES = 4_000_000


def word_runs(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by a space."""
    return words + [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]


class RunTable:
    """The different runs of a batch in an open-addressed table, each slot with its ``bucket`` and ``count``."""

    def __init__(self, runs: list[bytes], buckets: int):
        n = len(runs)
        size = 1 << max(1, 2 * n - 1).bit_length()
        keys, texts = np.fromiter(map(xxhash.xxh64_intdigest, runs), np.uint64, n), np.empty(n, object)
        texts[:] = runs
        owner = np.full(size, -1)
        #: For each occurrence the number of its slot.
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(n)
        while len(waiting):
            at = self.slots[waiting]
            free = owner[at] < 0
            owner[at[free]] = waiting[free]
            held = owner[at]
            same = keys[held] == keys[waiting]
            same[same] = texts[held[same]] == texts[waiting[same]]
            waiting = waiting[~same]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        self.bucket, self.count = np.zeros(size, np.int64), np.bincount(self.slots, minlength=size)
        self.bucket[used] = [zlib.crc32(run) % buckets for run in texts[owner[used]]]


def _interned(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[list[int], np.ndarray, RunTable]]:
    """Texts group by group: the words of each, where its runs begin and end, and the table of all runs."""
    words, ends, runs, size = [], [0], [], 0
    for text in texts.cast(pa.binary()):
        text = text.as_py()
        own = split_words(text)
        words.append(len(own))
        runs += word_runs(own, longest)
        ends.append(len(runs))
        size += len(text or b"")
        if size > TABLE_BYTES:
            yield words, np.array(ends), RunTable(runs, buckets)
            words, ends, runs, size = [], [0], [], 0
    if words:
        yield words, np.array(ends), RunTable(runs, buckets)


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, table in _interned(batch.column(0), longest, buckets):
                np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    counts = np.zeros(buckets, np.int64)
    for bucket, runs in texts.select(text).mapInArrow(count, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs")).collect():
        counts[bucket] = runs
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more the target uses each bucket, smoothed by one, as whole numbers."""
    n = len(corpus)
    return np.floor(1000 * np.log((target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n)))).astype(np.int64)


def _weigh(text: Column, gains: np.ndarray, longest: int) -> Column:
    @F.arrow_udf("n_words long, n_features long, weight long")
    def of(texts: pa.Array) -> pa.Array:
        found = [np.zeros((3, 0), np.int64)]
        for words, ends, table in _interned(texts, longest, len(gains)):
            sums = np.concatenate([[0], np.cumsum(gains[table.bucket][table.slots])])
            found.append(np.array([words, np.diff(ends), np.diff(sums[ends])]))
        return pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))), ["n_words", "n_features", "weight"])

    return of(text)


def _ranked(scored: DataFrame) -> DataFrame:
    """Add ``rank``, from 1 for the highest score; of equal scores the smaller key comes first."""
    order = [F.desc("score"), F.asc("key")]
    ranges = stored(scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "importance-ranges")
    sizes = ranges.groupBy("range").agg(F.count("*").alias("rows"))
    starts = sizes.select("range", (F.sum("rows").over(Window.orderBy("range")) - F.col("rows")).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.withColumn("place", place).join(starts, "range").withColumn("rank", F.col("place") + F.col("before"))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text", longest: int = LONGEST,
             buckets: int = BUCKETS, seed: int = SEED, least_words: int = LEAST_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: its ``key``, ``n_features`` (runs), ``weight``, ``score``, and its ``rank`` if it is drawn.

    Of the documents with at least ``least_words`` words, ``percent`` of a hundred are drawn, rounded down.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 2.0**32)))
    weighed = docs.select(F.col(key).alias("key"), _weigh(F.col(text), gains, longest).alias("of"))
    scored = stored(weighed.select("key", "of.*").withColumn("score", F.col("weight") + gumbel), "importance-scores")
    able = F.col("n_words") >= least_words
    drawn = percent * scored.where(able).count() // 100
    ranked = _ranked(scored.where(able)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = ["key", "n_features", "weight", "score", "rank"]
    others = scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(columns).union(others.select(columns)).withColumnRenamed("key", key)


def drawn_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", **how) -> DataFrame:
    """The documents drawn, unchanged. Rows that share a key are drawn together."""
    return docs.join(resample(docs, target, key, **how).where("rank IS NOT NULL").select(key), key, "left_semi").select(docs.columns)


def resampling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of every document, with the benchmark's items as the target."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
