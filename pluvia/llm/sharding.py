"""Sharding by longest-processing-time scheduling: shards of near equal size, copies together.

Documents with equal texts form a group that must not be split. Groups go to shards from the
largest to the smallest, each to the shard with the least load, which a heap finds.

Only large groups, of which there can be few, are scheduled on their own. The many small ones
are first thrown together at random into bundles of ever smaller expected size, so the list to
schedule has a fixed length however large the corpus is, and its small end evens out the loads.

A null text counts as empty. Repeated rows are copies of each other.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvia.llm.columns import read_table, stored, unused_name

SHARDS = 24
#: Bytes that a document takes beside its text.
ROW_BYTES = 8
#: A group above the average load of a shard, divided by this, is scheduled on its own.
PARTS = 64
#: Bundles halve in expected size from level to level; each level has four per shard.
LEVELS = 24
#: Rows numbered together within a shard.
CHUNK_ROWS = 2000


def row_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def schedule(items: list[tuple[str, int, int]], shards: int) -> list[tuple[str, int, int]]:
    """(kind, number, shard) of each (kind, number, size): the largest first, each to the least loaded shard."""
    loads = [(0, s) for s in range(shards)]
    placed = []
    for kind, number, size in sorted(items, key=lambda x: (-x[2], x[:2])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((kind, number, shard))
    return placed


def _bundle(group: Column, shards: int) -> Column:
    """Number of the bundle that a small group belongs to: half of all groups are on level 0, a quarter on level 1 ..."""
    chance = (F.pmod(F.xxhash64(F.lit("level"), group), F.lit(2**40)) + 1) / F.lit(2.0**40)
    level = F.least(F.floor(-F.log2(chance)), F.lit(LEVELS - 1))
    return level * (4 * shards) + F.pmod(F.xxhash64(F.lit("bundle"), group), F.lit(4 * shards))


def assign_shards(docs: DataFrame, shards: int = SHARDS, text: str = "text", into: str = "shard") -> DataFrame:
    """Add the column ``into``, the number of the shard from 0 that each document goes to."""
    group = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    groups = stored(docs.groupBy(group.alias("group")).agg(F.sum(row_size(F.col(text))).alias("size")), "shard-groups")
    limit = (groups.agg(F.sum("size")).first()[0] or 0) / (shards * PARTS)
    large = groups.where(F.col("size") > limit)  # fewer than shards * PARTS
    bundles = groups.where(F.col("size") <= limit).groupBy(_bundle(F.col("group"), shards).alias("bundle")).agg(F.sum("size"))
    items = [(kind, *row) for kind, part in (("group", large), ("bundle", bundles)) for row in part.collect()]
    own, kind, number, shard = (unused_name(docs, c) for c in ("own", "kind", "number", "placed"))
    placed = docs.sparkSession.createDataFrame(schedule(items, shards), f"`{kind}` string, `{number}` long, `{shard}` int")

    def lookup(name: str) -> DataFrame:
        return F.broadcast(placed.where(F.col(kind) == name).drop(kind))

    alone = lookup("group").toDF(f"{number}_group", f"{shard}_group")
    return (docs.withColumn(own, group)
            .join(alone, F.col(own) == F.col(f"{number}_group"), "left")
            .join(lookup("bundle"), _bundle(F.col(own), shards) == F.col(number), "left")
            .withColumn(into, F.coalesce(f"{shard}_group", shard))
            .drop(*({own, number, shard, f"{number}_group", f"{shard}_group"} - {into})))


def number_rows(placed: DataFrame, order: list[str], shard: str = "shard", into: str = "slot") -> DataFrame:
    """Add the column ``into``: the rows of each shard numbered from 0 without gaps.

    Rows are dealt to chunks by a hash of the columns ``order``. Chunks are numbered by their
    sizes and rows within their chunk, so no task sorts a whole shard.
    """
    chunks = math.ceil(placed.count() / (SHARDS * CHUNK_ROWS)) or 1
    rows = placed.withColumn("chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    sizes = rows.groupBy(shard, "chunk").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy(shard).orderBy("chunk")) - F.col("rows")
    at = F.row_number().over(Window.partitionBy(shard, "chunk").orderBy(*order)) - 1
    starts = sizes.select(shard, "chunk", before.alias("before"))
    return rows.withColumn(into, at).join(starts, [shard, "chunk"]).withColumn(into, F.col(into) + F.col("before")).drop("chunk", "before")


def sharded_documents(docs: DataFrame) -> DataFrame:
    """The documents with their ``shard``."""
    return assign_shards(docs)


def sharding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, shard and place in it of every document."""
    docs = assign_shards(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    rows = stored(docs.select(
        "doc_id", row_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard"), "shard-rows")
    return number_rows(rows, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
