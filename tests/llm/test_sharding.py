import random
import zlib
from collections import defaultdict

from pluvia.llm import sharding

# Texts in this file are made up for the tests.


def test_shards_are_level_and_keep_copies_together(spark):
    rng = random.Random(6)
    texts = ["é" * min(5000, int(rng.paretovariate(1.1) * 40)) + str(k) for k in range(6000)]
    texts += [texts[0]] * 300 + [None, "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "shard long, text string")
    rows = sharding.assign_shards(df.withColumnRenamed("shard", "doc_id")).collect()
    assert len(rows) == len(texts)
    homes, loads = defaultdict(set), [0] * 24
    for r in rows:
        homes[r["text"] or ""].add(r["shard"])
        loads[r["shard"]] += len((r["text"] or "").encode()) + 8
    assert all(len(h) == 1 for h in homes.values())
    assert max(loads) - min(loads) < 0.01 * sum(loads) / 24


def test_rows_are_numbered_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CHUNK_ROWS", 5)
    df = spark.createDataFrame([(i % 400, i % 3) for i in range(1000)], "id long, shard int")
    slots = defaultdict(list)
    for r in sharding.number_rows(df, ["id"]).collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 3


def test_report(spark, scratch):
    spark.createDataFrame([(1, "aé"), (1, "aé"), (None, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = sharding.sharding_report(spark, scratch).collect()
    assert sorted((r["size"], r["text_crc32"]) for r in rows) == [(8, 0), (11, zlib.crc32("aé".encode())), (11, zlib.crc32("aé".encode()))]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.number_rows(sharding.assign_shards(df), ["doc_id"]).count() == 0
