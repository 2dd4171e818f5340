import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from pluvia.llm import importance

# Texts in this file are made up for the tests.


def runs_of(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def brute(docs, target, longest=1, buckets=10_000):
    def counts(texts):
        return Counter(zlib.crc32(r) % buckets for t in texts for r in runs_of(t, longest)[1])

    corpus, wanted = counts(t for _, t in docs), counts(target)
    s, t = sum(corpus.values()), sum(wanted.values())
    rows = []
    for key, text in docs:
        n, runs = runs_of(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
                     for b in (zlib.crc32(r) % buckets for r in runs))
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        rows.append((n, key, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[0] >= 20), key=lambda r: (-r[4], r[1]))
    ranks = {r[1]: i + 1 for i, r in enumerate(able[:10 * len(able) // 100])}
    return sorted((*r[1:], ranks.get(r[1])) for r in rows)


def texts(n, seed=1):
    rng = random.Random(seed)
    words = ["the", "The", "énorme", "Énorme", "rain", "wind,", "x-y", "\U0001f600", "10", "\n", "gauge"] + [f"w{i}" for i in range(300)]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(0, 80))) for _ in range(n)]


def frame(spark, docs):
    return spark.createDataFrame([(k, t, 1, "x") for k, t in docs], "doc_id long, text string, rank int, `range` string")


def test_scores_and_ranks_match_a_plain_computation(spark):
    docs = list(enumerate([None, "", " ., ", "word " * 30_000, *texts(400)]))
    target = [None, "", *texts(20, 2), "wind and rain " * 30]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 2):
        got = importance.resample(frame(spark, docs), items, longest=longest).collect()
        assert sorted(map(tuple, got), key=lambda r: r[0]) == brute(docs, target, longest)


def test_table_tells_runs_apart_whose_hashes_agree(monkeypatch):
    monkeypatch.setattr(importance.xxhash, "xxh64_intdigest", lambda run: len(run))
    runs = [b"aa", b"bb", b"aa", b"c", b"bb", b"dd", b"aa"]
    table = importance.RunTable(runs, 97)
    assert [table.count[s] for s in table.slots] == [3, 2, 3, 1, 2, 1, 3]
    assert [table.bucket[s] for s in table.slots] == [zlib.crc32(r) % 97 for r in runs]


def test_odd_tables(spark):
    items = spark.createDataFrame([("wind",)], "text string")
    assert importance.resample(frame(spark, []), items).count() == 0
    rows = [(1, "rain " * 20)] * 20 + [(None, "wind " * 20)] * 10
    got = importance.resample(frame(spark, rows), items.limit(0)).collect()
    assert len(got) == 30 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    drawn = importance.drawn_documents(frame(spark, [(i, t) for i, t in enumerate(texts(60))]), items)
    assert drawn.columns == ["doc_id", "text", "rank", "range"] and 1 <= drawn.count() <= 6


def test_gains_favour_what_the_target_uses_more():
    assert np.sign(importance.bucket_gains(np.array([50, 50]), np.array([9, 1]))).tolist() == [1, -1]
