import random

import numpy as np
import xxhash

from pluvia.llm import simhash

# Texts in this file are made up for the tests.


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, ids, max_bits=3):
    lowest = dict(enumerate(range(len(prints))))

    def root(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                lowest[max(root(i), root(j))] = min(root(i), root(j))
    named = {}
    for i, d in enumerate(ids):
        named.setdefault(root(i), []).append(d)
    return [min(d for d in named[root(i)]) for i in range(len(ids))]


def test_fingerprints_match_a_plain_count():
    rng = random.Random(3)
    texts = ["", " ", "One", "one TWO", "É é É", "a b c " * 400] + [" ".join(str(rng.random()) for _ in range(n)) for n in (3, 4, 255, 258, 900)]
    assert [simhash.fingerprint(t.encode()) for t in texts] == [brute_fingerprint(t) for t in texts]


def test_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 20)  # many shards, and crowded ones cut into chunks
    rng = random.Random(4)
    base = [" ".join(str(rng.randint(0, 10**6)) for _ in range(60)) for _ in range(120)]
    texts = base + [t + " more" for t in base[:60]] + base[:10] + [None, "", " \n"]
    for _ in range(150):  # a crowd of copies with small changes
        w = base[0].split()
        w[rng.randrange(60)] = str(rng.random())
        texts.append(" ".join(w))
    ids = rng.sample(range(10**6), len(texts))
    df = spark.createDataFrame(list(zip(ids, texts, ["x"] * len(ids))), "doc_id long, text string, fp string")
    got = {r["doc_id"]: r["near"] for r in simhash.near_duplicates(df).collect()}
    prints = [brute_fingerprint(t) for t in texts]
    want = brute_components(prints, ids)
    assert [got[i]["component_id"] for i in ids] == want
    assert [got[i]["fingerprint"] % 2**64 for i in ids] == prints
    kept = simhash.one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want))


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "x y z"), (None, "x y z"), (None, "a b c"), (7, "q r s")]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(["Row(doc_id=1, text='a b c')", "Row(doc_id=None, text='x y z')", "Row(doc_id=7, text='q r s')"])


def test_empty_table(spark):
    assert simhash.one_of_each(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_close_pair_meets_in_a_shard():
    rng = np.random.default_rng(5)
    points = rng.integers(0, 2**63, 4000, dtype=np.uint64)
    near = points ^ (np.uint64(1) << rng.integers(0, 32, 4000).astype(np.uint64))
    tree = simhash.VantageTree(points, 0, 1, 100)
    assert tree.shards > 20
    homes = [{}, {}]
    for home, some in zip(homes, (points, near)):
        for r, s in zip(*tree.shards_of(some)):
            home.setdefault(int(r), set()).add(int(s))
    assert all(homes[0][i] & homes[1][i] for i in range(4000))
