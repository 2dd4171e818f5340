import math
import random
from collections import Counter

import numpy as np
import pytest

from pluvia.llm import language_model as lm

# Texts in this file are made up for the tests.


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(lm, "SLICE_TOKENS", 700)
    monkeypatch.setattr(lm, "SEGMENT_TOKENS", 900)
    rng = random.Random(10)
    follow = {w: [f"w{rng.randint(0, 299)}" for _ in range(4)] for w in (f"w{i}" for i in range(300))}

    def sentence(n):
        words = ["w0"]
        while len(words) < n:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    texts = [sentence(rng.randint(1, 80)) for _ in range(600)] + [None, "", " \n", "W1 É unseen\tw1"]
    rows = [(i, i % 5 == 0, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")
    got = {r["doc_id"]: r for r in lm.score_texts(df, ~df["held_out"]).collect()}

    def split(text):
        return [w.lower() for w in (text or "").split()] + [None]

    counts = Counter(w for _, held, t in rows if not held for w in split(t))
    n, v = sum(counts.values()), len(counts)
    for i, _, text in rows:
        words = split(text)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
    held = [got[i] for i, h, _ in rows if h]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)  # pairs tell more than single words

    # The same model from exact counts. A rounded count is off by a fourth root of two, a share by twice that.
    pairs = Counter(p for _, h, t in rows if not h for p in zip([None, *split(t)], split(t)))

    def exact(text, weight, out=0):
        return sum(math.log10(weight * max(pairs[a, b] - out, 0) / max(counts[a] - out, 1) + (1 - weight) * (max(counts[b] - out, 0) + 1) / (n + v + 1))
                   for a, b in zip([None, *split(text)], split(text)))

    best = max(lm.PAIR_WEIGHTS, key=lambda w: sum(exact(t, w, 1) for _, h, t in rows if not h))
    near = [abs(got[i]["score"] - exact(t, best)) <= 0.151 * len(split(t)) for i, _, t in rows]
    assert sum(near) > 0.95 * len(near)  # the rest met an n-gram that the filter takes for a seen one


def test_columns_named_like_results_are_replaced(spark):
    df = spark.createDataFrame([(1, True, "a b", "x", 5), (2, False, "a b", "y", None)], "Score long, learn boolean, text string, fit string, n_known long")
    out = lm.score_texts(df, df["learn"])
    assert out.columns == ["learn", "fit", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert {(r["fit"], r["n_known"]) for r in out.collect()} == {("x", 3), ("y", 3)}


def test_filter_counts_within_a_step():
    rng = np.random.default_rng(11)
    keys, times = rng.integers(0, 2**63, 20_000, dtype=np.uint64), rng.integers(1, 2000, 20_000)
    segment = lm.filter_segment(keys, times, 10**9)
    model = lm.CountFilter(np.frombuffer(segment, np.uint8), [len(segment)])
    ratio = model.counts(keys) / times
    assert (ratio > 0.7).all() and np.mean(ratio < 1.5) > 0.95
    assert np.mean(model.counts(rng.integers(0, 2**63, 20_000, dtype=np.uint64)) > 0) < 0.05
    assert len(lm.filter_segment(keys, times, 5000)) <= 5000


def test_a_full_segment_keeps_every_ngram():
    keys = np.random.default_rng(12).integers(0, 2**63, 20_000, dtype=np.uint64)
    segment = lm.filter_segment(keys, np.ones(len(keys)), 5000)
    assert (lm.CountFilter(np.frombuffer(segment, np.uint8), [len(segment)]).counts(keys) > 0).all()


def test_pairs_seen_once_count_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(lm, "SEGMENT_TOKENS", 20_000)
    rng = random.Random(13)
    texts = [" ".join(f"w{rng.randint(0, 999)}" for _ in range(1000)) for _ in range(200)]
    mixed = [" ".join(rng.sample(t.split(), 1000)) for t in texts]
    df = spark.createDataFrame([(i, i >= 200, t) for i, t in enumerate(texts + mixed)], "doc_id long, held_out boolean, text string")
    got = {r["doc_id"]: r["score"] for r in lm.score_texts(df, ~df["held_out"]).collect()}
    assert all(got[i] > got[i + 200] + 100 for i in range(200))  # same words, but only one order was learned


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, True, "a b")], "doc_id long, held_out boolean, text string")
    row = lm.score_texts(df, ~df["held_out"]).first()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0.0)
    assert lm.score_texts(df.limit(0), ~df["held_out"]).count() == 0
