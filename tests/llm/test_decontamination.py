import random
import re
import tracemalloc

import numpy as np

from pluvia.llm import decontamination as d
from pluvia.llm.fm_index import PhraseIndex, sorted_suffixes

# Texts in this file are made up for the tests.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(texts, items):
    out = []
    for t in texts:
        words, hit, found = WORD.findall(lowered(t)), set(), set()
        for item, text in items:
            w = WORD.findall(lowered(text))
            for window in [w[i:i + 13] for i in range(max(1, len(w) - 12))] if w else []:
                for i in range(len(words) - len(window) + 1):
                    if words[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found |= {item} - {None}
        out.append((len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    return out


def corpus(seed):
    rng = random.Random(seed)
    some = ["a", "B", "c,", "é", "Écu", "d_e", "7", "\x00", "Σ"]
    items = [(i, " ".join(rng.choice(some) for _ in range(n))) for i, n in enumerate([20, 13, 14, 3, 5, 40, 0])]
    items += [(3, "repeated id b"), (None, "no id here"), (9, None)]
    texts = [None, "", "...", " ".join(rng.choice(some) for _ in range(3000))]
    for _ in range(60):
        words = [rng.choice(some) for _ in range(rng.randint(1, 60))]
        if rng.random() < 0.5:
            words[rng.randrange(len(words)):0] = (rng.choice(items)[1] or "").split()
        texts.append(" ".join(words))
    texts += [t + " " + (items[5][1] or "") for t in texts[3:8]] + ["no ID here", texts[3]]
    return texts, items


def test_matches_a_plain_search(spark, monkeypatch):
    texts, items = corpus(1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "found")
    table = spark.createDataFrame(items, "item_id long, text string")
    want = brute(texts, items)
    for shard, block, windows in ((1_000_000, 10**6, 10**6), (50, 60, 3)):  # also with texts, items and windows in pieces
        monkeypatch.setattr(d, "SHARD_WORDS", shard)
        monkeypatch.setattr(d, "WINDOWS_AT_ONCE", windows)
        monkeypatch.setattr(d, "BLOCK_BYTES", block)
        got = sorted(d.find_passages(docs, table).collect())
        assert [(p.n_words, p.n_hit, p["items"], p.contaminated) for _, _, p in got] == want
        assert all(sum(s.end - s.start for s in p.spans) == p.n_hit for _, _, p in got)
    assert d.clean_documents(docs, table).columns == docs.columns


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert d.find_passages(docs, items).count() == 0
    one = spark.createDataFrame([(1, "some words")], docs.schema)
    assert d.find_passages(one, items).first()["passages"].n_words == 2


def test_suffixes_are_sorted_and_phrases_found():
    rng = np.random.default_rng(2)
    texts = [rng.integers(1, 4, n) for n in (50, 1, 7, 300)]
    texts += [texts[3], texts[3][5:]]
    index = PhraseIndex(texts, 3)
    for length in (1, 2, 5, 9):
        phrases = np.stack([texts[3][i:i + length] for i in range(20)] + [np.full(length, 2)])
        got = set(zip(*(x.tolist() for x in index.find(phrases))))
        want = {(r, k, i) for r, p in enumerate(phrases.tolist()) for k, t in enumerate(texts)
                for i in range(len(t) - length + 1) if t[i:i + length].tolist() == p}
        assert got == want
    symbols = np.concatenate([np.append(t, 0) for t in texts])
    order = sorted_suffixes(symbols, 2)
    ends = np.flatnonzero(symbols == 0)
    keys = [(*(symbols[i:ends[np.searchsorted(ends, i)]] + 10**6).tolist(), int(ends[np.searchsorted(ends, i)])) for i in order]
    assert keys == sorted(keys)


def test_many_test_items_take_little_memory():
    rng = random.Random(3)
    some = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(50_000)]
    items = [(i, " ".join(rng.choices(some, k=200))) for i in range(2000)]  # 2.4 MB
    tracemalloc.start()
    phrases = d.Phrases(items)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 15 * sum(len(t) for _, t in items)
    assert [len(g[1]) for g in phrases.groups] == [2000 * 188]
