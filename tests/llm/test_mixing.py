import math
from collections import Counter, defaultdict

from pluvia.llm import mixing

# Texts in this file are made up for the tests.


def documents(spark, sizes, words=10):
    rows = [(i * 100_000 + k, f"w{k} " * words, s, "mine") for i, (s, n) in enumerate(sizes.items()) for k in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, mix string")


def test_small_sources_are_repeated_up_to_the_limit(spark):
    sizes = {"big": 4000, "mid": 1500, "small": 500, None: 250}
    df = documents(spark, sizes)
    rows = mixing.mix_sources(df).collect()
    times = Counter(r["source"] for r in rows)
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in df.collect()}
    a = 1 - math.log(2) / math.log(4000 / 250)  # the exponent that doubles the smallest source
    for s, n in sizes.items():
        assert abs(times[s] - n * (4000 / n) ** (1 - a)) <= 1.01, s
    copies = defaultdict(list)
    for r in rows:
        assert 0 <= r["mix"].position < 1
        copies[r["doc_id"]].append(r["mix"].copy)
    assert all(sorted(c) == list(range(len(c))) for c in copies.values())
    early = Counter(r["source"] for r in rows if r["mix"].position < 0.5)
    assert all(abs(early[s] / times[s] - 0.5) < 0.1 for s in sizes)
    assert mixing.mixed_documents(df).columns == df.columns


def test_entropy_limits_the_mix(spark):
    df = documents(spark, {"a": 900, "b": 100})
    times = Counter(r["source"] for r in mixing.mix_sources(df, max_repeats=100, entropy=0.8).collect())
    p = times["b"] / (times["a"] + times["b"])
    assert abs(-(p * math.log2(p) + (1 - p) * math.log2(1 - p)) - 0.8) < 0.01


def test_empty_texts_repeated_rows_and_one_source(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a b", "y"), (3, "a b", "y"), (None, "c", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.mixed_documents(df).distinct().count() == 4
    assert mixing.mixed_documents(df.limit(0)).count() == 0
    assert mixing.mixed_documents(df.limit(2)).count() == 2
