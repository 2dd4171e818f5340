import math
import random
import re
from collections import Counter

import numpy as np

from pluvia.llm import quality

# Texts in this file are made up for the tests.


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    held = set()
    for i, w in enumerate(zip(words, words[1:], words[2:])):
        if windows[w] > 1:
            held |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (n, sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(held), n < 50 or 100 * len(held) > 50 * n)


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality string")


def test_counts_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "a a a a", "one two", "x y <b>&amp;\n\n \nx y <b>&amp;", "é\U0001f600 " * 60]
    texts += [" ".join(rng.choice(["a", "b", "c|", "d\n", "éé"]) for _ in range(rng.randint(1, 120))) for _ in range(40)]
    texts.append(" ".join(str(rng.randint(0, 3000)) for _ in range(30_000)))
    df = documents(spark, [(i, t, None, None, "old") for i, t in enumerate(texts)])
    for r in quality.measure(df).collect():
        q = r["quality"]
        got = (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed)
        assert got == brute(texts[r["doc_id"]])


def test_outliers_of_their_own_source_are_rejected(spark):
    rng = random.Random(2)

    def prose(letters, n=150):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(max(1, int(rng.gauss(letters, 2))))) for _ in range(n))

    rows = [(i, prose(5), "en", "a", None) for i in range(400)] + [(1000 + i, prose(12), "de", "b", None) for i in range(250)]
    rows += [(5000 + i, prose(12), "en", "a", None) for i in range(60)] + [(6000, prose(5), None, None, None), (6001, None, "en", "a", None)]
    df = quality.good_documents(documents(spark, rows))
    assert df.columns == ["doc_id", "text", "lang", "source", "quality"]
    kept = {r["doc_id"] for r in df.collect()}
    assert kept == {*range(400), *range(1000, 1250), 6000}


def test_empty_table(spark):
    assert quality.good_documents(documents(spark, [])).count() == 0


def test_limit_leaves_the_stated_tail():
    assert abs(quality._chi2_above(quality.chi2_limit(0.01, 4), 4) - 0.01) < 1e-9
    assert abs(quality.chi2_limit(0.05, 4) - 9.4877) < 1e-3


def plain_distances(rows):
    """Distances from a minimum covariance determinant found by sorting all rows in every step."""
    x = np.array(rows)
    floor = np.diag([s**2 for s in quality.SPREADS.values()])
    q = np.percentile(x, [25, 50, 75], axis=0)
    centre, spread = q[1], np.diag(((q[2] - q[0]) / 1.349) ** 2) + floor
    widen = quality.BULK / (1 - quality._chi2_above(quality.chi2_limit(1 - quality.BULK), 6))
    for _ in range(30):
        away = np.einsum("ni,ij,nj->n", x - centre, np.linalg.inv(spread), x - centre)
        near = x[np.argsort(away, kind="stable")[:int(np.ceil(quality.BULK * len(x)))]]
        centre, spread = near.mean(axis=0), np.cov(near.T, bias=True) * widen + floor
    return np.sqrt(np.einsum("ni,ij,nj->n", x - centre, np.linalg.inv(spread), x - centre))


def repetitive(rng, lines, repeated):
    own = [" ".join(prose_words(rng, 12)) for _ in range(lines - repeated)]
    return "\n".join(own + own[:1] * repeated)


def prose_words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(max(1, int(rng.gauss(5, 2))))) for _ in range(n)]


def test_small_groups_are_judged_as_by_a_plain_computation(spark):
    rng = random.Random(3)
    texts = [repetitive(rng, 20, rng.choice([0, 0, 0, 1, 2])) for _ in range(60)]
    texts += [repetitive(rng, 20, 9), repetitive(rng, 20, 3), " ".join(prose_words(rng, 100)) + " | <" * 100]
    measured = quality.measure(documents(spark, [(i, t, "en", "a", None) for i, t in enumerate(texts)]))
    got = {r["doc_id"]: r["quality"] for r in quality.judge(measured, quality.estimate(measured)).collect()}
    vectors = [(math.log((q.word_chars + 500) / (q.n_words + 100)), math.log1p(q.n_symbols / q.n_words), q.n_dup_lines / q.n_lines, q.n_repeat_words / q.n_words)
               for _, q in sorted(got.items())]
    want = plain_distances(vectors)
    limit = math.sqrt(quality.chi2_limit(quality.TAIL))
    assert [got[i].kept for i in range(len(texts))] == [d <= limit for d in want]
    assert [i for i, q in got.items() if not q.kept] == [60, 62]


def test_the_only_document_of_a_language_is_judged(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(prose_words(rng, 150)), "en", "a", None) for i in range(40)]
    rows += [(100, " ".join(prose_words(rng, 150)), "is", None, None), (101, "#|< ".join(prose_words(rng, 150)), "fo", "b", None)]
    measured = quality.measure(documents(spark, rows))
    kept = {r["doc_id"]: (r["quality"].kept, r["quality"].distance is not None) for r in quality.judge(measured, quality.estimate(measured)).collect()}
    assert kept == {i: (i != 101, True) for i in [*range(40), 100, 101]}
