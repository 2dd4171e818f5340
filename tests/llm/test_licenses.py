import random
import re

from pluvia.llm import licenses

# Texts in this file are made up for the tests.


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(text):
    words = split(text)
    out = []
    for label, name in licenses.NAMES.items():
        wanted = split(name)
        out += [(i, i + len(wanted), label) for i in range(len(words)) if words[i:i + len(wanted)] == wanted]
    return sorted(out)


def found(spark, texts, **how):
    rows = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), **how).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    return [r for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_names_match_a_plain_scan(spark):
    rng = random.Random(5)
    bits = ["MIT", "license", "License,", "apache", "general", "public", "General Public License", "é", "x\n", "\U0001f600", "2.0"]
    texts = [None, "", " .,\n", "license", "mit license", "MIT-License mit license", "mit license " * 3000]
    texts += [" ".join(rng.choice(bits) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    for text, row in zip(texts, found(spark, texts)):
        assert row["n_words"] == len(split(text))
        assert [(s.start, s.end, s.label) for s in row["spans"] if s.name] == places(text), text


def test_edited_notices_are_found_and_others_are_not(spark):
    notice = dict(licenses.NOTICES)["mit"]
    words = notice.split()
    put_in = " ".join([*words[:20], "really", *words[20:40], *words[42:]])
    half = " ".join(words[:len(words) // 2])
    shuffled = " ".join(random.Random(1).sample(words, len(words)))
    rows = found(spark, [f"start {notice} end", put_in, half, shuffled, f"{notice}\n\n{notice}", "Licensed under CC BY-NC-SA 4.0."])
    spans = [[(s.start, s.end, s.label) for s in r["spans"]] for r in rows]
    n = len(split(notice))
    assert spans == [[(1, n + 1, "mit")], [(0, n - 1, "mit")], [], [], [(0, n, "mit"), (n, 2 * n, "mit")], [(0, 8, "cc-by-nc-sa")]]
    assert rows[0]["spans"][0].score == 1 and 0.8 <= rows[1]["spans"][0].score < 1


def test_own_templates(spark):
    row, = found(spark, ["the acme terms apply"], names={"acme": "Acme Terms"}, notices=[])
    assert [tuple(s) for s in row["spans"]] == [(1, 3, "acme", 1.0, True)]


def test_odd_tables(spark, scratch):
    schema = "doc_id long, text string, words string, `key` string, label int"
    rows = [(1, "mit license", "x", "y", 1)] * 2 + [(1, "other", None, None, None), (None, None, None, None, None), (None, "MIT License", None, None, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_base"], r["first_word"], r["labels"], r["score"]) for r in licenses.license_report(spark, scratch).collect())
    assert got == [(0, 0, 0, None, "", 0.0), (0, 2, 1, 0, "mit", 1.0), (1, 1, 0, None, "", 0.0), (1, 2, 1, 0, "mit", 1.0), (1, 2, 1, 0, "mit", 1.0)]
    assert licenses.find_licenses(spark.createDataFrame([], schema)).count() == 0
