import random
import re
import time

from pluvia.llm import secrets

# All names, keys and addresses in this file are made up for the tests.
ASSIGN = re.compile(r"""(?a:(?i:(password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KEY, HEX = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2


def strong(text):
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 12]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text or "") if len(m[0]) >= 16]
    return [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(out)]


def found(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(secrets.find_secrets(df).collect())
    return [[f"{s.kind}:{s.start}:{s.end}" for s in r["secrets"]] for r in rows]


def test_strong_findings_match_a_plain_scan(spark):
    rng = random.Random(7)
    bits = ["token", "TOKEN", "api_key", "ApiKey", "secret", " = ", "=", ": ", '"', "'", " ", "é", "\U0001f600", "abcdefghijkl", "short", KEY, "AKIA", HEX, "\n", "0f" * 8, "ſecret"]
    texts = [None, "", HEX, KEY + KEY, "token = secret: abcdefghijklmnop", f"{HEX} " * 500]
    texts += ["".join(rng.choice(bits) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    for text, got in zip(texts, found(spark, texts)):
        assert [s for s in got if s.split(":")[0] in ("assign", "access", "hex")] == strong(text), text


def test_weak_parts_need_a_complement_in_scope(spark):
    far = " word" * 60
    alone, service = "login: maria", "https://db.example.com/x"
    texts = [alone, service, "pass = hunter22", f"{alone} pass = hunter22", f"{alone}{far} pass = hunter22",
             f"{service} {HEX}", f"{service} {alone}", f"{KEY} pass = hunter22"]
    kinds = [[s.split(":")[0] for s in spans] for spans in found(spark, texts)]
    assert kinds == [[], [], [], ["login", "token"], [], ["endpoint", "hex"], [], ["access", "token"]]


def test_long_secrets_are_linked_to_their_key_id(spark):
    bare = "wJ4rXUt/nF3MIkT7" + "dENGbPx+RfiCYz5EK8LQ2abc"
    path = "https://example.com/aB3/" + "Xy7/" * 10
    texts = [f"{KEY} aws_secret_access_key = {bare}", f"{KEY}\n{bare}\n", bare, f"login: maria private_key={bare}", f"{KEY} token = {bare}",
             path, "login: maria /usr/lib/Python3/site/packages/documentation/index", f"access_key={bare}", f"{bare} login: maria"]
    kinds = [[s.split(":")[0] for s in spans] for spans in found(spark, texts)]
    assert kinds == [["access", "token"], ["access", "unnamed"], [], ["login", "token"], ["access", "assign"], [], [], [], ["unnamed", "login"]]


def test_report_on_odd_rows(spark, scratch):
    spark.createDataFrame([(None, None), (1, HEX), (1, HEX)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = secrets.secrets_report(spark, scratch).collect()
    assert sorted((r["n_hex"], r["spans"]) for r in rows) == [(0, ""), (1, "hex:0:32"), (1, "hex:0:32")]


def test_many_findings_take_time_in_proportion(spark):
    text = f"{HEX} token = abcdefghijklmnop " * 50_000
    start = time.perf_counter()
    spans, = found(spark, [text])
    assert spans == strong(text)
    assert time.perf_counter() - start < 60


def test_odd_tables_and_clashing_columns(spark):
    schema = "doc_id long, text string, secrets string"
    assert secrets.find_secrets(spark.createDataFrame([], schema)).count() == 0
    row, = secrets.find_secrets(spark.createDataFrame([(1, HEX, "old")], schema)).collect()
    assert [tuple(s) for s in row["secrets"]] == [("hex", 0, 32)]
