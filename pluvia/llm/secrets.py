"""Scan for secrets, linking the parts of credentials that only mean something together.

Three kinds of strong finding are always reported: values assigned to a telling name, access
key ids, and long hexadecimal strings. Weaker parts are common in harmless text: a login name,
a short or unnamed token, the address of a service. They are reported only where parts of
another role start within ``SCOPE`` characters: an identifier or an endpoint needs a secret
nearby, a weak secret needs an identifier or an endpoint. An unnamed token is a long run of mixed
letters and digits; inside another part, such as the path of an address, it is no part of its own.

The parts of a text are sorted by position and each is joined with those in its scope. Parts of
one kind don't overlap, so only so many can start within a scope, which bounds that join. All of
it runs inside the row; nothing is shuffled. Null and empty texts hold nothing, and repeated rows
get the same findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm.columns import let, read_table, running_sums

#: Characters from the start of one part to that of another of the same credential, at most.
SCOPE = 200

ASSIGN, ACCESS, HEX, LOGIN, TOKEN, ENDPOINT, UNNAMED = "assign", "access", "hex", "login", "token", "endpoint", "unnamed"
#: Each kind in the order of reports: pattern, the group whose length counts, and the least length.
KINDS = {
    ASSIGN: (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ACCESS: (r"AKIA[A-Z0-9]+", 0, 18),
    HEX: (r"[0-9a-f]{16,}", 0, 16),
    LOGIN: (r"""(?i:\b(?:user(?:name)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+_.-]+)""", 1, 3),
    TOKEN: (r"""(?i:(?:password|passwd|secret|token|api_?key|pwd|pass|key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=!@-]+)""", 1, 6),
    ENDPOINT: (r"\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+", 0, 8),
    # Upper and lower case and a digit, and no long word in lower case, as paths and identifiers have.
    UNNAMED: (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])"
              r"(?![A-Za-z0-9+/_-]*?[a-z]{9})[A-Za-z0-9+/_-]{32,}+={0,2}", 0, 32),
}
STRONG = 3
#: Kinds that hold the secret part; the others say whose it is or where it is used.
SECRET = (ASSIGN, HEX, TOKEN, UNNAMED)
#: At most so many parts start within a scope on one side, as none is shorter than eight characters.
NEIGHBOURS = len(KINDS) * (SCOPE // 8 + 1)
PART = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, order: int) -> Column:
    """The matches of one kind, left to right, with their places in characters.

    The text between matches and the matches themselves give the places by adding up lengths.
    """
    pattern, group, least = list(KINDS.values())[order]
    none, regex = F.array().cast(PART), F.lit(pattern)
    found = F.struct(F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, regex, F.lit(0)).alias("all"),
                     F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))

    def located(m: Column) -> Column:
        ends = running_sums(F.transform(m["all"], lambda match, i: F.length(F.get(m["between"], i)) + F.length(match)))
        parts = F.transform(ends, lambda end, i: F.struct(
            (end - F.length(F.get(m["all"], i))).alias("start"), F.lit(order).alias("kind"), end.alias("end")))
        return F.filter(parts, lambda x, i: F.length(F.get(m["value"], i)) >= least)

    return F.when(text.rlike(pattern), let(found, located)).otherwise(none)


def _separate(parts: Column) -> Column:
    """All parts but unnamed tokens that lie inside another part."""
    unnamed = list(KINDS).index(UNNAMED)

    def kept(part: Column, i: Column) -> Column:
        before = F.slice(parts, F.greatest(i + 1 - NEIGHBOURS, F.lit(1)), F.lit(NEIGHBOURS))
        return (part["kind"] != unnamed) | ~F.exists(before, lambda q: (q["kind"] != unnamed) & (q["start"] <= part["start"]) & (q["end"] > part["start"]))

    return F.filter(parts, kept)


def _linked(parts: Column) -> Column:
    """Strong parts, and weak ones with a complementary part in scope."""
    secret = [k in SECRET for k in KINDS]

    def is_secret(part: Column) -> Column:
        return part["kind"].isin([i for i, s in enumerate(secret) if s])

    def kept(part: Column, i: Column) -> Column:
        near = F.slice(parts, F.greatest(i + 1 - NEIGHBOURS, F.lit(1)), F.lit(2 * NEIGHBOURS + 1))
        same = F.exists(near, lambda q: (q["kind"] < STRONG) & (q["start"] == part["start"]))
        mate = F.exists(near, lambda q: (is_secret(q) != is_secret(part)) & (F.abs(q["start"] - part["start"]) <= SCOPE))
        return (part["kind"] < STRONG) | (~same & mate)

    return F.filter(parts, kept)


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the column ``into``: the findings by position, each with its ``kind``, ``start`` and ``end`` (exclusive)."""
    body = F.coalesce(F.col(text), F.lit(""))
    parts = F.sort_array(F.concat(*(_matches(body, i) for i in range(len(KINDS)))))
    names = F.array(*map(F.lit, KINDS))
    return docs.withColumn(into, F.transform(let(let(parts, _separate), _linked), lambda p: F.struct(
        F.get(names, p["kind"]).alias("kind"), p["start"].alias("start"), p["end"].alias("end"))))


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the findings in every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")

    def places(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda p: p["kind"].isin(*kinds))

    strong = list(KINDS)[:STRONG]
    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in strong),
        F.sha2(places(of(*strong)).cast("binary"), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"))
