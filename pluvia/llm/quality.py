"""Quality rules: fixed limits on each text, then robust multivariate outliers.

A document first has to pass two fixed limits (enough words, not mostly repeated phrases).
Those that do are compared with the bulk of their own language and source: four transformed
statistics form a vector, the minimum covariance determinant (MCD) gives a centre and a
covariance that outliers cannot pull, and a document far from the centre by Mahalanobis
distance is rejected.

The MCD is found by concentration steps. Each step aggregates the vectors once, by source and
distance band, keeps the nearest bands up to the wanted share of rows, and takes mean and
covariance from them. Vectors are whole numbers on a fine grid, so the sums are exact and a
rerun gives the same verdicts. Only sums per source and band are shuffled, so a source that
holds a third of the corpus costs no more than a small one.

Sources with few documents share an estimate with others of their language, and what is left over is
held against all documents, so every text that passes the limits is judged however small its group.

Null, empty and blank texts have no words and fail the word limit. Repeated rows are judged
alike. A null language or source counts as a value of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvia.llm.columns import let, read_table, stored, unused_name, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: The statistics of a vector, and the spread below which differences in each are ordinary. Of clean
#: texts, one in a thousand has a third of its lines or a quarter of its words repeated; texts with
#: two fifths of the lines or a third of the words repeated are beyond the limit by that alone.
SPREADS = {"word_length": 0.03, "symbols": 0.04, "repeated_lines": 0.07, "repeated_words": 0.06}
#: The same for word length where languages are mixed, as they differ in it.
MIXED_WORD_LENGTH = 0.12
#: Vectors are stored as whole multiples of 1/GRID.
GRID = 1024
#: Share of a source's rows that the MCD rests on.
BULK = 0.75
#: Chance that an ordinary document lies beyond the limit, under normal statistics.
TAIL = 1e-6
#: Sources with fewer documents share one estimate per language: eight for each statistic.
MIN_ROWS = 32
#: The estimate over all documents.
EVERYONE = "all"
MAX_STEPS = 20
P = len(SPREADS)
PAIRS = [(i, j) for i in range(P) for j in range(i + 1)]


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of three words that the text holds twice or more.

    Windows are hashed. Each hash gives up its last digits, to base ``n``, for the position of
    its window among the ``n`` of the text: sorted, these numbers bring equal windows together
    and still tell where they are.
    """

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeats(hashes: Column) -> Column:
        n = F.size(tokens)
        keys = F.sort_array(F.transform(hashes, lambda h, i: h - F.pmod(h, n) + i))

        def positions(keys: Column) -> Column:
            def twice(windows: Column) -> Column:
                same = F.filter(keys, lambda key, k: (F.get(windows, k - 1) == F.get(windows, k)) | (F.get(windows, k + 1) == F.get(windows, k)))
                return let(F.sort_array(F.transform(same, lambda key: F.pmod(key, n))), covered)

            return let(F.transform(keys, lambda key: key - F.pmod(key, n)), twice)

        return let(keys, positions)

    windows = F.transform(F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 2, F.lit(0))),
                          lambda w, i: F.shiftright(F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)), 1))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(repeats(h)))


def measure(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add the counts of each text and ``base_failed``, its verdict under the fixed limits."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.when(body.rlike(f"[{SYMBOLS}]"), F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).otherwise(0)
    counts = let(words(F.col(text)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    parts = F.struct(
        symbols.cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("lines"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        counts.alias("words"))
    def verdict(s: Column) -> Column:
        n, repeated = s["words"]["n_words"], s["words"]["n_repeat_words"]
        return F.struct(
            n.alias("n_words"), s["words"]["word_chars"].alias("word_chars"), s["n_symbols"].alias("n_symbols"),
            (s["lines"]["lines"] - s["lines"]["distinct"]).cast("long").alias("n_dup_lines"),
            repeated.alias("n_repeat_words"), s["lines"]["lines"].cast("long").alias("n_lines"),
            ((n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)).alias("base_failed"))

    return docs.withColumn(into, let(parts, verdict))


def _vector(q: Column) -> list[Column]:
    """The transformed statistics on the grid. Mean word length is drawn towards five letters
    by a hundred words' weight, as it scatters widely in short texts."""
    n = F.greatest(q["n_words"], F.lit(1))
    values = [F.log((q["word_chars"] + 500) / (q["n_words"] + 100)), F.log1p(q["n_symbols"] / n),
              q["n_dup_lines"] / F.greatest(q["n_lines"], F.lit(1)), q["n_repeat_words"] / n]
    return [F.round(v * GRID).cast("long") for v in values]


def _whitened(df: DataFrame) -> DataFrame:
    """From covariances ``c_ij`` the entries ``w_ij`` of the inverse Cholesky factor, and the log determinant."""
    steps = []
    for i, j in PAIRS:
        rest = " - ".join([f"c_{i}{j}", *(f"l_{i}{k} * l_{j}{k}" for k in range(j))])
        steps.append(f"sqrt({rest}) AS l_{i}{i}" if i == j else f"({rest}) / l_{j}{j} AS l_{i}{j}")
    for i, j in PAIRS:
        rest = " - ".join(["1D" if i == j else "0D", *(f"l_{i}{k} * w_{k}{j}" for k in range(j, i))])
        steps.append(f"({rest}) / l_{i}{i} AS w_{i}{j}")
    steps.append(" + ".join(f"ln(l_{i}{i})" for i in range(P)) + " AS log_det")
    return df.selectExpr("*", *steps).select(
        "group", "n", *(f"m_{i}" for i in range(P)), *(f"w_{i}{j}" for i, j in PAIRS), "log_det")


def _distance(x: list[str], best: str = "") -> str:
    """SQL for the squared Mahalanobis distance of a vector from the estimate in the struct ``best``."""
    rows = (" + ".join(f"{best}w_{i}{j} * ({x[j]} - {best}m_{j})" for j in range(i + 1)) for i in range(P))
    return " + ".join(f"power({z}, 2)" for z in rows)


def _chi2_above(x: float, dims: int) -> float:
    """Chance that a chi-square variable of an even number of dimensions exceeds ``x``."""
    return math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dims // 2))


def chi2_limit(chance: float, dims: int = P) -> float:
    """The value that a chi-square variable exceeds with the given chance."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi2_above(mid, dims) > chance else (low, mid)
    return low


def _groups(vectors: DataFrame) -> DataFrame:
    """The estimate each (language, source) is judged by: its own, or a shared one where it is small."""
    sizes = vectors.groupBy("lang", "source").agg(F.sum("rows").alias("rows"))
    small = F.col("rows") < MIN_ROWS
    rest = F.sum(F.when(small, F.col("rows"))).over(Window.partitionBy("lang"))
    own, shared = F.to_json(F.struct("lang", "source")), F.to_json(F.struct(F.col("lang").alias("rest_of")))
    return sizes.select("lang", "source", F.when(~small, own).when(rest >= MIN_ROWS, shared).otherwise(EVERYONE).alias("group"))


def _members(groups: DataFrame) -> DataFrame:
    """The documents that each estimate rests on, by language and source; the one over all has everyone."""
    own = groups.where(F.col("group") != EVERYONE)
    everyone = groups.withColumn("group", F.lit(EVERYONE)).join(groups.select("group").distinct(), "group", "left_semi")
    return own.unionByName(everyone)


def estimate(measured: DataFrame, lang: str = "lang", source: str = "source", into: str = "quality") -> DataFrame:
    """The MCD estimates of every (language, source), from the documents that pass the fixed limits.

    One row per language and source: a struct of the centre ``m_i``, the whitening matrix
    ``w_ij`` and ``n``, the rows it rests on.
    """
    q = F.col(into)
    x = [f"x_{i}" for i in range(P)]
    vectors = measured.select(
        (~q["base_failed"]).cast("long").alias("rows"), F.col(lang).cast("string").alias("lang"), F.col(source).cast("string").alias("source"),
        *(v.alias(c) for v, c in zip(_vector(q), x)))
    # Counting before filtering has Spark measure each text once.
    vectors = stored(vectors.groupBy("lang", "source", *x).agg(F.sum("rows").alias("rows")).where("rows > 0"), "quality-vectors")
    groups = stored(_groups(vectors), "quality-groups")
    own = F.col("v.lang").eqNullSafe(F.col("g.lang")) & F.col("v.source").eqNullSafe(F.col("g.source"))
    vectors = vectors.alias("v").join(_members(groups).alias("g"), own).select("group", "rows", *x)
    floor = [f"{(s * GRID) ** 2}D" for s in SPREADS.values()]
    floor[0] = f"if(group = '{EVERYONE}', {(MIXED_WORD_LENGTH * GRID) ** 2}D, {floor[0]})"

    quartiles = vectors.groupBy("group").agg(F.sum("rows").alias("n"), *(
        F.expr(f"percentile({c}, array(0.25, 0.5, 0.75), rows)").alias(c) for c in x))
    best = stored(_whitened(quartiles.selectExpr(
        "group", "n", *(f"x_{i}[1] AS m_{i}" for i in range(P)),
        *(f"power((x_{i}[2] - x_{i}[0]) / 1.349, 2) + {floor[i]} AS c_{i}{i}" if i == j else f"0D AS c_{i}{j}" for i, j in PAIRS))),
        "quality-start")

    widen = BULK / (1 - _chi2_above(chi2_limit(1 - BULK), P + 2))
    last = math.inf
    for _ in range(MAX_STEPS):
        sums = [f"sum({{}}{c}) AS {c}" for c in x]
        bands = (vectors.join(best, "group")
                 .selectExpr("*", f"floor(ln(1 + {_distance(x)}) * 64) AS band")
                 .groupBy("group", "n", "band").agg(
                     F.sum("rows").alias("rows"), *(F.expr(c.format("rows * ")) for c in sums),
                     *(F.expr(f"sum(rows * x_{i} * x_{j}) AS q_{i}{j}") for i, j in PAIRS)))
        nearer = F.sum("rows").over(Window.partitionBy("group").orderBy("band")) - F.col("rows")
        bulk = (bands.withColumn("nearer", nearer).where(F.col("nearer") < BULK * F.col("n"))
                .groupBy("group", "n").agg(F.sum("rows").alias("h"), *(F.expr(c.format("")) for c in sums),
                                           *(F.expr(f"sum(q_{i}{j}) AS q_{i}{j}") for i, j in PAIRS)))
        best = stored(_whitened(bulk.selectExpr(
            "group", "n", *(f"x_{i} / h AS m_{i}" for i in range(P)),
            *(f"(q_{i}{j} / h - m_{i} * m_{j}) * {widen}D + {floor[i] if i == j else '0D'} AS c_{i}{j}" for i, j in PAIRS))),
            "quality-step")
        now = best.agg(F.sum("log_det")).first()[0]
        if now is None or last - now < 1e-6:
            break
        last = now
    found = F.struct(*(c for c in best.columns if c != "group")).alias("estimate")
    return stored(groups.join(best, "group").select("lang", "source", found), "quality-estimates")


def judge(measured: DataFrame, estimates: DataFrame, lang: str = "lang", source: str = "source",
          into: str = "quality") -> DataFrame:
    """Add ``distance`` and ``kept`` to the struct ``into``.

    A document is kept if it passes the fixed limits and does not lie beyond the limit of its
    language and source. Documents that fail the fixed limits have no distance.
    """
    names = [unused_name(measured, c) for c in estimates.columns]
    best = estimates.toDF(*names)
    q = F.col(into)
    own = F.col(lang).cast("string").eqNullSafe(F.col(names[0])) & F.col(source).cast("string").eqNullSafe(F.col(names[1]))
    distance, far = unused_name(measured, "distance"), math.sqrt(chi2_limit(TAIL))
    x = [unused_name(measured, f"x_{i}") for i in range(P)]
    counts = [q[f].alias(f) for f in measured.schema[into].dataType.names if f not in ("distance", "kept")]
    kept = F.when(q["base_failed"], False).otherwise(F.coalesce(F.col(distance), F.lit(0.0)) <= far)
    return (measured.join(best, own, "left").withColumns(dict(zip(x, _vector(q))))
            .withColumn(distance, F.when(~q["base_failed"], F.sqrt(F.expr(_distance(x, f"{names[2]}.")))))
            .withColumn(into, F.struct(*counts, F.col(distance).alias("distance"), kept.alias("kept")))
            .drop(distance, *x, *names))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with the columns they came with. Each text is measured once."""
    into = unused_name(docs, "quality")
    measured = stored(measure(docs, into=into), "quality-measured")
    return judge(measured, estimate(measured, into=into), into=into).where(F.col(into)["kept"]).drop(into)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    measured = stored(measure(docs).drop("text"), "quality-counts")
    return judge(measured, estimate(measured)).select("doc_id", "quality.*")
