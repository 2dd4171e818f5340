"""Near-duplicate detection by SimHash fingerprints, with vantage-point trees for the search.

A fingerprint has one bit per hash bit, set if more than half of the text's shingles set it.
Texts whose fingerprints differ in few bits are linked, and so are chains of such texts.

Equal fingerprints are merged first, so copies cost nothing however many there are. The rest is
dealt to shards by vantage-point trees: each node measures the Hamming distance to one
fingerprint, its vantage point, and sends near ones one way and far ones the other. By the
triangle inequality two fingerprints within ``t`` bits can be parted only if the farther one
lies within ``t`` of the border, so those are copied to the near side and every close pair
meets in some shard. In 64 bits most fingerprints lie close to any border, which would copy
nearly everything everywhere. Two trees therefore measure distances in one half of the bits
each: a pair within ``t`` bits is within ``t // 2`` in one of the halves, and the border is that
much thinner.

Shards that stay large, because their fingerprints lie too close together to part, are cut
into chunks and compared chunk with chunk in tasks of bounded size. A shard reports a spanning
forest of its links, never all pairs, and the forests are joined by an iterative
connected-components job over stored tables.

Null, empty and blank texts have the fingerprint zero and are linked like any other. A null
document id never names a component unless all its members lack one. Repeated rows share a
component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm.columns import read_table, stored, unused_name

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Rows in the sample from which the trees are built.
TREE_SAMPLE = 200_000
#: Fingerprints that a shard should hold; a task compares at most about twice as many.
SHARD_ROWS = 3000
HASH_SEED = 42
HALF = np.uint64(32)
#: For each byte, a number whose eight bytes are its bits; sums of up to 255 of them don't overflow.
_BITS = np.array([sum(((b >> i) & 1) << (8 * i) for i in range(8)) for b in range(256)], dtype=np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text in UTF-8, over its word shingles with repeats."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    n = max(1, len(words) - shingle_words + 1)
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:n], stops)], dtype="<u8")
    lanes = _BITS[hashes.view(np.uint8).reshape(n, 8)]
    counts = np.add.reduceat(lanes, np.arange(0, n, 255), axis=0).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a (signed) long."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = (fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle_words) for x in texts.cast(pa.binary()))
        return pa.array(np.fromiter(found, dtype=np.uint64, count=len(texts)).view(np.int64))

    return of(text)


class VantageTree:
    """Shards fingerprints by their distances to vantage points, in the half of the bits at ``shift``.

    ``reach`` is the distance within which two fingerprints must share a shard. Nodes are
    (vantage point, radius, near child, far child); a leaf is (shard,).
    """

    def __init__(self, sample: np.ndarray, shift: int, reach: int, leaf_rows: int):
        self.shift, self.reach = np.uint64(shift), reach
        self.nodes: list[tuple] = []
        self.shards = 0
        todo = [(self._half(sample), None, 0)]
        while todo:
            points, parent, side = todo.pop()
            if parent is not None:
                self.nodes[parent][side] = len(self.nodes)
            split = self._split(points) if len(points) > leaf_rows else None
            if split is None:
                self.nodes.append([self.shards])
                self.shards += 1
                continue
            vantage, radius = split
            away = np.bitwise_count(points ^ vantage)
            todo += [(points[away <= radius + reach], len(self.nodes), 2), (points[away > radius], len(self.nodes), 3)]
            self.nodes.append([vantage, radius, -1, -1])

    def _half(self, fingerprints: np.ndarray) -> np.ndarray:
        return ((fingerprints >> self.shift) & np.uint64(0xFFFFFFFF)).astype(np.uint32)

    def _split(self, points: np.ndarray) -> tuple | None:
        """The vantage point and radius that leave the fewest pairs to compare; none if no split saves a tenth."""
        best, least = None, 0.9 * len(points) ** 2
        for vantage in points[:: max(1, len(points) // 8)][:8]:
            below = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=34 + self.reach))
            near, far = below[self.reach:], len(points) - below[: len(below) - self.reach]
            pairs = near.astype(float) ** 2 + far.astype(float) ** 2
            if pairs.min() < least:
                best, least = (vantage, int(pairs.argmin())), pairs.min()
        return best

    def shards_of(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of fingerprints and the shards they go to; one by the border goes to several."""
        points = self._half(fingerprints)
        rows, shards, todo = [], [], [(0, np.arange(len(points)))]
        while todo:
            at, some = todo.pop()
            node = self.nodes[at]
            if len(node) == 1:
                rows.append(some)
                shards.append(np.full(len(some), node[0]))
            elif len(some):
                away = np.bitwise_count(points[some] ^ node[0])
                todo += [(node[2], some[away <= node[1] + self.reach]), (node[3], some[away > node[1]])]
        return np.concatenate(rows), np.concatenate(shards)


def _shards(fingerprints: Column, trees: list[VantageTree]) -> Column:
    @F.arrow_udf("array<int>")
    def of(values: pa.Array) -> pa.Array:
        points = values.to_numpy(zero_copy_only=False).view(np.uint64)
        rows, shards, first = [], [], 0
        for tree in trees:
            r, s = tree.shards_of(points)
            rows.append(r)
            shards.append(s + first)
            first += tree.shards
        rows, shards = np.concatenate(rows), np.concatenate(shards)
        ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(points)))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shards[np.argsort(rows, kind="stable")], pa.int32()))

    return of(fingerprints)


def spanning_links(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same groups as all pairs within ``max_bits`` do: each member with one other."""
    linked = np.zeros(len(points), bool)
    for i in range(0, len(points), 256):
        linked[i:i + 256] = (np.bitwise_count(points[i:i + 256, None] ^ points) <= max_bits).sum(axis=1) > 1
    rest = points[linked]
    members, roots = [], []
    while len(rest):
        root, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            near = (np.bitwise_count(front[:256, None] ^ rest) <= max_bits).any(axis=0)
            found, rest = rest[near], rest[~near]
            members.append(found)
            roots.append(np.full(len(found), root))
            front = np.concatenate([front[256:], found])
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *members]), np.concatenate([empty, *roots])


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that join every two of the distinct fingerprints ``fp`` within ``max_bits``."""
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("fp"), "fp").limit(TREE_SAMPLE).toPandas()["fp"].to_numpy().view(np.uint64)
    leaf = max(1, SHARD_ROWS * len(sample) // max(1, total))
    trees = [VantageTree(sample, shift, max_bits // 2, leaf) for shift in (0, 32)]
    placed = stored(distinct.select("fp", F.explode(_shards(F.col("fp"), trees)).alias("shard")), "simhash-shards")
    chunks = placed.groupBy("shard").agg(F.ceil(F.count("*") / (2 * SHARD_ROWS)).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    cells = F.when(F.col("chunks") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda j: j != own),
                    lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j"))))

    def links(cell: pa.Table) -> pa.Table:
        a, b = spanning_links(cell["fp"].to_numpy().view(np.uint64), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (placed.join(chunks, "shard").select("fp", "shard", F.explode(cells).alias("cell"))
            .groupBy("shard", "cell").applyInArrow(links, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """``(member, root)`` for every linked value: the smallest value it can reach; roots are not listed.

    Each pass hangs the neighbours of a value under the smallest of them, first the larger ones,
    then the smaller ones, until every group is a star. Passes are stored, so none is repeated
    when an executor is lost.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = stored(larger, "links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.union(lowest).distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first())
        if now == before:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("root"))
        before = now


def link_fingerprints(docs: DataFrame, fp: str, key: str = "doc_id", into: str = "near",
                      max_bits: int = MAX_BITS) -> DataFrame:
    """Replace the fingerprints in column ``fp`` by the struct ``into``: the ``fingerprint``, the
    ``group`` of linked texts (one of their fingerprints) and ``component_id``, the smallest
    ``key`` in that group. ``docs`` is read twice, so store it if its fingerprints are costly."""
    firsts = stored(docs.groupBy(F.col(fp).alias("fp")).agg(F.min(key).alias("first")), "simhash-distinct")
    stars = components(close_links(firsts.select("fp"), max_bits))
    groups = firsts.join(stars, firsts["fp"] == stars["member"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    mate = unused_name(docs, "mate")
    found = stored(groups.join(lowest, "root").select(
        F.struct(F.col("fp").alias("fingerprint"), F.col("root").alias("group"), "component_id").alias(mate)), "simhash-groups")
    linked = docs.join(found, F.col(fp) == F.col(f"{mate}.fingerprint"), "left").drop(fp)
    return linked.drop(into).withColumnRenamed(mate, into)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, into: str = "near") -> DataFrame:
    """Fingerprint the texts and link them, see ``link_fingerprints``."""
    fp = unused_name(docs, "fp")
    return link_fingerprints(docs.withColumn(fp, fingerprint_column(F.col(text), shingle_words)), fp, key, into, max_bits)


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``key``.

    Groups are found from keys and fingerprints alone. Texts are read again only to filter them, and
    only rows that share key and fingerprint are compared with each other.
    """
    fp, kept_key, kept_fp, rows = (unused_name(docs, c) for c in ("fp", "kept_key", "kept_fp", "rows"))
    prints = stored(docs.withColumn(fp, fingerprint_column(F.col(text))), "simhash-prints")
    near = link_fingerprints(prints.select(F.col(key).alias("key"), F.col(fp).alias("own"), F.col(fp).alias("fp")), "fp", "key")
    firsts = near.where(F.col("key").eqNullSafe(F.col("near.component_id"))).groupBy("near.group", "key", "own").agg(F.count("*").alias("rows"))
    firsts = firsts.groupBy("group").agg(F.min(F.struct("key", "own", "rows")).alias("first")).select("first.*").toDF(kept_key, kept_fp, rows)
    kept = prints.join(firsts, F.col(key).eqNullSafe(F.col(kept_key)) & (F.col(fp) == F.col(kept_fp)))
    repeated = kept.where(F.col(rows) > 1).dropDuplicates([fp])
    return kept.where(F.col(rows) == 1).unionByName(repeated).select(docs.columns)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint, as hexadecimal digits, and component of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", fingerprint_column(F.col("text")).alias("fp"))
    return link_fingerprints(stored(docs, "simhash-prints"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("near.fingerprint"), 16, "0")).alias("fingerprint"), "near.component_id")
