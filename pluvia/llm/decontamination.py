"""Benchmark decontamination: find passages of test items in training documents.

Every window of 13 consecutive words of a test item counts, or the whole item if it is shorter.
Workers index the documents shard by shard (see ``fm_index``), search all windows in each
index, and merge what they find into spans of words. Words that no test item uses share one
number, which keeps the index small. Documents stay where they are: nothing is shuffled.

Test items travel with the code in blocks of bounded size; a larger benchmark is searched in
several passes over the same rows, which carry their spans along. Null, empty and wordless
texts contain nothing. Repeated documents are judged alike; items that share an id count once,
and an item without an id marks words but is not listed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm.columns import read_table, unused_name
from pluvia.llm.fm_index import PhraseIndex

WINDOW_WORDS = 13
#: A document is contaminated if at least one in so many of its words lies in a found window.
ONE_IN = 20
#: Words of an index; longer texts are indexed in overlapping pieces.
SHARD_WORDS = 1_000_000
#: Windows looked up together in an index.
WINDOWS_AT_ONCE = 200_000
#: Bytes of test items searched in one pass.
BLOCK_BYTES = 32_000_000
#: For each byte its lower-case form if it is part of a word, else a space.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
FOUND = "n_words long, n_hit long, spans array<struct<start:int,end:int>>, items array<long>"


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a text in UTF-8: runs of digits, ASCII letters and all other non-ASCII characters."""
    return text.translate(_WORD_BYTES).split() if text else []


def _alike(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each key, the same for equal ones, and where each number occurs first."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    del keys
    same = np.empty(len(order), np.int32)
    same[order] = np.cumsum(new, dtype=np.int32) - 1
    return same, order[new].astype(np.int32)


class Phrases:
    """The windows of a block of test items and the items each belongs to, all in arrays.

    For each length, ``groups`` has where in ``words`` each different window starts, the ids of
    the items, and for each window where its items begin and end among those.
    """

    def __init__(self, items: Iterable[tuple[int | None, str | None]]):
        self.vocabulary: dict[bytes, int] = {}
        ids, texts = [], [np.empty(0, np.int32)]
        for item, text in items:
            words = split_words((text or "").encode())
            if words:
                ids.append(item)
                texts.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32))
        self.words, self.other, self.groups = np.concatenate(texts), len(self.vocabulary) + 1, []
        sizes = np.array([len(t) for t in texts[1:]], np.int64)
        del texts
        starts, lengths = np.cumsum(sizes) - sizes, np.minimum(sizes, WINDOW_WORDS)
        named = np.array([i is not None for i in ids], bool)
        known, number = np.unique(np.array([i or 0 for i in ids], np.int64), return_inverse=True)
        # Equal runs of ``reach`` words share a rank. Two of them, overlapping, tell windows of up to twice the length apart.
        rank, reach, most = self.words, 1, len(self.words) + 1
        for length in np.unique(lengths).tolist():
            while 2 * reach <= length:
                key = rank.astype(np.int64) * most
                key[:-reach] += rank[reach:]
                rank, reach = _alike(key)[0], 2 * reach
                del key
            some = np.flatnonzero(lengths == length)
            times = sizes[some] - length + 1
            first = np.arange(times.sum(), dtype=np.int32) + np.repeat((starts[some] - np.cumsum(times) + times).astype(np.int32), times)
            window, one = _alike(rank[first].astype(np.int64) * most + rank[first + (length - reach)])
            first = first[one]
            pairs = window.astype(np.int64) * len(known) + np.repeat(number[some], times)
            pairs = np.unique(pairs[np.repeat(named[some], times)])
            ends = np.searchsorted(pairs, np.arange(len(first) + 1) * len(known))
            self.groups.append((length, first, known[pairs % len(known)], ends))
        self.longest = int(lengths.max(initial=1))

    def numbers(self, text: bytes | None) -> np.ndarray:
        words = split_words(text)
        return np.fromiter(map(self.vocabulary.get, words, repeat(self.other)), np.int32, len(words))


def _shards(texts: list[np.ndarray], overlap: int) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Texts, or overlapping pieces of long ones, in groups of about ``SHARD_WORDS``: text number, offset and words."""
    shard, size = [], 0
    for k, text in enumerate(texts):
        for offset in range(0, len(text), SHARD_WORDS):
            piece = text[offset:offset + SHARD_WORDS + overlap]
            if shard and size + len(piece) > SHARD_WORDS:
                yield shard
                shard, size = [], 0
            shard.append((k, offset, piece))
            size += len(piece)
    if shard:
        yield shard


def search(texts: list[bytes | None], phrases: Phrases, earlier: list[dict | None]) -> list[dict]:
    """What ``FOUND`` says of each text, together with the spans and items found ``earlier``."""
    numbers = [phrases.numbers(t) for t in texts]
    base = np.cumsum([0, *map(len, numbers)])
    change = np.zeros(base[-1] + 1, np.int32)
    items: list[set] = [set() for _ in texts]
    for shard in _shards(numbers, phrases.longest - 1):
        text, offset = np.array([x[0] for x in shard]), np.array([x[1] for x in shard])
        index = PhraseIndex([x[2] for x in shard], phrases.other)
        for length, windows, owners, ends in phrases.groups:
            for some in range(0, len(windows), WINDOWS_AT_ONCE):
                window, piece, place = index.find(phrases.words[windows[some:some + WINDOWS_AT_ONCE, None] + np.arange(length)])
                start = base[text[piece]] + offset[piece] + place
                np.add.at(change, start, 1)
                np.add.at(change, start + length, -1)
                for k, w in np.unique(np.stack([text[piece], some + window], axis=1), axis=0).tolist():
                    items[k].update(owners[ends[w]:ends[w + 1]].tolist())
    for k, e in enumerate(earlier):
        if e:
            items[k].update(e["items"])
            for span in e["spans"]:
                change[base[k] + span["start"]] += 1
                change[base[k] + span["end"]] -= 1
    hit = np.cumsum(change[:-1]) > 0
    found = []
    for k, (a, b) in enumerate(zip(base[:-1], base[1:])):
        edges = np.flatnonzero(np.diff(hit[a:b].astype(np.int8), prepend=0, append=0)) if hit[a:b].any() else np.empty((0,), int)
        spans = [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]
        found.append({"n_words": int(b - a), "n_hit": sum(s["end"] - s["start"] for s in spans), "spans": spans, "items": sorted(items[k])})
    return found


def _search_column(text: Column, earlier: Column, phrases: Phrases) -> Column:
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
                      ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf(FOUND)
    def of(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found = pa.array(search(texts.cast(pa.binary()).to_pylist(), phrases, earlier.to_pylist()), kind)
        names = ["n_words", "n_hit", "spans", "items"]
        return pa.StructArray.from_arrays([found.field(n) for n in names], names)

    return of(text, earlier)


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[list]:
    block, size = [], 0
    for item, words in items.select(F.col(key).cast("long"), F.col(text)).toLocalIterator():
        block.append((item, words))
        size += len(words or "")
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", into: str = "passages") -> DataFrame:
    """Add the struct ``into``: the words of each document, how many of them lie in a found
    window, the merged ``spans`` of those (first word, word after the last), the ids of the
    ``items`` found, and whether the document counts as ``contaminated``."""
    work = unused_name(docs, "found")
    found = docs.withColumn(work, F.lit(None).cast(f"struct<{FOUND.replace(' long', ':long').replace(' array', ':array')}>"))
    for block in _blocks(items, item_key, item_text):
        found = found.withColumn(work, _search_column(F.col(text), F.col(work), Phrases(block)))
    hit, n = F.col(work)["n_hit"], F.col(work)["n_words"]
    contaminated = (hit > 0) & (ONE_IN * hit >= n)
    return found.withColumn(into, F.struct(f"{work}.*", contaminated.alias("contaminated"))).drop(work)


def clean_documents(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    into = unused_name(docs, "passages")
    return find_passages(docs, items, text, into=into).where(~F.col(into)["contaminated"]).drop(into)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit words, items and verdict of every document; the items as a digest of their sorted ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    p = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("passages.items", lambda i: i.cast("string"))), ",")
    return p.select("doc_id", "passages.n_words", "passages.n_hit", F.size("passages.items").cast("long").alias("n_items"),
                    F.sha2(ids.cast("binary"), 256).alias("items_sha256"), "passages.contaminated")
