"""Scoring texts by a language model held in a log-frequency Bloom filter.

The filter answers how often a word or a pair of words occurred in the training texts, roughly:
counts are rounded to half powers of two, and an n-gram is entered once for each step up to its
count. Looking it up means probing step after step until one is missing. The model mixes the
share of a pair among the pairs with the same first word with the share of the single word. How
much pairs weigh is fitted to the training texts: each of their tokens is predicted from the
counts of all others, and the weight that predicts them best is taken.

The filter grows with the training texts and holds every n-gram of them, so no worker has all of
it. It is spread by hash over segments of bounded size. Texts are handled in slices: each slice
sends its distinct n-grams to their segments, a segment is filled from those of the training
texts and answers all that were sent, and the answers meet the slice again, where the texts are
scored. Both ways go through a shuffle; nothing that grows with the texts is gathered in one place.

Beside the model's score stands a simple exact one, from single words with add-one smoothing. The
segments count words exactly for it.

Words are lower-cased (A-Z) and separated by white space; each text ends with an end mark that
counts as a token, so null and empty texts have one. Repeated rows get equal scores. Where
nothing was learned every token is unknown. Columns named like a result are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvia.llm.columns import read_table, stored, unused_name

#: Weights of word pairs against single words to choose from.
PAIR_WEIGHTS = (0.1, 0.3, 0.5, 0.7, 0.9)
#: Bits for each entry of the filter, and probes for each.
ENTRY_BITS, PROBES = 8, 4
#: Tokens that a segment of the filter should stand for.
SEGMENT_TOKENS = 1_000_000
#: Tokens handled at a time.
SLICE_TOKENS = 1_000_000
END = np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well spread numbers from 64-bit ones."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return (x ^ (x >> np.uint64(29))) * _ODD ^ (x >> np.uint64(32))


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token keys of consecutive texts, and the number of tokens of each text."""
    keys, lengths, size = [], [], 0
    for text in texts.cast(pa.binary()):
        words = text.as_buffer().to_pybytes().lower().split() if text.is_valid else []
        keys.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
        keys.append(np.array([END]))
        lengths.append(len(words) + 1)
        size += lengths[-1]
        if size >= SLICE_TOKENS:
            yield np.concatenate(keys), np.array(lengths)
            keys, lengths, size = [], [], 0
    if lengths:
        yield np.concatenate(keys), np.array(lengths)


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, _ in _slices(batch.column(0)):
                words, times = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])

    return texts.mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


class CountFilter:
    """The filter: the bytes of all segments, and the first bit and the number of bits of each."""

    def __init__(self, bits: np.ndarray, sizes: list[int]):
        self.bits = bits
        ends = 8 * np.cumsum(sizes, dtype=np.uint64)
        self.places = ends - 8 * np.array(sizes, np.uint64), 8 * np.array(sizes, np.uint64)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """About how often each n-gram was seen."""
        return _count(self.steps(keys))

    def steps(self, keys: np.ndarray) -> np.ndarray:
        """The number of steps entered for each n-gram."""
        segment = (keys % np.uint64(len(self.places[0]))).astype(np.int64)
        first, size = self.places[0][segment], self.places[1][segment]
        steps, todo = np.zeros(len(keys), np.int64), np.flatnonzero(size)
        for step in range(1, 80):
            for probe in range(PROBES):
                at = first[todo] + _bit(keys[todo], step, probe) % size[todo]
                todo = todo[(self.bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
            if not len(todo):
                break
            steps[todo] = step
        return steps


def _count(steps: np.ndarray) -> np.ndarray:
    return np.where(steps > 1, 2 ** ((steps - 0.5) / 2), steps)


def _bit(keys: np.ndarray, step: np.ndarray | int, probe: int) -> np.ndarray:
    return _mixed(keys + np.asarray(step).astype(np.uint64) * np.uint64(0x632BE59BD9B4E019) + np.uint64(probe * 0x1000003))


def filter_segment(keys: np.ndarray, times: np.ndarray, most_bytes: int | None = None) -> bytes:
    """One segment, from n-grams and how often each part of the corpus saw them.

    Every n-gram is entered. A bound on the size makes wrong answers more frequent instead.
    """
    keys, back = np.unique(keys, return_inverse=True)
    steps = 1 + np.floor(2 * np.log2(np.bincount(back, weights=times) + 1e-9)).clip(0).astype(np.int64)
    size = max(8, int(steps.sum()) * ENTRY_BITS // 8)
    size = min(size, most_bytes or size)
    bits = np.zeros(8 * size, bool)
    for step in range(1, int(steps.max(initial=0)) + 1):
        some = keys[steps >= step]
        for probe in range(PROBES):
            bits[(_bit(some, step, probe) % np.uint64(8 * size)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


class _Slice:
    """The distinct words and pairs of consecutive texts, and where they go.

    ``ids`` are the places of the tokens' words in ``words``. An end mark stands before the first token.
    """

    def __init__(self, ids: np.ndarray, words: np.ndarray, segments: int):
        first = np.concatenate([np.flatnonzero(words == END), ids[:-1]]).astype(np.int64)
        pairs, self.pair_ids = np.unique(first * len(words) + ids, return_inverse=True)
        pairs = _mixed(words[pairs // len(words)] * _ODD + words[pairs % len(words)])
        #: Within a segment 32 bits tell pairs apart far better than the filter does.
        self.pairs = (pairs >> np.uint64(32)).astype(np.uint32)
        self.first, self.ids, self.words = first, ids, words
        self.word_order, self.word_ends = self._dealt(words, segments)
        self.pair_order, self.pair_ends = self._dealt(pairs & np.uint64(0xFFFFFFFF), segments)

    @staticmethod
    def _dealt(keys: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
        """The keys' order by segment, and where each segment begins and ends in it."""
        segment = (keys % np.uint64(segments)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        return order, np.searchsorted(segment[order], np.arange(segments + 1))


#: What travels between slices and segments. Keys and their times in training go to a segment; in the same
#: columns it sends back steps of words, exact word counts and steps of pairs. A slice's own row, with the
#: segment -1 - slice, passes through: its words, the texts' lengths, packed word ids, which texts were
#: learned from, and the other columns.
_PARCEL = ["segment", "slice", "words", "word_times", "pairs", "pair_times", "docs"]
_PARCEL_TYPE = "segment long, slice long, words binary, word_times binary, pairs binary, pair_times binary, docs binary"


def _parcels(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int64()] * 2 + [pa.binary()] * 5
    return pa.table([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * len(kinds), kinds)], names=_PARCEL)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _packed(ids: np.ndarray) -> bytes:
    """Small numbers, compressed byte by byte of equal weight."""
    return pa.compress(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _answered(parts: pa.Table) -> pa.Table:
    """Fill one segment from what the slices sent, and answer each: exact word counts, steps of words and of pairs."""
    if parts["segment"][0].as_py() < 0:
        return parts
    words, word_times = _joined(parts["words"], np.uint64), _joined(parts["word_times"], np.uint32)
    pairs, pair_times = _mixed(_joined(parts["pairs"], np.uint32).astype(np.uint64)), _joined(parts["pair_times"], np.uint32)
    grams, times = np.concatenate([words, pairs]), np.concatenate([word_times, pair_times])
    bits = filter_segment(grams[times > 0], times[times > 0])
    single, back = np.unique(words, return_inverse=True)
    exact = np.bincount(back, weights=word_times, minlength=len(single)).astype(np.int64)[back]
    grams, back = np.unique(grams, return_inverse=True)
    steps = CountFilter(np.frombuffer(bits, np.uint8), [len(bits)]).steps(grams).astype(np.uint8)[back]
    rows, word, pair, segment = [], 0, len(words), parts["segment"][0].as_py()
    for slice_, w, p in zip(parts["slice"].to_pylist(), parts["words"].to_pylist(), parts["pairs"].to_pylist()):
        w, p = len(w) // 8, len(p) // 4
        rows.append((segment, slice_, steps[word:word + w].tobytes(), exact[word:word + w].tobytes(), steps[pair:pair + p].tobytes(), None, None))
        word, pair = word + w, pair + p
    return _parcels(rows)


def score_texts(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """Score all ``docs`` by a model of those where ``learn`` holds.

    Text is replaced by the columns ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (exact, single words) and ``score`` (the model), both in log10.
    """
    tokens, words = _word_counts(docs.where(learn).select(text)).agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    segments = tokens // SEGMENT_TOKENS + 1
    counts, scores = ("n_tokens", "n_known", "train_tokens"), ("base_score", "score")
    rest = [c for c in docs.columns if c.lower() not in (text.lower(), *counts, *scores)]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            start = 0
            for keys, lengths in _slices(batch.column(0)):
                rows = batch.slice(start, len(lengths))
                start += len(lengths)
                learned = np.repeat(rows.column(1).to_numpy(zero_copy_only=False), lengths)
                words, ids, times = np.unique(keys, return_inverse=True, return_counts=True)
                order = np.argsort(-times, kind="stable")  # small numbers for frequent words
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                s = _Slice(place[ids], words[order], segments)
                word_times = np.bincount(s.ids, weights=learned, minlength=len(s.words)).astype(np.uint32)[s.word_order]
                pair_times = np.bincount(s.pair_ids, weights=learned, minlength=len(s.pairs)).astype(np.uint32)[s.pair_order]
                by_word, by_pair = s.words[s.word_order], s.pairs[s.pair_order]
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, (kept := rows.select(range(2, rows.num_columns))).schema) as out:
                    out.write_batch(kept)
                parcels = [(-1 - number, number, s.words.tobytes(), lengths.astype(np.int64).tobytes(), _packed(s.ids),
                            rows.column(1).to_numpy(zero_copy_only=False).tobytes(), sink.getvalue().to_pybytes())]
                for k in range(segments):
                    w, p = slice(*s.word_ends[k:k + 2]), slice(*s.pair_ends[k:k + 2])
                    if w.start < w.stop or p.start < p.stop:
                        parcels.append((k, number, by_word[w].tobytes(), word_times[w].tobytes(), by_pair[p].tobytes(), pair_times[p].tobytes(), None))
                yield from _parcels(parcels).to_batches()
                number += 1

    def score(key: tuple, parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("segment").to_pylist()
        own, answers = parts[0], parts[1:]
        lengths = np.frombuffer(own["word_times"], np.int64)
        s = _Slice(_unpacked(own["pairs"], int(lengths.sum())), np.frombuffer(own["words"], np.uint64), segments)
        exact, seen, together = np.empty(len(s.words), np.int64), np.empty(len(s.words)), np.empty(len(s.pairs))
        exact[s.word_order] = np.frombuffer(b"".join(a["word_times"] for a in answers), np.int64)
        seen[s.word_order] = _count(np.frombuffer(b"".join(a["words"] for a in answers), np.uint8).astype(np.int64))
        together[s.pair_order] = _count(np.frombuffer(b"".join(a["pairs"] for a in answers), np.uint8).astype(np.int64))
        starts = np.cumsum(lengths) - lengths

        def mixed(seen: np.ndarray, together: np.ndarray) -> pa.Array:
            """Each text's score by each weight."""
            pair = np.minimum(together[s.pair_ids] / np.maximum(seen, 1)[s.first], 1)
            single = ((seen + 1) / (tokens + words + 1))[s.ids]
            by_weight = [np.add.reduceat(np.log10(w * pair + (1 - w) * single), starts) for w in PAIR_WEIGHTS]
            return pa.array(list(np.stack(by_weight, axis=1)), pa.list_(pa.float64()))

        learned = pa.array(np.frombuffer(own["pair_times"], bool))
        without = mixed(np.maximum(seen - 1, 0), np.maximum(together - 1, 0))  # the token itself left out
        base = (np.log10(exact + 1.0) - math.log10(tokens + words + 1))[s.ids]
        kept = pa.ipc.open_stream(own["docs"]).read_all()
        values = [lengths, np.add.reduceat((exact > 0)[s.ids].astype(np.int64), starts), np.full(len(lengths), tokens, np.int64),
                  np.add.reduceat(base, starts)]
        return pa.table([*kept.columns, *map(pa.array, values), mixed(seen, together), pc.if_else(learned, without, None)],
                        names=[f.name for f in result])

    fit = unused_name(docs, "fit")
    result = T.StructType([*docs.select(*rest).schema, *(T.StructField(c, T.LongType()) for c in counts), T.StructField("base_score", T.DoubleType()),
                           *(T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("score", fit))])
    sent = docs.select(text, F.coalesce(learn, F.lit(False)).alias(unused_name(docs, "learn")), *rest).mapInArrow(send, _PARCEL_TYPE)
    scored = stored(sent.groupBy("segment").applyInArrow(_answered, _PARCEL_TYPE).groupBy("slice").applyInArrow(score, result), "scores")
    fits = scored.agg(*(F.coalesce(F.sum(F.get(fit, F.lit(i))), F.lit(0.0)) for i in range(len(PAIR_WEIGHTS)))).first()
    return scored.drop(fit).withColumn("score", F.get("score", F.lit(int(np.argmax(fits)))))


def scoring_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a seventh of them, by a checksum of their id, is held out of training."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held.alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))
