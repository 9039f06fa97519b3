"""Log probabilities of documents under two models of a training corpus.

The base model knows how often each word occurs. Words so frequent that only a bounded number of them can exist are looked
up where the text is read; the rest are joined with the exact counts, and as none is frequent, no task gets too many.

The pair model predicts each word from the one before it, and falls back to the base model for pairs it hasn't seen. The
counts of all pairs, rounded down to powers of LEVEL, live in Bloom filters: a pair of level q is entered q times, under 1
to q, and asked for under 1, 2, ... until a probe fails. Pairs are dealt by key into segments, each with a filter as large as
its own entries need, so the share of false hits is the same for any corpus. Segments that are too large to send to every
task together are probed in turn: each round scores the words whose pairs it holds, and a text's score is the sum.

Letters A-Z are lower-cased, and each text ends with an end mark, which both models count as a word and which also stands
before the first word.

Defined results: null and empty texts consist of the end mark; repeated rows are scored each; without training texts every
score is 0, and so are the base model's counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.batches import text_slices
from revlens.llm.store import stored
from revlens.llm.words import hash_words, mix, text_bytes

LEVEL = 2.0  #: ratio of one count level to the next
PROBES = 4  #: bits per entry
ENTRY_BITS = 10.6  #: filter bits for each entry; with PROBES, 1 in 100 missing entries seems to be there
FILTER_BYTES = 128 << 20  #: filters sent to every task at a time
TASK_WORDS = 2_000_000  #: training words whose pairs one task enters
TASK_SEGMENTS = 16  #: segments for each such task
SMOOTHING = 4.0  #: weight of the base model, in counts
FREQUENT = 1e-5  #: least share of a frequent word, so there are at most 100,000
END_WORD = np.uint64(0x5851F42D4C957F2D)  #: stands for the end mark among word hashes


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, an end mark after each, and where each text's begin."""
    w = hash_words(*text_bytes(column))
    return np.insert(w.hashes, w.offsets[1:], END_WORD), w.offsets + np.arange(len(w.offsets))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """The key of each token with the one before it; before a text's first word stands the last one's end mark."""
    return mix(np.r_[END_WORD, tokens[:-1]] * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _total(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different keys of several (keys, counts), with their sums."""
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys)
    keys, n = keys[order], n[order].astype(np.int64)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def _tallies(keys: Iterator[np.ndarray], most: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted keys and their counts, given out whenever about `most` different ones are held."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for k in keys:
        parts.append(np.unique(k, return_counts=True))
        if sum(len(k) for k, _ in parts[1:]) > most:
            parts = [_total(parts)]
            if len(parts[0][0]) > most:
                yield parts.pop()
    yield _total(parts)


def word_counts(docs: DataFrame) -> DataFrame:
    """(key, n): how often each word, by hash, occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _tallies(_tokens(batch.column("text"))[0] for batch in text_slices(batches)):
            for i in range(0, len(keys), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(keys[i:i + 100_000].view(np.int64)), pa.array(n[i:i + 100_000])], names=["key", "n"])

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key among the sorted keys, and whether it is there."""
    place = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return place, keys[place] == wanted if len(keys) else np.zeros(len(wanted), bool)


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    """The segment of each key: equal ranges of keys, in order."""
    return ((keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def _positions(keys: np.ndarray, level: np.ndarray | int, bits: np.ndarray | int) -> Iterator[np.ndarray]:
    """The bits for keys at a count level, in filters of so many bits."""
    h = mix(keys * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1) + np.asarray(level, np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    step = mix(h) | np.uint64(1)
    for k in range(PROBES):
        yield (h + np.uint64(k) * step >> np.uint64(32)) * np.asarray(bits, np.uint64) >> np.uint64(32)


def _make_filter(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The filter of one segment's pairs, in words of 64 bits."""
    levels = 1 + np.floor(np.log(n) / np.log(LEVEL) + 1e-9).astype(np.int64)
    table = np.zeros(int(levels.sum() * ENTRY_BITS) // 64 + 1, np.uint64)
    keys = np.repeat(keys, levels)
    level = np.arange(len(keys)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    for at in _positions(keys, level, 64 * len(table)):
        np.bitwise_or.at(table, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
    return table


def pair_filters(docs: DataFrame, tokens: int) -> tuple[DataFrame, int]:
    """(segment, bits) for the pairs of all texts, which have so many tokens, and the number of segments."""
    tasks = tokens // TASK_WORDS + 1
    segments = tasks * TASK_SEGMENTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _tallies(_pairs(_tokens(batch.column("text"))[0]) for batch in text_slices(batches)):
            found, first = np.unique(_segment(keys, segments), return_index=True)
            ends = np.r_[first[1:], len(keys)]
            n = n.astype(np.int32)
            for i in range(0, len(found), 1000):
                cuts = list(zip(first[i:i + 1000], ends[i:i + 1000]))
                yield pa.RecordBatch.from_arrays([pa.array(found[i:i + 1000]), pa.array([keys[a:b].tobytes() for a, b in cuts], pa.binary()),
                                                  pa.array([n[a:b].tobytes() for a, b in cuts], pa.binary())], names=["segment", "keys", "n"])

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for segment, keys, n in zip(*(c.to_pylist() for c in batch.columns)):
                parts.setdefault(segment, []).append((np.frombuffer(keys, np.uint64), np.frombuffer(n, np.int32)))
        for segment in sorted(parts):
            bits = _make_filter(*_total(parts.pop(segment))).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([segment]), pa.array([bits], pa.binary())], names=["segment", "bits"])

    counted = docs.select("text").mapInArrow(count, "segment long, keys binary, n binary")
    return counted.repartition(tasks, "segment").mapInArrow(enter, "segment long, bits binary"), segments


@dataclass(frozen=True)
class _Shared:
    words: np.ndarray  #: hashes of frequent words, sorted
    counts: np.ndarray  #: their exact counts
    segments: int  #: of all pairs
    first: int  #: first segment held here
    starts: np.ndarray  #: where each held segment's filter begins in table, and the end
    table: np.ndarray

    def seen(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each pair's segment is held here, and the pair's count level; 0 if it wasn't seen."""
        segment = _segment(pairs, self.segments) - self.first
        held = (segment >= 0) & (segment < len(self.starts) - 1)
        segment = np.where(held, segment, 0)
        begin = self.starts[segment]
        bits = 64 * (self.starts[segment + 1] - begin)
        count, left, level = np.zeros(len(pairs), np.int64), np.flatnonzero(held & (bits > 0)), 1
        while len(left):
            for at in _positions(pairs[left], level, bits[left]):
                word = self.table[begin[left] + (at >> np.uint64(6)).astype(np.int64)]
                there = (word >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
                count[left[there]] += 1
            left = left[count[left] == level * PROBES]
            level += 1
        return held, count // PROBES


def _rounds(filters: DataFrame, segments: int) -> list[tuple[int, int]]:
    """Ranges of segments whose filters have at most FILTER_BYTES together, or are a single one."""
    sizes = np.zeros(segments, np.int64)
    found = filters.select("segment", F.length("bits").alias("size")).toArrow()  # a row for each TASK_WORDS / TASK_SEGMENTS words
    sizes[found.column("segment").to_numpy()] = found.column("size").to_numpy()
    cuts, held = [0], 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > FILTER_BYTES:
            cuts.append(i)
            held = 0
        held += size
    return list(zip(cuts, [*cuts[1:], segments]))


def _load(filters: DataFrame, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, table) of the segments from first to before end."""
    found = filters.where(F.col("segment").between(first, end - 1)).toArrow().sort_by("segment")  # about FILTER_BYTES
    sizes = np.zeros(end - first, np.int64)
    bits = [np.frombuffer(b.as_buffer(), np.uint64) for b in found.column("bits")]
    sizes[found.column("segment").to_numpy() - first] = [len(b) for b in bits]
    return np.r_[0, np.cumsum(sizes)], np.concatenate([np.zeros(0, np.uint64), *bits])


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of each text's values, each by itself, so that no text changes another's rounding."""
    full = offsets[:-1] < offsets[1:]
    out = np.zeros(len(offsets) - 1)
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full])
    return out


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to docs (without its text); rows where training holds are
    learned from."""
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score", "_row", "_rare", "_base", "_known")
    learned = docs.where(training)
    words = stored(word_counts(learned), "word_counts")
    facts = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    tokens, distinct = facts["tokens"], facts["distinct"]
    all_words = float(np.log10(tokens + distinct + 1))
    found = words.where(F.col("n") >= FREQUENT * tokens).toArrow()  # at most 1 / FREQUENT rows
    keys = found.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, exact = keys[order], found.column("n").to_numpy()[order]
    filters, segments = pair_filters(learned, tokens)
    filters = stored(filters, "pair_filters")
    rounds = _rounds(filters, segments)
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    if len(rounds) > 1:
        rows = stored(rows, "numbered_texts")  # each round must meet the same numbers
    rare_word = T.StructType([T.StructField("key", T.LongType()), T.StructField("new", T.BooleanType())])
    made = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("score", T.DoubleType()), T.StructField("_base", T.DoubleType()),
                         T.StructField("_known", T.LongType()), T.StructField("_rare", T.ArrayType(rare_word, False))])

    def score_round(rows: DataFrame, first: int, end: int) -> DataFrame:
        """Sums over the words whose pairs are in these segments. Rare words count as unseen here and are listed, each with
        whether its pair is new."""
        shared = docs.sparkSession.sparkContext.broadcast(_Shared(keys, exact, segments, first, *_load(filters, first, end)))
        others = [f for f in rows.schema.fields if f.name != "text"]

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            m = shared.value
            for batch in text_slices(batches):
                hashes, at = _tokens(batch.column("text"))
                held, level = m.seen(_pairs(hashes))
                place, known = _find(m.words, hashes)
                n = np.where(known, m.counts[place], 0) if len(m.words) else np.zeros(len(hashes))
                base = np.log10(n + 1.0)
                # Every token is once the one before another, so its count as such is taken off where it stands itself.
                chance = np.where(level > 0, (level - 1) * np.log10(LEVEL), np.log10(SMOOTHING) + base - all_words) - np.log10(n + SMOOTHING)
                rare = held & ~known
                listed = pa.StructArray.from_arrays([pa.array(hashes[rare].view(np.int64)), pa.array(level[rare] == 0)], names=["key", "new"])
                columns = [pa.array(np.diff(np.r_[0, np.cumsum(held)][at])), pa.array(_sums(chance * held, at)), pa.array(_sums(base * held, at)),
                           pa.array(np.diff(np.r_[0, np.cumsum(held & known)][at])),
                           pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(rare)][at], pa.int32()), listed)]
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), *columns], names=[*(f.name for f in others), *made.names])

        return stored(rows.mapInArrow(read, T.StructType([*others, *made.fields])), "text_scores")

    read_once = score_round(rows, *rounds[0])
    later = [score_round(rows.select("_row", "text"), *r) for r in rounds[1:]]
    sums = ["n_tokens", "score", "_base", "_known"]
    listed = reduce(DataFrame.unionAll, [r.select("_row", F.explode("_rare").alias("_word")) for r in [read_once, *later]])
    as_word, as_first = F.log10(F.col("n") + 1), F.log10(F.col("n") / SMOOTHING + 1)
    rare = listed.select("_row", "_word.key", "_word.new").join(words, "key").select(
        "_row", F.lit(0).cast("long").alias("n_tokens"), (F.when(F.col("new"), as_word).otherwise(0.0) - as_first).alias("score"),
        as_word.alias("_base"), F.lit(1).cast("long").alias("_known"))
    more = reduce(DataFrame.unionAll, [rare, *(r.select("_row", *sums) for r in later)])
    more = more.groupBy("_row").agg(*(F.sum(c).alias(f"_more_{c}") for c in sums))
    whole = {c: F.col(c) + F.coalesce(f"_more_{c}", F.lit(0)) for c in sums}
    return (read_once.drop("_rare").join(more, "_row", "left")
            .withColumns({"n_tokens": whole["n_tokens"], "n_known": whole["_known"], "train_tokens": F.lit(tokens).cast("long"),
                          "base_score": whole["_base"] - whole["n_tokens"] * F.lit(all_words), "score": whole["score"]})
            .drop("_row", "_base", "_known", *(f"_more_{c}" for c in sums)))
