"""Find stretches of text that repeat the same few words over and over, and keep one turn of each.

A run is a stretch of words with smallest period q (words q apart are the same) that no neighbouring word extends. All
runs of a text come from its suffix array. Two suffixes that begin q apart and share exactly q words are a square that
can't move to the right, and each run ends in such a square. So every gap of the array whose neighbours share q words is
tested once: for the suffixes on the gap's smaller side, does the one q words before or after lie on the other side? That
makes at most n log n tests. Moving a square to the left as far as it goes gives its run.

Words are the longest stretches without space, tab, line feed, vertical tab, form feed or carriage return, compared exactly.

Defined results: a null or empty text has no words, no runs and an empty collapsed text; every row is returned, repeated
ones too, with its other columns; columns named like the added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.batches import text_slices
from revlens.llm.words import IS_SPACE, text_bytes

MIN_LENGTH = 6  #: words
MIN_EXPONENT = 4  #: turns
TESTS_AT_ONCE = 1 << 20

RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType(), False) for c in ("start", "length", "period")]), False)


class Suffixes:
    """The words of several texts, end to end, with all suffixes of each text in order."""

    def __init__(self, words: np.ndarray, text_of: np.ndarray):
        """words: a number per word, equal for equal words. Texts never match each other."""
        n = len(words)
        _, group, counts = np.unique(text_of << 32 | words, return_inverse=True, return_counts=True)
        rank = (np.cumsum(counts) - counts)[group]  # the place of the first suffix that begins alike
        self.text_of, self.ranks = text_of, [np.append(rank, -1).astype(np.int32)]
        open_ = np.flatnonzero(counts[group] > 1)
        width = 1
        while len(open_):
            after = np.minimum(open_ + width, n)
            inside = after < n
            inside[inside] = text_of[after[inside]] == text_of[open_[inside]]
            key = rank[open_] * (n + 1) + np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
            order = np.argsort(key, kind="stable")
            open_, key = open_[order], key[order]
            at, group = np.arange(len(key)), key // (n + 1)
            starts_group = np.r_[True, group[1:] != group[:-1]]
            starts_key = np.r_[True, key[1:] != key[:-1]]
            rank = rank.copy()
            rank[open_] = group + np.maximum.accumulate(np.where(starts_key, at, 0)) - np.maximum.accumulate(np.where(starts_group, at, 0))
            self.ranks.append(np.append(rank, -1).astype(np.int32))
            open_ = open_[~(starts_key & np.r_[starts_key[1:], True])]
            width *= 2
        self.place = rank
        self.order = np.empty(n, np.int64)
        self.order[rank] = np.arange(n)

    def shared_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from a[i] and b[i] on are the same."""
        at = a.copy()
        for k in range(len(self.ranks) - 1, -1, -1):
            ranks = self.ranks[k]
            at += np.where(ranks[at] == ranks[b + at - a], 1 << k, 0)
        return at - a

    def shared_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before a[i] and b[i] are the same, for a < b."""
        at = a.copy()
        for k in range(len(self.ranks) - 1, -1, -1):
            ranks, to = self.ranks[k], at - (1 << k)
            at = np.where((to >= 0) & (ranks[np.maximum(to, 0)] == ranks[np.maximum(b + to - a, 0)]), to, at)
        return a - at


def _sides(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each gap between neighbours of the suffix array, the first and the last suffix that share as many words with
    their side of the gap as the gap's neighbours do. A gap equal to an earlier one takes that one's suffixes to its left side."""
    values = shared.tolist()
    first, last, waiting = [0] * len(values), [len(values)] * len(values), []
    for gap, value in enumerate(values):
        while waiting and values[waiting[-1]] >= value:
            last[waiting.pop()] = gap
        first[gap] = waiting[-1] + 1 if waiting else 0
        waiting.append(gap)
    return np.array(first, np.int64), np.array(last, np.int64)


def _squares(suffixes: Suffixes, exponent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start, period) of the squares that can't move to the right, with periods short enough for `exponent` turns."""
    order, place = suffixes.order, suffixes.place
    n = len(order)
    if n < 2:
        return
    alike = np.flatnonzero(suffixes.ranks[0][order[1:]] == suffixes.ranks[0][order[:-1]])
    shared = np.zeros(n - 1, np.int64)
    shared[alike] = suffixes.shared_after(order[alike], order[alike + 1])
    first, last = _sides(shared)
    sizes = np.bincount(suffixes.text_of)[suffixes.text_of[order[:-1]]]
    gaps = np.flatnonzero((shared > 0) & (shared * exponent <= sizes))
    left, right = gaps - first[gaps] + 1, last[gaps] - gaps
    small = np.minimum(left, right)
    from_ = np.where(left <= right, first[gaps], gaps + 1)
    other_first, other_last = np.where(left <= right, gaps + 1, first[gaps]), np.where(left <= right, last[gaps], gaps)
    begins = np.cumsum(small) - small
    cuts = np.searchsorted(begins, np.arange(0, int(small.sum()) + TESTS_AT_ONCE, TESTS_AT_ONCE))
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a == b:
            continue
        gap = np.repeat(np.arange(a, b), small[a:b])
        start = order[from_[gap] + np.arange(len(gap)) + begins[a] - begins[gap]]
        period = shared[gaps[gap]]
        for shift in (period, -period):
            to = start + shift
            meets = (to >= 0) & (to < n)
            where = place[np.where(meets, to, 0)]
            meets &= (where >= other_first[gap]) & (where <= other_last[gap])
            yield np.minimum(start, to)[meets], period[meets]


def find_runs(words: np.ndarray, text_of: np.ndarray, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> np.ndarray:
    """Rows (start, length, period) by start, then period, of all runs of at least min_length words and min_exponent (2 or
    more) turns. Starts count from the first text's first word."""
    suffixes = Suffixes(words, text_of)
    found = [np.zeros((0, 3), np.int64)]
    for start, period in _squares(suffixes, min_exponent):
        before = suffixes.shared_before(start, start + period)
        length = 2 * period + before
        long = length >= np.maximum(min_length, min_exponent * period)
        found.append(np.column_stack([start - before, length, period])[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # a stretch of period q is one of period 2q too; only its smallest period counts
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _cut_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte of each word, byte after it, text that it belongs to)."""
    word = np.append(~IS_SPACE[data], False)
    new_text = np.zeros(len(word), bool)
    new_text[offsets] = True
    starts = np.flatnonzero(word & (new_text | ~np.r_[False, word[:-1]]))
    ends = np.flatnonzero(np.r_[False, word[:-1]] & (new_text | ~word))
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def _numbered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number per word, equal for equal words."""
    ends_in_letters = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = data[~IS_SPACE[data]]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends_in_letters), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text_of: np.ndarray, texts: int) -> list[str]:
    """The words of each text, joined by one space."""
    lengths = ends - starts + 1
    at = np.concatenate([[0], np.cumsum(lengths)])
    out = np.append(data, 32)[np.repeat(starts - at[:-1], lengths) + np.arange(at[-1])].astype(np.uint8)
    out[at[1:] - 1] = 32
    bounds = at[np.searchsorted(text_of, np.arange(texts + 1))]
    return [out[a:max(a, b - 1)].tobytes().decode() for a, b in zip(bounds[:-1], bounds[1:])]


def collapse_runs(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """Add n_words, runs (start, length and period in words, by start, then period) and collapsed: the text's words joined by
    one space, without those that any run holds after its first turn."""
    added = T.StructType([T.StructField("n_words", T.LongType(), False), T.StructField("runs", RUNS, False), T.StructField("collapsed", T.StringType(), False)])
    docs = docs.drop(*(set(added.names) - {text}))
    kept = [c for c in docs.columns if c not in added.names]
    schema = T.StructType([*(docs.schema[c] for c in kept), *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            data, offsets = text_bytes(batch.column(text))
            starts, ends, text_of = _cut_words(data, offsets)
            runs = find_runs(_numbered(data, starts, ends), text_of, min_length, min_exponent)
            repeats = np.zeros(len(starts) + 1, np.int64)
            np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
            stay = np.cumsum(repeats)[:-1] == 0
            first_word = np.searchsorted(text_of, np.arange(batch.num_rows + 1))
            of_run = text_of[runs[:, 0]]
            places = pa.StructArray.from_arrays([pa.array(runs[:, 0] - first_word[of_run]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=[
                pa.field(c, pa.int64(), False) for c in ("start", "length", "period")])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of_run, np.arange(batch.num_rows + 1)), pa.int32()), places)
            collapsed = _joined(data, starts[stay], ends[stay], text_of[stay], batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(np.diff(first_word)), lists, pa.array(collapsed, pa.string())],
                                             names=schema.names)

    return docs.mapInArrow(run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Of each document its number of runs, the run of most turns (the first one, then the one of the shortest period, if equal;
    nulls without runs) with its turns in thousandths, and checksums of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    turns = F.array_sort("runs", lambda a, b: F.coalesce(  # compares length / period exactly
        F.nullif(F.signum(b["length"] * a["period"] - a["length"] * b["period"]).cast("int"), F.lit(0)),
        F.nullif(F.signum(a["start"] - b["start"]).cast("int"), F.lit(0)), F.signum(a["period"] - b["period"]).cast("int")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return (found.withColumn("most", F.get(turns, F.lit(0)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words"))
