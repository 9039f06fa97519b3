"""Toxicity of documents whose abuse may be disguised: leetspeak, spaced-out letters, stretched letters.

1. Three-letter counts over the whole corpus give a character language model.
2. A word that looks disguised becomes a lattice of the letters each sign may stand for. The Viterbi path, which weighs
   the cost of every disguise against the language model, restores the word; other words stay as they are.
3. The restored text is scored by the beginnings of its words, weighed by how much more often toxic documents of the
   training sample hold them. Words with doubled letters, which may be spelled or stretched so, also count without them. A logistic curve over that evidence, fitted on the sample's other half, gives the score.

Defined results: null and empty texts are scored like texts without evidence; repeated rows are scored each; columns
other than the id and text are carried along and never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.batches import text_slices
from revlens.llm.store import stored
from revlens.llm.training import fit_logistic, sigmoid
from revlens.llm.words import LOWER, Words, beginnings, hash_words, text_bytes

#: Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "li", "+": "t"}
SEPARATORS = ".-_*"
DISGUISE_COST, DROP_COST, LITERAL_COST, BREAK_COST = 1.0, 0.7, 12.0, 1.0
SPACED_LETTERS = 4  #: single letters in a row that count as one spaced-out word
BEGINNINGS = range(4, 9)  #: bytes of a word that its features hold
FEATURE_BITS = 22
LEAST_EVIDENCE = 0.8
_PATHS = 24  # lattice paths kept at each sign

# Symbols of the language model: 0 is any non-letter, then a-z, then the bytes of other letters by their low six bits.
SYMBOLS = 91
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = 27 + (np.arange(128, 256) & 63)
_SYMBOL = _SYMBOL[LOWER]
_LOOKS_ALIKE = np.zeros(256, bool)
_LOOKS_ALIKE[[ord(c) for c in LOOKALIKES]] = True
_SEPARATES = np.zeros(256, bool)
_SEPARATES[[ord(c) for c in SEPARATORS]] = True


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Cost (negative log probability) of each symbol after two others, from the counts of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in text_slices(batches, text):
            s = _SYMBOL[text_bytes(batch.column(text))[0]]
            if len(s) > 2:
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    counts = np.full(SYMBOLS**3, 0.01)
    grams = docs.select(text).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts[grams["gram"].to_numpy(int)] += grams["n"].to_numpy(float)  # at most SYMBOLS**3 rows
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return -np.log(counts / counts.sum(2, keepdims=True)).astype(np.float32)


def restore_word(word: str, cost: np.ndarray) -> str:
    """The cheapest reading of one word: every sign is itself, a letter it looks like, or padding. Spaces between
    spaced-out letters are padding or part two words."""
    paths = {(0, 0): (0.0, "")}  # last two symbols: cost and letters so far
    word = word.lower()
    exclaimed = len(word.rstrip("!"))  # from here on, an exclamation mark may well be one
    for i, c in enumerate(word):
        if c == " ":
            readings = [("", 0.0), (" ", BREAK_COST)]
        else:
            plain = c.isalpha() or i >= exclaimed
            readings = [(c, 0.0 if plain else LITERAL_COST), *((x, DISGUISE_COST) for x in LOOKALIKES.get(c, ""))]
        if c in SEPARATORS or (i and c == word[i - 1] and c * 3 in word[max(0, i - 2):i + 3]):
            readings.append(("", DROP_COST))
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (paid, letters) in paths.items():
            for letter, price in readings:
                total, x, y = paid + price, a, b
                for s in _SYMBOL[list(letter.encode())]:
                    total, x, y = total + float(cost[x, y, s]), y, int(s)
                if (x, y) not in after or total < after[x, y][0]:
                    after[x, y] = (total, letters + letter)
        paths = dict(sorted(after.items(), key=lambda p: p[1][0])[:_PATHS])
    return min((paid + float(cost[a, b, 0]), letters) for (a, b), (paid, letters) in paths.items())[1]


def restore_spaced(letters: list[str], cost: np.ndarray) -> str:
    """The words that spaced-out letters may spell: all as one, parted where the language model would, and without a first
    "a" or "i", which may be a word of its own."""
    whole = restore_word("".join(letters), cost)
    words = [whole, *restore_word(" ".join(letters), cost).split()]
    if len(letters) > SPACED_LETTERS and whole[:1] in ("a", "i"):
        words.append(whole[1:])
    return " ".join(dict.fromkeys(words))


def disguised(data: np.ndarray, offsets: np.ndarray, words: Words) -> list[tuple[int, int]]:
    """Byte ranges of disguised words: letters mixed with look-alikes, a separator before a letter, a letter three times, or
    letters and look-alikes spaced out."""
    if not len(words.starts):
        return []
    letter = _SYMBOL[data] > 0
    odd = _LOOKS_ALIKE[data]
    odd[:-1] |= _SEPARATES[data[:-1]] & letter[1:]
    low = LOWER[data]
    odd[:-2] |= letter[:-2] & (low[:-2] == low[1:-1]) & (low[1:-1] == low[2:])
    hits = np.unique(np.searchsorted(words.starts, np.flatnonzero(odd), "right") - 1)
    letters = np.r_[0, np.cumsum(letter)]
    hits = hits[(letters[words.ends[hits]] > letters[words.starts[hits]]) & (words.ends[hits] - words.starts[hits] > 1)]
    spans = [(int(words.starts[i]), int(words.ends[i])) for i in hits]
    single = (words.ends - words.starts == 1) & (letter | _LOOKS_ALIKE[data])[words.starts]
    if single.any():
        text_of = np.searchsorted(offsets, words.starts, "right")
        begins = single & np.r_[True, ~single[:-1] | (text_of[1:] != text_of[:-1])]
        finishes = single & np.r_[~single[1:] | (text_of[1:] != text_of[:-1]), True]
        for a, b in zip(np.flatnonzero(begins), np.flatnonzero(finishes)):
            if b - a + 1 >= SPACED_LETTERS and letters[words.ends[b]] > letters[words.starts[a]]:
                spans.append((int(words.starts[a]), int(words.ends[b])))
    return sorted(spans)


class Restorer:
    """Restores whole texts, remembering words it has met."""

    def __init__(self, cost: np.ndarray):
        self.cost, self.known = cost, {}

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts end to end with their disguised words restored, and the new offsets."""
        spans = disguised(data, offsets, hash_words(data, offsets))
        if not spans:
            return data, offsets
        pieces, at, shifts = [], 0, np.zeros(len(spans), np.int64)
        for k, (a, b) in enumerate(spans):
            raw = data[a:b].tobytes()
            if raw not in self.known:
                if len(self.known) > 200_000:
                    self.known.clear()
                parts = raw.decode("utf-8", "replace").split()
                self.known[raw] = (restore_spaced(parts, self.cost) if len(parts) > 1 else restore_word("".join(parts), self.cost)).encode()
            pieces += [data[at:a].tobytes(), self.known[raw]]
            at, shifts[k] = b, len(self.known[raw]) - (b - a)
        pieces.append(data[at:].tobytes())
        moved = np.r_[0, np.cumsum(shifts)][np.searchsorted([b for _, b in spans], offsets, "right")]
        return np.frombuffer(b"".join(pieces), np.uint8), offsets + moved


def restore_texts(docs: DataFrame, cost: np.ndarray, text: str = "text", into: str = "restored") -> DataFrame:
    """Add each text with its disguised words restored."""
    shared = docs.sparkSession.sparkContext.broadcast(cost)
    docs = docs.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Restorer(shared.value)
        for batch in text_slices(batches, text):
            data, offsets = restore(*text_bytes(batch.column(text)))
            made = pa.array([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.StringType())]))


def _undoubled(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that hold a letter twice in a row, and those words with single letters, a space after each."""
    low = LOWER[data]
    again = np.r_[False, (low[1:] == low[:-1]) & (low[1:] >= 97) & (low[1:] <= 122)]
    again[words.starts] = False
    which = np.unique(np.searchsorted(words.starts, np.flatnonzero(again), "right") - 1)
    sizes = words.ends[which] - words.starts[which] + 1
    ends = np.cumsum(sizes)
    at = np.arange(sizes.sum()) + np.repeat(words.starts[which] - ends + sizes, sizes)
    at[ends - 1] = 0
    out, keep = data[at], ~again[at]
    out[ends - 1], keep[ends - 1] = 32, True
    return which, out[keep]


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Features, each with the places of the words that have it, and where each text's words begin."""
    words = hash_words(data, offsets)
    if not len(words.starts):
        return [], words.offsets
    which, single = _undoubled(data, words)
    found = [(np.arange(len(words.starts)), h) for h in beginnings(data, words, BEGINNINGS)]
    if len(which):
        found += [(which, h) for h in beginnings(single, hash_words(single, np.array([0, len(single)])), BEGINNINGS)]
    return [(at, (h >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)) for at, h in found], words.offsets


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0.0, np.cumsum(values)][offsets])


@dataclass(frozen=True)
class ToxicityModel:
    cost: np.ndarray  #: the character language model
    evidence: np.ndarray  #: by feature, how much it speaks for toxicity; 0 for most
    curve: np.ndarray  #: logistic weights

    def measure(self, restore: Restorer, column: pa.Array) -> np.ndarray:
        """By text: evidence, and the logarithm of the number of words."""
        features, offsets = _features(*restore(*text_bytes(column)))
        weight = np.zeros(offsets[-1], np.float32)
        for at, f in features:
            weight[at] = np.maximum(weight[at], self.evidence[f])
        return np.column_stack([np.log1p(_row_sums(weight, offsets)), np.log1p(np.diff(offsets))])


def fit(docs: DataFrame, sample: DataFrame) -> ToxicityModel:
    """docs: the whole corpus, for the language model; sample: text, label and half of the training documents. A sample
    without both labels gives every text its share of toxic labels."""
    cost = letter_model(docs)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(cost)
    sample = stored(sample, "toxicity_sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore, seen = Restorer(shared.value), np.zeros((2, 1 << FEATURE_BITS), np.int32)
        for batch in text_slices(batches):
            features, offsets = _features(*restore(*text_bytes(batch.column("text"))))
            row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            label = batch.column("label").to_numpy(zero_copy_only=False)
            once = np.unique(np.concatenate([row[:0], *(row[at] << FEATURE_BITS | f for at, f in features)]))
            feature, toxic = once & ((1 << FEATURE_BITS) - 1), label[once >> FEATURE_BITS] == 1
            for k in (0, 1):
                found, n = np.unique(feature[toxic == k], return_counts=True)
                seen[k][found] += n.astype(np.int32)
        there = np.flatnonzero(seen[1])  # features that no toxic text holds give no evidence
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(seen[1][there])], names=["feature", "toxic"])
        there = np.flatnonzero(seen[0])
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(-seen[0][there])], names=["feature", "toxic"])

    half = sample.where("half = 0")
    totals = {r["label"]: r["count"] for r in half.groupBy("label").count().collect()}
    evidence = np.zeros(1 << FEATURE_BITS, np.float32)
    rows = (half.select("text", "label").mapInArrow(count, "feature long, toxic int").groupBy("feature")
            .agg(F.sum(F.greatest("toxic", F.lit(0))).alias("n1"), F.sum(F.greatest(-F.col("toxic"), F.lit(0))).alias("n0"))
            .where("n1 >= 3 and n1 > n0").toPandas())  # at most 2**FEATURE_BITS rows
    if len(rows) and totals.get(0):
        n1, n0 = rows["n1"].to_numpy(float) + 0.5, rows["n0"].to_numpy(float) + 0.5
        sure = np.log(n1 / totals[1]) - np.log(n0 / totals[0]) - 2 * np.sqrt(1 / n1 + 1 / n0)  # a lower bound
        evidence[rows["feature"].to_numpy(int)] = np.maximum(0, sure - LEAST_EVIDENCE)
    model = ToxicityModel(cost, evidence, np.zeros(3))
    unfitted = context.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Restorer(unfitted.value.cost)
        for batch in text_slices(batches):
            bins = np.round(unfitted.value.measure(restore, batch.column("text")) * 10).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins[:, 0]), pa.array(bins[:, 1]), batch.column("label")], names=["e", "w", "label"])

    bins = (sample.where("half = 1").select("text", "label").mapInArrow(measure, "e long, w long, label int")
            .groupBy("e", "w", "label").count().toPandas())  # a few hundred steps of evidence times as many of length
    curve = np.zeros(3)
    if len(bins):
        curve = fit_logistic(bins[["e", "w"]].to_numpy(float) / 10, bins["label"].to_numpy(float), bins["count"].to_numpy(float))
    return ToxicityModel(cost, evidence, curve)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that a text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        restore = Restorer(m.cost)
        for batch in text_slices(batches, text):
            scores = sigmoid(np.column_stack([np.ones(batch.num_rows), m.measure(restore, batch.column(text))]) @ m.curve)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())]))
