"""Quality scores of documents from simple statistics, by a kernel method whose size does not depend on the data.

Each text becomes a few statistics of its characters, words and lines. Random Fourier features of the scaled statistics
stand for a Gaussian kernel, so ridge regression needs only the sums of their products: each partition of the training
sample adds up its own, Spark adds up those, and one small system of equations gives the weights. Isotonic regression
over the sample's other half turns the regression's values into probabilities.

Defined results: null and empty texts have all-zero statistics and are scored by them; repeated rows are scored each;
a training sample without both labels gives every text the share of label 1.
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
from revlens.llm.words import hash_words, text_bytes

FEATURES = 256  #: random Fourier features
WIDTH = 3.0  #: of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1.0
CALIBRATION_STEPS = 1000

_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".,;:", "!?", "#$%&*", "|<>{}[]\\/")
_CLASS = np.full(256, len(_CLASSES), np.uint8)  # the rest: controls, quotes, bytes of other letters
for _k, _characters in enumerate(_CLASSES):
    _CLASS[[ord(c) for c in _characters]] = _k


def statistics(column: pa.Array) -> np.ndarray:
    """One row per text: shares of character classes, length, word length, and shares of repeated words and lines."""
    data, offsets = text_bytes(column)
    size, rows = np.diff(offsets), len(column)
    words = hash_words(data, offsets)
    n_words = np.diff(words.offsets)
    text_of = np.repeat(np.arange(rows), size)
    classes = np.bincount(text_of * (len(_CLASSES) + 1) + _CLASS[data], minlength=rows * (len(_CLASSES) + 1))
    word_text = np.repeat(np.arange(rows), n_words)
    order = np.lexsort((words.hashes, word_text))
    h, t = words.hashes[order], word_text[order]
    distinct = np.bincount(t[np.r_[True, (h[1:] != h[:-1]) | (t[1:] != t[:-1])][:len(t)]], minlength=rows)
    stutters = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (word_text[1:] == word_text[:-1]))
    some, any_words = np.maximum(size, 1), np.maximum(n_words, 1)
    return np.column_stack([
        np.sqrt(classes.reshape(rows, -1) / some[:, None]),
        np.log1p(n_words),
        np.bincount(word_text, np.minimum(words.ends - words.starts, 100), minlength=rows) / any_words / 5,
        np.where(n_words > 0, np.log(np.maximum(distinct, 1)) / np.log(any_words + 1.0), 0),
        np.bincount(word_text[stutters], minlength=rows) / any_words,
    ])


@dataclass(frozen=True)
class QualityModel:
    middle: np.ndarray  #: of each statistic
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  #: regression values and
    levels: np.ndarray  #: the probabilities they stand for, rising

    def features(self, column: pa.Array) -> np.ndarray:
        x = np.clip((statistics(column) - self.middle) / self.spread, -5, 5)
        z = np.cos(x @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([z, np.ones(len(z))])


def _isotonic(level: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The rising sequence closest to level: merge neighbours that fall until none does."""
    blocks: list[list[float]] = []
    for value, w in zip(level, weight):
        blocks.append([value, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            blocks[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.concatenate([np.full(int(n), v) for v, _, n in blocks])


def fit(sample: DataFrame, seed: int = 7) -> QualityModel:
    """sample: text, label and half of the training documents."""
    sample = stored(sample, "quality_sample")
    context = sample.sparkSession.sparkContext

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            x = statistics(batch.column("text"))
            k = np.arange(x.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(x.sum(0)), pa.array((x**2).sum(0)), pa.array(np.full(len(k), float(len(x))))],
                                             names=["k", "s", "ss", "n"])

    m = (sample.select("text").mapInArrow(moments, "k long, s double, ss double, n double").groupBy("k")
         .agg(F.sum("s").alias("s"), F.sum("ss").alias("ss"), F.sum("n").alias("n")).orderBy("k").toPandas())
    width = statistics(pa.array([""])).shape[1]
    middle = (m["s"] / m["n"]).to_numpy(float) if len(m) else np.zeros(width)
    spread = np.sqrt(np.maximum((m["ss"] / m["n"]).to_numpy(float) - middle**2, 1e-6)) if len(m) else np.ones(width)
    random = np.random.default_rng(seed)
    model = QualityModel(middle, spread, random.normal(0, 1 / WIDTH, (width, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))
    shared = context.broadcast(model)
    upper = np.triu_indices(FEATURES + 2)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for batch in text_slices(batches):
            z = np.column_stack([shared.value.features(batch.column("text")), batch.column("label").to_numpy(zero_copy_only=False)])
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], names=["cell", "v"])

    cells = (sample.where("half = 0").select("text", "label").mapInArrow(products, "cell long, v double")
             .groupBy("cell").agg(F.sum("v").alias("v")).toPandas())  # as many rows as products of two features
    total = np.zeros((FEATURES + 2, FEATURES + 2))
    total[upper[0][cells["cell"]], upper[1][cells["cell"]]] = cells["v"]
    total += np.triu(total, 1).T
    penalty = np.diag([*[RIDGE] * FEATURES, 1e-6])
    weights = np.linalg.solve(total[:-1, :-1] + penalty, total[:-1, -1])
    model = QualityModel(middle, spread, model.frequencies, model.phases, weights, np.zeros(1), np.zeros(1))
    fitted = context.broadcast(model)

    def regress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            step = np.round((fitted.value.features(batch.column("text")) @ fitted.value.weights) * CALIBRATION_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.clip(step, -CALIBRATION_STEPS, 2 * CALIBRATION_STEPS)), batch.column("label")], names=["step", "label"])

    bins = (sample.where("half = 1").select("text", "label").mapInArrow(regress, "step long, label int")
            .groupBy("step").agg(F.avg("label").alias("level"), F.count("*").alias("n")).orderBy("step").toPandas())
    if not len(bins):
        return model
    level = _isotonic(bins["level"].to_numpy(float), bins["n"].to_numpy(float))
    step = bins["step"].to_numpy(float) / CALIBRATION_STEPS
    middles = np.array([np.average(step[level == v], weights=bins["n"][level == v]) for v in np.unique(level)])
    return QualityModel(middle, spread, model.frequencies, model.phases, weights, middles, np.unique(level))


def score(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in text_slices(batches, text):
            scores = np.interp(m.features(batch.column(text)) @ m.weights, m.steps, m.levels)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.clip(scores, 0, 1))], names=[*batch.schema.names, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())]))
