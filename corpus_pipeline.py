"""Prepare a text corpus for training: drop toxic, poor and repeated documents, mix the sources, encode.

`run(spark, folder)` takes the tables `documents` and `labels` from a folder. Each stage's result is written to the cluster's
shared folder and read back by the next, so a stage that fails is the only one to repeat. The result's order is that of its
columns slot and place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import bpe, mixing, near_duplicates, quality_model, toxicity
from revlens.llm.jobs import GOOD_FROM, TOXIC_FROM
from revlens.llm.store import stored
from revlens.llm.training import training_sample


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose restored text isn't toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit(docs, training_sample(docs, labels, "toxic"))
    return toxicity.score(docs, model, into="_score").where(F.col("_score") < TOXIC_FROM).drop("_score")


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good enough quality."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality_model.fit(training_sample(docs, labels, "quality"))
    return quality_model.score(docs, model, into="_score").where(F.col("_score") >= GOOD_FROM).drop("_score")


def drop_repeated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents, in an order that mixes their sources by weight: by slot, then place."""
    return mixing.in_order(mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, whether they decode to its text, and its slot and place in the mixed order."""
    rows = docs.select("slot", "place", "doc_id", "lang", "source", "text")
    return bpe.encode_corpus(rows, bpe.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_repeated),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
