"""Runnable jobs over a folder of tables: `job(spark, folder) -> DataFrame`, one for each operator of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import bpe, lm_scoring, mixing, near_duplicates, nearest, quality_model, quality_rules, toxicity, web_archive
from revlens.llm.training import training_sample
from revlens.session import work_dir

TOXIC_FROM = 0.7  #: score from which a document counts as toxic
GOOD_FROM = 0.3  #: score from which a document counts as good enough


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document, the same in every run: a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of fold 1 of 3 are held out to judge the scores by."""
    docs = _table(spark, folder, "documents")
    known = _table(spark, folder, "labels").where(fold(3) != 1)
    model = toxicity.fit(docs, training_sample(docs, known, "toxic"))
    return (toxicity.score(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; the labels of fold 0 of 5 are held out to judge the scores by."""
    docs = _table(spark, folder, "documents")
    known = _table(spark, folder, "labels").where(fold(5) != 0)
    model = quality_model.fit(training_sample(docs, known, "quality"))
    return (quality_model.score(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")))


def mixed_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a corpus that mixes its sources evenly."""
    return mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "source"))


def token_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Length and checksums of every document's BPE encoding and of the text it decodes to."""
    vocabulary = bpe.read_vocabulary()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.token_digests(bpe.encode_texts(docs, vocabulary).drop("text"), vocabulary)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Length, repetition and distance from its language of every document, and whether the rules keep it."""
    return quality_rules.judge(_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and how many other texts its own is linked with."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows for every twentieth vector, searched among all vectors."""
    return nearest.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under models learned without fold 2 of 7."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    return (lm_scoring.score(docs, ~held_out)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in a new web archive says: where its text is stored, how long it is and its digest."""
    archive = work_dir(spark, "llm/archive")
    web_archive.write_archive(_table(spark, folder, "pages"), archive)
    return (web_archive.read_archive(spark, archive, payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))
