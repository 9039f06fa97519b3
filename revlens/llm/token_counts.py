"""Token totals by source, language and tokenizer version, kept current from batches of signed changes.

A change is a document's tokens under one tokenizer, with sign 1 when they enter the corpus and -1 when they leave it; a
revised count is one change of each sign. Totals are sums of changes, so a batch only adds its own few group sums and no
earlier text is read again.

A batch counts once however often it is sent: its group sums are written to a folder of their own, and it takes effect
when a small commit file names that folder. The file is written under another name and then renamed, which only one writer can
do. A run that dies before leaves nothing that readers look at, and its repetition starts afresh.

Defined results: null sources and languages are groups of their own; a change with a null sign or count changes nothing;
groups whose documents and tokens have all gone disappear; before the first batch the totals are empty.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.batches import text_slices

#: How the vocabularies' texts are cut into words before any merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ("source", "lang", "tokenizer")
SUMS = "source string, lang string, tokenizer string, documents long, tokens long"


@lru_cache(maxsize=4)
def _encoder(name: str, ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(name, pat_str=WORD_PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def count_tokens(docs: DataFrame, tokenizer: str, folder: str | None = None, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add the number of tokens of each whole text (null: none) under the vocabulary `tokenizer`.tiktoken in folder, which
    defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{tokenizer}.tiktoken"), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary, about a megabyte
    docs = docs.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, ranks.value)
        for batch in text_slices(batches, text):
            counts = [len(encoder.encode_ordinary(t)) for t in batch.column(text).fill_null("").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], names=[*batch.schema.names, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.LongType())]))


def group_sums(changes: DataFrame) -> DataFrame:
    """What changes (source, lang, tokenizer, sign, tokens) add to the totals."""
    signed = changes.where("sign is not null and tokens is not null")
    return signed.groupBy(*GROUP).agg(F.sum(F.col("sign").cast("long")).alias("documents"), F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("tokens"))


class TokenTotals:
    """Totals stored in a folder of a file system that Spark reaches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def committed(self) -> dict[str, str]:
        """The folder of each batch that counts; a few bytes per batch."""
        commits = self._path(f"{self.folder}/commits")
        if not self._files.exists(commits):
            return {}
        return {r["batch"]: r["sums"] for r in self.spark.read.schema("batch string, sums string").json(f"{self.folder}/commits/*.json").collect()}

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False, with no effect, if a batch of that name already counts."""
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(f"a batch name holds letters, digits, dots and dashes only: {batch!r}")
        if batch in self.committed():
            return False
        sums = f"{self.folder}/sums/{batch}-{uuid.uuid4().hex}"
        group_sums(changes).coalesce(1).write.parquet(sums)  # a row per group
        made, final = (self._path(f"{self.folder}/{name}") for name in (f"making/{uuid.uuid4().hex}.json", f"commits/{batch}.json"))
        file = self._files.create(made, False)
        file.write(f'{{"batch": "{batch}", "sums": "{sums}"}}\n'.encode())
        file.close()
        return self._rename(made, final)

    def _rename(self, made, final) -> bool:
        """Rename a file unless its new name is taken, which another writer may have done first."""
        jvm, context = self.spark._jvm, self.spark.sparkContext
        self._files.mkdirs(final.getParent())
        names = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._files.getUri(), self.spark._jsc.hadoopConfiguration())
        try:
            names.rename(made, final, context._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
        except Py4JJavaError as e:
            if e.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
                return False
            raise
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens now in the corpus, per source, language and tokenizer version."""
        folders = list(self.committed().values())
        if not folders:
            return self.spark.createDataFrame([], SUMS)
        return (self.spark.read.schema(SUMS).parquet(*folders).groupBy(*GROUP)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0"))
