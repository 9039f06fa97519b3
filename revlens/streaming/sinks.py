"""Sinks for streaming aggregates.

`UpsertSink` keeps a keyed table current from an update-mode stream. Each micro-batch's changed rows are
written to their own folder, `<path>/changes/batch_id=<n>`, replacing that folder if the batch is replayed
after a failure, so a replay never duplicates rows. Reading the table takes, per key, the row of the highest
batch id: a partial aggregate (max_by), so it scales with the number of keys, not the number of batches.

`fold` writes the table as it stands after a batch n to `<path>/base/upto=<n>-<unique>`. From then on readers open
that folder and the changes after n only, however many batches came before. A folder counts once Spark has marked it
complete, so a stop while folding changes nothing, and the stream may go on meanwhile. Folded changes are not deleted:
readers pass them by, and whoever runs the stream may archive them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class UpsertSink:
    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/changes/batch_id={batch_id}")

    def _complete(self, spark: SparkSession, kind: str, after: int = -1) -> dict[int, str]:
        """Batch number to folder, of the complete folders `<kind>/<name>=<number>...` after a batch."""
        new_path = spark._jvm.org.apache.hadoop.fs.Path
        files = new_path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())
        if not files.exists(new_path(f"{self.path}/{kind}")):
            return {}
        found = {}
        for status in files.listStatus(new_path(f"{self.path}/{kind}")):
            name = status.getPath().getName()
            number = re.match(r"\w+=(\d+)", name)
            if number and int(number[1]) > after and files.exists(new_path(f"{self.path}/{kind}/{name}/_SUCCESS")):
                found[int(number[1])] = f"{self.path}/{kind}/{name}"
        return dict(sorted(found.items()))

    def sources(self, spark: SparkSession) -> tuple[int, list[str]]:
        """The last complete batch, and the folders that hold the table as of it: the latest base and the changes since."""
        bases = self._complete(spark, "base")
        folded = max(bases, default=-1)
        recent = self._complete(spark, "changes", folded)
        return max(recent, default=folded), [*([bases[folded]] if bases else []), *recent.values()]

    def _table(self, spark: SparkSession, folders: list[str], columns: tuple[str, ...] = ()) -> DataFrame:
        """Latest row per key, with all columns or the keys and `columns`; folders in order of batches."""
        schema = spark.read.parquet(folders[-1]).schema  # all are written from one query
        source = F.regexp_extract(F.col("_metadata.file_path"), "/(?:batch_id|upto)(?:=|%3D)([0-9]+)[^/]*/[^/]*$", 1).cast("long")
        rows = spark.read.schema(schema).parquet(*folders).select("*", source.alias("_batch"))
        values = [c for c in schema.names if c not in self.keys and (not columns or c in columns)]
        if not values:
            return rows.select(*self.keys).distinct()
        latest = F.max_by(F.struct(*values), F.col("_batch"))
        return rows.groupBy(*self.keys).agg(latest.alias("_v")).select(*self.keys, "_v.*")

    def read(self, spark: SparkSession, *columns: str) -> DataFrame:
        """The table as it stands: all columns, or the keys and `columns`, which alone are then read and shuffled."""
        return self._table(spark, self.sources(spark)[1], columns)

    def fold(self, spark: SparkSession) -> bool:
        """Fold the changes so far into a new base; False if there are none since the last one."""
        upto, folders = self.sources(spark)
        if not any("/changes/" in f for f in folders):
            return False
        self._table(spark, folders).write.parquet(f"{self.path}/base/upto={upto}-{uuid.uuid4().hex}")
        return True
