"""Join keys that spread over all partitions, and fingerprints of whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(column: str) -> Column:
    """A numeric key as text, to join with `spread_key`."""
    return F.col(column).cast("string")


def spread_key(column: str, *row: str) -> Column:
    """A numeric key as text; where it is NULL, a text that no key has and that differs by the columns `row`.

    An outer join on a column that is mostly NULL sends all rows without a key to one task. On this text they spread
    over all tasks, and still match nothing.
    """
    return F.coalesce(key_text(column), F.concat(F.lit("none "), F.xxhash64(*row).cast("string")))


def row_fingerprints(df: DataFrame) -> list[Column]:
    """Two independent 64-bit hashes of a whole row. Spark's hashes skip NULL values, so the row's NULL mask
    is hashed too: rows that differ only in where a NULL sits get different fingerprints."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    null_mask = F.array(*[c.isNull() for c in cols])
    return [F.xxhash64(*cols, null_mask).alias("_fp1"),
            F.xxhash64(F.lit("revlens-second-hash"), *cols, null_mask).alias("_fp2")]
