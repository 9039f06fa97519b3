"""Number the rows of large tables in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from revlens.llm.store import stored


def numbered(rows: DataFrame, order: Sequence[str], group: str | None = None) -> DataFrame:
    """Add index, each row's place in its group from 0 on, and size, the group's number of rows. Nulls come first.

    Rows are dealt out by ranges of group and order, so a group may hold any share of them. Each task numbers its own range;
    where a range starts in its group follows from the counts of the ranges before, a row per range and group.
    """
    keys = [*([group] if group else []), *order]
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # within the task
    ranges = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumns({"_range": F.spark_partition_id(), "_place": place}), "ranges")
    of_group = F.col(group) if group else F.lit(0)
    counts = ranges.groupBy("_range", of_group.alias("_group")).agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    whole = W.partitionBy("_group")
    counts = counts.select(F.col("_range").alias("_in"), "_group", F.sum("_n").over(whole).alias("size"),
                           (F.sum("_n").over(whole.orderBy("_range")) - F.col("_n") - F.col("_first")).alias("_before"))
    return (ranges.join(counts, (F.col("_range") == F.col("_in")) & of_group.eqNullSafe(F.col("_group")))
            .select(*rows.columns, (F.col("_place") + F.col("_before")).alias("index"), "size"))
