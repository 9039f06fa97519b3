"""Load, export and registration jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans.marts import all_marts
from revlens.session import work_dir
from revlens.sources import export, warehouse
from revlens.sources.tables import Warehouse


def load_warehouse(spark: SparkSession, path: str, dest: str | None = None) -> DataFrame:
    """Load the raw tables of `path` into a typed snapshot under `dest` (default: a fresh folder under the
    shared checkpoint folder) and report rows read, loaded and rejected per table."""
    return warehouse.load_warehouse(spark, path, dest or work_dir(spark, "warehouse"))


def export_marts(spark: SparkSession, path: str, dest: str | None = None) -> DataFrame:
    """Write the four marts as CSV under `dest` and confirm they read back unchanged."""
    return export.export_marts(spark, all_marts(Warehouse(spark, path)), dest or work_dir(spark, "mart_export"))


def register_marts(spark: SparkSession, path: str) -> DataFrame:
    """Create or replace the four marts as temporary views and count what a query of each returns."""
    marts = all_marts(Warehouse(spark, path))
    counts = []
    for name, mart in marts.items():
        mart.createOrReplaceTempView(name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("view_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
