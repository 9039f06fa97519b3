"""Intermediate results of multi-step jobs, written to the cluster's shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df once under the shared checkpoint folder and return the written table, so that several later steps
    read it instead of computing it again and a lost executor costs no recomputation."""
    path = work_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
