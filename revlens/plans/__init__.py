"""Runnable jobs: each takes (spark, warehouse_path), reads the tables it needs and returns a DataFrame.

The path names a folder holding one parquet dataset per raw table (see `revlens.sources.tables`).
"""
