"""revlens: revenue analytics for subscription businesses on Spark.

Marketing, sales, billing, product-usage and support tables go in; lead funnels, pipeline health, recurring
revenue, customer health, renewal risk, churn breakdowns and yearly KPIs come out, each as a lazy DataFrame
built from Spark's built-in expressions.

Layout:
  functions/  column expressions shared by every operator (dates, money, periods)
  sources/    reading and writing tables: parquet warehouse, CSV import and export, typed load
  operators/  DataFrame -> DataFrame business logic, one module per domain
  plans/      runnable jobs of (spark, warehouse_path) that read the tables and call the operators
  streaming/  Structured Streaming versions of the incremental feeds
"""

__version__ = "0.1.0"
