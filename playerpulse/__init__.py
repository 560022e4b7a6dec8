"""Spark-native player behaviour and churn analytics for online lottery data.

The package turns exported game tickets and wallet transactions into clean
fact tables, a per-player feature table with recency-frequency-monetary
segments, a churn model, dashboard KPI tables and churn reports. Every step
is a DataFrame transformation, so the same code runs on a laptop and on a
cluster.

Layout:

* ``sources``   -- readers and writers: export tables, uploaded CSV files,
  spreadsheet workbooks, staged tables and CSV exports.
* ``functions`` -- reusable column expressions (text cleaning, time
  arithmetic, money labels).
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning,
  per-player aggregates, quantile bins, KPIs, box statistics, reports).
* ``plans``     -- end-to-end jobs that compose operators over tables in a
  folder.
* ``streaming`` -- Structured Streaming versions of ingestion and KPIs.
"""

__all__ = ["session"]
