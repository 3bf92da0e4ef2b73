"""panelspark: a Spark-native pipeline for monthly regional weather and hotel-demand panels.

The package lands raw weather files and demand series, stages and joins them into one
province-by-month panel, checks its quality, and runs the analyses on top of it (yearly
indicators, regional rollups, gap-filled series, robust STL decomposition, correlation
rankings) for every province at once as DataFrame operations.

Layout:

- ``functions``  scalar column expressions (period parsing, month codes, rounding, labels)
- ``sources``    readers and writers: landed weather files, demand series, mapping, Parquet, JDBC
- ``operators``  DataFrame -> DataFrame transformations (staging, panel, analyses, audits, upserts)
- ``plans``      end-to-end jobs that read a folder of tables and return a result DataFrame
- ``streaming``  Structured Streaming versions of the ingestion and panel refresh
"""

__version__ = "0.1.0"
