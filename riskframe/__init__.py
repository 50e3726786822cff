"""riskframe: weighted survey analytics and risk-model evaluation on Spark.

Every operator takes and returns Spark DataFrames.  Row-level work runs as
Spark SQL expressions, joins, aggregates and windows; only small bounded
results (a coefficient vector, a k-by-k information matrix, a table of
bucket edges) ever reach the Spark driver.

Subpackages
-----------
sources     reading the survey tables, current-record merging, page-token
            ingestion, strict JSON output, transport-file conversion
functions   column expressions: answer-code recodes, bands, fixed scores
operators   reusable DataFrame operators (weighted moments, ordered prefix
            sums, keyed regression, screens, metrics, scorecards, ...)
plans       the named analyses, each a function ``(spark, table_dir)``
streaming   Structured Streaming jobs over arriving interview rows
"""

__version__ = "0.1.0"
